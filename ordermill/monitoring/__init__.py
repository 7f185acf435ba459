"""Health reports for the source feed, the loader and the dead-letter queue."""
