"""Jobs that modify a warehouse or landing zone. Each is safe to rerun after an interruption."""
