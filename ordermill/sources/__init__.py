"""Storage layer: the landing zone, warehouse tables and scratch folder."""
