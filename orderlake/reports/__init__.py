"""Sales, market basket and shipping reports."""
