"""Data quality checks for landed values, dates and deliveries."""
