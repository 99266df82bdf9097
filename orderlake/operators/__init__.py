"""Generic DataFrame operators with no order-specific logic."""
