"""Approximate aggregations with known error bounds that shuffle far less than exact queries."""
