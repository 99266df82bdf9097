"""A medallion data lake for a retailer's order exports, built and queried with PySpark."""
