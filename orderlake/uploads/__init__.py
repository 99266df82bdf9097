"""Ingestion of CSV files uploaded by branch shops, stored one file per row with its own header."""
