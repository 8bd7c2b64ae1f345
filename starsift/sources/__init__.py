"""Readers for Parquet tables, JSON Lines and CSV deliveries, and stored results."""
