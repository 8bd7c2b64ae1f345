"""Built-in queries, each taking a SparkSession and a directory of Parquet tables.

If a query can be expressed in SQL, the adjacent ``<QUERY NAME>_SQL`` constant holds its DuckDB
equivalent. Tests validate the query against this independent reference implementation.
"""
