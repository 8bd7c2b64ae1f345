"""Helpers for column names read from files, which may contain dots, spaces or a byte-order mark."""

from pyspark.sql import Column
from pyspark.sql.functions import col

BYTE_ORDER_MARK = "\ufeff"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote_identifier(name))


def normalized(name: str) -> str:
    """Normalize a header for comparison: strip the BOM and outer whitespace, then lowercase it."""
    return name.removeprefix(BYTE_ORDER_MARK).strip().lower()
