"""Blank detection, normalization and tokenization for review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    replace,
)

LINE_BREAK_TAG = "<br />"

# Sentinel token for the whole review; it cannot collide with a real word.
WHOLE_REVIEW = ""


def has_content(text: Column, strict: bool = False) -> Column:
    """Check that text has a non-space character or, if ``strict``, a non-whitespace character."""
    return text.rlike(r"(?U)\S") if strict else ltrim(text) != ""


def normalize_text(text: Column) -> Column:
    """Lowercase the text and replace each HTML line break with a space."""
    return replace(lower(text), lit(LINE_BREAK_TAG), lit(" "))


def distinct_words(text: Column) -> Column:
    """Return the distinct words (runs of Unicode letters) after applying :func:`normalize_text`."""
    return array_distinct(regexp_extract_all(normalize_text(text), lit(r"\p{L}+"), 0))
