"""Column validation and resolution based on the schema alone, without reading data."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starsift.errors import MissingColumnsError
from starsift.functions.names import normalized, quoted


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> None:
    """Raise a single ``MissingColumnsError`` listing any ``columns`` missing from ``df``."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{operation} needs the missing column(s) {', '.join(missing)}"
        )


def get_available_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the requested order."""
    available = df.columns
    return [name for name in columns if name in available]


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, skipping any that are missing from ``df``."""
    return df.select(*map(quoted, get_available_columns(df, columns)))


def resolve_column_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each canonical name to the column of its first matching alias.

    Matching ignores case and surrounding spaces. Names without a match are omitted.
    """
    by_name = {normalized(name): name for name in df.columns}
    resolved = {}
    for canonical, candidates in aliases.items():
        matches = [
            by_name[name] for name in map(normalized, candidates) if name in by_name
        ]
        if matches:
            resolved[canonical] = matches[0]
    return resolved


def select_by_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select the columns matched by :func:`resolve_column_aliases` under their canonical names."""
    resolved = resolve_column_aliases(df, aliases)
    return df.select(
        *[quoted(name).alias(canonical) for canonical, name in resolved.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    available = df.columns
    return df.select(
        *[
            (quoted(field.name) if field.name in available else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
