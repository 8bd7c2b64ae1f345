"""Schema inference and parsing for JSON fields outside the declared review schema."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    inline,
    lit,
    schema_of_variant_agg,
    sort_array,
    struct,
    transform,
    try_parse_json,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starsift.operators.audits import AUDIT_COLUMNS
from starsift.schema import CLEAN_REVIEW_SCHEMA, REVIEW_SCHEMA

# Variant schemas use OBJECT where Spark's DDL parser expects STRUCT. Quoted field names are
# captured so that they can be left unchanged.
_NAME_OR_OBJECT = re.compile("(`(?:[^`]|``)*`)|OBJECT(?=<)")


def _field_types(schema: StructType | None) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema or ()}


def _merge_types(declared: DataType | None, inferred: DataType | None) -> DataType:
    """Extend the declared type with inferred fields, using Parquet-compatible types."""
    data_type = declared if declared is not None else inferred
    if not isinstance(inferred, type(data_type)):
        return declared
    if isinstance(data_type, StructType):
        left = _field_types(declared)
        right = _field_types(inferred)
        fields = [
            StructField(n, _merge_types(left.get(n), right.get(n)))
            for n in left | right
        ]
        return StructType(fields) if fields else MapType(StringType(), StringType())
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _merge_types(declared and declared.elementType, inferred.elementType)
        )
    return StringType() if isinstance(data_type, NullType | VariantType) else data_type


def _deduplicate_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    """Append underscores to field names that collide under Spark's case-insensitive resolution."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names, fields = {"", *reserved}, []
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(StructField(name, _deduplicate_field_names(field.dataType)))
    return StructType(fields)


def discover_schema(lines: DataFrame) -> StructType:
    """Return the review schema extended with every field found in the ``line`` column.

    Triggers a Spark job. Fields with conflicting types or only null values are read as strings.
    """
    ddl = lines.agg(schema_of_variant_agg(try_parse_json("line"))).first()[0]
    inferred = DataType.fromDDL(
        _NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT", ddl)
    )
    return _merge_types(REVIEW_SCHEMA, inferred)


def parse_with_all_fields(lines: DataFrame) -> DataFrame:
    """Parse valid JSON lines into reviews, with a column for every field found.

    A field gets a trailing underscore if its name collides with a derived or audit column.
    """
    schema = discover_schema(lines)
    derived = set(CLEAN_REVIEW_SCHEMA.names) - set(REVIEW_SCHEMA.names)
    review = from_json("line", schema).cast(
        _deduplicate_field_names(schema, [*derived, *AUDIT_COLUMNS])
    )
    return lines.select(inline(array(review)))


def _flatten_scalars(
    value: Column, data_type: DataType, declared: DataType | None, path: list
) -> list[Column]:
    """Flatten the undeclared scalars in ``value`` to non-null arrays of ``path=value`` strings."""
    if data_type == declared or isinstance(data_type, MapType):
        return []
    if isinstance(data_type, StructType):
        declared_types = _field_types(declared)
        return [
            entries
            for name, field_type in _field_types(data_type).items()
            for entries in _flatten_scalars(
                value[name], field_type, declared_types.get(name), [*path, lit(name)]
            )
        ]
    if isinstance(data_type, ArrayType):

        def flatten_item(item: Column, index: Column) -> Column:
            declared_item = declared and declared.elementType
            return _concat_arrays(
                _flatten_scalars(
                    item,
                    data_type.elementType,
                    declared_item,
                    [*path, index.cast("string")],
                )
            )

        return [coalesce(flatten(transform(value, flatten_item)), array())]
    entry = concat(concat_ws(".", *path), lit("="), value.cast("string"))
    return [array_compact(array(entry))]


def _concat_arrays(arrays: list[Column]) -> Column:
    return concat(array().cast("array<string>"), *arrays)


def undeclared_values(schema: StructType) -> Column:
    """Return a sorted array of a clean review's undeclared scalars, e.g. ``images.0.alt=front``."""
    return sort_array(
        _concat_arrays(_flatten_scalars(struct("*"), schema, CLEAN_REVIEW_SCHEMA, []))
    )
