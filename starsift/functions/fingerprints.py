"""128-bit fingerprints, used to avoid shuffling wide rows and large sets.

The probability of any collision among a trillion distinct values is below 1e-14.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, expr, lit, struct, xxhash64
from pyspark.sql.types import ArrayType, AtomicType, StructField, StructType

from starsift.functions.names import quote_identifier

_SEEDS = (1, 2)


def fingerprint(value: Column | str) -> Column:
    """Return a deterministic fingerprint of a value as a struct of two 64-bit hashes."""
    return struct(
        *[xxhash64(lit(seed), value).alias(f"half_{seed}") for seed in _SEEDS]
    )


def _hash_inputs(field: StructField) -> str:
    """Build the SQL hash arguments for a field.

    Spark's hash skips nulls and empty arrays, so their positions are hashed explicitly.
    """
    column = quote_identifier(field.name)
    if isinstance(field.dataType, AtomicType):
        return f"{column} IS NULL, {column}"
    if isinstance(field.dataType, ArrayType):
        return (
            f"{column} IS NULL, if(array_size({column}) > 0, to_json({column}), NULL)"
        )
    return f"to_json(struct({column}))"


def row_fingerprint(schema: StructType) -> dict[str, Column]:
    """Return two bigint hash columns over all fields in ``schema``, keyed by column name."""
    inputs = ", ".join(map(_hash_inputs, schema))
    return {
        f"_fingerprint_{seed}": expr(f"xxhash64({seed}, {inputs})") for seed in _SEEDS
    }


def set_fingerprint(element: Column | str) -> Column:
    """Aggregate already distinct elements into an order-independent fingerprint string."""
    hashes = [F.hex(bit_xor(xxhash64(lit(seed), element))) for seed in _SEEDS]
    return concat_ws("-", *hashes)
