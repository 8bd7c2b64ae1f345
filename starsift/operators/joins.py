"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starsift.functions.names import quoted
from starsift.storage.scratch import materialize

# Maximum estimated in-memory size of a table to broadcast.
BROADCAST_THRESHOLD_BYTES = 128 * 2**20

# Keys with more rows than this are split across multiple tasks.
ROWS_PER_TASK = 500_000

# Maximum number of hot keys to broadcast; larger sets are materialized and joined normally.
_MOST_BROADCAST_KEYS = 10_000

# Hash table overhead in bytes per row and per cell, excluding string data.
_ROW_OVERHEAD, _CELL_OVERHEAD = 32, 16


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``df`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``table`` only if its runtime size allows, and
    otherwise splits skewed partitions. It cannot split a join that reuses an aggregation's
    shuffle, and most lookup tables are aggregates. The null-safe condition forces a separate
    shuffle for the join, so skew handling always applies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def estimate_hash_table_bytes(table: DataFrame) -> int:
    """Estimate a flat table's memory use as the build side of a hash join. Triggers a Spark job."""
    string_cols = [
        quoted(name) for name, data_type in table.dtypes if data_type == "string"
    ]
    overhead = _ROW_OVERHEAD + _CELL_OVERHEAD * len(table.columns)
    return (
        table.agg(F.sum(octet_length(concat_ws("", *string_cols)) + overhead)).first()[
            0
        ]
        or 0
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: float
) -> DataFrame:
    """Return a lookup table of keys that need multiple tasks, with the task count in ``_tasks``."""
    num_tasks = ceil(count("*") / rows_per_task).cast("int").alias("_tasks")
    hot_keys = df.groupBy(*keys).agg(num_tasks).filter(col("_tasks") > 1)
    collected_keys = hot_keys.limit(_MOST_BROADCAST_KEYS + 1).toArrow()
    if collected_keys.num_rows > _MOST_BROADCAST_KEYS:
        return materialize(hot_keys)
    return broadcast(df.sparkSession.createDataFrame(collected_keys))


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join ``table`` to a very large ``df`` without relying on AQE to handle skew.

    ``table`` is materialized, then broadcast if its estimated size is at most ``broadcast_bytes``.
    Otherwise, each key with more than ``rows_per_task`` rows is salted across as many tasks as it
    needs, and only its matching ``table`` rows are replicated per salt. All other keys join as
    usual.
    """
    table = materialize(table)
    if estimate_hash_table_bytes(table) <= broadcast_bytes:
        return lookup_join(df, broadcast(table), keys)

    hot_keys = find_hot_keys(df, keys, rows_per_task)
    num_salts = coalesce("_tasks", lit(1))
    # Salt by input partition ID, which unlike a random value is stable across task retries.
    with_partition_id = df.withColumn("_salt", spark_partition_id())
    salted = lookup_join(with_partition_id, hot_keys, keys).withColumn(
        "_salt", col("_salt") % num_salts
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = lookup_join(table, hot_keys, keys).withColumn("_salt", all_salts)
    return lookup_join(
        salted.drop("_tasks"), replicated.drop("_tasks"), [*keys, "_salt"]
    ).drop("_salt")


def with_group_size(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the row count per ``keys`` as ``name``, without shuffling a whole group to one task."""
    return lookup_join(df, df.groupBy(*keys).agg(count("*").alias(name)), keys, "inner")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Perform a many-to-many inner join where ``key`` may be skewed on both sides.

    Spark splits tasks by input size, which misses small inputs that produce a huge output. This
    join splits each key's output into tiles of about ``tile_rows`` by ``tile_rows`` rows and
    distributes them across all tasks. The two sides must share no column name other than ``key``.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / tile_rows).alias(f"{name}s"))

    bucket_counts = count_buckets(left, "_row").join(
        count_buckets(right, "_column"), key
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [key, "_row", "_column"]

    def partition_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return (
            lookup_join(df, bucket_counts, [key], "inner")
            .withColumn(
                hash_col, pmod(xxhash64(*map(quoted, df.columns)), f"{hash_col}s")
            )
            .withColumn(
                replica_col,
                explode(sequence(lit(0).cast("long"), col(f"{replica_col}s") - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(num_partitions, *tile_keys)
        )

    tiled_right = partition_by_tile(right, "_column", "_row").hint("shuffle_hash")
    return (
        partition_by_tile(left, "_row", "_column")
        .join(tiled_right, tile_keys)
        .drop("_row", "_column")
    )
