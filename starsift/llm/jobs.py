"""Shared Spark utilities for corpus jobs: text batching, task sizing and materialization."""

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from starsift.llm.arrays import lengths_to_offsets
from starsift.storage import filesystem
from starsift.storage.scratch import materialize, get_shared_folder

# Maximum bytes of text processed in Python at a time, unless a single document is larger.
SLICE_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 512

_LEAST_TASK_BYTES = 128 * 2**10
_MOST_TASK_BYTES = 64 * 2**20
MAX_TASKS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_contexts = weakref.WeakSet()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors, once per application, so they do not need it installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("starsift"), "starsift"):
            archive.writestr(name, source)
    path = filesystem.join(get_shared_folder(spark), f"starsift-{uuid.uuid4().hex}.zip")
    filesystem.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_contexts.add(context)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of at most ``SLICE_BYTES``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def apply_text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: DataType | str,
    text: Column | str = "text",
    *others: Column,
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of the sanitized ``text`` and ``others``."""
    ship_library(spark)

    def by_slice(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(column[rows] for column in columns))
            for rows in iter_batch_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(by_slice, result_type)(sanitize_text(text), *others)


def to_struct(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Triggers a Spark job."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def task_count(spark: SparkSession, text_bytes: int) -> int:
    """Return the shuffle partition count, scaled up for a large corpus or down for a tiny one."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = max(
        min(shuffle_partitions, text_bytes / _LEAST_TASK_BYTES),
        text_bytes / _MOST_TASK_BYTES,
        1,
    )
    return min(math.ceil(target_tasks), MAX_TASKS)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files as each job finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up the shuffle files it no longer needs."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def row_key(*column_names: str) -> Column:
    """Build a non-null key that distinguishes rows even when ``doc_id`` is null or duplicated."""
    key_cols = [F.col(name) for name in ("doc_id", *column_names)]
    digest = xxhash64(*(col.isNull() for col in key_cols), *key_cols)
    return struct(
        coalesce(key_cols[0].cast("long"), lit(0)).alias("id"), digest.alias("hash")
    )


def with_row_key(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add :func:`row_key` as ``key``, nesting the input columns in ``doc`` to avoid collisions."""
    return docs.select(row_key(*column_names).alias("key"), struct("*").alias("doc"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``.

    Duplicates are pruned before the shuffle, which a subsequent join on ``key`` can reuse.
    """
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing its text and recomputing ``n_chars`` if present."""
    doc = F.col("doc").withField("text", text)
    if "n_chars" in df.schema["doc"].dataType.names:
        doc = doc.withField("n_chars", length(text).cast("long"))
    return df.select(doc.alias("doc")).select("doc.*")
