"""Bottom-k sketches of word shingles, built entirely from native Spark expressions.

A sketch holds the ``size`` smallest distinct 63-bit shingle hashes in ascending order. This is a
uniform sample drawn consistently across texts, so sketches can be compared and merged. Estimates
have a standard error of at most about ``1 / sqrt(size)``, and are exact for smaller sets.
Functions that accept sketches must be given the ``size`` used to build them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starsift.functions.names import quoted
from starsift.llm.words import WHITE_SPACE_PATTERN
from starsift.operators.windows import top_per_group

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def _evaluate_once(value: Column, function) -> Column:
    """Return ``function(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(array(value), function)[0]


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, size)


def sketch(
    text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text after normalizing case and whitespace.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts
    with no words produce an empty sketch.
    """
    if size < 2 or shingle_words < 1:
        raise ValueError("A sketch needs two hashes, and a shingle one word")

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            shingle = [get(words, start + offset) for offset in range(shingle_words)]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        starts = sequence(lit(0), greatest(F.size(words) - shingle_words, lit(0)))
        return when(F.size(words) > 0, transform(starts, hash_at)).otherwise(array())

    words = array_remove(split(lower(text), WHITE_SPACE_PATTERN), "")
    return _bottom_k(_evaluate_once(words, hash_shingles), size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return _bottom_k(concat(a, b), size)


def _sketch_threshold(hashes: Column, size: int) -> Column:
    """Return the threshold up to which the sketch contains every hash of its set."""
    return coalesce(get(hashes, size - 1), lit(_MAX_HASH))


def _count_up_to(hashes: Column, threshold: Column) -> Column:
    return _evaluate_once(
        threshold, lambda limit: F.size(F.filter(hashes, lambda value: value <= limit))
    )


def estimate_jaccard(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    sample_size = _count_up_to(
        array_union(a, b), least(_sketch_threshold(a, size), _sketch_threshold(b, size))
    )
    return coalesce(try_divide(F.size(array_intersect(a, b)), sample_size), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also appear in ``reference``.

    Return 1 if ``query`` is empty, or null if ``reference`` is so much larger that no ``query``
    hash falls within its sketch threshold.
    """
    sample_size = _count_up_to(query, _sketch_threshold(reference, size))
    containment = try_divide(F.size(array_intersect(query, reference)), sample_size)
    return when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from a sketch."""
    estimate = (size - 1) / ((_sketch_threshold(hashes, size) + 1.0) / float(_MAX_HASH))
    return when(F.size(hashes) < size, F.size(hashes)).otherwise(estimate)


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def from_hex(text: Column) -> Column:
    """Parse a sketch serialized by :func:`to_hex`."""
    hex_hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, :func:`sketch` and estimated ``n_shingles`` per row, without a shuffle.

    Null and empty texts produce an empty sketch, long texts are not truncated, and identical texts
    produce identical sketches. ``doc_id`` is passed through even if null or duplicated. Empty input
    produces empty output, and other columns are ignored.
    """
    sketches = docs.select(
        "doc_id", sketch(col("text"), size, shingle_words).alias("sketch")
    )
    return sketches.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), size)
    )


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per group of ``keys`` (e.g. book or source), keeping null keys.

    Hashes are deduplicated across the cluster, then each task emits at most ``size`` per group.
    Null and empty sketches contribute no hashes.
    """
    group_key = struct(*map(quoted, keys)).alias("group")
    hashes = sketches.select(
        group_key, explode_outer("sketch").alias("hash")
    ).distinct()
    smallest = top_per_group(hashes, ["group"], [asc_nulls_last("hash")], size)
    merged = smallest.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")
