"""Compute surface-level text statistics and the feature vector used by quality models."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, least, lit

from starsift.llm.arrays import (
    group_indices_by_key,
    lengths_to_row_indices,
    row_sums,
    find_runs,
    splitmix64,
    to_list_array,
)
from starsift.llm.jobs import apply_text_udf, to_struct
from starsift.llm.words import WHITE_SPACE, Words, rolling_hashes, text_bytes

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Per-feature scale: the smallest difference between two values that is considered meaningful.
# Vectors are scaled to these units, so adding 1 to each variance regularizes all features evenly.
FEATURE_UNITS = {
    "log_word_length": 0.05,
    "short_words": 0.04,
    "commonest_word": 0.05,
    "word_variety": 0.02,
    "repeated_words": 0.15,
    "repeated_lines": 0.25,
    "symbols": 0.04,
    "punctuation": 0.04,
    "capitals": 0.06,
    "digits": 0.10,
}

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = bytes(sorted(set(string.punctuation.encode()) - set(_SYMBOLS)))
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW_WORDS = 5
_SHORT_WORD_CHARS = 3
_MIN_RELIABLE_WORDS = 40


def _byte_histograms(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )


def _distinct_and_mode_counts(
    row_indices: np.ndarray, codes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct code count and the frequency of the most common code for each row."""
    packed_keys = np.sort(row_indices << 32 | codes)
    starts, lengths = find_runs(packed_keys)
    row_indices = packed_keys[starts] >> 32
    mode_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(mode_counts, row_indices, lengths)
    return np.bincount(row_indices, minlength=n_rows), mode_counts


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_indices = lengths_to_row_indices(line_lists.value_lengths().to_numpy())[
        has_word
    ]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    n_lines = np.bincount(row_indices, minlength=len(texts))
    return (
        n_lines,
        n_lines - _distinct_and_mode_counts(row_indices, codes, len(texts))[0],
    )


def _repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by a window that occurs more than once in the same text."""
    rows, starts = words.windows(_REPEAT_WINDOW_WORDS)
    hashes = splitmix64(np.arange(len(words.vocabulary)))[words.codes]
    keys = rolling_hashes(hashes, starts, starts + _REPEAT_WINDOW_WORDS) + rows.astype(
        np.uint64
    )
    order, _, counts = group_indices_by_key(keys)
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return row_sums(is_covered, words.offsets)


def _sqrt_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the ratio's square root, which stabilizes variance across rare and common events."""
    return np.sqrt(counts / np.maximum(totals, 1))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_COLUMNS`` and the ``features`` vector for each text."""
    histograms = _byte_histograms(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return histograms[:, list(byte_values)].sum(axis=1)

    words = Words.of(texts)
    n_words = words.counts
    n_repeat_words = _repeated_words(words)
    word_chars = histograms.sum(axis=1) - count_bytes(WHITE_SPACE + _UTF8_CONTINUATIONS)
    n_lines, n_dup_lines = _line_counts(texts)
    n_distinct, mode_counts = _distinct_and_mode_counts(
        lengths_to_row_indices(n_words), words.codes, len(texts)
    )
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_CHARS
    features = {
        "log_word_length": np.log1p(word_chars / np.maximum(n_words, 1)),
        "short_words": _sqrt_ratio(
            row_sums(is_short[words.codes], words.offsets), n_words
        ),
        "commonest_word": _sqrt_ratio(np.maximum(mode_counts - 1, 0), n_words),
        "word_variety": np.log(n_distinct + 2) / np.log(n_words + 2),
        "repeated_words": _sqrt_ratio(n_repeat_words, n_words),
        "repeated_lines": _sqrt_ratio(n_dup_lines, n_lines),
        "symbols": _sqrt_ratio(count_bytes(_SYMBOLS), word_chars),
        "punctuation": _sqrt_ratio(count_bytes(_PUNCTUATION), word_chars),
        "capitals": _sqrt_ratio(
            count_bytes(string.ascii_uppercase.encode()), word_chars
        ),
        "digits": _sqrt_ratio(count_bytes(string.digits.encode()), word_chars),
    }
    vectors = np.column_stack(
        [features[name] / unit for name, unit in FEATURE_UNITS.items()]
    )
    return to_struct(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        features=to_list_array(
            vectors.ravel(), np.arange(len(texts) + 1) * len(FEATURE_UNITS)
        ),
    )


def document_statistics(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, ``COUNT_COLUMNS`` and a ``features`` vector for each row.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in 5-grams that occur more than once in the text. Null text is treated as empty.
    """
    result_type = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "features array<double>"]
    )
    stats = apply_text_udf(docs.sparkSession, measure_texts, result_type)
    return docs.select("doc_id", *extra_cols, inline(array(stats)))


def reliability_factor() -> Column:
    """Return a weight for squared distances that compensates for sampling noise in short texts."""
    return least(col("n_words") / _MIN_RELIABLE_WORDS, lit(1.0))
