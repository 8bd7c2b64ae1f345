"""Small test corpora. All text, including the spam and special characters, is synthetic."""

import random
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from starsift.sources.tables import from_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "an er in on re th es or at en ti st ou ing ble ly ka mu".split()
_COMMON_WORDS = "the of and to a in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two   WORDS ",
    "no\xa0break\x1cfile\x85next\N{EM SPACE} wide \N{IDEOGRAPHIC SPACE}\n\n end",
    "Ünïcode ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} ﬁ 中文没有空格 😀👍🏽 \x00 𝔘",
    "it's they'll DON'T 12345 3.14 a.b,c!d?) <|endoftext|>x  <|endoftext|>  <s> <unk>",
    "line\r\nline\r\nline\n\n \nline\n#*$%&|<>",
    "a" + " " * 41 + "b" + "=" * 70 + "aaaaaaaaaaaaaaaaaaaaaaaaa",
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key doc place spans rest cut n_words n_removed features kept base_failed group size offset "
    "row rank stream pieces texts is_cut component_id pattern node sketch score encoded count Taken"
).split()


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace (naive reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate ``num_words`` words in sentences and lines that statistically resemble prose."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def generate_spam(seed: int) -> str:
    """Generate one of three variants of non-repetitive spam."""
    words = split_words(generate_prose(seed, 150))
    variants = [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
    ]
    return variants[seed % len(variants)]


def documents(spark: SparkSession, rows: Sequence, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from texts (numbered from 0) or ``(doc_id, text, lang, source)`` tuples."""
    records = []
    for index, row in enumerate(rows):
        fields = row if isinstance(row, tuple) else (index, row)
        doc_id, text, lang, source = fields + (None, None, "en", "web")[len(fields) :]
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return from_rows(spark, records, DOCUMENT_SCHEMA).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names and edge-case types that every operator must tolerate."""
    extra_columns = {name: lit(name) for name in CLASHING_NAMES}
    return docs.withColumns(
        {**extra_columns, "dotted.name": create_map(lit("a"), lit(1))}
    )


@contextmanager
def tiny_batches(spark: SparkSession, rows: int = 7) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size so that a small corpus spans many batches."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, rows)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
