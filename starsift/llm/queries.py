"""Predefined queries for the corpus operators, each taking a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``labels`` (doc_id, quality). Vocabulary files are looked up in ``TOKENIZER_DIR``.
The DuckDB statements are reference implementations for the results expressible in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from starsift.llm.html_extraction import extract_main_text
from starsift.llm.jaccard_join import jaccard_groups
from starsift.llm.jobs import store
from starsift.llm.mixing import Mix, plan_mix
from starsift.llm.quality_classifier import train_quality_classifier
from starsift.llm.quality_rules import evaluate_quality
from starsift.llm.segments import tokenizer_path
from starsift.llm.sentence_pieces import encode_pieces
from starsift.llm.substring_dedup import cut_repeated_passages
from starsift.llm.text_statistics import document_statistics
from starsift.llm.token_counts import count_tokens
from starsift.llm.token_shards import write_token_shards
from starsift.llm.words import WHITE_SPACE_PATTERN
from starsift.sources.tables import read_table
from starsift.storage.scratch import new_scratch_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SHARD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNT_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
GOOD_SCORE_THRESHOLD = 0.7


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def _split_words_sql(text_expr: str = "text") -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the outlier test."""
    return evaluate_quality(_read_documents(spark, sf_dir))


BASE_QUALITY_COUNTS_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, {_split_words_sql()} AS words,
           list_filter(string_split(body, chr(10)), lambda line: len({_split_words_sql("line")}) > 0)
               AS lines
    FROM documents
), windows AS (
    SELECT doc_id, i FROM docs, unnest(range(1, len(words) - 3)) AS starts(i)
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(words[i : i + 4], ' ')) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n FROM windows, range(5) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_groups(_read_documents(spark, sf_dir))


_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_split_words_sql(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i : i + 4], ' ') AS shingle
    FROM docs, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS starts(i) WHERE len(words) > 0
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM docs d
"""


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus words, cycling source weights 5, 2, 1, capped at two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return standard_mix(_read_documents(spark, sf_dir)).usage()


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on a 75% split of the labels and score each document's probability of being good."""
    statistics = store(document_statistics(_read_documents(spark, sf_dir)))
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    scores = train_quality_classifier(statistics, train_labels).score(statistics)
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    tokenizer = tokenizer_path(SHARD_TOKENIZER)
    shards = write_token_shards(
        _read_documents(spark, sf_dir), output_dir, tokenizer, END_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return shards.documents(as_bytes=True).select(
        "doc_id", "start", "n_tokens", checksum
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the kept text's hash."""
    # Match only whitespace that is not already a single space.
    whitespace_pattern = f"(?! [^\\x20\\x09-\\x0D]){WHITE_SPACE_PATTERN}+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    deduplicated = cut_repeated_passages(_read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH docs AS (SELECT doc_id, {_split_words_sql()} AS words FROM documents),
places AS (
    SELECT doc_id, i, words[i] AS word,
           if(i + 49 <= len(words), array_to_string(words[i : i + 49], ' '), NULL) AS passage
    FROM docs, unnest(range(1, len(words) + 1)) AS starts(i)
), marked AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM places
), kept AS (
    SELECT doc_id, i, word FROM marked
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING)
), rests AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS rest FROM kept GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN rests USING (doc_id)
"""


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(
        _read_documents(spark, sf_dir), tokenizer_path(SENTENCEPIECE_MODEL)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        _read_documents(spark, sf_dir), tokenizer_path(COUNT_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
