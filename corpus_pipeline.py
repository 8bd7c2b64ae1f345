"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes a session, the previous stage's output and the data directory. Its result is
written to shared storage as Parquet and read back for the next stage. All stages except the last
preserve their input columns, regardless of name, and empty input produces empty output.
See each operator for how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.jaccard_join import drop_near_duplicates
from starsift.llm.jobs import freeing_shuffles
from starsift.llm.quality_rules import drop_low_quality
from starsift.llm.queries import SENTENCEPIECE_MODEL, standard_mix
from starsift.llm.segments import tokenizer_path
from starsift.llm.sentence_pieces import encode_pieces
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.sources.tables import read_table
from starsift.storage.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per group of exact or near duplicates. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in a lower-id document, and drop documents left empty."""
    return remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. A document sampled twice has two rows."""
    return standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and check that the ids decode to the text."""
    return encode_pieces(docs, tokenizer_path(SENTENCEPIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_shared_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final result is kept."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = scratch.supersede(stage(spark, docs, sf_dir))
    return docs
