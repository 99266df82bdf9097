"""Pipeline that turns raw documents into the token ids of a clean training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory with the ``documents``, ``labels`` and ``benchmark`` tables. All stages
but the last only filter rows and preserve every column, regardless of its name. Null text is
treated as empty, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontamination, exact_dedup, quality, simhash
from orderlake.llm.pieces import token_count, tokenizer_path
from orderlake.llm.queries import BYTE_TOKENIZER
from orderlake.sources.readers import read_table
from orderlake.sources.workspace import materialize_and_discard


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects or that contain no words.

    Duplicate rows are kept or dropped together. Unless the labels include both good and bad
    examples, every document that contains words is kept.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the row with the smallest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; an empty benchmark drops nothing."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token count, ``ids`` and hashes of the ids and decoded text."""
    return bpe.round_trip(docs, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``.

    Each stage's output is materialized as Parquet and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize_and_discard(stage(spark, docs, sf_dir), *materialized)
        materialized = [docs]
    return docs
