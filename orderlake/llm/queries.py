"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Tokenizer files are
loaded from ``TOKENIZER_DIR``. Large output values are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    boilerplate,
    bpe,
    decontamination,
    exact_dedup,
    quality,
    sharding,
    simhash,
    substring_dedup,
)
from orderlake.llm.corpus import text_bytes
from orderlake.llm.pieces import token_count, tokenizer_path
from orderlake.llm.token_store import TokenStore
from orderlake.sources.readers import read_table
from orderlake.sources.tables import SnapshotTable
from orderlake.sources.workspace import materialize, new_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 8


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 4."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as wavelet matrices, then read back and summarize each document."""
    store = TokenStore(spark, new_temp_path(spark, "tokens"))
    docs = read_table(spark, data_dir, "documents")
    store.write(docs, tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID, by_word=True)
    summary_cols = {"n_tokens": token_count("ids"), "ids_crc32": F.crc32("ids")}
    summaries = store.documents().withColumns(summary_cols).drop("ids")
    return store.with_positions(summaries, "start").select(
        "doc_id", "start", *summary_cols
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the survivor of its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier co-trained from the labelled documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels).drop("text_hash")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's text without the lines repeated across its site."""
    pages = boilerplate.extract_page_lines(read_table(spark, data_dir, "pages"))
    return boilerplate.drop_boilerplate(pages)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark_items).drop(
        "text_hash"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight size-balanced shards; ``slot`` is its position there."""
    slot_map = sharding.SlotMap(SnapshotTable(spark, new_temp_path(spark, "slot-map")))
    record_cols = ("doc_id", "size", "text_crc32")
    slotted_docs = slot_map.with_slots(read_table(spark, data_dir, "documents"))
    slotted_docs = slotted_docs.withColumn("text_crc32", F.crc32(text_bytes()))
    slotted_docs = materialize(slotted_docs.select(*record_cols, "virtual_slot"))
    version = slot_map.rebalance(slotted_docs, NUM_SHARDS)
    return sharding.with_positions(
        slot_map.with_shards(slotted_docs, version), record_cols
    ).select(
        *record_cols,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )
