"""Document keys, and helpers for applying an operator's results to a corpus.

Operators identify a document by its *key*: the ``doc_id`` and a hash of the text. The hash is
needed only to distinguish documents whose ids are null or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.names import quoted
from orderlake.operators.columns import require_columns
from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Return the expressions that compute a document's :data:`DOC_KEY` columns."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias(DOC_KEY[1]),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key and its ``text`` as bytes."""
    validated_df = require_columns(docs, ["doc_id", "text"])
    return validated_df.select(*key_columns(), text_bytes().alias("text"))


def assign_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialize the result so the ids survive executor loss."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()))


def mark_group_survivor(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pick one surviving row per group and annotate every row with the result.

    Expects the output of :func:`assign_row_ids`. Adds ``keep_id``, ``group_size`` and ``kept``.
    The row with the smallest id survives, with nulls sorting last.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY, "row_no")
    survivors = df.groupBy(*group_cols).agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    result_cols = {
        "keep_id": F.col("keeper.doc_id"),
        "kept": F.col("keeper.row_no") == F.col("row_no"),
    }
    return (
        join_lookup(df, survivors, group_cols, "inner")
        .withColumns(result_cols)
        .drop("keeper", "row_no")
    )


def filter_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose key is in ``keys_df``, with all columns unchanged.

    If ``once`` is true, rows with the same id and text are deduplicated.
    """
    key_col = _unique_column_name(docs, "key")
    rank_col = _unique_column_name(docs, "copy")
    keyed_df = docs.withColumn(key_col, _composite_join_key(*key_columns()))
    if once:
        other_cols = [quoted(name) for name in docs.columns if name != "text"]
        sort_key = F.to_json(F.struct(F.col("text").isNull(), *other_cols))
        keyed_df = keyed_df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(sort_key))
        )
        keyed_df = keyed_df.filter(F.col(rank_col) == 1)
    return keyed_df.join(
        keys_df.select(_composite_join_key(*DOC_KEY).alias(key_col)), key_col, "semi"
    ).drop(key_col, rank_col)


def _composite_join_key(*key_cols: Column | str) -> Column:
    """Combine key columns into one non-null value, so a window and a join can share a shuffle."""
    return F.concat_ws(":", *key_cols)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
