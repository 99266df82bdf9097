"""Streams that maintain one current row per key in a target table.

Each takes a stream of raw order lines with a ``file_path`` column. A micro-batch writes only the
keys or months it affects, regardless of table size. A table must stay paired with its checkpoint.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from orderlake.functions.numbers import sum_or_zero
from orderlake.lines import latest_lines_in_place, typed
from orderlake.operators.merge import add_once
from orderlake.operators.recency import recency_counts
from orderlake.schema import CUSTOMER_KEY
from orderlake.sources.layered import LayeredTable
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import materialized
from orderlake.streaming.runner import BatchWriter, StreamRun

# Consecutive file IDs share a fingerprint partition, so each batch touches only a few partitions.
FILE_IDS_PER_BLOCK = 32


def customer_counts_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the target table of :func:`stream_customer_counts`, with one row per customer."""

    def sum_by_customer(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.drop(*CUSTOMER_KEY).columns]
        return df.groupBy(*CUSTOMER_KEY).agg(*sums)

    return LayeredTable(spark, path, sum_by_customer)


def latest_lines_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the target table of :func:`stream_latest_lines`, with one row per ``row_id``."""
    return LayeredTable(spark, path, latest_lines_in_place)


def stream_customer_counts(
    lines_df: DataFrame, path: str, run_date: date, run: StreamRun
) -> StreamingQuery:
    """Maintain each customer's recency counts relative to a fixed ``run_date``."""
    table = customer_counts_table(lines_df.sparkSession, path)

    def write_batch(new_lines_df: DataFrame, batch_id: int) -> None:
        table.add(recency_counts(new_lines_df, CUSTOMER_KEY, run_date), batch_id)

    return _start_deduplicated_stream(
        lines_df, [*CUSTOMER_KEY, "order_date"], run, write_batch
    )


def stream_daily_totals(
    lines_df: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain line count and amount per order date and country; late lines update their own date."""
    table = ParquetTable(lines_df.sparkSession, path, ("order_month",))
    keys = ["order_date", "country"]

    def write_batch(new_lines_df: DataFrame, batch_id: int) -> None:
        totals_df = new_lines_df.groupBy(*keys).agg(
            F.count("*").alias("line_count"), sum_or_zero("sales").alias("amount")
        )
        month = F.col("order_date").cast("string").substr(1, 7)
        add_once(table, totals_df.withColumn("order_month", month), keys, batch_id)

    return _start_deduplicated_stream(lines_df, [*keys, "sales"], run, write_batch)


def stream_latest_lines(
    lines_df: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the latest version of each line with a ``row_id``, regardless of arrival order."""
    table = latest_lines_table(lines_df.sparkSession, path)
    return run.start_batches(
        lines_df,
        lambda batch_df, batch_id: table.add(table.resolve(batch_df), batch_id),
    )


def _start_deduplicated_stream(
    lines_df: DataFrame,
    columns: Sequence[str],
    run: StreamRun,
    write_batch: BatchWriter,
) -> StreamingQuery:
    """Deduplicate lines across batches and pass the typed ``columns`` of new ones to ``write_batch``.

    Fingerprints of previously seen lines are stored under the checkpoint directory. A duplicate has
    the same ``file_id`` as its original, so a batch reads only the partitions covering its file IDs.
    """
    seen_table = ParquetTable(
        lines_df.sparkSession, f"{run.checkpoint}/seen_lines", ("deliveries",)
    )
    file_id_bucket = F.expr(f"string(file_id div {FILE_IDS_PER_BLOCK}) AS deliveries")
    dedup_exprs = [*fingerprint(lines_df.drop("file_path").columns), file_id_bucket]
    state_columns = [*FINGERPRINT_COLUMNS, "batch_id", "deliveries"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_column = F.lit(batch_id).cast("long").alias("batch_id")
        fingerprinted_df = batch_df.select(
            *map(typed, columns), *dedup_exprs, batch_id_column
        )
        with materialized(
            fingerprinted_df.dropDuplicates(FINGERPRINT_COLUMNS)
        ) as deduplicated_df:
            seen_df = seen_table.read_beside(
                deduplicated_df.select(state_columns)
            ).filter(f"batch_id < {batch_id}")
            new_lines_df = deduplicated_df.join(
                seen_df, list(FINGERPRINT_COLUMNS), "anti"
            )
            write_batch(new_lines_df, batch_id)
            seen_table.append(new_lines_df.select(state_columns))

    return run.start_batches(lines_df, process_batch)
