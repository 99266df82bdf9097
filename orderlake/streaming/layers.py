"""Streaming jobs that append to the date-partitioned layers, exactly once across restarts.

Each job takes a streaming DataFrame of raw lines with a ``file_path`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.keys import FINGERPRINT_COLUMNS
from orderlake.lines import select_order_headers, parse_lines
from orderlake.operators.columns import require_columns, with_run_time
from orderlake.operators.dedup import resolve_duplicate_keys, with_fingerprint
from orderlake.plans.bronze import to_bronze
from orderlake.plans.golden_sales import append_headers, missing_headers
from orderlake.schema import DATE_PARTS, RAW_NAMES
from orderlake.sources.tables import ParquetTable
from orderlake.sources.writers import cluster_by_partition, get_hadoop_write_options
from orderlake.streaming.runner import StreamRun, batch_time


def stream_to_bronze(
    lines: DataFrame, bronze: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Append every incoming line to bronze using the raw column names.

    Spark's file sink records each batch's files in a metadata log, and readers only see the files
    in that log, so the directory must not be shared with batch writers.
    """
    bronze_df = to_bronze(lines.withColumnsRenamed(RAW_NAMES), batch_time())
    writer = (
        cluster_by_partition(bronze.to_stored(bronze_df), bronze.partition_by)
        .writeStream.format("parquet")
        .partitionBy(*bronze.partition_by)
        .options(
            path=bronze.path, **get_hadoop_write_options(bronze.spark, bronze.path)
        )
    )
    return run.start(bronze.spark, writer)


def stream_to_silver(
    lines: DataFrame, silver: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Parse incoming lines, deduplicate them across all files and append them to silver.

    The table itself is the deduplication state: each row stores a fingerprint of its raw fields.
    Duplicates share a date partition, so a batch only reads fingerprints from its own partitions.
    """
    raw_columns = lines.drop("file_id", "file_path").columns

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        hashed_df = with_fingerprint(batch_df, raw_columns)
        existing_df = silver.read_beside(
            parse_lines(hashed_df).select(*FINGERPRINT_COLUMNS, *DATE_PARTS)
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            new_df = df.dropDuplicates(FINGERPRINT_COLUMNS).join(
                existing_df, list(FINGERPRINT_COLUMNS), "anti"
            )
            return require_columns(new_df, hashed_df.columns)

        silver.append(
            parse_lines(
                resolve_duplicate_keys(
                    hashed_df, FINGERPRINT_COLUMNS, deduplicate, known=existing_df
                )
            )
        )

    return run.start_batches(
        with_run_time(lines.drop("file_id"), batch_time()), write_batch
    )


def stream_to_golden_sales(
    lines: DataFrame, golden: ParquetTable, source: str, run: StreamRun
) -> StreamingQuery:
    """Append the order headers that are not yet in golden sales.

    Writes are idempotent: a replayed batch finds its headers in the table and appends nothing.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        first_row = batch_df.select("execution_datetime").first()
        if first_row is not None:
            new_headers = missing_headers(batch_df.drop("execution_datetime"), golden)
            append_headers(new_headers, golden, source, first_row.execution_datetime)

    headers = with_run_time(select_order_headers(parse_lines(lines)), batch_time())
    return run.start_batches(headers, write_batch)
