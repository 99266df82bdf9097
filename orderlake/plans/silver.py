"""Silver layer: deduplicated lines with normalized column names and parsed dates and amounts."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import in_date_range, utc_timestamp
from orderlake.functions.keys import hash64
from orderlake.functions.names import quoted
from orderlake.functions.text import is_blank, concat_matching_labels
from orderlake.lines import latest_lines, latest_lines_in_place, typed, parse_lines
from orderlake.operators.columns import (
    require_columns,
    snake_case_columns,
    with_column_computed_once,
    with_run_time,
    with_source_file,
)
from orderlake.operators.dedup import drop_repeats, resolve_duplicate_keys
from orderlake.operators.delta import distinct_difference
from orderlake.operators.merge import OBSOLETE, replace_rows
from orderlake.operators.skew import join_lookup
from orderlake.periods import Span
from orderlake.plans.audit import write_logged
from orderlake.plans.maintenance import file_inventory
from orderlake.schema import DATE_PARTS, landed_line_schema
from orderlake.sources import files
from orderlake.sources.gathering import Transform, can_gather, gather_resolved_scan
from orderlake.sources.sizing import TASK_BYTES, task_sizing
from orderlake.sources.tables import ParquetTable, empty_dataframe
from orderlake.sources.workspace import discard, materialize, materialized


def to_silver(
    bronze_df: DataFrame, run_time: datetime, ignore: Sequence[str] = ()
) -> DataFrame:
    """Normalize column names, drop exact duplicates and parse values. Requires ``file_path``.

    Deduplication compares the raw strings, including ``file_id``, so a line received in two
    deliveries is kept twice unless ``ignore`` includes that column.
    """
    lines = snake_case_columns(bronze_df).drop("execution_datetime")
    return with_run_time(
        parse_lines(drop_repeats(lines, [*ignore, "file_path"])), run_time
    )


def load_silver(
    bronze: ParquetTable,
    silver: ParquetTable,
    run_time: datetime,
    task_bytes: int = TASK_BYTES,
) -> int:
    """Rebuild silver from the bronze table, setting ``file_path`` to each row's bronze file."""
    records = with_source_file(bronze.read())
    silver_df = to_silver_by_day(
        records, find_skewed_days(bronze, task_bytes), run_time
    )
    return write_logged("silver", silver_df, partial(silver.overwrite, cluster=False))


def find_skewed_days(bronze: ParquetTable, task_bytes: int) -> DataFrame | None:
    """Find date partitions larger than ``task_bytes``, with their bucket count in ``pieces``."""
    if files.total_bytes(bronze.spark, bronze.path) <= task_bytes:
        return None
    num_buckets = F.ceil(F.col("bytes") / task_bytes).alias("pieces")
    return materialize(
        file_inventory(bronze).select(*DATE_PARTS, num_buckets).filter("pieces > 1")
    )


def to_silver_by_day(
    bronze_df: DataFrame, heavy: DataFrame | None, run_time: datetime
) -> DataFrame:
    """Like :func:`to_silver` for stored bronze rows, with a single shuffle reused by the write.

    Duplicates share a date partition, so rows are repartitioned by day. Skewed days in ``heavy``
    (see :func:`find_skewed_days`) are salted with a row hash. For large tables, lines without
    duplicates skip the shuffle.
    """
    lines = snake_case_columns(bronze_df).drop("execution_datetime")
    dedup_columns = [
        name for name in lines.columns if name not in ("file_path", *DATE_PARTS)
    ]
    deduped_df = resolve_duplicate_keys(
        lines, dedup_columns, partial(_deduplicate_lines, dedup_columns, heavy)
    )
    return with_run_time(parse_lines(deduped_df), run_time)


def _deduplicate_lines(
    compared: Sequence[str], heavy: DataFrame | None, lines: DataFrame
) -> DataFrame:
    hashed_df = lines.withColumn("_hash", hash64(compared))
    shuffle_keys = list(DATE_PARTS)
    # A constant salt would be optimized out of the window keys but not the repartition keys,
    # causing a second shuffle.
    if heavy is not None:
        hashed_df = join_lookup(
            hashed_df, heavy.withColumnRenamed("pieces", "_pieces"), DATE_PARTS, "left"
        )
        hashed_df = hashed_df.withColumn("_piece", F.pmod("_hash", "_pieces"))
        shuffle_keys.append("_piece")

    dedup_window = Window.partitionBy(*shuffle_keys, "_hash", *map(quoted, compared))
    ranked_df = hashed_df.repartition(*shuffle_keys).withColumn(
        "_copy", F.row_number().over(dedup_window.orderBy("file_path"))
    )
    return require_columns(ranked_df.filter("_copy = 1"), lines.columns)


def rebuild_silver_from_extract(
    extract: DataFrame,
    silver: ParquetTable,
    keys: Sequence[str],
    resolve: Transform,
    finalize: Transform,
) -> None:
    """Rebuild silver from raw lines: ``resolve`` duplicate keys, then ``finalize`` every row.

    For large extracts, lines with unique keys are written to silver without an intermediate copy.
    """
    if can_gather(extract, silver.partition_by):
        lines = gather_resolved_scan(
            extract, silver.partition_by, keys, resolve, finalize
        )
        silver.overwrite(lines, cluster=False)
    else:
        silver.overwrite(finalize(resolve_duplicate_keys(extract, keys, resolve)))


def append_extract(
    extract: DataFrame, silver: ParquetTable, run_time: datetime
) -> DataFrame:
    """Append a raw extract to silver as new files and return the table with the merged schema.

    The extract may add new columns, which are null for existing rows.
    """
    incoming = to_silver(extract, run_time)
    silver.append(incoming)
    return silver.read().unionByName(incoming.limit(0), allowMissingColumns=True)


def read_quarter(silver: ParquetTable, year: int, quarter: int) -> DataFrame:
    """Read the partitions of a calendar quarter without listing or scanning any others."""
    if quarter not in range(1, 5):
        raise ValueError(f"quarter must be from 1 to 4; got {quarter}")
    months = [f"{month:02d}" for month in range(3 * quarter - 2, 3 * quarter + 1)]
    if not files.exists(silver.spark, silver.path):
        raise FileNotFoundError(f"no table at {silver.path}")
    # An empty quarter has no files to infer a schema from, so fall back to the standard schema.
    fallback_df = parse_lines(empty_dataframe(silver.spark, landed_line_schema()))
    return silver.read_partitions(
        product([str(year)], months), fallback_df.schema, all_columns=True
    )


def failed_checks() -> Column:
    """Return the comma-separated names of the checks a raw line fails; empty for a valid line."""
    order_date = typed("order_date")
    ship_date = typed("ship_date")
    return concat_matching_labels(
        {
            "no_order_id": is_blank(F.col("order_id")),
            "no_customer_id": is_blank(F.col("customer_id")),
            "bad_order_date": order_date.isNull(),
            "bad_ship_date": F.col("ship_date").isNotNull() & ship_date.isNull(),
            "ships_before_order": ship_date < order_date,
            "bad_amount": typed("sales").isNull(),
        }
    )


def load_silver_with_quarantine(
    lines: DataFrame, silver: ParquetTable, quarantine: ParquetTable, run_time: datetime
) -> None:
    """Rebuild silver from the valid raw lines and quarantine the rest with their failure reasons.

    Duplicates have the same validation result, so lines are split before deduplication and each is
    shuffled only once.
    """
    checked_df = with_column_computed_once(lines, "reasons", failed_checks())
    invalid_df = drop_repeats(checked_df.filter("reasons != ''"), ["file_path"])
    quarantine.overwrite(with_run_time(invalid_df, run_time))
    silver.overwrite(
        to_silver(checked_df.filter("reasons = ''").drop("reasons"), run_time)
    )


def upsert_lines(
    extract: DataFrame,
    silver: ParquetTable,
    null_key_table: ParquetTable,
    run_time: datetime,
) -> None:
    """Upsert a raw extract into a silver table keyed by ``row_id``.

    The extract's latest version of a line replaces the existing row, even in another partition.
    ``action`` records whether the row was inserted or replaced. Lines with a null ``row_id`` are
    appended to ``null_key_table``.
    """
    null_key_df = extract.filter(F.col("row_id").isNull())
    null_key_table.append(
        distinct_difference(null_key_df, null_key_table.read_as(null_key_df.schema))
    )

    def prepare_inserts(lines: DataFrame) -> DataFrame:
        return with_run_time(parse_lines(lines), run_time).withColumn(
            "action", F.lit("inserted")
        )

    if not silver.exists():
        rebuild_silver_from_extract(
            extract.dropna(subset="row_id"),
            silver,
            ["row_id"],
            latest_lines,
            prepare_inserts,
        )
        return

    incoming = with_run_time(parse_lines(latest_lines_in_place(extract)), run_time)
    with task_sizing(incoming):
        incoming = materialize(incoming)
    existing_keys = silver.read_as(incoming.select("row_id", *DATE_PARTS).schema)
    with task_sizing(matches := existing_keys.join(incoming, "row_id", "semi")):
        matches = materialize(matches)

    def with_match_flag(df: DataFrame, flag_column: str) -> DataFrame:
        flags = matches.select("row_id", F.lit(True).alias(flag_column)).distinct()
        return df.join(flags, "row_id", "left").fillna({flag_column: False})

    action = F.when(F.col("action"), "replaced").otherwise("inserted")
    replace_rows(
        silver,
        with_match_flag(silver.read_beside(matches, all_columns=True), OBSOLETE),
        with_match_flag(incoming, "action").withColumn("action", action),
    )
    discard(incoming, matches)


def with_upsert_action(silver_df: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``action`` to the outcome of the upsert at ``run_time``; untouched rows get ``kept``."""
    is_current_run = F.col("execution_datetime") == utc_timestamp(run_time)
    return silver_df.withColumn(
        "action", F.when(is_current_run, F.col("action")).otherwise("kept")
    )


def overwrite_date_span(
    extract: DataFrame, silver: ParquetTable, span: Span, run_time: datetime
) -> None:
    """Delete silver lines with an order date in ``span`` and insert all lines of a raw extract.

    Lines with a null order date are kept even if their partition falls within the span. Rows from
    an earlier attempt with the same ``run_time`` are also replaced, so retries are idempotent.
    """
    days = (span.first + timedelta(offset) for offset in range(span.days))
    span_partitions = [day.isoformat().split("-") for day in days]
    is_prior_attempt = F.col("execution_datetime") == utc_timestamp(run_time)
    is_obsolete = F.coalesce(
        in_date_range("order_date", span) | is_prior_attempt, F.lit(False)
    )
    with materialized(to_silver(extract, run_time)) as incoming:
        affected_partitions = [*span_partitions, *silver.partitions_of(incoming)]
        existing = silver.read_partitions(
            affected_partitions, incoming.schema, all_columns=True
        )
        replace_rows(silver, existing.withColumn(OBSOLETE, is_obsolete), incoming)
