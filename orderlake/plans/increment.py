"""Incremental load: process only new or changed deliveries.

Produces the same bronze, silver and golden customer tables as a full run over the whole landing
directory. Deduplication is scoped to a delivery, so each load deletes the existing rows of its
deliveries, whether from an older version or a failed attempt, and appends their current rows.
Deliveries removed from the landing directory remain in the lake, so loaded files can be archived.
"""

from collections import Counter
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.arguments import check_type
from orderlake.functions.dates import pad_date_parts
from orderlake.lines import select_order_headers
from orderlake.operators.columns import with_source_file
from orderlake.operators.delta import distinct_difference
from orderlake.operators.merge import OBSOLETE, replace_rows
from orderlake.periods import to_naive_utc
from orderlake.plans.audit import Write, write_logged
from orderlake.plans.bronze import store_landed, to_bronze
from orderlake.plans.golden_customer import daily_counts, store_golden_customer
from orderlake.plans.golden_sales import append_headers
from orderlake.plans.layout import Lake, LoadState
from orderlake.plans.silver import to_silver_by_day
from orderlake.schema import DATE_PARTS
from orderlake.sources.landing import list_exports, read_landing
from orderlake.sources.tables import ParquetTable, empty_dataframe
from orderlake.sources.workspace import materialized

DELIVERIES_PER_LOAD = 10_000

_LINES_PER_TASK = 500_000
_LEDGER_SCHEMA = "file_id long, content_mark long, load_no int, run_date date"
_COUNTS_SCHEMA = (
    "customer_id string, customer_name string, segment string, country string,"
    " order_date date, lines long"
)


def run_increment(
    spark: SparkSession,
    root: str | Lake,
    run_time: datetime,
    deliveries_per_load: int = DELIVERIES_PER_LOAD,
) -> dict[str, int]:
    """Load new or changed deliveries and return the number of rows written per table.

    The first run, and the first after a full run, rebuilds bronze and silver. Changes are detected
    from file names, sizes and modification times. Deliveries are committed to the ledger last, so
    a failed run is safe to retry. Spark's reader takes a list of file paths, so a backlog is
    processed in batches of ``deliveries_per_load``. The run date must not precede the last load's.
    """
    check_type("run_time", run_time, datetime)
    lake = Lake.at(spark, root)
    row_counts = load_changed_deliveries(
        lake, list_exports(spark, lake.landing), run_time, deliveries_per_load
    )
    if not row_counts and (
        load_no := _get_last_load_number(lake.state, to_naive_utc(run_time).date())
    ):
        row_counts["golden_customer"] = _publish_customers(lake, load_no, run_time)
    return {name: row_counts[name] for name in lake.tables}


def load_changed_deliveries(
    lake: Lake,
    exports: DataFrame,
    run_time: datetime,
    batch_size: int = DELIVERIES_PER_LOAD,
) -> Counter:
    """Load the listed deliveries that are missing from the ledger or have changed since loading."""
    state, row_counts = lake.state, Counter()
    with materialized(exports) as listing:
        fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        landed = listing.groupBy("file_id").agg(fingerprint.alias("content_mark"))
        while True:
            load_no = _get_last_load_number(state, to_naive_utc(run_time).date()) + 1
            latest = F.max_by("content_mark", "load_no").alias("loaded")
            loaded = (
                _read_ledger(state)
                .groupBy("file_id")
                .agg(latest, F.max("load_no").alias("by"))
            )
            pending = landed.join(loaded, "file_id", "left").filter(
                "NOT content_mark <=> loaded"
            )
            with materialized(pending.orderBy("file_id").limit(batch_size)) as pending:
                batch = (
                    listing.join(pending, "file_id")
                    .select("path", "file_id", "by")
                    .collect()
                )
                if batch:
                    row_counts.update(_load_layers(lake, batch, load_no, run_time))
                    row_counts["golden_customer"] = _publish_customers(
                        lake, load_no, run_time
                    )
                    _commit_load(state, pending, load_no, to_naive_utc(run_time).date())
            if len({export.file_id for export in batch}) < batch_size:
                return row_counts


def _load_layers(
    lake: Lake, exports: list, load_no: int, run_time: datetime
) -> dict[str, int]:
    """Load a batch of files into each layer, reading from the persisted upstream layer."""
    state, is_first_load = lake.state, load_no == 1
    in_batch = F.expr(
        f"file_id IN ({', '.join({f'{export.file_id}L' for export in exports})})"
    )

    def prepare_writer(
        table: ParquetTable, partitions: DataFrame | None = None
    ) -> Write:
        """Delete the batch's existing rows from the given partitions and return a write function."""
        if is_first_load:
            return table.overwrite
        existing = (
            table.read()
            if partitions is None
            else table.read_beside(partitions, all_columns=True)
        )
        replace_rows(table, existing.withColumn(OBSOLETE, in_batch))
        return table.append

    with read_landing(lake.bronze.spark, [export.path for export in exports]) as landed:
        days = to_bronze(landed.sound, run_time).groupBy("file_id", *DATE_PARTS).count()
        previous_days = state.days.read_as(days.schema).filter(in_batch)
        write_bronze = prepare_writer(lake.bronze, previous_days)
        write_silver = prepare_writer(lake.silver, _zero_pad_date_parts(previous_days))
        # Record the date partitions first, so a retry can locate the rows of an interrupted load.
        (state.days.overwrite if is_first_load else state.days.append)(days)
        days = state.days.read_as(days.schema).filter(in_batch)
        row_counts = {
            "bronze": store_landed(
                landed, write_bronze, prepare_writer(lake.quarantine), run_time
            )
        }
        records = empty_dataframe(
            lake.bronze.spark, to_bronze(landed.sound, run_time).schema
        )

    if row_counts["bronze"]:
        records = with_source_file(
            lake.bronze.read_beside(days, all_columns=True)
        ).filter(in_batch)
    num_buckets = F.ceil(F.sum("count") / _LINES_PER_TASK).alias("pieces")
    with materialized(
        days.groupBy(*DATE_PARTS).agg(num_buckets).filter("pieces > 1")
    ) as skewed_days:
        lines = to_silver_by_day(records, skewed_days, run_time)
        row_counts["silver"] = write_logged(
            "silver", lines, partial(write_silver, cluster=False)
        )

    partitions = lake.silver.partitions_of(_zero_pad_date_parts(days))
    lines = lake.silver.read_partitions(partitions, lines.schema).filter(in_batch)
    headers = select_order_headers(lines)
    new_headers = distinct_difference(
        headers, lake.golden_sales.read_partitions(partitions, headers.schema)
    )
    row_counts["golden_sales"] = append_headers(
        new_headers, lake.golden_sales, lake.silver.path, run_time
    )

    previous_loads = {export.by for export in exports} - {None}
    _update_customer_counts(
        state, lines, in_batch, previous_loads, load_no, to_naive_utc(run_time).date()
    )
    return row_counts


def _update_customer_counts(
    state: LoadState,
    lines: DataFrame,
    in_batch: Column,
    previous_loads: set[int],
    load_no: int,
    run_date: date,
) -> None:
    """Update the running counts: add the batch's lines and subtract its previously loaded ones."""

    def write_counts(table: ParquetTable, df: DataFrame) -> None:
        if load_no == 1:
            table.overwrite(df.withColumn("load_no", F.lit(load_no)), cluster=False)
        else:
            table.overwrite_partition([str(load_no)], df)

    added = daily_counts(lines.withColumn("lines", F.lit(1)), run_date, "file_id")
    write_counts(state.added_counts, added.sortWithinPartitions("file_id"))
    counts = _read_customer_counts(state.counts, load_no - 1).union(
        _read_customer_counts(state.added_counts, load_no)
    )
    if previous_loads:
        retractions = state.added_counts.read_partitions(
            [[str(n)] for n in previous_loads], added.schema
        )
        retractions = retractions.filter(in_batch).withColumn("lines", -F.col("lines"))
        counts = counts.union(retractions.select(counts.columns))
    write_counts(state.counts, daily_counts(counts, run_date).filter("lines != 0"))


def _read_customer_counts(table: ParquetTable, load_no: int) -> DataFrame:
    return table.read_partitions([[str(load_no)]], StructType.fromDDL(_COUNTS_SCHEMA))


def _publish_customers(lake: Lake, load_no: int, run_time: datetime) -> int:
    counts = _read_customer_counts(lake.state.counts, load_no)
    return store_golden_customer(
        counts, lake.silver.path, lake.golden_customer, run_time, "lines"
    )


def _commit_load(
    state: LoadState, deliveries: DataFrame, load_no: int, run_date: date
) -> None:
    """Append the load to the ledger as a single file, then clear the previous load's counts."""
    metadata = {"load_no": F.lit(load_no), "run_date": F.lit(run_date)}
    state.ledger.append(
        deliveries.select("file_id", "content_mark").withColumns(metadata).coalesce(1)
    )
    if load_no > 1:
        state.counts.clear_partition(
            [str(load_no - 1)], StructType.fromDDL(_COUNTS_SCHEMA)
        )


def _read_ledger(state: LoadState) -> DataFrame:
    return state.ledger.read_as(StructType.fromDDL(_LEDGER_SCHEMA))


def _get_last_load_number(state: LoadState, run_date: date) -> int:
    load_no, last_run_date = (
        _read_ledger(state).agg(F.max("load_no"), F.max("run_date")).first()
    )
    if last_run_date is not None and last_run_date > run_date:
        raise ValueError(
            f"the lake was already loaded on {last_run_date}; a full run can go back"
        )
    return load_no or 0


def _zero_pad_date_parts(df: DataFrame) -> DataFrame:
    """Convert bronze partition values to silver's zero-padded format."""
    return df.withColumns(pad_date_parts({part: F.col(part) for part in DATE_PARTS}))
