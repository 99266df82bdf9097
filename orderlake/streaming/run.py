"""End-to-end streaming pipeline from the landing directory to both golden tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.increment import DELIVERIES_PER_LOAD, load_changed_deliveries
from orderlake.plans.layout import Lake
from orderlake.sources.landing import list_exports, watch_exports
from orderlake.streaming.runner import StreamRun


def stream_lake(
    spark: SparkSession,
    root: str | Lake,
    run: StreamRun,
    run_time: datetime | None = None,
    files_per_batch: int = DELIVERIES_PER_LOAD,
) -> StreamingQuery:
    """Start a streaming query that loads each micro-batch of landed files through all layers.

    Only bronze reads the files; silver reads the bronze table, and both golden tables read the
    silver table. Each batch is an incremental load recorded in the same ledger, so replays are
    idempotent. If ``run_time`` is omitted, each batch uses the current time. Spark processes a file
    name only once, so a redelivered file needs an incremental run between two streaming runs.
    """
    lake = Lake.at(spark, root)

    def process_batch(new_files: DataFrame, _batch_id: int) -> None:
        # Always load a delivery in full, even if its part files arrive in different batches.
        exports = list_exports(new_files.sparkSession, lake.landing).join(
            new_files, "file_id", "semi"
        )
        load_changed_deliveries(lake, exports, run_time or datetime.now(timezone.utc))

    return run.start_batches(
        watch_exports(spark, lake.landing, files_per_batch), process_batch
    )
