"""Storage layout of the data lake layers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderlake.arguments import check_type
from orderlake.schema import DATE_PARTS
from orderlake.sources import files
from orderlake.sources.tables import ParquetTable


@dataclass(frozen=True)
class LoadState:
    """State persisted by incremental and streaming runs.

    ``ledger`` records the deliveries of each committed load, and ``days`` the order date partitions
    that each delivery has rows in. ``added_counts`` holds each delivery's line counts per customer
    and day, and ``counts`` their running totals as of the latest load.
    """

    ledger: ParquetTable
    days: ParquetTable
    added_counts: ParquetTable
    counts: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, state_dir: str) -> "LoadState":
        """Return the state tables under ``state_dir``, which need not exist yet."""
        return cls(
            ledger=ParquetTable(spark, f"{state_dir}/ledger"),
            days=ParquetTable(spark, f"{state_dir}/days"),
            added_counts=ParquetTable(spark, f"{state_dir}/added_counts", ("load_no",)),
            counts=ParquetTable(spark, f"{state_dir}/counts", ("load_no",)),
        )


@dataclass(frozen=True)
class Lake:
    """The landing directory and the four tables of a data lake.

    Call the constructor directly to place them in different storage locations. ``quarantine``
    holds the landed records that could not be loaded.
    """

    landing: str
    bronze: ParquetTable
    silver: ParquetTable
    golden_sales: ParquetTable
    golden_customer: ParquetTable
    quarantine: ParquetTable
    state: LoadState

    @classmethod
    def at(cls, spark: SparkSession, root: "str | Lake") -> "Lake":
        """Return the standard layout under ``root``, or ``root`` itself if it is a ``Lake``."""
        check_type("spark", spark, SparkSession)
        check_type("root", root, str, Lake)
        if isinstance(root, Lake):
            return root
        root = files.qualify_path(spark, root).rstrip("/")
        return cls(
            landing=f"{root}/landing",
            bronze=ParquetTable(spark, f"{root}/bronze/sales_dataset", DATE_PARTS),
            silver=ParquetTable(spark, f"{root}/silver/sales_dataset", DATE_PARTS),
            golden_sales=ParquetTable(spark, f"{root}/golden/sales", DATE_PARTS),
            golden_customer=ParquetTable(spark, f"{root}/golden/customer"),
            quarantine=ParquetTable(spark, f"{root}/bronze/quarantine", ("reason",)),
            state=LoadState.at(spark, f"{root}/state"),
        )

    @property
    def tables(self) -> dict[str, ParquetTable]:
        """The tables keyed by name, in write order."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "golden_sales": self.golden_sales,
            "golden_customer": self.golden_customer,
        }
