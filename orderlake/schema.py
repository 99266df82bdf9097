"""Column names and schemas of the lake's tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlake.functions.names import to_snake_case

# Column names of an order export, as written by the source system.
RAW_HEADER = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country",
    "City",
    "Postal Code",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
)
# Fields present only in newer exports.
OPTIONAL_RAW_HEADER = ("Discount",)

FIELDS = tuple(to_snake_case(name) for name in RAW_HEADER)
TEXT_FIELDS = tuple(name for name in FIELDS if name != "row_id")
RAW_NAMES = {to_snake_case(name): name for name in RAW_HEADER + OPTIONAL_RAW_HEADER}

# Fields a file must contain to be loaded into the golden tables.
REQUIRED_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "sales",
)

# Columns added by the pipeline.
PROVENANCE_COLUMNS = ("file_path", "execution_datetime")
DATE_PARTS = ("year", "month", "day")

ORDER_VALUE_COLUMNS = ("order_date", "shipment_date", "shipment_mode", "city")
ORDER_HEADER_COLUMNS = ("order_id", *ORDER_VALUE_COLUMNS, *DATE_PARTS)
GOLDEN_SALES_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("shipment_date", DateType()),
        StructField("shipment_mode", StringType()),
        StructField("city", StringType()),
        StructField("path_file", StringType()),
        StructField("execution_datetime", TimestampNTZType()),
        *[StructField(part, StringType()) for part in DATE_PARTS],
    ]
)

CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "country")
CUSTOMER_KEY = ("customer_id", *CUSTOMER_ATTRIBUTES)

# Raw columns that order the versions of a line; the greatest is the latest.
LINE_VERSION_COLUMNS = ("file_id", *TEXT_FIELDS)


def export_schema(header: Iterable[str] = RAW_HEADER) -> StructType:
    """Return the read schema for an export: long for the row ID, string for all other columns.

    Types are not inferred, so leading zeros and malformed values reach bronze unchanged.
    """
    return StructType(
        [
            StructField(
                name, LongType() if to_snake_case(name) == "row_id" else StringType()
            )
            for name in header
        ]
    )


def landed_line_schema() -> StructType:
    """Return the schema of a landed line: the raw fields in snake case, plus ``file_id``."""
    return export_schema(FIELDS).add("file_id", LongType())
