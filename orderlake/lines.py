"""Transformations of raw order lines shared by jobs and reports.

Raw lines contain the export's fields as strings under normalized names, plus a ``file_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import (
    extract_padded_date_parts,
    pad_date_parts,
    strict_date,
)
from orderlake.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from orderlake.functions.numbers import finite_number
from orderlake.operators.columns import (
    rename_columns,
    require_columns,
    with_column_computed_once,
)
from orderlake.operators.dedup import latest_per_key, resolve_duplicate_keys
from orderlake.schema import DATE_PARTS, LINE_VERSION_COLUMNS, ORDER_HEADER_COLUMNS

# Columns of a parsed line that make up the order header.
HEADER_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "city",
    *DATE_PARTS,
)

_PARSERS = {"order_date": strict_date, "ship_date": strict_date, "sales": finite_number}
_HEADER_RENAMES = {"ship_date": "shipment_date", "ship_mode": "shipment_mode"}


def typed(name: str) -> Column:
    """Convert a raw field to its silver type; unparseable dates and amounts become null."""
    parser = _PARSERS.get(name)
    return parser(F.col(name)).alias(name) if parser else F.col(name)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse dates and amounts, and normalize date parts to zero-padded digits. No rows are dropped.

    Date parts come from the raw string rather than the parsed date, so ``8/1/2024`` goes to its
    day's partition even though it fails strict parsing. Bronze lines already have these columns.
    """
    if set(DATE_PARTS) <= set(lines.columns):
        date_parts = pad_date_parts({part: F.col(part) for part in DATE_PARTS})
    else:
        date_parts = extract_padded_date_parts(F.col("order_date"))
    parsed_columns = {name: typed(name) for name in lines.columns if name in _PARSERS}
    return lines.withColumns(parsed_columns | date_parts)


def select_typed_columns(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns from raw lines, applying :func:`typed` to those given by name.

    Each value is parsed once, regardless of how many downstream filters use it.
    """
    selected = []
    for column in columns:
        if isinstance(column, str) and column in _PARSERS:
            lines = with_column_computed_once(lines, f"_typed_{column}", typed(column))
            column = F.col(f"_typed_{column}").alias(column)
        selected.append(column)
    return lines.select(*selected)


def deduplicate_lines(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate raw lines and return the given columns as :func:`select_typed_columns` does.

    Lines are compared by fingerprint, so only the requested columns plus 16 bytes are shuffled
    instead of the full row.
    """
    fingerprinted = select_typed_columns(lines, *columns, *fingerprint(lines.columns))
    return fingerprinted.distinct().drop(*FINGERPRINT_COLUMNS)


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest raw line for each non-null ``row_id``."""
    return latest_per_key(
        lines.dropna(subset="row_id"), ["row_id"], LINE_VERSION_COLUMNS
    )


def latest_lines_in_place(lines: DataFrame) -> DataFrame:
    """Apply :func:`latest_lines` to materialized rows.

    In a large table, lines with a single version are not shuffled.
    """
    return resolve_duplicate_keys(
        lines.dropna(subset="row_id"), ["row_id"], latest_lines
    )


def select_order_headers(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the order header and any extra columns from each parsed line, keeping duplicates."""
    return require_columns(
        rename_columns(silver, _HEADER_RENAMES), (*ORDER_HEADER_COLUMNS, *extra_columns)
    )
