"""String helper expressions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_part(text: Column, separator: str, index: int) -> Column:
    """Split the text and return the part at a zero-based index, or null if out of range.

    Empty parts count toward the index.
    """
    return F.get(F.split(text, re.escape(separator)), index)


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Concatenate the labels whose condition is true, comma-separated and in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
