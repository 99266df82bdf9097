"""Helpers for normalizing and quoting column names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_snake_case(name: str) -> str:
    """Lowercase a raw column name and replace each space and hyphen with an underscore."""
    return re.sub("[ -]", "_", name.lower())


def snake_case_text(name: Column) -> Column:
    """Apply the :func:`to_snake_case` rules to column values, such as uploaded file headers."""
    return F.translate(F.lower(name), " -", "__")


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
