"""Encode partition values as directory names and decode them on read.

File systems limit names to 255 bytes, and escaping can triple a value's length. Oversized values
are replaced by a hash in the path. The original is stored in the row and restored on read.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from orderlake.functions.names import quoted

# The partition column values that identify one partition, outermost first.
Partition = Sequence[str | None]

LONG_VALUES_FIELD = StructField("long_partition_values", ArrayType(StringType()))
HASHED_VALUE_PREFIX = "too-long-sha-256-"

_MAX_VALUE_LENGTH = 80
# Spark's partition path encoding: the null placeholder and the characters it escapes.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def format_partition_path(columns: Sequence[str], partition: Partition) -> str:
    """Return the path of a partition or partition prefix, relative to the table root."""

    def escape_value(value: str | None) -> str:
        return _ESCAPED_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION_VALUE
        )

    return "/".join(
        f"{column}={escape_value(value)}" for column, value in zip(columns, partition)
    )


def parse_partition_path(path: str, depth: int) -> Partition:
    """Parse the partition values from the last ``depth`` segments of a path."""
    values = (segment.partition("=")[2] for segment in path.split("/")[-depth:])
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def encode_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash values that can't be directory names, keeping the originals in ``LONG_VALUES_FIELD``."""
    if not columns:
        return df
    encoded_columns, original_exprs = {}, []
    for column in columns:
        value_expr = f"string({quoted(column)})"
        needs_hash = (
            f"octet_length({value_expr}) > {_MAX_VALUE_LENGTH} OR {value_expr} = '{_NULL_PARTITION_VALUE}'"
            f" OR contains({value_expr}, chr(0))"
        )
        encoded_columns[column] = F.expr(
            f"if({needs_hash}, '{HASHED_VALUE_PREFIX}' || sha2({value_expr}, 256), {value_expr})"
        )
        original_exprs.append(f"if({needs_hash}, {value_expr}, NULL)")
    originals_sql = ", ".join(original_exprs)
    long_values = F.expr(
        f"if(coalesce({originals_sql}) IS NULL, NULL, array({originals_sql}))"
    )
    return df.withColumns({**encoded_columns, LONG_VALUES_FIELD.name: long_values})


def decode_partition_values(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the partition values that :func:`encode_partition_values` hashed."""
    decoded_columns = {
        column: F.coalesce(F.get(LONG_VALUES_FIELD.name, index), quoted(column))
        for index, column in enumerate(columns)
    }
    return encoded_df.withColumns(decoded_columns).drop(LONG_VALUES_FIELD.name)
