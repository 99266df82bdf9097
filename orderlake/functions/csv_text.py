"""Expressions for parsing CSV text stored in a column.

The patterns use possessive quantifiers, so matching takes linear time and constant stack space
regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exports escape a quote inside a quoted field by doubling it. With Spark's default escape character
# (backslash), a field containing both a quote and a comma would shift the columns after it.
CSV_DIALECT = {"quote": '"', "escape": '"'}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_WELL_FORMED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte-order mark, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF."""
    return F.split(
        F.replace(strip_byte_order_mark(content), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def first_line(content: Column) -> Column:
    """Return the first element of :func:`split_lines` without splitting the remaining content."""
    text = strip_byte_order_mark(content)
    return F.substring_index(F.substring_index(text, "\r\n", 1), "\n", 1)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes; return null if the line is malformed.

    In a well-formed line, each field either contains no double quote or is fully quoted with its
    inner quotes doubled. Most lines contain no quotes and skip the regex matching.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), fields
    )


def unquote(field: Column) -> Column:
    """Strip a well-formed field's enclosing quotes and unescape its inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
