"""Expressions for numeric parsing, type inference and aggregation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Point-of-sale amount formats, as (regex, replacement that yields the plain number). A comma before
# three digits may be a thousands separator, so no format accepts it.
_AMOUNT_FORMATS = {
    "decimal_comma": (r"\A([+-]?[0-9]+),([0-9]{1,2})\z", "$1.$2"),
    "currency_sign": (r"\A\p{Sc} ?([+-]?[0-9]+(?:\.[0-9]+)?)\z", "$1"),
    "net_suffix": (r"\A([+-]?[0-9]+(?:\.[0-9]+)?) net\z", "$1"),
}

# Narrowest to widest: each type can hold every value of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def finite_number(text: Column) -> Column:
    """Parse the text as a double; return null unless it is a plain finite number.

    A direct cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal floats, and a
    single such value corrupts any sum that includes it.
    """
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer; return null for anything else."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_amount_candidates(text: Column) -> dict[str, Column]:
    """Parse the trimmed text with each lenient amount format, yielding null on failure."""
    trimmed = F.trim(text)
    return {
        name: F.when(
            trimmed.rlike(pattern),
            finite_number(F.regexp_replace(trimmed, pattern, replacement)),
        )
        for name, (pattern, replacement) in _AMOUNT_FORMATS.items()
    }


def narrowest_type(text: Column) -> Column:
    """Return the index in :data:`TYPE_WIDENING_ORDER` of the first type that can hold the value."""
    integer = parse_integer(text)
    # Any character that can start a number sorts before ":", so most words skip the regex.
    is_text = (text >= ":") | finite_number(text).isNull()
    return (
        F.when(is_text, TYPE_WIDENING_ORDER.index("string"))
        .when(integer.between(-(2**31), 2**31 - 1), TYPE_WIDENING_ORDER.index("int"))
        .when(integer.isNotNull(), TYPE_WIDENING_ORDER.index("bigint"))
        .otherwise(TYPE_WIDENING_ORDER.index("double"))
    )


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))
