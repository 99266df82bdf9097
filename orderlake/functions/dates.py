"""Expressions for parsing export dates and deriving partition values from them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import null_if_empty, split_part
from orderlake.periods import Span, to_naive_utc

_DIGITS = r"\A[0-9]+\z"
_YEAR = "((?!0000)[0-9]{4})"
_STRICT_DATE = rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR}\z"
_SLASHED_DATE = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}\z"
_DASHED_DATE = rf"\A{_YEAR}-([0-9]{{1,2}})-([0-9]{{1,2}})\z"
_TRAILING_TIME = r" [0-9]{2}:[0-9]{2}\z"

# Lenient date formats in priority order, as (regex, replacement that yields year-month-day).
_DATE_FORMATS = {
    "day_first": (_SLASHED_DATE, "$3-$2-$1"),
    "iso": (_DASHED_DATE, "$1-$2-$3"),
    "month_first": (_SLASHED_DATE, "$3-$1-$2"),
}


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly ``dd/MM/yyyy`` format; return null for anything else.

    The result is independent of the session's time zone, ANSI mode and parser policy.
    """
    iso_text = F.concat_ws("-", *_extract_parts_by_position(text).values())
    return F.when(text.rlike(_STRICT_DATE), iso_text.try_cast("date"))


def parse_date_candidates(text: Column) -> dict[str, Column]:
    """Parse the text with each lenient date format in priority order, yielding null on failure.

    Surrounding spaces and a trailing time of day are ignored, and zero-padding is optional.
    """
    cleaned = F.regexp_replace(F.trim(text), _TRAILING_TIME, "")
    return {
        name: F.when(
            cleaned.rlike(pattern),
            F.regexp_replace(cleaned, pattern, replacement).try_cast("date"),
        )
        for name, (pattern, replacement) in _DATE_FORMATS.items()
    }


def extract_raw_date_parts(text: Column) -> dict[str, Column]:
    """Split a ``day/month/year`` string into raw date parts; missing or empty parts are null."""
    return {
        part: null_if_empty(value)
        for part, value in _extract_parts_by_delimiter(text).items()
    }


def pad_date_parts(parts: Mapping[str, Column]) -> dict[str, Column]:
    """Zero-pad month and day to two digits; any part that is not all digits becomes null."""

    def pad_part(part: str, value: Column) -> Column:
        two_digits = F.when(
            F.length(value) == 1, F.concat(F.lit("0"), value)
        ).otherwise(value)
        return F.when(value.rlike(_DIGITS), value if part == "year" else two_digits)

    return {part: pad_part(part, value) for part, value in parts.items()}


def extract_padded_date_parts(text: Column) -> dict[str, Column]:
    """Extract date parts and apply :func:`pad_date_parts`; ``dd/MM/yyyy`` is sliced by position."""
    is_strict_format = text.rlike(_STRICT_DATE)
    by_position = _extract_parts_by_position(text)
    return {
        part: F.when(is_strict_format, by_position[part]).otherwise(value)
        for part, value in pad_date_parts(_extract_parts_by_delimiter(text)).items()
    }


def in_date_range(date_col: Column | str, date_range: Span) -> Column:
    """Return whether the date is within the inclusive range, or null for a null date."""
    return (F.col(date_col) if isinstance(date_col, str) else date_col).between(
        date_range.first, date_range.last
    )


def explode_date_range(date_range: Span) -> Column:
    """Return a generator expression that emits one row for each day in the range."""
    return F.explode(F.sequence(F.lit(date_range.first), F.lit(date_range.last)))


def utc_timestamp(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(timestamp).isoformat(sep=" ")).cast("timestamp_ntz")


def _extract_parts_by_delimiter(text: Column) -> dict[str, Column]:
    return {
        "year": split_part(text, "/", 2),
        "month": split_part(text, "/", 1),
        "day": split_part(text, "/", 0),
    }


def _extract_parts_by_position(text: Column) -> dict[str, Column]:
    return {
        "year": text.substr(7, 4),
        "month": text.substr(4, 2),
        "day": text.substr(1, 2),
    }
