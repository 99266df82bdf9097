"""Expressions for hashing and matching composite keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.names import quoted

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def hash64(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns.

    Spark's hash skips nulls, which would make ``(null, x)`` collide with ``(x, null)``, so each
    column's null flag is hashed as well.
    """
    inputs = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return F.expr(f"xxhash64({seed:d}, {inputs})")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Compute a 128-bit hash of the columns as the two longs named in :data:`FINGERPRINT_COLUMNS`.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    return [
        hash64(columns, seed).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def matches_any_key(
    columns: Sequence[str], key_values: Iterable[Sequence[str | None]]
) -> Column:
    """Return whether the string columns match any of the keys, treating null as an empty string.

    The predicate is a single hash lookup, and on partition columns Spark uses it for partition
    pruning before opening any file. Values are hex-encoded to prevent SQL injection.
    """
    keys = {"\x1f".join(value or "" for value in values) for values in key_values}
    if not keys:
        return F.lit(False)
    column_exprs = ", ".join(f"coalesce({quoted(name)}, '')" for name in columns)
    literals = ", ".join(f"string(X'{key.encode().hex()}')" for key in sorted(keys))
    return F.expr(f"concat_ws(chr(31), {column_exprs}) IN ({literals})")
