"""Row deduplication.

These operators use aggregations rather than windows: partial aggregation removes duplicates before
the shuffle, so a heavily repeated row or key doesn't cause partition skew.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.keys import fingerprint, hash64
from orderlake.functions.names import quoted
from orderlake.operators.columns import require_columns
from orderlake.sources.sizing import is_large

# The Bloom filter of duplicate keys is capped at 2^20 64-bit words, regardless of table size.
_BITMAP_WORD_BITS = 20
# With one bit per key, five million duplicate keys would give a 7% false positive rate.
_BITMAP_BITS_PER_KEY = 4


def drop_repeats(rows: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows on all columns except ``ignore``, using null-safe equality.

    Keeps the row with the lowest values in the ignored columns, so reruns are deterministic.
    """
    if not ignore:
        return rows.distinct()
    keys = [name for name in rows.columns if name not in ignore]
    return _select_row_per_key(rows, keys, F.min(F.struct(*map(quoted, ignore))))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, with nulls sorting lowest.

    Ties are broken by the highest values in the remaining columns.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *version_cols)]
    return _select_row_per_key(
        rows, keys, F.max(F.struct(*map(quoted, (*version_cols, *other_cols))))
    )


def resolve_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    transform_unique: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    known: DataFrame | None = None,
) -> DataFrame:
    """Compute ``resolve(rows)`` without shuffling a large table's rows that have a unique key.

    ``resolve`` must process each key independently, and ``transform_unique`` must give the same
    result for a row whose key occurs in no other row of ``rows`` or ``known``. Only key hashes are
    counted, and the duplicates populate a Bloom filter. False positives also go through ``resolve``,
    so the result is exact. ``rows`` is scanned three times and must be deterministic.
    """
    if not is_large(rows):
        return resolve(rows)
    word_idx = F.shiftrightunsigned("_key_hash", 64 - _BITMAP_WORD_BITS).alias("_word")
    bit_offsets = (
        f"int(shiftright(_key_hash, {6 * n}) & 63)" for n in range(_BITMAP_BITS_PER_KEY)
    )
    bits = [F.expr(f"shiftleft(1L, {offset})") for offset in bit_offsets]
    key_mask, word_mask = (
        reduce(lambda a, b: a.bitwiseOR(b), masks)
        for masks in (bits, map(F.bit_or, bits))
    )
    hashed_df = rows.withColumn("_key_hash", hash64(keys))
    hashes_df = hashed_df.select("_key_hash")
    if known is not None:
        cast_keys = [
            F.col(quoted(key)).try_cast(rows.schema[key].dataType).alias(key)
            for key in keys
        ]
        hashes_df = hashes_df.union(known.select(*cast_keys).select(hash64(keys)))
    duplicate_hashes_df = hashes_df.groupBy("_key_hash").count().filter("count > 1")
    bloom_filter_df = F.broadcast(
        duplicate_hashes_df.groupBy(word_idx).agg(word_mask.alias("_bits"))
    )
    joined_df = hashed_df.select("*", word_idx).join(bloom_filter_df, "_word", "left")
    is_hit = F.zeroifnull("_bits").bitwiseAND(key_mask) == key_mask
    hits_df, unique_df = (
        require_columns(joined_df.filter(cond), rows.columns)
        for cond in (is_hit, ~is_hit)
    )
    return resolve(hits_df).unionByName(transform_unique(unique_df))


def with_fingerprint(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add a fingerprint of the given columns, or of all columns by default."""
    return rows.select("*", *fingerprint(columns or rows.columns))


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    keys = [quoted(name) for name in keys]
    deduplicated_df = (
        rows.groupBy(*keys).agg(agg_expr.alias("_chosen")).select(*keys, "_chosen.*")
    )
    return require_columns(deduplicated_df, rows.columns)
