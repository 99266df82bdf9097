import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm.batches import MAX_BATCH_BYTES, map_batches, map_rows
from orderlake.llm.hashing import expand_ranges, hash_shingles, rolling_sums
from orderlake.llm.pieces import PieceCache, to_binary_array, flatten_binary


def test_map_batches_limits_batch_size_and_processes_all_rows(spark):
    sizes = F.when(F.col("id") == 7, 2 * MAX_BATCH_BYTES).otherwise(
        MAX_BATCH_BYTES // 10
    )
    df = spark.range(0, 30, 1, 1).select(F.repeat(F.lit("x"), sizes))
    batch_stats = map_batches(
        df, lambda batch: ([batch.num_rows], [batch.nbytes]), "n long, size long"
    )
    batch_stats = batch_stats.collect()
    assert sum(row.n for row in batch_stats) == 30
    assert all(row.size <= MAX_BATCH_BYTES or row.n == 1 for row in batch_stats)


def test_rolling_sums_and_expand_ranges():
    assert rolling_sums(np.array([1, 2, 3, 4]), 2).tolist() == [3, 5, 7]
    assert rolling_sums(np.array([1, 2]), 3).tolist() == []
    range_indices, values = expand_ranges(np.array([5, 2, 9]), np.array([7, 2, 10]))
    assert (range_indices.tolist(), values.tolist()) == ([0, 0, 2], [5, 6, 9])


def test_shingle_hashes_depend_on_words_and_order_only():
    first, second, third, _ = hash_shingles(b"a b a b c".split(), 2).tolist()
    assert first == third != second
    assert len(hash_shingles([b"a"], 2)) == 0


def test_flatten_binary_round_trips_sliced_array():
    values = pa.array([b"skip", b"ab", b"", b"c", b"skip"]).slice(1, 3)
    assert to_binary_array(*flatten_binary(values)).to_pylist() == [b"ab", b"", b"c"]


def test_piece_cache_reuses_encodings_until_full():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return [piece.upper().encode() for piece in pieces]

    cache = PieceCache(encode, capacity=4)
    for letters in ("abab", "bcde", "ae"):
        data = np.frombuffer(letters.encode(), np.uint8)
        encoded = cache.encode(
            data, np.array([0, 0, len(letters)]), np.arange(len(letters))
        )
        assert encoded.to_pylist() == [b"", letters.upper().encode()]
    assert cache_misses == list("abcdee")


def test_map_rows_converts_struct_arrays_to_lists_of_tuples(spark):
    arrays = [[(2**62 + 1, b"a\0"), (None, b"")], None, [], [(3, b"c")]]
    schema = "parts array<struct<number long, bytes binary>>"
    df = spark.createDataFrame([(parts,) for parts in arrays], schema).repartition(1)
    result = map_rows(df, lambda parts: [(repr(parts),)], "shown string").collect()
    assert sorted(row.shown for row in result) == sorted(
        repr(parts or []) for parts in arrays
    )
