"""Word and shingle hashing, and array utilities shared by several operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 / golden ratio: the standard odd multiplier for mixing low bits into high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(words: Sequence[bytes], size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``size`` words; empty if there are too few words."""
    return combine_word_hashes(hash_words(words), size)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply ``text.lower().split()`` to all texts; return the flattened words and text offsets."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        np.append(0, np.cumsum(is_non_empty))[word_lists.offsets.to_numpy()],
    )


def hash_text_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes of all texts, and each text's offset.

    Equivalent to applying :func:`hash_shingles` to each text's :func:`split_lowercase_words`.
    """
    words, offsets = split_lowercase_words(texts)
    words = words.dictionary_encode()
    dictionary_hashes = hash_words(words.dictionary.to_numpy(zero_copy_only=False))
    shingle_counts = np.maximum(np.diff(offsets) - size + 1, 0)
    _, shingle_starts = expand_ranges(offsets[:-1], offsets[:-1] + shingle_counts)
    shingles = combine_word_hashes(dictionary_hashes[words.indices.to_numpy()], size)
    return shingles[shingle_starts], np.append(0, np.cumsum(shingle_counts))


def combine_word_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine the output of :func:`hash_words` into the hashes that :func:`hash_shingles` returns."""
    num_shingles = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_shingles]
    for offset in range(1, size):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + num_shingles]
    return mix64(combined)


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bit_matrix(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit values; the inverse of :func:`to_bit_matrix`."""
    return np.packbits(bits, bitorder="little").view("<u8")


def rolling_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum each sliding window of ``width`` values or rows. Sums of 64-bit hashes wrap around."""
    prefix_sums = np.cumsum(values, axis=0)
    sums = prefix_sums[width - 1 :].copy()
    sums[1:] -= prefix_sums[:-width]
    return sums


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(lengths))[range_idx]


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``queries[i] == sorted_values[j]``, as two arrays."""
    return expand_ranges(
        sorted_values.searchsorted(queries),
        sorted_values.searchsorted(queries, "right"),
    )
