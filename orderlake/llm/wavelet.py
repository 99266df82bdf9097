"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) that indexes token ids as bit planes.

The first plane stores the most significant bit of each id. Each subsequent plane stores the next
bit, after a stable partition of the ids on the previous bit (zeros first). Rank and select on the
planes then support access, count and occurrence queries in one step per bit of an id.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from orderlake.llm.hashing import to_bit_matrix, from_bit_matrix

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
# For each offset in a block, the mask words that select the preceding bits.
_PREFIX_MASKS = from_bit_matrix(np.tri(_BLOCK_BITS, k=-1, dtype=bool)).reshape(
    -1, _BLOCK_WORDS
)
# Process large arrays in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector with rank and select, backed by a cumulative popcount per 512-bit block."""

    def __init__(self, words: np.ndarray, length: int):
        self.blocks = words.reshape(-1, _BLOCK_WORDS)
        self.length = length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array, padded so that the position one past the end is addressable."""
        packed = np.packbits(bits, bitorder="little")
        num_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(np.pad(packed, (0, num_bytes - len(packed))).view("<u8"), len(bits))

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(np.bitwise_count(self.blocks).sum())

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        packed = self.blocks.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block_idx, offset = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(self.blocks[block_idx] & _PREFIX_MASKS[offset])
        return self._ones_before[block_idx] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block_idx = block_ranks.searchsorted(ranks, "right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block_idx])[:, None]
        is_skipped = popcounts.cumsum(axis=1) <= remaining
        word_idx = is_skipped.sum(axis=1)
        remaining = remaining - (popcounts * is_skipped).sum(axis=1, keepdims=True)
        prefix_sums = to_bit_matrix(words[np.arange(len(word_idx)), word_idx]).cumsum(
            axis=1, dtype=np.int8
        )
        return (
            block_idx * _BLOCK_BITS
            + word_idx * 64
            + (prefix_sums <= remaining).sum(axis=1)
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions to the next plane, given the bit of the id at each position."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(popcounts) - popcounts


class WaveletMatrix:
    """An indexed sequence of unsigned ids of up to 32 bits."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for level in reversed(range(max_id.bit_length())):
            bits = ids & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate(
                [
                    ids[chunk].take(indices)
                    for chunk, indices in _stable_partition_indices(bits)
                ]
            )
        return cls(planes)

    @classmethod
    def from_bytes(cls, planes: list[bytes], length: int) -> "WaveletMatrix":
        """Deserialise a matrix of ``length`` ids from the output of :meth:`to_bytes`."""
        return cls([BitPlane(np.frombuffer(plane, "<u8"), length) for plane in planes])

    def to_bytes(self) -> list[bytes]:
        """Serialise each plane's bits. The rank and select counts are rebuilt lazily."""
        return [plane.blocks.tobytes() for plane in self.planes]

    def to_array(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each partition, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << level
            restored, offset = np.empty_like(ids), 0
            for chunk, indices in _stable_partition_indices(plane.bits()):
                restored[chunk][indices] = ids[offset : offset + len(indices)]
                offset += len(indices)
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, token: int) -> int:
        """Return the number of occurrences of ``token``."""
        start, end = self._bottom_range(token)
        return end - start

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``token`` in ascending order, in chunks of bounded size."""
        start, end = self._bottom_range(token)
        for chunk_start in range(start, end, _CHUNK_SIZE):
            positions = np.arange(chunk_start, min(chunk_start + _CHUNK_SIZE, end))
            for level, plane in enumerate(reversed(self.planes)):
                bit = token >> level & 1
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions

    def _bottom_range(self, token: int) -> list[int]:
        """Return the contiguous range that ``token`` occupies after the final partition."""
        if not 0 <= token < 1 << len(self.planes):
            return [0, 0]
        bounds = np.array([0, self.length])
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, token >> level & 1)
        return bounds.tolist()


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(chunk slice, indices within the chunk)`` for all zeros, then for all ones."""
    for mask in (~bits, bits):
        for start in range(0, len(bits) + 1, _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            yield chunk, np.flatnonzero(mask[chunk])
