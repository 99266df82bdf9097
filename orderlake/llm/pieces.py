"""Binary serialization of token ids, and a cache that encodes each distinct text piece only once."""

import os
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_PIECE_LENGTH = 48
_PIECE_BATCH_SIZE = 1 << 14


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return str(Path(directory, name))


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def flatten_binary(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from elements of any size; the inverse of :func:`flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize the token ids between each pair of consecutive offsets to bytes."""
    return (
        to_binary_array(ids.astype(TOKEN_ID_DTYPE), offsets)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def concat_by_offsets(parts: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the parts between each pair of consecutive offsets into one value."""
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts), b""
    )


class PieceCache:
    """Caching encoder for pre-tokenized texts, where no token crosses a piece boundary.

    A few pieces make up most of a corpus, so most lookups are cache hits. Up to ``capacity`` short
    pieces are cached. On overflow the newer half is evicted, since frequent pieces appear early.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], capacity: int = 1_000_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, piece_starts: np.ndarray
    ) -> pa.BinaryArray:
        """Encode texts from :func:`flatten_binary` to token ids, splitting at ``piece_starts``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[piece_starts] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _PIECE_BATCH_SIZE):
            batch = cache_misses[start : start + _PIECE_BATCH_SIZE]
            texts = [distinct[index].decode(errors="replace") for index in batch]
            for index, encoded in zip(batch, self._encode(texts), strict=True):
                ids[index] = encoded
                if len(distinct[index]) <= _MAX_CACHED_PIECE_LENGTH:
                    self._known[distinct[index]] = encoded
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        ids_by_piece = pa.array(ids, pa.binary()).take(dict_encoded.indices)
        return concat_by_offsets(ids_by_piece, boundaries.searchsorted(offsets))
