"""Feature extraction for the two document views used by the quality classifiers.

A view is a fixed-length array of feature indices, each encoding one binned or hashed feature value.
The content view uses only words and characters; the metadata view uses only the metadata columns
and the page layout.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from xxhash import xxh3_64_intdigest

from orderlake.functions.names import quoted
from orderlake.llm.batches import Columns, map_batches
from orderlake.llm.corpus import DOC_KEY_SCHEMA, key_columns, text_bytes

VIEWS = ("content", "metadata")
NUM_FEATURES = 1 << 14

_NUM_BINS = 8
_TOP_WORDS = 3
# Byte classes whose relative frequencies are features. Non-ASCII bytes count as lowercase letters,
# and unlisted bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)


def build_document_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each document's key and its features from :func:`extract_view_features`."""

    def extract_keyed_features(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["text_hash"],
            *extract_view_features(batch).columns,
        )

    schema = (
        f"{DOC_KEY_SCHEMA}, content array<int>, metadata array<int>, has_words boolean"
    )
    return map_batches(
        docs.select(*key_columns(), *view_input_columns(docs, metadata_cols)),
        extract_keyed_features,
        schema,
    )


def view_input_columns(docs: DataFrame, metadata_cols: Sequence[str]) -> list[Column]:
    """Return the input columns for :func:`extract_view_features`.

    Numeric metadata columns are bucketed on a log2 scale and all others are categorical. Null is
    its own category, and a missing column is treated as null.
    """
    column_types = {field.name: field.dataType for field in docs.schema}
    metadata_tokens = []
    for name in metadata_cols:
        value = F.col(quoted(name)) if name in column_types else F.lit(None)
        if isinstance(column_types.get(name), NumericType):
            value = F.floor(F.log2(value.cast("double") + 1))
        metadata_tokens.append(
            F.concat_ws("=", F.lit(name), value.cast("string")).cast("binary")
        )
    return [
        text_bytes().alias("text"),
        F.array(*metadata_tokens).cast("array<binary>").alias("facts"),
    ]


def extract_view_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each document's feature indices for both views, and its ``has_words`` flag."""
    texts = batch["text"].to_pylist()
    metadata_tokens = batch["facts"].to_pylist()
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.record_batch(
        {
            "content": [
                list(_extract_content_features(text, compressor)) for text in texts
            ],
            "metadata": [
                list(_extract_metadata_features(*doc))
                for doc in zip(texts, metadata_tokens)
            ],
            "has_words": [bool(text.strip()) for text in texts],
        }
    )


def _extract_content_features(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> Iterator[int]:
    word_counts = Counter(text.lower().split())
    num_bytes = max(len(text), 1)
    num_words = max(word_counts.total(), 1)
    top_words = (word_counts.most_common(_TOP_WORDS) + [(b"", 1)] * _TOP_WORDS)[
        :_TOP_WORDS
    ]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = [
        *(np.bincount(_BYTE_TO_CLASS, byte_counts) / num_bytes).tolist(),
        (top_words[0][1] - 1) / num_words,
        1 - len(word_counts) / num_words,
        sum(count for word, count in word_counts.items() if 2 <= len(word) <= 3)
        / num_words,
        len(compressor.compress(text)) / num_bytes,
    ]
    # The square root gives finer bins for small ratios.
    for feature, ratio in enumerate(ratios):
        yield feature * _NUM_BINS + min(
            int(math.sqrt(ratio) * _NUM_BINS), _NUM_BINS - 1
        )
    hash_offset = len(ratios) * _NUM_BINS
    for word, _ in top_words:
        yield hash_offset + xxh3_64_intdigest(word) % (NUM_FEATURES - hash_offset)


def _extract_metadata_features(
    text: bytes, metadata_tokens: list[bytes]
) -> Iterator[int]:
    num_lines = text.count(b"\n") + 1
    layout_tokens = [
        b"lines %d" % num_lines.bit_length(),
        b"width %d" % (len(text) // num_lines).bit_length(),
    ]
    return (
        xxh3_64_intdigest(token) % NUM_FEATURES
        for token in metadata_tokens + layout_tokens
    )
