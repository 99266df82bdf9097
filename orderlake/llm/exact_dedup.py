"""Exact deduplication using content-defined chunking.

Each text is split into content-defined chunks and represented by a *manifest* (the ``recipe``
column): the ordered list of its chunk digests. The corpus's distinct chunks are shuffled once to
check, byte for byte, for digest collisions. After that only manifests are shuffled, at about 1% of
the size of the texts, and no shuffled row is as large as a long document.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderlake.llm.batches import map_rows
from orderlake.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    filter_documents_by_key,
    select_keyed_texts,
    assign_row_ids,
    mark_group_survivor,
)
from orderlake.llm.hashing import GOLDEN_RATIO_64
from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize

CHUNK_BYTES = 1024
DIGEST_BYTES = 16

_ROLLING_WINDOW_BYTES = 16


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bytes: int = DIGEST_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace runs to one space.

    Returns one row per input row: its key, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. Exactly one row per group is kept, even among fully
    duplicated rows: the one with the smallest id, with nulls sorting last. Null and empty texts
    form one group, and whitespace-only texts another. No other column is read.

    ``chunk_bytes`` is the target chunk size and ``digest_bytes`` the length of a chunk digest.
    Neither affects the result, because digest collisions are resolved.
    """
    if chunk_bytes < 4 or not 1 <= digest_bytes <= DIGEST_BYTES:
        raise ValueError(
            f"chunks need 4 bytes or more, and digests 1 to {DIGEST_BYTES}"
        )
    texts = select_keyed_texts(docs)
    chunk_kwargs = {"chunk_bytes": chunk_bytes, "digest_bytes": digest_bytes}
    manifest_schema = f"{DOC_KEY_SCHEMA}, recipe binary, text_sha256 string"
    manifests = assign_row_ids(
        map_rows(texts, partial(_build_chunk_manifest, **chunk_kwargs), manifest_schema)
    )
    chunk_schema = f"{DOC_KEY_SCHEMA}, position int, digest binary, chunk binary"
    chunks = map_rows(
        texts, partial(_generate_chunk_rows, **chunk_kwargs), chunk_schema
    )

    distinct_chunks = chunks.select("digest", "chunk").distinct()
    collisions = materialize(
        distinct_chunks.groupBy("digest").count().filter("count > 1")
    )
    dedup_cols = ["recipe"]
    if not collisions.isEmpty():
        manifests = join_lookup(
            manifests, _resolve_digest_collisions(chunks, collisions), DOC_KEY, "left"
        )
        dedup_cols.append("variants")
    return mark_group_survivor(manifests, dedup_cols).select(
        *DOC_KEY, "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return filter_documents_by_key(
        docs, find_exact_duplicates(docs).filter("kept"), once=True
    )


def normalise_whitespace(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace, including leading and trailing runs, to one space."""
    return b" ".join((b"." + text + b".").split())[1:-1]


def split_content_defined_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    """Split text wherever the rolling hash of the last 16 bytes falls below a threshold.

    An edit therefore moves only nearby boundaries. Chunks are at most eight times ``chunk_bytes``
    long, and all but the last are at least a quarter of it.
    """
    min_size = chunk_bytes // 4
    max_size = chunk_bytes * 8
    candidates = []
    if len(text) > max(min_size, _ROLLING_WINDOW_BYTES):
        byte_windows = np.ndarray(len(text) - 8, "<u8", text, strides=(1,)).copy()
        rolling_hashes = (
            byte_windows[:-8] * GOLDEN_RATIO_64 ^ byte_windows[8:]
        ) * GOLDEN_RATIO_64
        candidates = (
            np.flatnonzero(rolling_hashes < 2**64 // chunk_bytes)
            + _ROLLING_WINDOW_BYTES
        ).tolist()
    boundaries = [0]
    for candidate in [*candidates, len(text)]:
        boundaries.extend(range(boundaries[-1] + max_size, candidate, max_size))
        if candidate - boundaries[-1] >= min_size or candidate == len(text):
            boundaries.append(candidate)
    return [text[start:end] for start, end in pairwise(boundaries)]


def _build_chunk_manifest(
    doc_id, text_hash, text: bytes, chunk_bytes: int, digest_bytes: int
) -> Iterator[tuple]:
    text = normalise_whitespace(text)
    digests = (
        xxh3_128_digest(chunk)[:digest_bytes]
        for chunk in split_content_defined_chunks(text, chunk_bytes)
    )
    yield doc_id, text_hash, b"".join(digests), hashlib.sha256(text).hexdigest()


def _generate_chunk_rows(
    doc_id, text_hash, text: bytes, chunk_bytes: int, digest_bytes: int
) -> Iterator[tuple]:
    for position, chunk in enumerate(
        split_content_defined_chunks(normalise_whitespace(text), chunk_bytes)
    ):
        yield doc_id, text_hash, position, xxh3_128_digest(chunk)[:digest_bytes], chunk


def _resolve_digest_collisions(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Number the distinct chunks that share a digest, and list each document's variants in order."""
    colliding_chunks = materialize(chunks.join(collisions, "digest", "semi"))
    variant_id = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = (
        colliding_chunks.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant_id)
    )
    sorted_variants = F.sort_array(F.collect_set(F.struct("position", "variant")))
    resolved_chunks = join_lookup(
        colliding_chunks, variants, ["digest", "chunk"], "inner"
    )
    return materialize(
        resolved_chunks.groupBy(*DOC_KEY).agg(
            sorted_variants["variant"].alias("variants")
        )
    )
