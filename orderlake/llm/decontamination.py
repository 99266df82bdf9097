"""Benchmark decontamination: find documents that contain an item from an evaluation set.

Each item gets a SimHash of its word shingles, weighted by shingle length. Documents are scanned
with sliding windows of as many shingles as the item has. A window's SimHash is split into blocks
and looked up by multi-index hashing (Norouzi et al., CVPR 2012): if two fingerprints differ in at
most ``radius`` bits, some block differs in at most ``radius // blocks``, so probing to that
distance finds every match. Candidates are then verified by the exact weighted Jaccard similarity
of their shingles.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import filter_batches, map_rows
from orderlake.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts, text_bytes
from orderlake.llm.hashing import (
    to_bit_matrix,
    find_matching_indices,
    from_bit_matrix,
    hash_shingles,
    rolling_sums,
)
from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize, materialize_and_discard

MAX_INDEX_BYTES = 8 << 20

_FINGERPRINT_BLOCKS = 8
_WINDOW_BATCH_SIZE = 1024
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Scripts written without spaces (Thai to Myanmar, Khmer, kana and Han) and their punctuation.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff"
    r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
    r"\u3001-\u303f\uff01-\uff0f\uff1a-\uff20\uff5b-\uff65]+"
)
_LEAK_SCHEMA = f"{DOC_KEY_SCHEMA}, item_id long, start_word int, end_word int, distance int, similarity double"


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Shingle size and match thresholds for leak detection.

    A window is a leak if it is within ``radius`` bits of an item and reaches ``min_similarity``.

    At a similarity of 0.8 fingerprints differ in about 10 bits. One pair in 35 differs in more
    than 15, but only about one in 100,000 in more than the default radius.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 23

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError(f"out of range: {self}")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Find occurrences of ``benchmark`` items (``item_id``, ``text``) in the documents.

    Returns one row per matching document and item: the document key, ``item_id``, and the
    ``start_word``, ``end_word``, ``distance`` and ``similarity`` of the most similar window (the
    earliest on ties). Matching ignores case and ASCII punctuation, and null text is treated as
    empty. An item with no words never matches, and one shorter than a shingle must match exactly.
    A document shorter than an item is treated as a single window. Duplicate rows on either side
    add no results, null ids are preserved, and no other column is read. In scripts written without
    spaces, each character counts as a word.

    The benchmark is broadcast in shards of at most ``index_bytes`` of text plus one item. Each
    shard takes one pass over the documents, which are never shuffled.
    """
    texts, leak_dfs = select_keyed_texts(docs), []
    for items in _split_benchmark(benchmark, index_bytes):
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, rules))

        def search_document(
            doc_id, text_hash, text: bytes, index=index
        ) -> Iterator[tuple]:
            return ((doc_id, text_hash, *leak) for leak in index.value.leaks(text))

        leak_dfs.append(materialize(map_rows(texts, search_document, _LEAK_SCHEMA)))
        index.unpersist()
    return reduce(DataFrame.unionByName, leak_dfs).distinct()


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Summarise the results of :func:`find_leaks`, with one row per input row.

    Returns the document key, a ``contaminated`` flag, the matched ``item_ids`` and the highest
    ``similarity``, which is zero for a clean document.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark, rules)
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("ids"),
            F.max("similarity").alias("best"),
        )
    )
    return join_lookup(
        select_keyed_texts(docs).drop("text"), leaks_by_doc, DOC_KEY, "left"
    ).select(
        *DOC_KEY,
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows that have no match under :func:`find_leaks`, with all columns unchanged.

    Rows are filtered without a shuffle and materialized between benchmark shards.
    """
    materialized_dfs = []
    for shard_idx, items in enumerate(_split_benchmark(benchmark, index_bytes)):
        if shard_idx:
            docs = materialize_and_discard(docs, *materialized_dfs)
            materialized_dfs = [docs]
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, rules))

        def is_clean(batch: pa.RecordBatch, index=index) -> list[bool]:
            return [not index.value.leaks(text) for text in batch["text"].to_pylist()]

        docs = filter_batches(docs, [text_bytes().alias("text")], is_clean)
    return docs


class BenchmarkIndex:
    """Index of all benchmark items with words. An item shorter than a shingle is one shingle."""

    def __init__(
        self, items: list[tuple[int | None, bytes]], rules: LeakDetectionConfig
    ):
        items_by_shingle_size = defaultdict(list)
        for item_id, text in items:
            if words := _split_words(text):
                items_by_shingle_size[min(len(words), rules.shingle_words)].append(
                    (item_id, words)
                )
        self._indexes = [
            _ShingleIndex(group, replace(rules, shingle_words=size))
            for size, group in items_by_shingle_size.items()
        ]

    def leaks(self, text: bytes) -> list[tuple]:
        """Return each matched item with the word range, distance and similarity of its best window."""
        words = _split_words(text)
        return [leak for index in self._indexes for leak in index.leaks(words)]


class _ShingleIndex:
    """Index of items keyed by shingle count and fingerprint block."""

    def __init__(
        self, items: list[tuple[int | None, list[bytes]]], rules: LeakDetectionConfig
    ):
        self._rules = rules
        self._items = [
            (item_id, hash_shingles(words, rules.shingle_words), self._weights(words))
            for item_id, words in items
        ]
        sizes = np.array([len(shingles) for _, shingles, _ in self._items], np.int64)
        self._fingerprints = np.array(
            [
                _compute_window_simhashes(*item[1:], size)[0]
                for item, size in zip(self._items, sizes.tolist())
            ],
            np.uint64,
        )
        keys = _block_keys(self._fingerprints, sizes[:, None]).ravel()
        self._keys = np.sort(keys)
        self._owners = np.argsort(keys) // _FINGERPRINT_BLOCKS
        flip_masks = np.arange(256)
        self._flips = flip_masks[
            np.bitwise_count(flip_masks) <= rules.radius // _FINGERPRINT_BLOCKS
        ]

        shingles = np.concatenate(
            [np.zeros(0, np.uint64), *(item[1] for item in self._items)]
        )
        shingle_size_pairs = np.column_stack(
            [shingles, np.repeat(sizes, sizes).astype(np.uint64)]
        )
        self._shingles, self._sizes = np.ascontiguousarray(
            np.unique(shingle_size_pairs, axis=0).T
        )
        # Bitmap prefilter on the low hash bits, which rejects most shingles without a binary search.
        self._sieve = np.zeros(8 << max(len(self._shingles).bit_length(), 17), bool)
        self._sieve[self._shingles.view(np.int64) & (len(self._sieve) - 1)] = True

    def leaks(self, words: list[bytes]) -> list[tuple]:
        rules = self._rules
        shingles = hash_shingles(words, rules.shingle_words)
        candidate_idx = np.flatnonzero(
            self._sieve[shingles.view(np.int64) & (len(self._sieve) - 1)]
        )
        if not len(candidate_idx):
            return []
        hit_idx, entry_idx = find_matching_indices(
            self._shingles, shingles[candidate_idx]
        )
        if not len(hit_idx):
            return []

        weights, best_by_item = self._weights(words), {}
        matched_weights = np.zeros_like(weights)
        matched_weights[candidate_idx[hit_idx]] = weights[candidate_idx[hit_idx]]
        for size in np.unique(self._sizes[entry_idx]).tolist():
            width = min(size, len(shingles))
            # A window's weighted fraction of indexed shingles is an upper bound on its similarity.
            upper_bound = rolling_sums(matched_weights, width) / rolling_sums(
                weights, width
            )
            starts = np.flatnonzero(upper_bound >= rules.min_similarity)
            for distance, start, item_idx in self._candidates(
                shingles, weights, starts, size
            ):
                if best_by_item.get(item_idx, (0,))[0] < 1:
                    window = (
                        shingles[start : start + width],
                        weights[start : start + width],
                    )
                    end = start + width + rules.shingle_words - 1
                    score = (
                        _weighted_jaccard(window, self._items[item_idx][1:]),
                        -start,
                        end,
                        distance,
                    )
                    best_by_item[item_idx] = max(
                        best_by_item.get(item_idx, score), score
                    )
        return [
            (self._items[item_idx][0], -neg_start, end, distance, similarity)
            for item_idx, (similarity, neg_start, end, distance) in best_by_item.items()
            if similarity >= rules.min_similarity
        ]

    def within_radius(self, fingerprints: np.ndarray, size: int) -> np.ndarray:
        """Find the items with ``size`` shingles that are within the radius of each fingerprint.

        Returns rows of (distance, fingerprint index, item index).
        """
        probes = _block_keys(fingerprints, size)[:, :, None] ^ self._flips
        probe_idx, entry_idx = find_matching_indices(self._keys, probes.ravel())
        query_idx = probe_idx // (_FINGERPRINT_BLOCKS * len(self._flips))
        item_idx = self._owners[entry_idx]
        distance = np.bitwise_count(
            fingerprints[query_idx] ^ self._fingerprints[item_idx]
        )
        return np.column_stack([distance, query_idx, item_idx])[
            distance <= self._rules.radius
        ]

    def _candidates(
        self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (distance, start, item index) for the windows at ``starts``, batch by batch."""
        width = min(size, len(shingles))
        while len(starts):
            batch_starts, starts = np.split(
                starts, [starts.searchsorted(starts[0] + _WINDOW_BATCH_SIZE)]
            )
            span = slice(batch_starts[0], batch_starts[-1] + width)
            fingerprints = _compute_window_simhashes(
                shingles[span], weights[span], width
            )[batch_starts - batch_starts[0]]
            matches = self.within_radius(fingerprints, size)
            matches[:, 1] = batch_starts[matches[:, 1]]
            yield from sorted(set(map(tuple, matches.tolist())))

    def _weights(self, words: list[bytes]) -> np.ndarray:
        return rolling_sums(
            np.fromiter(map(len, words), np.int64), self._rules.shingle_words
        )


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[list[tuple]]:
    shard, shard_bytes = [], 0
    items = benchmark.select(F.col("item_id").cast("long"), text_bytes())
    for item_id, text in items.toLocalIterator():
        if shard_bytes >= index_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, bytes(text)))
        shard_bytes += len(text) + 1
    yield shard


def _split_words(text: bytes) -> list[bytes]:
    """Split text into case-folded words. In scripts without spaces, each character is a word."""
    normalised = text.decode(errors="replace").casefold()
    if not normalised.isascii():
        normalised = _UNSPACED_SCRIPT_PATTERN.sub(
            lambda match: f" {' '.join(match[0])} ", normalised
        )
    return normalised.encode().translate(_PUNCTUATION_TO_SPACE).split()


def _compute_window_simhashes(
    shingles: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute the weighted SimHash of every sliding window of ``size`` shingles."""
    bit_weights = rolling_sums(to_bit_matrix(shingles) * weights[:, None], size)
    return from_bit_matrix(2 * bit_weights > rolling_sums(weights, size)[:, None])


def _block_keys(fingerprints: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    blocks = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BLOCKS)
    return (size * _FINGERPRINT_BLOCKS + np.arange(_FINGERPRINT_BLOCKS)) << 8 | blocks


def _weighted_jaccard(*passages: tuple[np.ndarray, np.ndarray]) -> float:
    """Compute the weighted Jaccard similarity of two passages, as multisets of shingles."""
    left, right = (
        Counter(zip(hashes.tolist(), weights.tolist())) for hashes, weights in passages
    )
    intersection = sum(weight * count for (_, weight), count in (left & right).items())
    return intersection / (
        sum(int(weights.sum()) for _, weights in passages) - intersection
    )
