"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

With a single tree of all fingerprints, every probe would be close to a full scan. Instead, the 64
bits are split into more blocks than the Hamming radius, so some blocks must match exactly, and one
tree is built per value of each combination of matching blocks (Manku et al., WWW 2007). Two
fingerprints within the radius always share a tree.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.batches import map_rows
from orderlake.llm.bk_tree import BKForest
from orderlake.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    filter_documents_by_key,
    select_keyed_texts,
    assign_row_ids,
    mark_group_survivor,
)
from orderlake.llm.hashing import to_bit_matrix, from_bit_matrix
from orderlake.operators.components import connected_components
from orderlake.operators.skew import repartition_for_fanout
from orderlake.sources.workspace import (
    materialize,
    materialized,
    materialize_and_discard,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 1024
MAX_BROADCAST_BYTES = 32 << 20

_SEED = 42
_TREE_SIZE = 256
_NODE_BYTES = 12
_SHINGLE_BATCH_SIZE = 1 << 16
_PIECE_KEY = ["mask", "shard", "piece"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: the document key, ``fingerprint``, ``component_id`` (the group's
    smallest id), ``group_size`` and ``kept``. Exactly one row per group is kept, even among
    duplicate rows: the one with the smallest id, or one with a null id if all ids are null. Null
    or blank texts have fingerprint zero and are matched like any other. Only the id and text are
    read. Fingerprints are deduplicated before the search, so exact copies add no search cost.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive; got {shingle_words}")

    def fingerprint_row(doc_id, text_hash, text: bytes) -> Iterator[tuple]:
        yield doc_id, text_hash, _to_signed(compute_simhash(text, shingle_words))

    fingerprinted = assign_row_ids(
        map_rows(
            select_keyed_texts(docs),
            fingerprint_row,
            f"{DOC_KEY_SCHEMA}, fingerprint long",
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprinted, max_distance)
    )
    joined = fingerprinted.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    groups = joined.select(
        *fingerprinted.columns, F.coalesce("root", "fingerprint").alias("root")
    )
    return mark_group_survivor(
        materialize_and_discard(groups, fingerprinted, components), ["root"]
    ).select(
        *DOC_KEY,
        "fingerprint",
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_documents_by_key(docs, groups.filter("kept"), once=True)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint32
        )
    return int(from_bit_matrix(2 * bit_counts > len(hashes))[0])


def build_fingerprint_edges(
    df: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(node, root)`` edges that transitively link fingerprints within ``max_distance``.

    Trees are packed into shards of about ``shard_size`` nodes. A shard skewed by many similar texts
    is split into pieces, each of which probes itself and the preceding pieces. The shards are
    broadcast if their total size fits in ``max_broadcast_bytes``; otherwise they are sort-merge
    joined to their probes. Probing a piece emits at most one edge per node rather than all pairs.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31; got {max_distance}")
    with materialized(df.select("fingerprint").distinct()) as distinct_fingerprints:
        num_fingerprints = distinct_fingerprints.count()
        masks = build_tree_masks(max_distance, num_fingerprints)
        forests = _build_shard_forests(
            distinct_fingerprints,
            masks,
            math.ceil(num_fingerprints / shard_size) or 1,
            shard_size,
        )

    probes = forests.select(
        "mask",
        "shard",
        F.col("piece").alias("own_piece"),
        F.col("fingerprints").alias("probes"),
    ).withColumn("piece", F.explode(F.sequence(F.lit(0), "own_piece")))
    if num_fingerprints * len(masks) * _NODE_BYTES <= max_broadcast_bytes:
        joined = repartition_for_fanout(probes, [*_PIECE_KEY, "own_piece"]).join(
            F.broadcast(forests), _PIECE_KEY
        )
    else:
        joined = probes.join(forests.hint("merge"), _PIECE_KEY)
    search_inputs = joined.select("mask", "fingerprints", "parents", "probes")
    return map_rows(
        search_inputs,
        partial(_find_forest_edges, radius=max_distance),
        "node long, root long",
    )


def build_tree_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks, which keeps the trees small.
    """
    target_bits = math.log2(max(num_fingerprints / _TREE_SIZE, 1))
    blocks_per_mask = 1
    while (
        64 * blocks_per_mask / (blocks_per_mask + max_distance) < target_bits
        and blocks_per_mask < 4
    ):
        blocks_per_mask += 1
    num_blocks = blocks_per_mask + max_distance
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return [sum(combination) for combination in combinations(blocks, blocks_per_mask)]


def _build_shard_forests(
    distinct_fingerprints: DataFrame, masks: list[int], num_shards: int, shard_size: int
) -> DataFrame:
    mask_array = F.array(*[F.lit(_to_signed(mask)).cast("long") for mask in masks])
    tree_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    nodes = distinct_fingerprints.withColumn("mask", F.explode(mask_array))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64(tree_key), F.lit(num_shards)))

    piece_counts = nodes.groupBy("mask", "shard").agg(
        F.ceil(F.count("*") / (2 * shard_size)).alias("pieces")
    )
    with materialized(piece_counts.filter("pieces > 1")) as skewed_shards:
        piece = F.pmod(
            F.xxhash64("fingerprint", "mask"), F.coalesce("pieces", F.lit(1))
        )
        pieces = (
            nodes.join(skewed_shards, ["mask", "shard"], "left")
            .groupBy("mask", "shard", piece.alias("piece"))
            .agg(F.collect_list("fingerprint").alias("fingerprints"))
        )
        schema = "mask long, shard long, piece long, fingerprints array<long>, parents array<int>"
        return materialize(map_rows(pieces, _build_forest_row, schema))


def _build_forest_row(
    mask: int, shard: int, piece: int, fingerprints: list[int]
) -> Iterator[tuple]:
    forest = BKForest.build(_to_unsigned(mask), _to_unsigned(fingerprints))
    yield mask, shard, piece, forest.fingerprints.view(np.int64), forest.parents.astype(
        np.int32
    )


def _find_forest_edges(
    mask: int,
    fingerprints: list[int],
    parents: list[int],
    probes: list[int],
    radius: int,
) -> Iterator[tuple[int, int]]:
    """Search a forest and link each fingerprint to the smallest in its component via union-find."""
    forest = BKForest(_to_unsigned(mask), _to_unsigned(fingerprints), np.array(parents))
    nodes = np.union1d(forest.fingerprints, _to_unsigned(probes))
    roots = np.arange(len(nodes))
    for matches in forest.search(_to_unsigned(probes), radius):
        edges = nodes.searchsorted(matches)
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    nodes = nodes.view(np.int64)
    is_non_root = nodes[roots] != nodes
    return zip(nodes[is_non_root].tolist(), nodes[roots][is_non_root].tolist())


def _to_signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _to_unsigned(values: int | list[int]) -> np.ndarray:
    return np.array(values, np.int64).view(np.uint64)
