import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from orderlake.llm.bk_tree import BKForest
from orderlake.llm.queries import near_duplicate_groups
from orderlake.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    build_fingerprint_edges,
    find_near_duplicates,
    build_tree_masks,
)
from tests.checks import row_counts, physical_plan


def reference_fingerprint(text: str) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & (2**64 - 1)).bit_count()


def clustered_fingerprints(seed: int) -> list[int]:
    """Generate a dense cluster, chains with steps of four or five bits, and isolated fingerprints."""
    rng = random.Random(seed)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centre = rng.getrandbits(64)
    values = [flip_bits(centre, rng.randrange(9), bit_width=30) for _ in range(250)]
    for _ in range(8):
        values.append(rng.getrandbits(64))
        values.extend(
            flip_bits(values[-1], rng.choice([4, 4, 4, 5])) for _ in range(20)
        )
    return sorted({0, 2**64 - 1, *values, *(rng.getrandbits(64) for _ in range(100))})


@pytest.mark.parametrize(
    "text", ["", " ", "One", "ÉA b\tC", "a b c d", "a b c d e", "x " * 70_000], ids=len
)
def test_fingerprint_matches_reference_implementation(text):
    assert compute_simhash(text.encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 4, 12])
def test_bk_tree_search_matches_brute_force(radius):
    indexed = clustered_fingerprints(1)[::2]
    probes = clustered_fingerprints(1)
    tree = BKForest.build(np.uint64(0), np.array(indexed, np.uint64))
    batches = tree.search(np.array(probes, np.uint64), radius)
    actual = [
        pair
        for queries, hits in batches
        for pair in zip(queries.tolist(), hits.tolist())
    ]
    assert sorted(actual) == [
        (a, b) for a in probes for b in indexed if hamming_distance(a, b) <= radius
    ]


def test_bk_tree_siblings_have_distinct_distances_to_parent():
    tree = BKForest.build(np.uint64(0), np.array(clustered_fingerprints(2), np.uint64))
    values = tree.fingerprints.tolist()
    parents = tree.parents.tolist()
    edges = [
        (parent, hamming_distance(value, values[parent]))
        for value, parent in zip(values, parents)
        if parent >= 0
    ]
    assert len(set(edges)) == len(edges) == len(values) - 1


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**6, 5), (10**8, 15), (10**11, 70)]
)
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(count, tables):
    masks = build_tree_masks(4, count)
    rng = random.Random(count)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    ("shard_size", "broadcast_bytes"), [(1024, 2**20), (8, 2**20), (8, 0)]
)
def test_edges_yield_same_components_as_brute_force(spark, shard_size, broadcast_bytes):
    values = np.array(clustered_fingerprints(3), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values * 2], "fingerprint long"
    )
    edges_df = build_fingerprint_edges(fingerprints_df, 4, shard_size, broadcast_bytes)
    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4
    ]
    assert connected_components(values, edges_df.collect()) == connected_components(
        values, close_pairs
    )
    assert ("BroadcastHashJoin" in physical_plan(edges_df)) == bool(broadcast_bytes)


def test_groups_match_brute_force(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus.items()
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = connected_components(fingerprints, close_pairs)
    actual = row_counts(
        near_duplicate_groups(spark, corpus_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert close_pairs


def test_edge_case_rows(odd_docs):
    assert row_counts(
        find_near_duplicates(odd_docs), "doc_id", "component_id", "kept"
    ) == Counter(
        [
            (1, 1, True),
            (2, 1, False),
            (3, 1, False),
            (4, 4, True),
            (4, 4, False),
            (None, 4, False),
            (4, 4, True),
            (None, None, True),
            (-5, -5, True),
            (6, 6, True),
        ]
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.schema == odd_docs.schema
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 4, None, -5, 6]
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
