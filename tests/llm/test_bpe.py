import hashlib
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import bpe
from orderlake.llm.merge_tree import MergeRules, SegmentTrees
from orderlake.llm.pieces import tokenizer_path
from orderlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, byte_pair_round_trip
from tests.checks import row_counts, physical_plan
from tests.llm.corpora import edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x00",
    ),
    *(
        "'s",
        "'ll",
        "'",
        "a",
        "The",
        "é",
        "e\u0301",
        "ß",
        "Σ",
        "あ",
        "42",
        "!",
        "\N{GRINNING FACE}",
    ),
    *(
        ".",
        ",",
        "?",
        ":",
        "\u0130",
        "\u0338",
        "\u0344",
        "\u0316",
        "\u0f73",
        "\u1100\u1161",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "<"),
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)
).map("".join)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@cache
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec(tokenizer_path(BYTE_TOKENIZER))


def library_ids(text: str | None) -> bytes:
    return np.array(
        library().encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_encode_matches_tokenizers_library(texts):
    ids = codec().encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec().decode(ids) == texts


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(94, 260) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_tokenizers_library(ids):
    packed_ids = pa.array([np.array(ids, "<u4").tobytes()], pa.binary())
    assert codec().decode(packed_ids) == [
        library().decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("unit", ["a", " ", "ACGTTGCA", "漢"])
def test_encodes_very_long_word(unit):
    text = unit * (6000 // len(unit.encode())) + "x"
    assert codec().encode(pa.array([text.encode()])).to_pylist() == [library_ids(text)]


def test_encodes_long_words_of_different_lengths():
    rng = np.random.default_rng(2)
    lengths = [*range(300, 500, 10), 200_000]
    text = " ".join("".join(rng.choice(list("acgt"), length)) for length in lengths)
    assert codec().encode(pa.array([text.encode()])).to_pylist() == [library_ids(text)]


def test_encodes_many_words_of_similar_length():
    text = " ".join(map("".join, product("aeht", repeat=6)))
    assert codec().encode(pa.array([text.encode()])).to_pylist() == [library_ids(text)]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    rules = MergeRules([(2, 3, 10), (1, 1, 11), (1, 2, 12), (11, 1, 13)])
    ids, offsets = rules.apply(
        np.array([1, 2, 3, 1, 1, 1, 1, 2]), np.array([3, 3, 0, 1, 1])
    )
    assert (ids.tolist(), offsets.tolist()) == ([1, 10, 13, 1, 2], [0, 2, 3, 3, 4, 5])


def test_segment_tree_roots_track_minimum_after_point_updates():
    rng = np.random.default_rng(1)
    leaves = rng.integers(100, size=(5, 16))
    tree_indices = np.arange(5)
    trees = SegmentTrees(leaves)
    for _ in range(200):
        positions = rng.integers(16, size=5)
        values = rng.integers(100, size=5)
        leaves[tree_indices, positions] = values
        trees.update(tree_indices, positions, values)
        assert trees.roots(tree_indices).tolist() == leaves.min(axis=1).tolist()


def test_single_tree_root_tracks_minimum_after_point_updates():
    rng = np.random.default_rng(1)
    leaves = rng.integers(20, size=(3, 16))
    tree = SegmentTrees(leaves).single(1)
    for position, value in rng.integers((16, 20), size=(500, 2)).tolist():
        leaves[1, position] = value
        tree.update(position, value)
        assert tree.root() == leaves[1].min()


def test_round_trip_digests_match_reference_without_shuffle(spark, corpus_dir, corpus):
    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    result = byte_pair_round_trip(spark, corpus_dir)
    assert row_counts(result) == Counter(
        (
            doc_id,
            len(library_ids(text)) // 4,
            digest(library_ids(text)),
            digest(text.encode()),
        )
        for doc_id, text in corpus.items()
    )
    assert "Exchange" not in physical_plan(result)


def test_edge_case_rows_round_trip(spark, odd_docs):
    path = tokenizer_path(BYTE_TOKENIZER)
    null_ids_df = spark.createDataFrame([(9, None)], "doc_id long, ids binary")
    decoded = bpe.decode(bpe.encode(odd_docs, path).union(null_ids_df), path)
    assert row_counts(decoded) == Counter(
        (doc_id, text or "") for doc_id, text in [*edge_case_rows(), (9, "")]
    )


def test_handles_empty_input(no_docs):
    assert bpe.round_trip(no_docs, tokenizer_path(BYTE_TOKENIZER)).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(tokenizer_path(WORD_TOKENIZER))
