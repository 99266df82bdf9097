import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from orderlake.llm.library_encoder import LibraryEncoder
from orderlake.llm.pieces import tokenizer_path
from orderlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, stored_token_ids
from orderlake.llm.token_store import TokenStore
from orderlake.llm.wavelet import WaveletMatrix
from tests.checks import row_counts, file_mtimes
from tests.llm.corpora import documents, edge_case_rows
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS, edge_case_texts


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(text: str | None, name: str = WORD_TOKENIZER) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 1]


@cache
def word_encoder() -> LibraryEncoder:
    return LibraryEncoder(tokenizer_path(WORD_TOKENIZER), by_word=True)


def read_stored_documents(store: TokenStore) -> list[tuple]:
    """Return (doc_id, position, token IDs) for each stored document, ordered by position."""
    rows = store.with_positions(store.documents()).collect()
    rows.sort(key=lambda row: row.position)
    return [
        (row.doc_id, row.position, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 140_000])
@pytest.mark.parametrize("vocabulary", [1, 5, 256, 50_000, 2**32])
def test_wavelet_matrix_queries_match_numpy_array(length, vocabulary):
    rng = np.random.default_rng(length)
    ids = rng.integers(vocabulary, size=length)
    ids[rng.random(length) < 0.5] = vocabulary - 1
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes(), length)
    assert np.array_equal(matrix.to_array(), ids)
    positions = np.arange(length)[:: 1 + length // 1000]
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in {0, vocabulary - 1, vocabulary, 2 * vocabulary, *ids[:2].tolist()}:
        expected = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(expected)
        assert [
            pos for batch in matrix.occurrences(token) for pos in batch.tolist()
        ] == expected


@search_settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
@example(["a <|EndOfText|> b", "A<|endoftext|>B, <|STARTOFTEXT|>"])
@example(
    ["J\N{COMBINING CARON}", "", "The AJ\N{COMBINING CARON}. j\N{COMBINING CARON}"]
)
def test_encoding_by_word_equals_encoding_whole_texts(texts):
    encoded = word_encoder().encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    actual = [[*np.frombuffer(ids, "<u4").tolist(), 1] for ids in encoded]
    assert actual == list(map(library_ids, texts))


def test_plain_words_skip_normalization_and_pre_tokenization():
    text = " ".join(map("".join, product("abEst", repeat=5))) + "\nIt's café 42."
    encoder = LibraryEncoder(tokenizer_path(WORD_TOKENIZER), by_word=True)
    tokenizer_spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    [ids] = encoder.encode(pa.array([text.encode()]))
    assert [*np.frombuffer(ids, "<u4").tolist(), 1] == library_ids(text)
    tokenized_words = [
        word
        for call in tokenizer_spy.encode.call_args_list
        for word in call.args[0].split()
    ]
    assert tokenized_words == ["it's", "café", "42."]


@pytest.mark.parametrize("step", ["added token", "normalizer", "pre-tokenizer"])
def test_tokenizer_steps_that_change_plain_words_still_apply(tmp_path, step):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    path = tmp_path / "changed.json"
    if step == "added token":
        tokenizer.add_tokens(["graph"])
    elif step == "normalizer":
        steps = [tokenizer.normalizer, normalizers.Replace("ph", "f")]
        tokenizer.normalizer = normalizers.Sequence(steps)
    else:
        steps = [tokenizer.pre_tokenizer, pre_tokenizers.Split("ph", "isolated")]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    tokenizer.save(str(path))
    text = "Photographs of graphs"
    [ids] = LibraryEncoder(str(path), by_word=True).encode(pa.array([text.encode()]))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected != library_ids(text)[:-1]


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        LibraryEncoder(tokenizer_path(BYTE_TOKENIZER), by_word=True)


def test_stored_token_checksums_match_reference(spark, corpus_dir, corpus):
    encoded = [library_ids(text) for text in corpus.values()]
    starts = accumulate(map(len, encoded), initial=0)
    assert row_counts(stored_token_ids(spark, corpus_dir)) == Counter(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(corpus, starts, encoded)
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_sharded_store_behaves_as_single_sequence(
    spark, tmp_path, settings, name, by_word
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(300)
    ]
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(
        documents(spark, enumerate(texts)), tokenizer_path(name), 1, by_word, 300
    )

    encoded = [library_ids(text, name) for text in texts]
    starts = list(accumulate(map(len, encoded), initial=0))
    all_tokens = [token for ids in encoded for token in ids]
    assert read_stored_documents(store) == list(zip(range(300), starts, encoded))
    assert (
        len(file_mtimes(f"{store.path}/shards"))
        == len(row_counts(store.documents(), "shard"))
        > 8
    )

    token = library_ids("a", name)[0]
    counts = {1: all_tokens.count(1), token: all_tokens.count(token), 10**6: 0}
    assert dict(store.counts(list(counts)).collect()) == counts
    assert row_counts(store.occurrences(token)) == Counter(
        (doc_id, index, starts[doc_id] + index)
        for doc_id, ids in enumerate(encoded)
        for index, token_id in enumerate(ids)
        if token_id == token
    )
    positions = [0, 299, 300, len(all_tokens) - 1]
    tokens_df = store.tokens_at([-1, *positions, len(all_tokens)])
    assert row_counts(tokens_df, "position", "token") == Counter(
        (pos, all_tokens[pos]) for pos in positions
    )


def test_edge_case_rows(spark, tmp_path, odd_docs):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(
        odd_docs, tokenizer_path(WORD_TOKENIZER), 1, by_word=True, shard_tokens=1000
    )
    stored = read_stored_documents(store)
    assert [doc_id for doc_id, _, _ in stored] == [-5, 1, 2, 3, 4, 4, 4, 6, None, None]
    assert Counter((doc_id, *ids) for doc_id, _, ids in stored) == Counter(
        (doc_id, *library_ids(text)) for doc_id, text in edge_case_rows()
    )


def test_empty_input(spark, tmp_path, no_docs):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(no_docs, tokenizer_path(WORD_TOKENIZER), 1)
    assert read_stored_documents(store) == [] and store.tokens_at([0]).isEmpty()
