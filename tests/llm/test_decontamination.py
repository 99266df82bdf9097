import re
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderlake.llm.decontamination import (
    BenchmarkIndex,
    LeakDetectionConfig,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from orderlake.llm.hashing import hash_shingles
from orderlake.llm.queries import benchmark_contamination
from tests.checks import row_counts
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    random_words,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(2)


def shingles(text: str) -> list[tuple]:
    words = (
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text.casefold())
        .encode()
        .split()
    )
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def weight(shingle: tuple) -> int:
    return sum(map(len, shingle))


def similarity(left: list[tuple], right: list[tuple]) -> float:
    left, right = Counter(left), Counter(right)
    return sum(map(weight, (left & right).elements())) / sum(
        map(weight, (left | right).elements())
    )


def simhash(text_shingles: list[tuple]) -> int:
    weighted_hashes = [
        (int(hash_shingles(shingle, 5)[0]), weight(shingle))
        for shingle in text_shingles
    ]
    votes = (
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    )
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def windows(text_shingles: list[tuple], size: int) -> list[list[tuple]]:
    return [
        text_shingles[i : i + size]
        for i in range(max(len(text_shingles) - size, 0) + 1)
    ]


@pytest.mark.parametrize("radius", [0, 7, 8, 15, 20])
def test_index_matches_only_windows_within_radius_and_similarity_threshold(radius):
    items = [random_words(20 + 4 * seed, seed) for seed in range(10)]
    config = LeakDetectionConfig(min_similarity=0.4, radius=radius)
    index = BenchmarkIndex(
        [(n, " ".join(item).encode()) for n, item in enumerate(items)], config
    )
    for item_id, item in enumerate(items):
        edited = [
            "changed" if i % 23 == 9 + 2 * item_id else word
            for i, word in enumerate(item)
        ]
        text = " ".join(["before", "it", *edited, "and", "after"])
        item_shingles = shingles(" ".join(item))
        scores = [
            similarity(window, item_shingles)
            for window in windows(shingles(text), len(item_shingles))
            if (simhash(window) ^ simhash(item_shingles)).bit_count() <= radius
        ]
        expected = [(item_id, max(scores))] if max(scores, default=0) >= 0.4 else []
        assert [(leak[0], leak[-1]) for leak in index.leaks(text.encode())] == expected


def test_default_radius_has_no_false_negatives_near_similarity_threshold():
    items = [random_words(51 + seed % 3, seed) for seed in range(600)]
    texts = [" ".join([*item[:25], "reworded", *item[26:]]) for item in items]
    items = list(map(" ".join, items))
    index = BenchmarkIndex(
        list(enumerate(map(str.encode, items))), LeakDetectionConfig()
    )
    expected = [
        similarity(shingles(a), shingles(b)) >= 0.8 for a, b in zip(texts, items)
    ]
    assert sum(expected) > 300
    assert [bool(index.leaks(text.encode())) for text in texts] == expected


def test_sample_documents_match_brute_force(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    items = {item["item_id"]: shingles(item["text"]) for item in items}
    expected = {}
    for doc_id, text in corpus.items():
        doc_shingles = shingles(text)
        distinct_shingles = set(doc_shingles)
        expected[doc_id] = [
            item_id
            for item_id, item in sorted(items.items())
            if distinct_shingles.intersection(item)
            and any(
                similarity(window, item) >= 0.8
                for window in windows(doc_shingles, len(item))
            )
        ]
    report = benchmark_contamination(spark, corpus_dir).collect()
    assert {row.doc_id: row.item_ids for row in report} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in report)
    assert any(expected.values())


@pytest.mark.parametrize("index_bytes", [2**20, 600])
def test_detects_near_duplicate_items_regardless_of_index_sharding(spark, index_bytes):
    long_item = random_words(80, 1)
    short_item = random_words(12, 2)
    items = [
        (1, " ".join(long_item)),
        (2, " ".join(short_item)),
        (3, random_text(80, 3)),
        (4, " ".join(short_item)),
    ]
    texts = [
        f"{random_text(7, 4)} {', '.join(short_item).upper()}! {random_text(9, 5)} {' '.join(short_item)}",
        " ".join([*long_item[:40], "changed", *long_item[41:], *random_words(3, 6)]),
        " ".join([*long_item[:40], *random_words(60, 7)]),
        " ".join(reversed(long_item)),
        " ".join(long_item[:-2]),
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = make_benchmark_df(spark, items)
    leaks = find_leaks(docs, benchmark, index_bytes=index_bytes)
    assert row_counts(leaks, "doc_id", "item_id", "start_word", "end_word") == Counter(
        [(0, 2, 7, 19), (0, 4, 7, 19), (1, 1, 0, 80), (4, 1, 0, 78)]
    )
    clean_docs = drop_contaminated(docs, benchmark, index_bytes=index_bytes)
    assert row_counts(clean_docs, "doc_id") == Counter([(2,), (3,)])


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_item_shorter_than_shingle_requires_exact_word_match(length):
    short_item = random_text(length, 1)
    long_item = random_text(20, 2)
    index = BenchmarkIndex(
        [(1, short_item.encode()), (2, long_item.encode()), (3, b"?!")],
        LeakDetectionConfig(),
    )
    assert index.leaks(short_item.encode()) == [(1, 0, length, 0, 1.0)]
    leaks = index.leaks(f"{long_item}: {short_item.upper()}!".encode())
    assert sorted(leaks) == [(1, 20, 20 + length, 0, 1.0), (2, 0, 20, 0, 1.0)]
    assert index.leaks(f"so {short_item}s?!".encode()) == []


def test_detects_cjk_item_inside_sentence():
    item = "哪一条河流经三个国家"
    index = BenchmarkIndex([(1, item.encode())], LeakDetectionConfig())
    assert index.leaks(f"请问{item}呢。".encode()) == [(1, 2, 12, 0, 1.0)]
    assert index.leaks(f"请问{item[::-1]}呢。".encode()) == []


def test_handles_edge_case_rows(spark, odd_docs):
    tail = " ".join(edge_case_rows()[-1][1].split()[-20:])
    items = [(1, tail), (1, tail), (2, None), (3, "no id")]
    items.append((None, "The same id with another text."))
    benchmark = with_clashing_columns(make_benchmark_df(spark, items))
    report = build_contamination_report(odd_docs, benchmark).collect()
    assert len(report) == len(edge_case_rows())
    flagged = [
        (row.doc_id, row.item_ids, row.similarity) for row in report if row.contaminated
    ]
    assert sorted(flagged, key=str) == [(4, [], 1.0), (6, [1], 1.0), (None, [3], 1.0)]

    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.schema == odd_docs.schema
    assert Counter(row.doc_id for row in clean_docs.collect()) == Counter(
        [1, 2, 3, 4, 4, None, -5]
    )


def test_handles_empty_input(spark, odd_docs, no_docs):
    assert build_contamination_report(
        no_docs, make_benchmark_df(spark, [(1, random_text(9, 1))])
    ).isEmpty()
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        edge_case_rows()
    )
