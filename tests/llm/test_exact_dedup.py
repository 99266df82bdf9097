from collections import Counter

import pytest

from orderlake.duckdb_sql import read_query_sql
from orderlake.llm.corpus import filter_documents_by_key, select_keyed_texts
from orderlake.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from orderlake.llm.queries import exact_duplicate_groups
from orderlake.sources.workspace import materialize
from tests.checks import row_counts, connect_duckdb, physical_plan
from tests.llm.corpora import documents, random_text


def test_duplicate_groups_match_duckdb(spark, corpus_dir):
    with connect_duckdb(corpus_dir) as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(read_query_sql(exact_duplicate_groups)).fetchall()
    assert row_counts(exact_duplicate_groups(spark, corpus_dir)) == Counter(expected)
    assert not all(kept for _, _, _, kept, _ in expected)


@pytest.mark.parametrize(
    "text", [b"", b"short", b"a" * 9000, random_text(5000, 1).encode()], ids=len
)
def test_chunks_reconstruct_text_and_respect_size_limits(text):
    chunks = split_content_defined_chunks(text, 128)
    assert b"".join(chunks) == text
    assert (
        all(32 <= len(chunk) for chunk in chunks[:-1]) and max(map(len, chunks)) <= 1024
    )


def test_insertion_changes_only_nearby_chunks():
    text = random_text(5000, 2).encode()
    before = split_content_defined_chunks(text, 128)
    after = split_content_defined_chunks(b"new start " + text, 128)
    assert len(before) > 100 and len(set(after) - set(before)) <= 3


def test_collapses_whitespace_without_trimming_or_lowercasing(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0c b",
        " a b",
        "\na  b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
    ]
    groups_df = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert dict(row_counts(groups_df, "doc_id", "keep_id").keys()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
        4: 4,
        5: 5,
    }


def test_chunk_digest_collisions_do_not_merge_distinct_texts(spark):
    texts = [f"text {i}" for i in range(600)] + [
        random_text(30, seed) for seed in range(50)
    ]
    docs = documents(
        spark, [*enumerate(texts + texts), (None, texts[0]), (1, texts[1])]
    )
    rows = find_exact_duplicates(docs, chunk_bytes=32, digest_bytes=1).collect()
    assert len(rows) == 2 * len(texts) + 2 and sum(row.kept for row in rows) == len(
        texts
    )
    assert all(row.keep_id == (row.doc_id or 0) % len(texts) for row in rows)


def test_edge_case_rows(odd_docs):
    assert row_counts(
        find_exact_duplicates(odd_docs), "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 1, True),
            (4, 4, 3, True),
            (4, 4, 3, False),
            (None, 4, 3, False),
            (4, 4, 1, True),
            (None, None, 1, True),
            (-5, -5, 1, True),
            (6, 6, 1, True),
        ]
    )
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.schema == odd_docs.schema
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, 4, None, -5, 6]
    )


def test_filtering_by_key_shuffles_texts_once(settings, odd_docs):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df = materialize(select_keyed_texts(odd_docs).drop("text"))
    assert (
        physical_plan(filter_documents_by_key(odd_docs, keys_df, once=True)).count(
            "Exchange "
        )
        == 2
    )


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
