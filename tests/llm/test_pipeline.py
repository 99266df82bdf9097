import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.checks import physical_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_bpe import library_ids
from tests.llm.test_quality import make_labels_df, make_junk_text

CLEAN_DOCS = {doc_id: random_text(60, doc_id) for doc_id in range(100, 140)} | {
    140: random_text(3000, 140)
}
BENCHMARK_ITEM = random_text(25, seed=0.5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write input tables with rows for each stage to remove, and return their directory."""
    junk_docs = {doc_id: make_junk_text(doc_id) for doc_id in range(200, 220)}
    injected_docs = {
        300: CLEAN_DOCS[100].replace(" ", " \n"),
        301: CLEAN_DOCS[140] + " appended",
        302: f"{random_text(30, 302)} {BENCHMARK_ITEM} {random_text(30, 303)}",
    }
    rows = [
        *(CLEAN_DOCS | junk_docs | injected_docs).items(),
        (101, CLEAN_DOCS[101]),
        (None, CLEAN_DOCS[102]),
        (1, None),
    ]
    label_rows = [
        *((n, 1) for n in range(100, 130)),
        *((n, 0) for n in range(200, 215)),
    ]
    tables = {
        "documents": with_clashing_columns(documents(spark, rows)),
        "labels": make_labels_df(spark, label_rows),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    root = tmp_path_factory.mktemp("pipeline")
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_only_clean_documents_are_encoded(spark, folder):
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert Counter(
        (row.doc_id, bytes(row.ids), row.decoded_sha256) for row in encoded
    ) == Counter(
        (doc_id, library_ids(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in CLEAN_DOCS.items()
    )


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids_by_stage = [[1, *range(200, 220)], [300, 101, None], [301], [302]]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.schema == docs.schema
        before, after = (Counter(map(tuple, df.collect())) for df in (docs, output_df))
        assert after <= before
        assert Counter(row[0] for row in (before - after).elements()) == Counter(
            removed_ids
        )
        docs = output_df


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name, stage
):
    dropped_count = {
        "quality_classifier": 3,
        "exact_dedup": 3,
        "simhash_near_dedup": 4,
    }.get(name, 0)
    assert (
        stage(spark, odd_docs, folder).count() == len(edge_case_rows()) - dropped_count
    )
    assert stage(spark, no_docs, folder).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.decontaminate]
)
def test_filtering_stages_do_not_shuffle_or_join_texts(spark, folder, odd_docs, stage):
    assert "Exchange" not in physical_plan(stage(spark, odd_docs, folder))
