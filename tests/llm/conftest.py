import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return the sample documents as a mapping of ID to text, sorted by ID."""
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with extra columns that collide with internal column names."""
    path = str(tmp_path_factory.mktemp("odd-corpus") / "documents.parquet")
    with_clashing_columns(documents(spark, edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty-corpus") / "documents.parquet")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)
