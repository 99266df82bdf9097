import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm.quality import CoTrainingConfig, drop_low_quality, score_quality
from orderlake.llm.queries import quality_scores
from orderlake.sources.readers import read_table
from tests.checks import row_counts
from tests.llm.corpora import documents, random_text, random_words


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def make_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in random_words(60, seed))


def test_accuracy_on_held_out_labels(spark, test_data):
    docs, labels = (
        read_table(spark, f"{test_data}/sf0.01", n) for n in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    scores = score_quality(docs, labels.filter(~is_held_out))
    held_out_rows = scores.join(labels.filter(is_held_out), "doc_id").collect()
    confusion = Counter((row.quality, row.kept) for row in held_out_rows)
    assert confusion[1, True] >= 0.98 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.85 * (confusion[0, False] + confusion[0, True]) > 0
    assert (
        sum((row.score - row.quality) ** 2 for row in held_out_rows)
        / len(held_out_rows)
        < 0.03
    )


def test_every_corpus_document_is_scored(spark, corpus_dir, corpus):
    scores = quality_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in scores) == list(corpus)
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scores)


def test_co_training_detects_spam_type_missing_from_labels(spark):
    def make_spam_text(seed: int) -> str:
        """Generate keyword-stuffed spam that differs from prose only in its most frequent words."""
        words = random_words(200, seed) + ["casino", "jackpot", "bonuses"] * 4
        random.Random(seed).shuffle(words)
        return " ".join(words)

    def make_clean_text(seed: int) -> str:
        return " ".join(
            [random_text(200, seed), *["therefore", "between", "another"] * 4]
        )

    rows = [
        *((n, make_clean_text(n), "library") for n in range(300)),
        *((n, make_junk_text(n), "spam") for n in range(300, 340)),
        *((n, make_spam_text(n), "spam") for n in range(340, 640)),
        (999, make_spam_text(999), "unknown"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)
    docs = docs.withColumn("text", F.rpad("text", 3000, " "))
    labels = make_labels_df(spark, ((n, int(n < 300)) for n in range(260, 340)))

    def get_kept_ids(exchanges: int) -> set[int]:
        scores = score_quality(
            docs, labels, training=CoTrainingConfig(exchanges=exchanges)
        )
        return {row.doc_id for row in scores.filter("kept").collect()}

    assert 999 in get_kept_ids(exchanges=0)
    assert get_kept_ids(exchanges=2) == set(range(300))


def test_scores_do_not_depend_on_partitioning(spark):
    rows = [
        (n, make_junk_text(n) if n % 4 == 0 else random_text(60, n)) for n in range(80)
    ]
    labels = make_labels_df(spark, ((n, int(n % 4 > 0)) for n in range(40)))
    config = CoTrainingConfig(exchanges=1, calibration_rows=25)
    scores = [
        row_counts(score_quality(documents(spark, rows, n), labels, 0.5, config))
        for n in (1, 5)
    ]
    assert scores[0] == scores[1]


def test_edge_case_rows_and_labels(spark, odd_docs):
    examples = [
        (n, make_junk_text(n) if n % 2 else random_text(60, n)) for n in range(100, 140)
    ]
    docs = odd_docs.unionByName(documents(spark, examples), allowMissingColumns=True)
    docs = docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": -F.col("doc_id")}
    )
    edge_case_labels = [(None, 0), (6, None), (6, 7), (101, 1), (1, 1), (5000, 0)]
    labels = make_labels_df(
        spark, [*((n, 1 - n % 2) for n, _ in examples), *edge_case_labels]
    )

    scores = score_quality(docs, labels).collect()
    assert len(scores) == docs.count()
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.schema == docs.schema
    kept_ids = Counter(row.doc_id for row in filtered_df.collect())
    assert kept_ids == Counter(row.doc_id for row in scores if row.kept)
    assert {6, *range(100, 140, 2)} <= set(kept_ids) and not set(
        range(101, 140, 2)
    ) & set(kept_ids)


@pytest.mark.parametrize("known", [[], [(6, 0)]])
def test_keeps_all_non_blank_texts_when_a_label_class_is_missing(
    spark, odd_docs, known
):
    scores = row_counts(
        score_quality(odd_docs, make_labels_df(spark, known)), "score", "kept"
    )
    assert scores == {(None, True): 7, (None, False): 3}


def test_empty_input(spark, no_docs):
    assert score_quality(no_docs, make_labels_df(spark, [(1, 0), (2, 1)])).isEmpty()
