"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "text_hash",
        "row_no",
        "key",
        "Copy",
        "kept",
        "keep_id",
        "group_size",
        "fingerprint",
        "root",
    ),
    *(
        "recipe",
        "ids",
        "shard",
        "size",
        "spans",
        "label",
        "score",
        "content",
        "item_id",
        "a.b",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def random_words(count: int, seed: int, vocab_size: int = 5000) -> list[str]:
    """Generate ``count`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [_make_word(rng.randrange(vocab_size)) for _ in range(count)]


def random_text(count: int, seed: int, vocab_size: int = 5000) -> str:
    return " ".join(random_words(count, seed, vocab_size))


def edge_case_rows() -> list[tuple]:
    """Return null and empty texts, null and duplicate IDs, duplicate rows and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Twice  over"),
        (4, "Twice  over"),
        (4, "the same id with another text"),
        (None, "no id"),
        (None, "Twice over"),
        (-5, "naïve \N{GRINNING FACE} 漢字\N{NO-BREAK SPACE}text\x00\r\n"),
        (6, random_text(150_000, seed=6)),
    ]


def _make_word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze")
    return "".join(syllables[int(digit)] for digit in str(word_id))
