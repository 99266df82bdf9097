"""Store a corpus as a single sequence of token ids, with one wavelet matrix per shard.

Each shard is one zstandard-compressed Parquet file with a single row: the matrix's bit planes and
the ids and lengths of its documents. A small index records each shard's start position in the
sequence. Spark writes and commits the files, so a retried task leaves no duplicate output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import Columns, map_partitions
from orderlake.llm.corpus import select_keyed_texts
from orderlake.llm.library_encoder import LibraryEncoder
from orderlake.llm.pieces import TOKEN_ID_DTYPE, to_binary_array, flatten_binary
from orderlake.llm.wavelet import WaveletMatrix
from orderlake.operators.ranking import with_preceding_sum
from orderlake.sources import files
from orderlake.sources.writers import parquet_writer

SHARD_TOKENS = 1 << 22

_SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards and their index. Positions are zero-based across all shards."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Encode the documents with the tokenizers library and write them in ascending id order.

        Every row is stored, including duplicates, and terminated with ``end_id``; a null or empty
        text is stored as ``end_id`` alone. Null ids sort last, and equal ids are ordered by text
        hash. No other column is read. A shard ends after the document that reaches
        ``shard_tokens``, so long documents are never split. See :class:`LibraryEncoder` for
        ``by_word``. The directory must not already contain a store.
        """
        encoder = self.spark.sparkContext.broadcast(
            LibraryEncoder(tokenizer_file, by_word)
        )
        sort_cols = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
        sorted_docs = (
            select_keyed_texts(docs)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            first_shard = TaskContext.get().partitionId() << 32
            encoded = chain.from_iterable(
                zip(batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"]))
                for batch in batches
            )
            for shard, documents in enumerate(
                _pack_shards(encoded, shard_tokens), first_shard
            ):
                yield _build_shard_row(shard, documents, end_id)

        shards = map_partitions(sorted_docs, build_shards, _SHARD_SCHEMA)
        parquet_writer(shards, f"{self.path}/shards", ()).options(
            **_WRITE_OPTIONS
        ).save()
        shard_sizes = self._shards().select("shard", "n_tokens")
        index = with_preceding_sum(
            shard_sizes, [], ["shard"], F.col("n_tokens"), "shard_start"
        )
        parquet_writer(index.hint("rebalance"), f"{self.path}/index", ()).save()

    def documents(self) -> DataFrame:
        """Return every stored document: ``doc_id``, binary ``ids``, ``shard`` and ``offset``."""
        return self._ask(
            _read_documents, "doc_id long, ids binary, shard long, offset long"
        )

    def with_positions(self, rows: DataFrame, name: str = "position") -> DataFrame:
        """Replace ``shard`` and ``offset`` with the global position in the token sequence."""
        shard_starts = self._index().select("shard", "shard_start")
        positioned = rows.join(shard_starts, "shard").withColumn(
            name, F.col("shard_start") + F.col("offset")
        )
        return positioned.drop("shard", "shard_start", "offset")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each requested ``token`` id."""
        count_tokens = partial(_count_tokens, tokens=sorted(set(tokens)))
        shard_counts = self._ask(count_tokens, "token long, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, in-document ``index`` and ``position`` of each occurrence."""
        schema = "doc_id long, index long, shard long, offset long"
        return self.with_positions(
            self._ask(partial(_find_occurrences, token=token), schema)
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each in-range ``position``, decoding only the relevant shards."""
        start = F.col("shard_start")
        requested = F.lit(sorted(set(positions))).cast("array<long>")
        in_shard = F.filter(
            requested, lambda pos: (pos >= start) & (pos < start + F.col("n_tokens"))
        )
        offsets = F.transform(in_shard, lambda pos: pos - start).alias("offsets")
        # Collects at most one row per requested position.
        offsets_by_shard = dict(
            self._index().select("shard", offsets).filter("size(offsets) > 0").collect()
        )
        shards = self._shards().filter(F.col("shard").isin(list(offsets_by_shard)))
        schema = "token long, shard long, offset long"
        return self.with_positions(
            self._ask(partial(_tokens, offsets=offsets_by_shard), schema, shards)
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(
            files.literal(f"{self.path}/shards")
        )

    def _index(self) -> DataFrame:
        return self.spark.read.parquet(files.literal(f"{self.path}/index"))

    def _ask(self, query_fn, schema: str, shards: DataFrame | None = None) -> DataFrame:
        """Apply ``query_fn``, which yields batches of result columns, to each shard."""

        def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                matrix = WaveletMatrix.from_bytes(row["planes"], row["n_tokens"])
                doc_ids = pa.array(row["doc_ids"], pa.int64())
                offsets = np.cumsum([0, *row["lengths"]])
                yield from query_fn(_Shard(row["shard"], doc_ids, offsets, matrix))

        return map_partitions(
            self._shards() if shards is None else shards, query_partition, schema
        )


@dataclass(frozen=True)
class _Shard:
    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def located(self, offsets: np.ndarray) -> Columns:
        return np.full(len(offsets), self.number), offsets


def _pack_shards(
    documents: Iterator[tuple[int, bytes]], shard_tokens: int
) -> Iterator[list]:
    shard, token_count = [], 0
    for doc_id, token_ids in documents:
        shard.append((doc_id, token_ids))
        token_count += len(token_ids) // TOKEN_ID_DTYPE.itemsize + 1
        if token_count >= shard_tokens:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _build_shard_row(
    shard: int, documents: list[tuple[int, bytes]], end_id: int
) -> Columns:
    doc_ids, encoded = zip(*documents)
    data, offsets = flatten_binary(pa.array(encoded, pa.binary()))
    offsets = offsets // TOKEN_ID_DTYPE.itemsize
    matrix = WaveletMatrix.of(np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id))
    lengths = np.diff(offsets).astype(np.int64) + 1
    return [shard], [matrix.length], [doc_ids], [lengths], [matrix.to_bytes()]


def _read_documents(shard: _Shard) -> Iterator[Columns]:
    token_ids = to_binary_array(
        shard.matrix.to_array().astype(TOKEN_ID_DTYPE), shard.offsets
    )
    yield shard.doc_ids, token_ids, *shard.located(shard.offsets[:-1])


def _count_tokens(shard: _Shard, tokens: list[int]) -> Iterator[Columns]:
    yield tokens, [shard.matrix.count(token) for token in tokens]


def _find_occurrences(shard: _Shard, token: int) -> Iterator[Columns]:
    for match_offsets in shard.matrix.occurrences(token):
        doc_idx = shard.offsets.searchsorted(match_offsets, "right") - 1
        yield shard.doc_ids.take(doc_idx), match_offsets - shard.offsets[
            doc_idx
        ], *shard.located(match_offsets)


def _tokens(shard: _Shard, offsets: dict[int, list[int]]) -> Iterator[Columns]:
    requested_offsets = np.array(offsets[shard.number])
    yield shard.matrix.access(requested_offsets), *shard.located(requested_offsets)
