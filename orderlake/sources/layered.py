"""Merge-on-read tables with one current row per key, where each batch appends only its own rows."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import files, writers
from orderlake.sources.tables import truncate_folder

LAYERS_PER_MERGE = 4


class Layer(NamedTuple):
    """A directory holding the rows of batches ``first`` through ``last``."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class LayeredTable:
    """A table that stores batches as layers and merges them with ``resolve`` on read.

    ``resolve`` must give the same result whether or not some batches were already resolved. Newer
    layers are compacted into an older one only once their total size reaches its size, so there are
    few layers and write amplification is logarithmic. A layer becomes visible only when its commit
    marker is written, so the table stays readable after any failure.
    """

    spark: SparkSession
    path: str
    resolve: Callable[[DataFrame], DataFrame]

    def layers(self) -> list[Layer]:
        """Return the committed layers not superseded by compaction, oldest first."""
        committed_layers = []
        for marker in files.glob_paths(
            self.spark, f"{files.literal(self.path)}/layer-*/_batches-*"
        ):
            folder, _, batch_range = marker.rpartition("/_batches-")
            committed_layers.append(Layer(*map(int, batch_range.split("-")), folder))
        active_layers = []
        for layer in sorted(
            committed_layers, key=lambda layer: (layer.first, -layer.last)
        ):
            if not active_layers or layer.first > active_layers[-1].last:
                active_layers.append(layer)
        return active_layers

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        return max((layer.last for layer in self.layers()), default=-1)

    def unresolved(self) -> DataFrame:
        """Read all layers without resolving them. The latest batch is never compacted."""
        if not (layers := self.layers()):
            raise FileNotFoundError(f"no complete layer at {self.path}")
        return self._rows(layers)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.resolve(self.unresolved())

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless one with the same or a higher ID is already committed."""
        if batch_id > self.last_batch():
            self._merge_newest()
            self._write(df, batch_id, batch_id)

    def _merge_newest(self) -> None:
        layers = self.layers()
        sizes = [files.total_bytes(self.spark, layer.folder) for layer in layers]
        for start in range(len(layers) - LAYERS_PER_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                merged_df = self.resolve(self._rows(layers[start:]))
                self._write(merged_df, layers[start].first, layers[-1].last)
                for layer in layers[start:]:
                    truncate_folder(self.spark, layer.folder)
                return

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        used_names = {layer.folder.rpartition("/")[2] for layer in self.layers()}
        name = next(
            name for index in count() if (name := f"layer-{index}") not in used_names
        )
        writers.save(df, f"{self.path}/{name}", "overwrite", ())
        files.write_bytes(
            self.spark,
            f"{self.path}/{name}/_batches-{first_batch_id}-{last_batch_id}",
            b"",
        )

    def _rows(self, layers: list[Layer]) -> DataFrame:
        return self.spark.read.parquet(
            *[files.literal(layer.folder) for layer in layers]
        )
