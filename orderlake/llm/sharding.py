"""Partition documents into size-balanced shards using fixed virtual slots.

Each record hashes to a slot that never changes, and a small stored map assigns slots to shards.
Rebalancing publishes a new version of that map, so only reassigned slots have to be copied and
older versions still describe older output. Records are processed only by built-in Spark functions.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.corpus import text_bytes
from orderlake.sources import writers
from orderlake.sources.tables import SnapshotTable

NUM_SLOTS = 4096
BALANCE_TOLERANCE = 0.001


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from a fixed number of virtual ``slots`` to shards.

    Each version has one row per ``virtual_slot`` with its ``shard`` and its size in ``bytes`` at
    the time. Only these per-slot rows are ever collected or broadcast.
    """

    table: SnapshotTable
    slots: int = NUM_SLOTS

    def with_slots(self, docs: DataFrame) -> DataFrame:
        """Add each record's ``virtual_slot`` and ``size`` (text length in UTF-8 bytes plus one).

        The id and text are hashed together, so neither duplicate texts nor null ids cause skew.
        Duplicate rows share a slot. Null text is treated as empty. As in the other sharding steps,
        existing columns with the output names are overwritten and all others are preserved.
        """
        slot = F.pmod(
            F.xxhash64(F.col("doc_id").cast("long"), text_bytes()), F.lit(self.slots)
        )
        size = F.octet_length(text_bytes()).cast("long") + 1
        return docs.withColumns({"virtual_slot": slot.cast("int"), "size": size})

    def rebalance(
        self, slotted_docs: DataFrame, shards: int, tolerance: float = BALANCE_TOLERANCE
    ) -> int:
        """Rebalance the latest map for these records and shard count, and return the new version.

        Slots are reassigned until shard sizes differ by at most ``tolerance`` times their mean, or
        until no move narrows the gap, which can happen with a single very long text. Empty input
        produces an even map.
        """
        if not 1 <= shards <= self.slots:
            raise ValueError(f"shards must be from 1 to {self.slots}; got {shards}")
        bytes_by_slot = dict(slotted_docs.groupBy("virtual_slot").sum("size").collect())
        slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(self.slots)]
        assignments = [slot % shards for slot in range(self.slots)]
        if self.table.versions():
            assignments = [row.shard for row in sorted(self.table.read().collect())]
        if len(assignments) != self.slots:
            raise ValueError(
                f"the stored map has {len(assignments)} slots, not {self.slots}"
            )

        assignments = rebalance_slots(slot_sizes, assignments, shards, tolerance)
        entries = F.from_json(
            F.lit(json.dumps(list(zip(assignments, slot_sizes)))), "array<array<long>>"
        )
        rows = self.table.spark.range(0, 1, 1, 1).select(F.posexplode(entries))
        self.table.publish(
            rows.selectExpr(
                "pos AS virtual_slot", "int(col[0]) AS shard", "col[1] AS bytes"
            )
        )
        return self.table.versions()[-1]

    def with_shards(
        self, slotted_docs: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Add ``shard`` from a map version (default: latest), broadcasting it to avoid a shuffle."""
        assignments = F.broadcast(self._read(version).select("virtual_slot", "shard"))
        return slotted_docs.drop("shard").join(assignments, "virtual_slot")

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return the slots reassigned between two versions, with ``old_shard`` and ``shard``."""
        old_assignments = self._read(old_version).select(
            "virtual_slot", F.col("shard").alias("old_shard")
        )
        return (
            self._read(new_version)
            .join(old_assignments, "virtual_slot")
            .filter("shard != old_shard")
        )

    def write_shards(
        self, docs: DataFrame, path: str, version: int | None = None
    ) -> None:
        """Write the documents to a new Parquet directory, partitioned by shard."""
        sharded_docs = self.with_shards(self.with_slots(docs), version)
        writers.save(sharded_docs, path, "errorifexists", ["shard"])

    def _read(self, version: int | None) -> DataFrame:
        return self.table.read() if version is None else self.table.read(version)


def with_positions(sharded_docs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each record's gapless, zero-based ``position`` in its shard, by slot then ``order_by``.

    Records are numbered per slot, so no task sorts a whole shard. Ties get adjacent positions.
    """
    shard_window = Window.partitionBy("shard").orderBy("virtual_slot")
    counts = sharded_docs.groupBy("shard", "virtual_slot").count()
    offset = (F.sum("count").over(shard_window) - F.col("count")).alias("position")
    offsets = F.broadcast(counts.select("virtual_slot", offset))
    row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy(*order_by)
    )
    docs_with_offsets = sharded_docs.drop("position").join(offsets, "virtual_slot")
    return docs_with_offsets.withColumn("position", F.col("position") + row_number - 1)


def rebalance_slots(
    slot_sizes: Sequence[int],
    assignments: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Reassign slots of removed shards to the least loaded ones, then greedily balance the loads."""
    loads = [0] * num_shards
    shard_slots = [[] for _ in range(num_shards)]

    def assign_slot(entry: tuple[int, int], shard: int) -> None:
        insort(shard_slots[shard], entry)
        loads[shard] += entry[0]

    def find_least_loaded() -> int:
        return min(
            range(num_shards), key=lambda shard: (loads[shard], len(shard_slots[shard]))
        )

    def find_best_move(target: int) -> tuple[int, int] | None:
        """Return the most loaded shard that can narrow its gap to ``target``, and its best entry's index."""
        for source in sorted(range(num_shards), key=loads.__getitem__, reverse=True):
            gap, candidates = loads[source] - loads[target], shard_slots[source]
            if gap <= tolerance * mean_load:
                break
            ideal_size = min(
                abs(loads[source] - mean_load), mean_load - loads[target], gap / 2
            )
            insertion_point = bisect_left(candidates, (ideal_size,))
            nearest = [
                idx
                for idx in (insertion_point - 1, insertion_point)
                if 0 <= idx < len(candidates)
            ]
            if eligible := [idx for idx in nearest if 0 < candidates[idx][0] < gap]:
                return source, min(
                    eligible, key=lambda idx: abs(candidates[idx][0] - ideal_size)
                )
        return None

    mean_load = sum(slot_sizes) / num_shards
    largest_first = sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot])
    for slot in sorted(largest_first, key=lambda slot: assignments[slot] >= num_shards):
        assign_slot(
            (slot_sizes[slot], slot),
            (
                assignments[slot]
                if assignments[slot] < num_shards
                else find_least_loaded()
            ),
        )
    while move := find_best_move(target := find_least_loaded()):
        source, idx = move
        loads[source] -= shard_slots[source][idx][0]
        assign_slot(shard_slots[source].pop(idx), target)
    shard_by_slot = {
        slot: shard for shard, entries in enumerate(shard_slots) for _, slot in entries
    }
    return [shard_by_slot[slot] for slot in range(len(slot_sizes))]
