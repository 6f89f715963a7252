"""Hash sharding with a fixed number of virtual slots.

Each record is hashed to a slot that never changes. Only the small slot-to-shard map does: rebalancing updates as few
entries as needed and saves the result as a new version, so most records stay in their shard and older layouts remain
reproducible. Data partitioned by slot is never rewritten, because a shard is just a list of partition directories.

Records are processed only with built-in Spark functions. One row per slot is collected to the driver.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.llm.rows import wrap_rows, unwrap_with_results
from marketlake.sources.files import Location

NUM_VIRTUAL_SLOTS = 4096
IDENTITY_COLUMNS = ("doc_id", "text_crc32")


class ShardMap(NamedTuple):
    """A versioned slot-to-shard map, where ``shard_of[s]`` is the shard of virtual slot ``s``."""

    version: int
    shard_of: tuple[int, ...]


def _array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


@dataclass(frozen=True)
class ShardMapStore:
    """An append-only store of shard map versions, each saved as a Parquet table under ``folder``."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        names = Location(self.spark, self.folder).names()
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def read(self, version: int) -> ShardMap:
        entries = sorted(
            self.spark.read.parquet(f"{self.folder}/version={version}").collect()
        )
        return ShardMap(version, tuple(entry.shard for entry in entries))

    def latest(self) -> ShardMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(self, shard_map: ShardMap) -> None:
        """Write a new version atomically, so readers never see a partial map."""
        folder = Location(self.spark, self.folder)
        if shard_map.version in self.versions():
            raise FileExistsError(
                f"{self.folder} already has version {shard_map.version}"
            )
        entries = F.posexplode(
            _array_literal(shard_map.shard_of).cast("array<int>")
        ).alias("virtual_slot", "shard")
        with folder.new_folder_for_block() as staging_dir:
            self.spark.range(0, 1, 1, 1).select(entries).write.parquet(
                (staging_dir / "map").path
            )
            (staging_dir / "map").move_to(folder / f"version={shard_map.version}")


def balance_slots(
    slot_loads: Sequence[int],
    num_shards: int,
    previous: Sequence[int] = (),
    tolerance: float = 0.01,
) -> tuple[int, ...]:
    """Assign each slot to a shard, keeping shard loads within ``tolerance`` of their mean where possible.

    Slots keep their ``previous`` shard if it still exists. Unassigned slots go to the least loaded shard, largest
    first, or round-robin if they are empty. Slots are then moved one at a time from the most loaded shard to the least
    loaded until the loads are balanced or no move helps.
    """
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    for slot, shard in enumerate(previous):
        if shard < num_shards:
            slots_by_shard[shard].add(slot)
    shard_loads = [sum(slot_loads[slot] for slot in slots) for slots in slots_by_shard]

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        shard_loads[shard] += slot_loads[slot]

    for slot in sorted(
        set(range(len(slot_loads))).difference(*slots_by_shard),
        key=lambda slot: (-slot_loads[slot], slot),
    ):
        assign_slot(
            slot,
            (
                shard_loads.index(min(shard_loads))
                if slot_loads[slot]
                else slot % num_shards
            ),
        )

    mean = sum(slot_loads) / num_shards
    source_shards = list(range(num_shards))
    while source_shards:
        source, target = max(
            source_shards, key=shard_loads.__getitem__
        ), shard_loads.index(min(shard_loads))
        if (
            max(shard_loads[source] - mean, mean - shard_loads[target])
            <= tolerance * mean
        ):
            break
        gap = shard_loads[source] - shard_loads[target]
        ideal_load = (
            min(shard_loads[source] - mean, mean - shard_loads[target])
            if shard_loads[source] > mean
            else gap / 2
        )
        candidates = [
            (abs(slot_loads[slot] - ideal_load), slot)
            for slot in slots_by_shard[source]
            if 0 < slot_loads[slot] < gap
        ]
        if candidates:
            _, slot = min(candidates)
            slots_by_shard[source].remove(slot)
            shard_loads[source] -= slot_loads[slot]
            assign_slot(slot, target)
        else:
            source_shards.remove(source)
    return tuple(
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard, slots in enumerate(slots_by_shard)
            for slot in slots
        )
    )


def with_size_and_checksum(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 byte length plus one for a separator) and ``text_crc32``. Null text is treated as empty."""
    content = F.coalesce(named(text_col), F.lit("")).cast("binary")
    wrapped = wrap_rows(
        docs, size=F.octet_length(content).cast("long") + 1, text_crc32=F.crc32(content)
    )
    return unwrap_with_results(wrapped, "size", "text_crc32")


def _assign_slots(
    records: DataFrame, slots: int, key_cols: Sequence[str], **extra_cols: Column
) -> DataFrame:
    key_hash = F.xxhash64(*map(named, key_cols))
    return wrap_rows(
        records,
        key=key_hash,
        virtual_slot=F.pmod(key_hash, F.lit(slots)).cast("int"),
        **extra_cols,
    )


def _aggregate_by_slot(df: DataFrame, agg_expr: Column) -> Mapping[int, int]:
    return dict(df.groupBy("virtual_slot").agg(agg_expr).collect())


def rebalance(
    records: DataFrame,
    store: ShardMapStore,
    num_shards: int,
    key_cols: Sequence[str] = IDENTITY_COLUMNS,
    size_col: str = "size",
    slots: int = NUM_VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> ShardMap:
    """Return a map that balances total ``size_col`` across ``num_shards`` shards, saving a new version if it changed.

    ``slots`` applies only to the first version. Null sizes count as 0, and an empty input gets evenly assigned slots.
    """
    current_map = store.latest() or ShardMap(0, ())
    slots = len(current_map.shard_of) or slots
    if not 1 <= num_shards <= slots:
        raise ValueError(f"shards must be from 1 to {slots}")
    loads = _aggregate_by_slot(
        _assign_slots(records, slots, key_cols, size=named(size_col)), F.sum("size")
    )
    shard_of = balance_slots(
        [loads.get(slot) or 0 for slot in range(slots)],
        num_shards,
        current_map.shard_of,
        tolerance,
    )
    if shard_of == current_map.shard_of:
        return current_map
    new_map = ShardMap(current_map.version + 1, shard_of)
    store.add(new_map)
    return new_map


def assign_shards(
    records: DataFrame, shard_map: ShardMap, key_cols: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (0-based within the shard) and ``map_version`` to ``records``.

    A shard's slots are laid out consecutively, so rows are numbered per slot and no task sorts a whole shard.
    Null keys are treated like any other value. Rows with equal keys share a slot and get adjacent positions, while
    duplicate texts with different ids are spread across slots; use :func:`marketlake.llm.rows.with_duplicate_index`
    to distinguish duplicate rows too. Existing columns with the same names are overwritten.
    """
    with_slots = _assign_slots(records, len(shard_map.shard_of), key_cols)
    slot_counts = _aggregate_by_slot(with_slots, F.count("*"))
    shard_counts = dict.fromkeys(shard_map.shard_of, 0)
    offsets = []
    for slot, shard in enumerate(shard_map.shard_of):
        offsets.append(shard_counts[shard])
        shard_counts[shard] += slot_counts.get(slot, 0)

    slot = F.col("virtual_slot")
    with_shards = with_slots.withColumns(
        {
            "shard": _array_literal(shard_map.shard_of)[slot].cast("int"),
            "position": _array_literal(offsets)[slot]
            + F.row_number().over(Window.partitionBy(slot).orderBy("key"))
            - 1,
            "map_version": F.lit(shard_map.version),
        }
    )
    return unwrap_with_results(
        with_shards, "virtual_slot", "shard", "position", "map_version"
    )


def append_to_slots(
    records: DataFrame,
    shard_map: ShardMap,
    path: str,
    key_cols: Sequence[str] = IDENTITY_COLUMNS,
) -> None:
    """Append ``records`` to the Parquet table at ``path``, partitioned by ``virtual_slot``.

    The layout is the same for every map version. Rows are shuffled once, and skewed slots are split across tasks.
    All rows are written, including nulls and duplicates, and an empty input adds no files. An existing
    ``virtual_slot`` column is overwritten.
    """
    with_slots = unwrap_with_results(
        _assign_slots(records, len(shard_map.shard_of), key_cols), "virtual_slot"
    )
    with_slots.hint("rebalance", "virtual_slot").write.parquet(
        path, "append", "virtual_slot"
    )


def read_shard(records: DataFrame, shard_map: ShardMap, shard: int) -> DataFrame:
    """Read one shard of a table written by :func:`append_to_slots`, using partition pruning to skip other slots."""
    slots = [
        slot
        for slot, assigned_shard in enumerate(shard_map.shard_of)
        if assigned_shard == shard
    ]
    return records.filter(F.col("virtual_slot").isin(slots))


def find_moved_records(
    records: DataFrame, old_map: ShardMap, new_map: ShardMap
) -> DataFrame:
    """Return the stored ``records`` whose shard differs between two map versions, with ``from_shard`` and ``to_shard``.

    These are the only records that nodes holding shard replicas need to exchange. Only partitions of reassigned slots
    are read. Existing columns with the same names are overwritten.
    """
    moved_slots = [
        slot
        for slot, (old, new) in enumerate(
            zip(old_map.shard_of, new_map.shard_of, strict=True)
        )
        if old != new
    ]
    slot = F.col("virtual_slot")
    old_shard, new_shard = (
        _array_literal(shard_map.shard_of)[slot].cast("int")
        for shard_map in (old_map, new_map)
    )
    moved_records = wrap_rows(
        records.filter(slot.isin(moved_slots)), from_shard=old_shard, to_shard=new_shard
    )
    return unwrap_with_results(moved_records, "from_shard", "to_shard")
