"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to slots, and a small, versioned map assigns each slot to a shard. The map is updated to add or
remove shards, or to rebalance as the corpus grows. Only records in reassigned slots move, along with any group
that has grown larger than the mean shard size.

Each record has a ``group`` key that co-locates related records, a ``member`` id within the group, and a ``size``.
"""

import json
from bisect import bisect_left, insort
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch.llm.documents import text_bytes
from spendmatch.operators.skew import with_running_totals
from spendmatch.sources.folders import Location

VIRTUAL_SLOTS = 4096
# Bytes per record in addition to its text, such as a length prefix.
RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping. Oversized groups are listed in ``split_groups`` and salted by member."""

    version: int
    shards: int
    owners: list[int]
    split_groups: list[int]

    def virtual_slot(self) -> Column:
        salt = F.when(F.col("group").isin(self.split_groups), F.col("member"))
        return F.pmod(F.xxhash64("group", salt), len(self.owners)).cast("int")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish this version, retaining earlier ones. Fails if the version already exists."""
        Location(spark, folder).publish(
            f"v{self.version:06d}.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load the given version, defaulting to the latest."""
        location = Location(spark, folder)
        location.require()
        filename = location.names()[-1] if version is None else f"v{version:06d}.json"
        return cls(**json.loads((location / filename).read_text()))


def to_document_records(docs: DataFrame, *payload_cols: Column | str) -> DataFrame:
    """Convert documents to sharding records, with ``payload_cols`` (default: all columns) in the ``row`` struct.

    Identical texts form a group, as do null and empty texts, and ``doc_id`` is the member id. Rows with the same
    text and id therefore always share a shard. The size is the uncapped UTF-8 byte length plus ``RECORD_OVERHEAD``.
    """
    return docs.select(
        F.xxhash64(text_bytes()).alias("group"),
        F.col("doc_id").alias("member"),
        (F.length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.struct(*payload_cols or "*").alias("row"),
    )


def _collect_slot_sizes(records: DataFrame, slot_map: SlotMap) -> list[int]:
    """Return each slot's size in bytes. Only one total per slot is collected to the driver."""
    sizes = dict(records.groupBy(slot_map.virtual_slot()).agg(F.sum("size")).collect())
    return [sizes.get(slot) or 0 for slot in range(len(slot_map.owners))]


def _find_oversized_groups(records: DataFrame, num_shards: int) -> set[int]:
    """Return the groups larger than the mean shard size. There are always fewer than ``num_shards`` of them."""
    total_size = records.agg(F.sum("size")).first()[0] or 0
    oversized = (
        records.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > total_size // num_shards)
    )
    return {group for group, _ in oversized.collect()}


def balance_slots(
    owners: list[int], sizes: list[int], num_shards: int, tolerance: float
) -> list[int]:
    """Return a size-balanced slot-to-shard assignment that moves few slots.

    Slots without a valid owner are assigned, largest first, to the least-loaded shard. Slots then move from more
    loaded shards to the least-loaded one while that narrows a gap of more than ``tolerance`` times the mean load.
    """
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign_slot(shard: int, size: int, slot: int) -> None:
        insort(shard_slots[shard], (size, slot))
        loads[shard] += size

    def find_least_loaded_shard() -> int:
        return min(
            range(num_shards), key=lambda shard: (loads[shard], len(shard_slots[shard]))
        )

    def try_move_slot() -> bool:
        target = find_least_loaded_shard()
        for source in sorted(range(num_shards), key=lambda shard: -loads[shard]):
            gap = loads[source] - loads[target]
            mid = bisect_left(shard_slots[source], (gap // 2,))
            candidates = [
                entry
                for entry in shard_slots[source][max(mid - 1, 0) : mid + 1]
                if 0 < entry[0] < gap
            ]
            if candidates and gap * num_shards > tolerance * sum(loads):
                shard_slots[source].remove(candidates[0])
                loads[source] -= candidates[0][0]
                assign_slot(target, *candidates[0])
                return True
        return False

    for slot in sorted(
        range(len(owners)),
        key=lambda slot: (not 0 <= owners[slot] < num_shards, -sizes[slot]),
    ):
        if 0 <= owners[slot] < num_shards:
            assign_slot(owners[slot], sizes[slot], slot)
        else:
            assign_slot(
                find_least_loaded_shard() if sizes[slot] else slot % num_shards,
                sizes[slot],
                slot,
            )
    while try_move_slot():
        pass
    return [
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard in range(num_shards)
            for _, slot in shard_slots[shard]
        )
    ]


def rebalance(
    records: DataFrame,
    slot_map: SlotMap,
    num_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next slot map version, rebalanced for the current records and resized to ``num_shards`` if given.

    Any group that now exceeds the mean shard size is split, and remains split in all later versions.
    """
    num_shards = slot_map.shards if num_shards is None else num_shards
    if not 0 < num_shards <= len(slot_map.owners):
        raise ValueError(
            f"{len(slot_map.owners)} slots cannot serve {num_shards} shards"
        )
    slot_map = replace(
        slot_map,
        split_groups=sorted(
            _find_oversized_groups(records, num_shards).union(slot_map.split_groups)
        ),
    )
    owners = balance_slots(
        slot_map.owners, _collect_slot_sizes(records, slot_map), num_shards, tolerance
    )
    return replace(
        slot_map, version=slot_map.version + 1, shards=num_shards, owners=owners
    )


def plan_shards(
    records: DataFrame, num_shards: int, virtual_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Build the initial slot map (version 1)."""
    return rebalance(records, SlotMap(0, num_shards, [-1] * virtual_slots, []))


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``virtual_slot`` and ``shard`` without a shuffle. Empty input returns no rows."""
    owners = F.from_json(F.lit(json.dumps(slot_map.owners)), "array<int>")
    records_with_slot = records.withColumn("virtual_slot", slot_map.virtual_slot())
    return records_with_slot.withColumn("shard", owners[F.col("virtual_slot")])


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records that ``new_map`` reassigns from ``old_shard`` to a different ``shard``, without a shuffle."""
    old_assignments = assign_shards(records, old_map).withColumnRenamed(
        "shard", "old_shard"
    )
    return assign_shards(old_assignments, new_map).filter(
        F.col("shard") != F.col("old_shard")
    )


def add_shard_positions(assigned: DataFrame) -> DataFrame:
    """Add each record's zero-based, gapless ``position`` in its shard. Duplicate rows get consecutive positions."""
    sort_cols = ["virtual_slot", "group", "member"]
    numbered = with_running_totals(
        assigned, group_by=["shard"], order_by=sort_cols, records=F.lit(1)
    )
    return numbered.select(
        *assigned.columns, (F.col("records_so_far") - 1).alias("position")
    )


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write each record's ``row`` as Parquet to the new directory ``path``, partitioned as ``shard=<n>``.

    Underscores are appended to the partition column name if it collides with a data column. Multiple tasks can
    write to one shard, so shard size is not limited by the capacity of a single task.
    """
    sort_cols = ["shard", "virtual_slot", "group", "member"]
    partition_col = "shard"
    while partition_col in map(str.lower, records.select("row.*").columns):
        partition_col += "_"
    sorted_records = (
        assign_shards(records, slot_map)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_records.select(
        "row.*", F.col("shard").alias(partition_col)
    ).write.partitionBy(partition_col).parquet(path)
