"""Shards of near-equal size through fixed virtual slots.

Every record hashes into one of a fixed number of slots; the slots' bytes are
summed, and a small map says which shard each slot belongs to.  Only that map
changes when shards are added or rebalanced, so a change moves whole slots and
leaves all other records where they are.  Maps are kept as numbered versions.

The map has one row per slot whatever the data size, so it is planned on the
driver and broadcast.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.sources.staging import stage

SLOTS = 8192


@dataclass
class SlotMap:
    """Slot -> shard, with the version it was made as."""

    shards: int
    owner: dict[int, int] = field(default_factory=dict)
    version: int = 1

    @classmethod
    def plan(cls, slot_bytes: dict[int, int], shards: int) -> "SlotMap":
        """Largest slots first, each to the shard with the fewest bytes so far."""
        if shards < 1:
            raise ValueError("at least one shard is needed")
        heap = [(0, s) for s in range(shards)]
        owner = {}
        for slot, size in sorted(slot_bytes.items(), key=lambda x: (-x[1], x[0])):
            total, shard = heapq.heappop(heap)
            owner[slot] = shard
            heapq.heappush(heap, (total + size, shard))
        return cls(shards, owner)

    def rebalanced(self, slot_bytes: dict[int, int], shards: int | None = None) -> "SlotMap":
        """The next version for new sizes or more shards, moving few slots.

        New slots go to the emptiest shard.  Then slots move from the fullest to
        the emptiest shard while that narrows the gap.
        """
        shards = shards or self.shards
        if shards < self.shards:
            raise ValueError("shards can be added, not removed")
        owner = dict(self.owner)
        total = [0] * shards
        for slot, shard in owner.items():
            total[shard] += slot_bytes.get(slot, 0)
        for slot in sorted(set(slot_bytes) - set(owner), key=lambda s: (-slot_bytes[s], s)):
            owner[slot] = total.index(min(total))
            total[owner[slot]] += slot_bytes[slot]
        held = [sorted((slot_bytes.get(s, 0), s) for s, o in owner.items() if o == shard)
                for shard in range(shards)]
        while True:
            full, low = total.index(max(total)), total.index(min(total))
            gap = total[full] - total[low]
            # The largest slot that at most closes the gap half way.
            fitting = [x for x in held[full] if 0 < x[0] <= gap // 2]
            if not fitting:
                return SlotMap(shards, owner, self.version + 1)
            move = fitting[-1]
            held[full].remove(move)
            held[low] = sorted([*held[low], move])
            owner[move[1]] = low
            total[full] -= move[0]
            total[low] += move[0]

    def frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.version, self.shards, slot, shard) for slot, shard in self.owner.items()],
            "version int, shards int, virtual_slot int, shard int")

    def save(self, spark, folder: str) -> None:
        """Add this version to the maps kept in ``folder``."""
        self.frame(spark).coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(cls, spark, folder: str, version: int) -> "SlotMap":
        rows = spark.read.parquet(f"{folder}/version={version}").collect()
        return cls(rows[0]["shards"], {r["virtual_slot"]: r["shard"] for r in rows}, version)


def latest_map(spark, folder: str) -> SlotMap | None:
    """The newest map kept in ``folder``; none before the first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    names = [f.getPath().getName() for f in files.listStatus(path)]
    versions = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")
                and files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    f"{folder}/{n}/_SUCCESS"))]
    return SlotMap.load(spark, folder, max(versions)) if versions else None


def sized_records(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), text_crc32 and virtual slot per record.

    A null text counts as an empty one.  The slot depends on id and text, so
    records with a null or repeated id spread as well.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    crc = F.crc32(t.cast("binary"))
    return docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(t) + 1).cast("long").alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(doc_id), crc), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes per slot, at most one entry for each of the fixed slots."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    return {r["virtual_slot"]: r["bytes"] for r in rows}


def assign(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's shard and its gapless position (``slot``) in that shard.

    Positions are numbered inside each virtual slot and shifted by the records
    of the shard's earlier slots, so no task sorts a whole shard.
    """
    owner = slot_map.frame(records.sparkSession).select("virtual_slot", "shard")
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.partitionBy("shard").orderBy("virtual_slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.join(F.broadcast(owner), "virtual_slot")
               .select("virtual_slot", "shard",
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", (F.col("first") + F.col("place")).cast("long"))
            .drop("first", "place"))


def shard(docs: DataFrame, shards: int = 8, map_folder: str | None = None,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    ``map_folder`` keeps the slot maps.  If it has one, that map is rebalanced for the new
    sizes (and for more shards, if more are asked for) and saved as the next version, so
    most records stay where an earlier run put them.
    """
    records = stage(sized_records(docs, doc_id, text), "shard-records")
    sizes = slot_bytes(records)
    before = latest_map(docs.sparkSession, map_folder) if map_folder else None
    slot_map = before.rebalanced(sizes, shards) if before else SlotMap.plan(sizes, shards)
    if map_folder:
        slot_map.save(docs.sparkSession, map_folder)
    return assign(records, slot_map)
