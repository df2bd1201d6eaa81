"""Training shards of near-equal bytes over a fixed number of virtual slots.

A record's text decides its slot for ever, whatever else is in the corpus; a small table maps slots to
shards.  The bytes of each slot are summed and the map is edited until the shards weigh nearly the same,
moving as few slots as it takes.  Each edit is a new version of the map, so a shard can be rebuilt as it was.

Equal texts share a slot and so a shard.  Shards are near equal as long as the copies of no text outweigh one.

Records go through DataFrame expressions only.  The map has ``SLOTS`` rows at any data size.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096
PARTS = 32


def virtual_slot(text: Column, slots: int = SLOTS) -> Column:
    """The slot of a text; NULL counts as an empty one."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slots)).cast("int")


def first_map(slots: int, shards: int) -> list[int]:
    """Version 0: slots dealt to shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(slot_map: list[int], slot_bytes: dict[int, int], shards: int, tolerance: float = 0.002) -> list[int]:
    """The map with slots moved from heavy shards to light ones until all are within tolerance of the mean.

    The largest slot that fits a light shard's gap moves first, so few move.  Slots of shards
    that no longer exist move first of all.
    """
    new = list(slot_map)
    load, held = [0] * shards, [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(new):
        if shard < shards:
            load[shard] += slot_bytes.get(slot, 0)
            held[shard].append(slot)
        else:
            homeless.append(slot)
    light = [(load[s], s) for s in range(shards)]
    heapq.heapify(light)
    for slot in sorted(homeless, key=lambda s: (-slot_bytes.get(s, 0), s)):
        weight, shard = heapq.heappop(light)
        new[slot], load[shard] = shard, weight + slot_bytes.get(slot, 0)
        held[shard].append(slot)
        heapq.heappush(light, (load[shard], shard))
    mean = sum(load) / shards
    while True:
        most, least = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[most] - load[least]
        if gap <= tolerance * mean:
            return new
        half = min(gap / 2, load[most] - mean) if load[most] > mean else gap / 2
        fits = [s for s in held[most] if 0 < slot_bytes.get(s, 0) < gap]
        if not fits:
            return new
        slot = min(fits, key=lambda s: (abs(slot_bytes[s] - half), s))
        held[most].remove(slot)
        held[least].append(slot)
        new[slot] = least
        load[most] -= slot_bytes[slot]
        load[least] += slot_bytes[slot]


def slot_sizes(records: DataFrame, size: Column, slot: Column) -> dict[int, int]:
    """Bytes per slot: at most one entry per slot, whatever the number of records."""
    return {r[0]: r[1] for r in records.groupBy(slot).agg(F.sum(size)).collect()}


def store_map(spark, path: str, slot_map: list[int], version: int) -> None:
    """Add a version of the map to the table at path; a version that is there is never replaced."""
    rows = spark.createDataFrame(list(enumerate(slot_map)), "slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{path.rstrip('/')}/version={version}")


def load_map(spark, path: str, version: int | None = None) -> tuple[int, list[int]]:
    """Number and content of one version of the stored map, by default the newest; (0, []) if there is none."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return version, [r.shard for r in stored.where(F.col("version") == version).orderBy("slot").collect()]


def shard_of(slot: Column, slot_map: list[int]) -> Column:
    """The shard that the map gives a slot."""
    return F.get(F.array(*map(F.lit, slot_map)), slot)


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text", slots: int = SLOTS, map_path: str | None = None,
                  shard_col: str = "shard", slot_col: str = "virtual_slot") -> DataFrame:
    """Add ``slot_col`` and ``shard_col`` to every record.

    With ``map_path`` the newest map stored there is in force.  It is edited only as far as these records need
    for even shards, and an edited map is stored as the next version.  Without, slots are dealt in turn first.
    """
    size = F.coalesce(F.octet_length(docs[text_col]), F.lit(0)) + F.lit(1).cast("long")
    slot = virtual_slot(docs[text_col], slots)
    version, before = load_map(docs.sparkSession, map_path) if map_path else (0, [])
    edited = rebalanced(before or first_map(slots, shards), slot_sizes(docs, size, slot), shards)
    if map_path and edited != before:
        store_map(docs.sparkSession, map_path, edited, version + 1)
    return docs.withColumns({slot_col: slot, shard_col: shard_of(slot, edited)})


def with_places(records: DataFrame, id_col: str = "doc_id", text_col: str = "text", place_col: str = "slot",
                shard_col: str = "shard", slot_col: str = "virtual_slot") -> DataFrame:
    """Number the records of each shard 0, 1, 2, ... without gaps.

    Records are numbered inside small parts of their virtual slot, and the parts follow each other: no task
    sorts a shard, nor all copies of one text.  Other columns are kept whatever their names.
    """
    row = F.struct(*[records[c] for c in records.columns]).alias("row")
    part = F.pmod(F.xxhash64(records[id_col], F.lit(PARTS)), F.lit(PARTS))
    dealt = records.select(row, records[shard_col].alias("shard"), records[slot_col].alias("slot"), part.alias("part"),
                           records[id_col].alias("id"), F.xxhash64(records[text_col]).alias("text"))
    before = Window.partitionBy("shard").orderBy("slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "slot", "part").count().select("slot", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("slot", "part").orderBy("id", "text")) - 1
    placed = dealt.withColumn("inside", inside).join(F.broadcast(counts), ["slot", "part"])  # at most SLOTS * PARTS rows
    kept = [F.col("row")[c].alias(c) for c in records.columns if c.lower() != place_col.lower()]
    return placed.select(*kept, (F.col("before") + F.col("inside")).cast("long").alias(place_col))
