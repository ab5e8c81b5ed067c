"""Balanced shards through fixed virtual slots.

A record's hash puts it into one of thousands of virtual slots for good.
Shards own slots, not records: the map from slot to shard is a small table
with a version.  It is filled so that shards hold nearly the same number of
bytes, and rebalancing (new shards, grown data) edits it and moves as few
slots as it can; records in slots that stay are not touched.
"""

from __future__ import annotations

import bisect
import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowdeck.workspace import fresh_dir, stored

#: Virtual slots; fixed for the life of a data set.
SLOTS = 4096


def in_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """One narrow row per record: ``id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``virtual_slot``.

    The hash covers id and content, so records that share an id, or have
    none, still spread.  A null text has no bytes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("id", "size", "text_crc32"), F.lit(slots)).cast("int"))


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot; at most one entry for each of the fixed slots."""
    return {r.virtual_slot: r.bytes for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def assign(weights: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None, slots: int = SLOTS, slack: float = 0.01) -> dict[int, int]:
    """Slot-to-shard map with nearly equal bytes per shard.

    Without ``current``, slots go largest first to the emptiest shard.  With
    it, only slots of removed shards, and of shards above the mean by more
    than ``slack``, move.
    """
    owned: list[list[tuple[int, int]]] = [[] for _ in range(shards + 1)]  # the last one: slots to place
    for slot in range(slots):
        owned[min((current or {}).get(slot, shards), shards)].append((weights.get(slot, 0), slot))
    mean = sum(weights.values()) / shards
    free = owned.pop()
    for mine in owned:
        mine.sort()
        load = sum(weight for weight, _ in mine)
        too_full = load > mean * (1 + slack)
        while too_full and mine and mine[0][0] <= load - mean:
            at = bisect.bisect_right(mine, (load - mean, slots)) - 1
            load -= mine[at][0]
            free.append(mine.pop(at))
    out = {slot: shard for shard, mine in enumerate(owned) for _, slot in mine}
    heap = [(sum(weight for weight, _ in mine), shard) for shard, mine in enumerate(owned)]
    heapq.heapify(heap)
    for weight, slot in sorted(free, key=lambda x: (-x[0], x[1])):
        total, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (total + weight, shard))
    return out


def save_map(spark: SparkSession, slot_map: Mapping[int, int], path: str, version: int) -> DataFrame:
    """Store one version of the map below ``path``; an existing version is refused."""
    spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version:06d}")
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of the map, as (virtual_slot, shard)."""
    return spark.read.parquet(f"{path}/version={version:06d}")


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with ``shard`` and ``place``, a gapless number from 0 within the shard.

    Rows are numbered within their virtual slot; slot counts, one row for
    each fixed slot, give the number at which each slot begins in its shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1))
    begins = counts.select("virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("begins"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32"))
    return records.withColumn("number", number).join(F.broadcast(begins), "virtual_slot").withColumn("place", F.col("begins") + F.col("number") - 1).drop("begins", "number")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every record with its shard: ``id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``place``.

    Repeated rows are records of their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    records = stored(in_slots(docs, id_col, text_col), "shard-records")
    return place(records, save_map(spark, assign(slot_bytes(records), shards), fresh_dir(spark, "slot-map"), 1))
