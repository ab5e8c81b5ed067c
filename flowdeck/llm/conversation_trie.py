"""Conversations merged into a trie of shared beginnings.

A node stands for a sequence of first turns; the conversations that begin with
it are its members.  The trie shows how much text is saved when shared
beginnings are stored, or computed, once.

Subtree totals are found by time-forward processing.  Nodes are sorted by
reverse level order, so every node comes after all nodes below it.  It takes
what its children sent from a priority queue, adds its own share and sends the
total to its parent.  The trie is cut into shards, subtrees below which at most
``SHARD`` turns lie, so a queue stays small; what shard roots send goes to a
table, and a last pass of the same kind runs over the few nodes above all
shards.

A beginning is known by sums of hashes, one for each place, so that a long
conversation need not be gathered in one task.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.operators.ordering import number_rows, running_totals, segment_bounds
from flowdeck.workspace import stored

#: Most turns below the root of a shard.
SHARD = 1 << 14
#: Fields of a node that pass through the queue, with the sums that its children sent so far.
_FIELDS = ["shard", "depth", "key", "parent", "conv_id", "n_convs", "saved", "ends", "n_children", "n_leaves", "saved_below"]
_TOTALS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, parent string"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's comma-joined ids, which come sorted."""
    now, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], names=["key", "ends"])

    for batch in batches:
        pairs = zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
        for key, ids in groupby(pairs, lambda x: x[0]):
            text = ",".join(str(x[1]) for x in ids)
            if key == now:
                text = "," + text
            else:
                if digest:
                    yield row()
                now, digest = key, hashlib.sha256()
            digest.update(text.encode())
    if digest:
        yield row()


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes, which come by shard and reverse level; a shard's root comes without its parent's id."""
    names = [x.split()[0] for x in _TOTALS.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    queue: list[tuple] = []
    for batch in batches:
        done: list[tuple] = []
        for shard, depth, key, parent, conv, members, saved, ends, children, leaves, below in zip(*(batch.column(x).to_pylist() for x in _FIELDS), strict=True):
            saved += below
            while queue and queue[0][:2] == (-depth, key):
                child = heapq.heappop(queue)[2]
                children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
                done.append((*child[:2], conv, *child[3:]))
            total = (conv, depth, None, members, children, leaves or 1, saved, ends, parent)
            if key == shard:
                done.append(total)
            else:
                heapq.heappush(queue, (1 - depth, parent, total))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)], names=names)


def _paths(turns: DataFrame) -> DataFrame:
    """A row for each turn: its conversation, depth, node (``key``), parent node, text size and how many turns follow."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("size")
    )
    rows = number_rows(hashed, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")])
    rows = rows.join(segment_bounds(rows, ["conv_id"]), "conv_id").withColumn("depth", F.col("pos") - F.col("_start") + 1)
    own = {name: F.xxhash64(name, "depth", "a", "b").cast("decimal(20,0)") for name in ("a", "b")}
    rows = running_totals(rows.withColumns({f"{name}_own": x for name, x in own.items()}), ["conv_id"], {f"{name}_sum": F.col(f"{name}_own") for name in own})
    whole = lambda x: x.cast("decimal(38,0)").cast("string")
    key = F.md5(F.concat_ws(":", "depth", *[whole(F.col(f"{x}_sum")) for x in own]))
    before = F.md5(F.concat_ws(":", F.col("depth") - 1, *[whole(F.col(f"{x}_sum") - F.col(f"{x}_own")) for x in own]))
    return rows.select("conv_id", "depth", key.alias("key"), F.when(F.col("depth") == 1, "").otherwise(before).alias("parent"), "size", (F.col("_n") - F.col("depth")).alias("after"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of (conv_id, turn, role, text) rows.

    Turns are put in order by ``turn``, null first; those of one number by a
    hash of their content.  Two turns are equal if role and text are; a null
    there is empty.  Rows without ``conv_id`` belong to no conversation.
    ``conversations`` may name ids that have no turns: they are members of the
    root, as all are.  An empty table gives an empty result.

    Returns ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (UTF-8 bytes of the
    subtree's turns that members after the first need not store) and
    ``ends_sha256`` (of the ids that end here, ascending, comma-joined).
    """
    paths = stored(_paths(turns), "conversation-paths")
    ids = paths.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")))
    ids = ids.distinct()

    last = paths.where("after = 0").select("key", "conv_id")
    ends = last.unionByName(ids.join(last, "conv_id", "left_anti").select(F.lit("").alias("key"), "conv_id"))
    ends = ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_digests, "key string, ends string")

    node = paths.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.first("size").alias("size"), F.sum("after").alias("weight")
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")).where("n_convs > 0").select(
        F.lit("").alias("key"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("size"), F.lit(SHARD + 1).cast("long").alias("weight")
    )
    nodes = node.unionByName(root).join(ends, "key", "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("size")).drop("size")
    nodes = stored(nodes, "conversation-nodes")

    crown, low = nodes.where(F.col("weight") > SHARD), nodes.where(F.col("weight") <= SHARD)
    # Of the nodes on a conversation's path that lie below the crown, the first is its shard's root.
    shards = paths.join(crown.select("key"), "key", "left_anti").groupBy("conv_id").agg(F.min_by("key", "depth").alias("shard"))
    none = [F.lit(0).cast("long").alias(x) for x in _FIELDS[-3:]]
    within = low.join(shards, "conv_id").select(*_FIELDS[:-3], *none).repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "key")
    totals = stored(within.mapInArrow(_forward, _TOTALS), "conversation-shards")

    roots = totals.where("parent_conv_id IS NULL")
    sent = roots.groupBy("parent").agg(F.count("conv_id").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"))
    above = crown.join(sent.withColumnRenamed("parent", "key"), "key", "left").withColumn("shard", F.lit("")).fillna(0, _FIELDS[-3:]).select(*_FIELDS)
    above = above.coalesce(1).sortWithinPartitions(F.desc("depth"), "key").mapInArrow(_forward, _TOTALS)

    named = roots.drop("parent_conv_id").join(crown.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    nothing = hashlib.sha256().hexdigest()
    whole = totals.where("parent_conv_id IS NOT NULL").unionByName(named).unionByName(above).drop("parent")
    return whole.fillna(nothing, ["ends_sha256"])
