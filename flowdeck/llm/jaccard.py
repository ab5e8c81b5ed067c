"""Exact similarity join of documents on word shingles, with parity sketches.

A document is the set of its distinct runs of five words.  Its sketch deals
the shingles' hashes to cells and keeps the XOR of each cell.  A shingle that
only one of two documents has changes one cell at most, so the number of
cells in which two sketches differ never exceeds their symmetric difference.
For a Jaccard similarity of 3/4 that difference is at most a seventh of both
sizes together, which bounds the cells that can differ: d.  By the pigeonhole
principle two such documents agree in one of the d + 1 cells that come first
in any fixed order of cell contents.  Those cells are the join keys.

* Sketches have a cell count per size band.  A document near the lower edge
  of its band also takes part in the band below, where its smaller partners
  are.
* The order puts cells that hold only very common shingles, and empty cells,
  last.  Passages that many documents share then rarely become keys.  The
  order changes the work, never the result.
* Of the documents that share a key, each is first compared with the hub: the
  one whose keys are shared most, which in a group of near copies is the text
  they derive from.  That puts most copies in one component.
* A second sketch has one parity bit per hash bucket.  Sketches of candidates
  that differ in more bits than the sizes allow rule them out without a look
  at the texts.  The others are verified on their complete shingle sets.
* Documents still outside the largest component of a key are outliers.  Their
  sketches are compared with those of all the key's documents, in tiles of
  bounded size inside the tasks; only pairs that the sketches allow leave them.

Documents with equal shingle sets are one node.  Nodes and shingles are
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.llm.words import mix, shingle_hashes, text_slices, word_hashes
from flowdeck.operators.graph import linked_components
from flowdeck.workspace import stored, tagged

#: Each size band covers sizes up to this many times its least size.
BAND = 16
#: Cells of a band's sketches, as a multiple of its greatest size.
ROOM = 4
#: The most frequent shingles count as common, so many at most; their list is
#: sent to every task (8 MB).
COMMON = 1_000_000
#: Outliers whose sketches one task holds at a time.
TILE = 1024
#: Times a shingle must have been seen in the company of itself, within slices of the corpus.
OFTEN = 4


def shingle_sets(batch: pa.RecordBatch, column: str = "text", size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row."""
    hashes, at = shingle_hashes(*word_hashes(batch.column(column)), size)
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def node_of(shingles: np.ndarray) -> int:
    """Hash of a shingle set, as a signed 64-bit number."""
    return int((np.bitwise_xor.reduce(shingles) ^ mix(np.add.reduce(shingles, keepdims=True))[0]).astype(np.int64)) if len(shingles) else 0


def sketch_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Join keys of one document: in each of its bands, the first d + 1 cells."""
    size = len(shingles)
    band = int(np.log(size) / np.log(BAND) + 1e-9)
    edge = BAND**band
    keys = []
    for level, largest in ((band, size * 4 // 3), (band - 1, edge - 1)):
        if level < 0 or 3 * size > 4 * largest:
            continue
        differ = (size + largest) // 7
        bits = int(np.log2(ROOM * BAND ** (level + 1)))
        cells = shingles >> np.uint64(64 - bits)
        first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        content = mix(np.bitwise_xor.reduceat(shingles, first) + cells[first] * np.uint64(2 * level + 3))
        if len(common):
            spot = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            rare = np.add.reduceat((common[spot] != shingles).astype(np.int32), first) > 0
        else:
            rare = np.ones(len(first), dtype=bool)
        order = np.where(rare, content >> np.uint64(1), content | np.uint64(1 << 63))
        if len(order) > differ + 1:
            content = content[np.argpartition(order, differ)[: differ + 1]]
        keys.append(content)
        if (missing := differ + 1 - len(content)) > 0:  # so few cells are in use that empty ones count
            empty = np.setdiff1d(np.arange(len(first) + missing, dtype=np.uint64), cells[first])[:missing]
            keys.append(mix(empty + np.uint64((level + 1) << 48)))
    return np.concatenate(keys)


def parity_bits(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of at least twice as many buckets."""
    buckets = max(1 << (2 * len(shingles)).bit_length(), 64)
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def bits_apart(a: bytes, b: bytes) -> int:
    """Differing bits of two parity sketches; the longer one is folded to the shorter's buckets."""
    x, y = sorted((np.frombuffer(s, dtype=np.uint8) for s in (a, b)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that their sizes and parity sketches do not rule out."""
    for batch in batches:
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        near = [7 * bits_apart(x.as_buffer(), y.as_buffer()) <= size for x, y, size in zip(batch.column("bits_a"), batch.column("bits_b"), sizes, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its node and set size; per slice its common shingles with their counts."""
    for batch in text_slices(batches, limit=8 << 20):
        sets = shingle_sets(batch)
        count = len(sets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").cast(pa.int64()), pa.array([node_of(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()), pa.array([parity_bits(x) for x in sets], pa.binary()), pa.array([True] * count, pa.bool_())],
            names=["id", "node", "size", "bits", "is_doc"],
        )
        if count:
            shingle, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= 2
            n = int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), pa.array(shingle[often].view(np.int64)), pa.array(times[often]), pa.nulls(n, pa.binary()), pa.array([False] * n, pa.bool_())], names=["id", "node", "size", "bits", "is_doc"]
            )


def _keys(common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            nodes = {node_of(x): x for x in shingle_sets(batch) if len(x)}
            keys = [sketch_keys(x, common) for x in nodes.values()]
            if keys:
                owner = np.repeat(np.fromiter(nodes, np.int64, len(nodes)), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owner)], names=["key", "node"])

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node: each node beyond a key's first, with that first one."""
    key, leader = None, None
    last = None
    for batch in batches:
        keys, nodes = (batch.column(i).to_numpy() for i in range(2))
        if not len(keys):
            continue
        new = np.r_[keys[0] != key, keys[1:] != keys[:-1]] if key is not None else np.r_[True, keys[1:] != keys[:-1]]
        start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        leaders = np.where(start >= 0, nodes[start], leader if leader is not None else 0)
        repeated = np.r_[nodes[0] == last, nodes[1:] == nodes[:-1]] & ~new
        pick = ~repeated & (nodes != leaders)
        yield pa.RecordBatch.from_arrays([pa.array(keys[pick]), pa.array(leaders[pick]), pa.array(nodes[pick])], names=["key", "leader", "node"])
        key, leader, last = keys[-1], leaders[-1], nodes[-1]


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and rank: each node beyond a key's first, with the first and second one."""
    key = hub = second = None
    for batch in batches:
        keys, nodes = (batch.column(i).to_numpy() for i in range(2))
        if not len(keys):
            continue
        start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        length = np.diff(np.r_[start, len(keys)])
        hubs, seconds = nodes[start], nodes[np.minimum(start + 1, len(nodes) - 1)]
        rest = np.ones(len(keys), dtype=bool)
        rest[start] = False
        if keys[0] == key:
            rest[0] = True
            hubs[0], seconds[0] = hub, nodes[0] if second is None else second
        key, hub = keys[-1], hubs[-1]
        second = seconds[-1] if rest[-1] else None
        columns = [np.repeat(hubs, length), np.repeat(seconds, length), nodes]
        yield pa.RecordBatch.from_arrays([pa.array(c[rest]) for c in columns], names=["hub", "second", "node"])


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Parity sketches, one a row, brought down to ``width`` bytes."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, width), axis=1)


class _Sketches:
    """Nodes with their sizes, components and parity sketches, by sketch length."""

    def __init__(self, batch: pa.RecordBatch):
        node, size, component, outlier = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "size", "component", "outlier"))
        bits = batch.column("bits").to_pylist()
        widths = np.array([len(b) for b in bits])
        self.parts = {}
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            sketches = np.frombuffer(b"".join(bits[i] for i in at), dtype=np.uint8).reshape(len(at), width)
            self.parts[int(width)] = node[at], size[at], component[at], outlier[at], sketches

    def near(self, other: _Sketches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an outlier here and a node there, in different components, that may link."""
        for wide, (node, size, component, _, bits) in self.parts.items():
            for width, (nodes, sizes, components, outliers, sketches) in other.parts.items():
                narrow = min(wide, width)
                if max(wide, width) > 2 * narrow:  # sizes too far apart
                    continue
                x, y = (_folded(b, narrow).view(np.uint64) for b in (bits, sketches))
                step = max(1, (1 << 19) // x.size)
                for i in range(0, len(y), step):
                    part = slice(i, i + step)
                    apart = np.bitwise_count(x[:, None] ^ y[None, part]).sum(axis=2, dtype=np.int64)
                    a, b = size[:, None], sizes[None, part]
                    keep = (7 * apart <= a + b) & (4 * a >= 3 * b) & (4 * b >= 3 * a) & (component[:, None] != components[None, part])
                    keep &= ~outliers[None, part] | (node[:, None] < nodes[None, part])
                    p, q = np.nonzero(keep)
                    yield node[p], nodes[part][q]


def _outlier_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From tiles, the outliers asked about first: pairs that their sketches do not rule out."""
    tile, asked, waiting = None, None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("hub", "second", "tile", "asks")])
        cuts = np.r_[0, np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1, batch.num_rows]
        found = []
        for at, end in zip(cuts[:-1], cuts[1:], strict=True):
            name, rows = tuple(marks[:3, at]), batch.slice(at, end - at)
            if name != tile:
                tile, asked, waiting = name, None, []
            if marks[3, at]:
                waiting.append(rows)
                continue
            if asked is None:
                asked = [_Sketches(w) for w in waiting]
            there = _Sketches(rows)
            found += [pair for part in asked for pair in part.near(there)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found, strict=True)], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch)
        yield pa.RecordBatch.from_arrays([pa.array([node_of(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], names=["node", "shingles"])


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                if min(len(x), len(y)) * 100 < percent * max(len(x), len(y)):
                    linked.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that links reach from the document,
    itself included.  Two documents link when their shingle sets share at
    least 75 % of their union.  A text with fewer than five words is one
    shingle; one without words, or null, links with nothing.  Repeated rows
    and repeated ids are documents of their own.  Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    summary = stored(texts.mapInArrow(_summaries, "id long, node long, size long, bits binary, is_doc boolean"), "similar-summaries")
    members = summary.where("is_doc")
    often = summary.where("NOT is_doc").groupBy("node").agg(F.sum("size").alias("n")).where(F.col("n") >= OFTEN)
    common = np.sort(often.orderBy(F.desc("n"), "node").limit(COMMON).select("node").toArrow().column("node").to_numpy().view(np.uint64))

    keys = texts.select("text").mapInArrow(_keys(common), "key long, node long")
    meetings = stored(keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_meetings, "key long, leader long, node long"), "similar-meetings")

    nodes = stored(members.where("size > 0").groupBy("node").agg(F.min("id").alias("source"), F.first("size").alias("size"), F.first("bits").alias("bits")), "similar-nodes")
    sets = None

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs that link."""
        nonlocal sets
        a, b = (nodes.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"), F.col("bits").alias(f"bits_{n}")) for n in ("a", "b"))
        fitting = pairs.join(a, "a").join(b.withColumnRenamed("size_b", "other"), "b").where("4 * size_a >= 3 * other AND 4 * other >= 3 * size_a")
        pairs = stored(fitting.withColumnRenamed("other", "size_b").mapInArrow(_possible, "a long, b long"), "similar-pairs")
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = stored((wanted.join(sets, "node", "left_anti") if sets else wanted).join(nodes, "node").select(F.col("source").alias("id")).distinct(), "similar-sources")
        if not wanted.isEmpty():
            found = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "node long, shingles binary").dropDuplicates(["node"]), "similar-sets")
            sets = sets.union(found) if sets else found
        elif sets is None:
            return pairs
        x, y = (sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "x"), ("b", "y")))
        return stored(pairs.join(x, "a").join(y, "b").mapInArrow(_verified(75), "a long, b long").distinct(), "similar-links")

    # Most keys are shared by two documents only and need no hub.
    per_key = meetings.groupBy("key").agg(F.count("node").alias("n"), F.min("leader").alias("a"), F.min("node").alias("b"))
    crowded = stored(meetings.join(per_key.where("n > 1").select("key"), "key", "left_semi"), "similar-crowded")
    shared = crowded.select("key", "node").union(crowded.select("key", F.col("leader").alias("node")).distinct())
    weights = shared.join(shared.groupBy("key").agg(F.count("node").alias("n")), "key").groupBy("node").agg(F.sum("n").alias("weight"))
    ranked = shared.join(weights, "node").select("key", "node", "weight").repartition("key").sortWithinPartitions("key", F.desc("weight"), "node")
    around = stored(ranked.select("key", "node").mapInArrow(_hubs, "hub long, second long, node long").distinct(), "similar-hubs")
    links = verify(per_key.where("n = 1").select("a", "b").union(around.select("hub", "node")).distinct())
    groups = linked_components(links)

    # Keys with the same two first nodes form one block; the first node belongs to it as well.
    block = ["hub", "second"]
    beyond = around.where("node <> second")
    blocks = beyond.union(beyond.select(*block, F.explode(F.array("hub", "second")).alias("node")).distinct())
    blocks = stored(blocks.join(groups, "node", "left").select(*block, "node", F.coalesce("component", "node").alias("component")), "similar-blocks")
    counts = blocks.groupBy(*block, "component").agg(F.count("node").alias("n"))
    split = counts.groupBy(*block).agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("outliers")).where("outliers > 0")
    tiles = F.ceil(F.col("outliers") / TILE).cast("int")
    rows = blocks.join(split, block).join(nodes, "node").select(*block, "node", "component", "size", "bits", (F.col("component") != F.col("main")).alias("outlier"), tiles.alias("tiles"))
    asking = rows.where("outlier").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int")).withColumn("asks", F.lit(True))
    asked = rows.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn("asks", F.lit(False))
    tiled = asking.unionByName(asked).repartition(*block, "tile").sortWithinPartitions(*block, "tile", F.desc("asks"))
    links = links.union(verify(tiled.mapInArrow(_outlier_pairs, "a long, b long").distinct()))
    groups = linked_components(links)

    labelled = members.join(groups, "node", "left").select("id", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("component"))
    least = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return labelled.join(least, "component", "left").select("id", F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` from each group of texts that link, directly or not: the one with the smallest id.

    A null id comes after all others.  Of rows that share the smallest id, one stays.
    """
    rows, tag = tagged(docs, "similar-rows")
    groups = similar_groups(rows, tag, text_col).select(F.col("id").alias("tag"), "component_id")
    names = rows.select(F.col(tag).alias("tag"), F.col(id_col).alias("id"))
    members = stored(groups.join(names, "tag"), "similar-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "tag")).alias("first"))
    dropped = stored(members.select("tag").join(first.select("first.tag"), "tag", "left_anti"), "similar-dropped")
    return rows.join(dropped, rows[tag] == dropped["tag"], "left_anti").drop(tag)
