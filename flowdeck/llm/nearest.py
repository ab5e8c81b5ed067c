"""Nearest vectors by inner product, found through randomly rotated one-bit codes.

Vectors are dealt to cells around centres.  What is left of a vector after
taking its centre away is scaled to length one, rotated at random and reduced
to the signs of its components.  With two correction scalars the packed signs
give an estimate of any inner product, whose error is known in advance:

    <x, q> = <x, c> + <c, q - c> + length * <o, q - c> ,   o = (x - c) / length
    <o, p> ~ <signs, p> / <signs, o>                        within SURE standard errors

A query first visits the cell that lies nearest to it, then others with the
score to beat.  In each the k vectors of best estimate are compared exactly,
and then all whose upper bound passes the least of these.

Work is cut into tiles of at most ``TILE`` vectors and ``TILE`` queries of one
cell, so neither a large cell nor a hot group of queries meets in one task.
Equal vectors are searched as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowdeck.workspace import stored

#: Vectors on which centres are fitted and the number of visited cells is measured: those with the least hash of their id.
SAMPLE = 20_000
#: Share of true neighbours that must lie in visited cells, measured on the sample.
RECALL = 0.98
#: Vectors, and queries, of one tile.
TILE = 16_384
#: Signs kept for each component; more of them make estimates sharper.
SIGNS = 4
#: Standard errors within which an estimate is taken to hold.
SURE = 1.9
#: Levels of a query's components when they meet packed signs, as a number of bits.
PLANES = 4


@dataclass(frozen=True)
class Index:
    """What encodes vectors: directions and means of the cells, the rotation, and how many cells a query visits."""

    centres: np.ndarray
    means: np.ndarray
    rotation: np.ndarray
    visits: int

    def cells(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` cells nearest in direction to each vector, best first."""
        near = _unit(vectors) @ self.centres.T
        best = np.argpartition(-near, n - 1, axis=1)[:, :n] if n < near.shape[1] else np.tile(np.arange(n), (len(vectors), 1))
        return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def fit_index(sample: np.ndarray, rows: int, k: int, seed: int = 7) -> Index:
    """Fit an index for ``rows`` vectors on a sample of them.

    Cells number a sixteenth of the root of ``rows``.  Signs number SIGNS for
    each component, in whole 64-bit words.
    """
    rng = np.random.default_rng(seed)
    bits = -(-SIGNS * sample.shape[1] // 64) * 64
    rotation = np.linalg.qr(rng.standard_normal((bits, bits)))[0][: sample.shape[1]]
    unit = _unit(sample)
    centres = unit[rng.permutation(len(unit))[: max(1, min(len(unit), math.isqrt(rows) // 16))]]
    for _ in range(8):
        cell = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, unit)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, _unit(sums), centres)
    means = np.zeros_like(centres)
    cell = (unit @ centres.T).argmax(axis=1)
    np.add.at(means, cell, sample)
    means /= np.maximum(np.bincount(cell, minlength=len(centres)), 1)[:, None]
    index = Index(centres, means, rotation, len(centres))
    asked = sample[rng.permutation(len(sample))[:256]]
    nearest = np.argsort(-(asked @ sample.T), axis=1)[:, : k + 1]
    place = (index.cells(asked, len(centres))[:, None, :] == cell[nearest][:, :, None]).argmax(axis=2)
    visits = int(np.searchsorted(np.cumsum(np.bincount(place.ravel(), minlength=len(centres))), RECALL * place.size)) + 1
    return Index(centres, means, rotation, min(visits, len(centres)))


@dataclass(frozen=True)
class Codes:
    """Packed signs of some vectors of one cell with their correction scalars."""

    signs: np.ndarray
    length: np.ndarray
    aligned: np.ndarray
    level: np.ndarray

    @classmethod
    def of(cls, index: Index, cell: int, vectors: np.ndarray) -> Codes:
        centre = index.means[cell]
        rest = vectors - centre
        length = np.linalg.norm(rest, axis=1)
        turned = (rest / np.maximum(length, 1e-300)[:, None]) @ index.rotation
        aligned = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
        return cls(np.packbits(turned > 0, axis=1).view(np.uint64), length, np.maximum(aligned, 1e-9), vectors @ centre)

    def bounds(self, index: Index, cell: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (query, vector) and how far they may be off."""
        bits = index.rotation.shape[1]
        rest = queries - index.means[cell]
        turned = rest @ index.rotation
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
        steps = np.rint((turned - low) / step).astype(np.uint8)
        total = np.zeros((len(queries), len(self.length)), dtype=np.uint16)
        for plane in range(PLANES):
            asked = np.packbits((steps >> plane) & 1, axis=1).view(np.uint64)
            for word in range(bits // 64):
                total += np.bitwise_count(asked[:, word, None] & self.signs[None, :, word]).astype(np.uint16) << plane
        ones = np.bitwise_count(self.signs).sum(axis=1, dtype=np.int64)
        on_signs = (2 * (step * total + low * ones) - (step * steps + low).sum(axis=1, keepdims=True)) / math.sqrt(bits)
        scale = self.length / self.aligned
        size = np.linalg.norm(rest, axis=1, keepdims=True)
        spread = np.sqrt(np.maximum(1 - self.aligned**2, 0) / (bits - 1)) * size + step / math.sqrt(12)
        return self.level + (rest @ index.means[cell])[:, None] + scale * on_signs, SURE * scale * spread + 1e-9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_tile(index: Index, cell: int, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beat: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best vectors of a tile for each query that reach its score to beat, as (query's place, id, inner product)."""
    codes = Codes.of(index, cell, vectors)
    block = max(1, (1 << 20) // len(ids))
    for at in range(0, len(queries), block):
        asked = queries[at : at + block]
        near, off = codes.bounds(index, cell, asked)
        if len(ids) > k:
            likely = np.argpartition(near, len(ids) - k, axis=1)[:, len(ids) - k :]
            least = np.maximum(np.einsum("id,ikd->ik", asked, vectors[likely]).min(axis=1), beat[at : at + block])
            row, col = np.nonzero(near + off >= least[:, None])
        else:
            row, col = (x.ravel() for x in np.indices(near.shape))
        score = np.einsum("ij,ij->i", asked[row], vectors[col])
        good = score >= beat[at : at + block][row]
        row, col, score = row[good], col[good], score[good]
        order = np.lexsort((ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield row[kept] + at, ids[col[kept]], score[kept]


def _usable(vector: Column) -> Column:
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(index: Index, held: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """For each query (id, vector, cell, beat) the ``k`` best vectors of every tile of its cell."""

    def search(key: tuple[pa.Scalar, ...], some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and others.num_rows:
            vectors = _matrix(some["vector"])
            found = list(search_tile(index, key[0].as_py(), some["id"].to_numpy(), vectors, _matrix(others["vector"]), others["beat"].to_numpy(), k))
        row, ids, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((3, 0), dtype=np.int64)
        return pa.table({"query_id": others["id"].to_numpy()[row], "id": ids, "score": score.astype(np.float64)})

    parts = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count("id") / TILE).cast("int").alias(name))
    tiles = F.broadcast(parts(held, "n_held").join(parts(asked, "n_asked"), "cell"))  # one row per cell
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = held.join(tiles, "cell").select("cell", part("n_held").alias("a"), every("n_asked").alias("b"), "id", "vector")
    right = asked.join(tiles, "cell").select("cell", every("n_held").alias("a"), part("n_asked").alias("b"), "id", "vector", "beat")
    by = ("cell", "a", "b")
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(search, "query_id long, id long, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, itself left out.

    Both tables hold whole-number ids and arrays of numbers.  Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the inner product
    of the original vectors in double precision; ties go to the smaller id.

    Rows whose id is null, or whose vector is null, empty, zero or holds a
    null or non-finite component, take no part; nor do vectors of another
    length than most.  Repeated vectors are found one by one, rows with the
    query's own id never.  With fewer than ``k`` others all are returned, and
    an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    sizes = pick(vectors).groupBy(F.size("vector").alias("size")).agg(F.count("id").alias("rows")).orderBy(F.desc("rows"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    of_size = lambda df: pick(df).where(F.size("vector") == sizes["size"])

    # Of equal vectors only the k + 1 smallest ids can be among the nearest; Spark keeps those before it shuffles.
    by_id = Window.partitionBy("vector").orderBy("id")
    first = of_size(vectors).distinct().withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= k + 1)
    groups = stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("id", F.col("ids")[0]), "vector-groups")
    sample = groups.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    index = fit_index(_matrix(sample["vector"]), groups.count(), k)

    def place(visits: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    cells = index.cells(_matrix(batch.column("vector")), visits)
                    cells = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, visits, dtype=np.int32), cells.ravel().astype(np.int32))
                    yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=["id", "vector", "cells"])

        return run

    kind = dict(groups.dtypes)["vector"]
    schema = f"id long, vector {kind}, cells array<int>"
    # A query's cells are one row each from here on.
    held = stored(groups.select("id", "vector").mapInArrow(place(1), schema).select("id", "vector", F.explode("cells").alias("cell")), "vector-cells")
    asked = of_size(queries).select("id", F.col("vector").cast(kind)).mapInArrow(place(index.visits), schema)
    asked = stored(asked.select("id", "vector", F.posexplode("cells").alias("visit", "cell")), "query-cells")
    none = F.lit(float("-inf"))
    near = stored(_search(index, held, asked.where("visit = 0").withColumn("beat", none), k + 1), "nearest-cell")
    beat = near.groupBy("query_id").agg(F.when(F.count("id") > k, F.min("score")).alias("beat"))
    others = asked.where("visit > 0").join(beat, F.col("id") == F.col("query_id"), "left").withColumn("beat", F.coalesce("beat", none))
    found = near.unionByName(_search(index, held, others, k + 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    copies = groups.where(F.size("ids") > 1).select("id", "ids")
    whole = top.join(copies, "id", "left").select("query_id", "score", F.explode(F.coalesce("ids", F.array("id"))).alias("id"))
    ranked = whole.where("id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
