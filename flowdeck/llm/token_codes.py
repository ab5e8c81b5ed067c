"""Token ids in a binary store with access to any single token.

Ids are kept as directly addressable codes.  Level 0 holds the low byte of
every id; a bitmap says which ids go on, and level 1 holds the next byte of
those only, and so on.  Counts of set bits at every 512th place (the rank
directory) lead from a place in one level to its place in the next, so one
token is read without decoding its neighbours, and frequent small ids take
one byte.

The store is a Parquet folder.  Each row is a segment: consecutive documents
in id order with their levels.  Files follow the id order too, so token
numbers run through the whole store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.tokens import encoder
from flowdeck.llm.words import text_slices

_BLOCK = 512
_SCHEMA = "part int, first long, n_ids long, doc_ids binary, doc_at binary, chunks array<binary>, more array<binary>, ranks array<binary>"


class Codes:
    """The levels of one sequence of ids."""

    def __init__(self, chunks: list[np.ndarray], more: list[np.ndarray], ranks: list[np.ndarray]) -> None:
        self.chunks, self.more, self.ranks = chunks, more, ranks

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        """Split ids (unsigned, up to 32 bits) into levels."""
        chunks, more, ranks = [], [], []
        rest = np.asarray(ids, dtype=np.uint32)
        while True:
            chunks.append(rest.astype(np.uint8))
            rest = rest >> np.uint32(8)
            goes_on = rest > 0
            if not goes_on.any():
                return cls(chunks, more, ranks)
            bits = np.packbits(np.concatenate([goes_on, np.zeros(-len(goes_on) % _BLOCK, dtype=bool)]), bitorder="little")
            per_block = np.bitwise_count(bits).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.uint64)
            more.append(bits)
            ranks.append(np.concatenate([[0], np.cumsum(per_block)[:-1]]).astype(np.uint32))
            rest = rest[goes_on]

    def all(self) -> np.ndarray:
        """Every id in order."""
        out = np.zeros(0, dtype=np.uint32)
        for level in range(len(self.chunks) - 1, -1, -1):
            higher, out = out, self.chunks[level].astype(np.uint32)
            if level < len(self.more):
                goes_on = np.unpackbits(self.more[level], count=len(out), bitorder="little").astype(bool)
                out[goes_on] |= higher << np.uint32(8)
        return out

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places, read through bitmaps and rank directories."""
        places = np.asarray(places, dtype=np.int64)
        out = self.chunks[0][places].astype(np.uint32)
        open_, spots = np.arange(len(places)), places
        for level, (bits, ranks) in enumerate(zip(self.more, self.ranks, strict=True), start=1):
            goes_on = (bits[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 > 0
            open_, spots = open_[goes_on], spots[goes_on]
            block = spots // _BLOCK
            within = bits.reshape(-1, _BLOCK // 8)[block]
            before = np.arange(_BLOCK // 8) * 8
            mask = np.where(before + 8 <= (spots % _BLOCK)[:, None], 255, np.where(before > (spots % _BLOCK)[:, None], 0, (1 << (spots & 7)[:, None]) - 1)).astype(np.uint8)
            spots = ranks[block].astype(np.int64) + np.bitwise_count(within & mask).sum(axis=1, dtype=np.int64)
            out[open_] |= self.chunks[level][spots].astype(np.uint32) << np.uint32(8 * level)
        return out


def write_codes(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts in ascending id order and store them below ``path``.

    ``end_id`` ends each document; null and empty texts have that id only.
    Null ids come first.  Rows with one id are documents of their own, in the
    order of a hash of their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids = encoder(tokenizer).encode(batch.column("text").to_pylist())
            at = np.cumsum([0] + [len(x) + 1 for x in ids])
            end = np.array([end_id], dtype=np.uint32)
            codes = Codes.of(np.concatenate([x for each in ids for x in (each, end)]))
            levels = [pa.array([[x.tobytes() for x in level]], pa.list_(pa.binary())) for level in (codes.chunks, codes.more, codes.ranks)]
            names = np.array([(x is None, x or 0) for x in batch.column("id").to_pylist()], dtype=[("null", "?"), ("id", "<i8")])
            numbers = [pa.array([part], pa.int32()), pa.array([first]), pa.array([int(at[-1])])]
            yield pa.RecordBatch.from_arrays(
                [*numbers, pa.array([names.tobytes()]), pa.array([at.astype("<i8").tobytes()]), *levels],
                names=["part", "first", "n_ids", "doc_ids", "doc_at", "chunks", "more", "ranks"],
            )
            first += int(at[-1])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, _SCHEMA).write.parquet(path)


def _segment(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, Codes]:
    value = {name: batch.column(name)[row].as_py() for name in ("doc_ids", "doc_at", "chunks", "more", "ranks")}
    levels = [[np.frombuffer(x, dtype=kind) for x in value[name]] for name, kind in (("chunks", np.uint8), ("more", np.uint8), ("ranks", np.uint32))]
    return np.frombuffer(value["doc_ids"], dtype=[("null", "?"), ("id", "<i8")]), np.frombuffer(value["doc_at"], dtype="<i8"), Codes(*levels)


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``id``, ``start`` (ids before it in the store), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as read back, as little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, at, codes = _segment(batch, row)
                ids = codes.all().astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names["id"], mask=names["null"]), pa.repeat(batch.column("part")[row], len(names)), pa.array(at[:-1] + batch.column("first")[row].as_py()), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                    names=["id", "part", "start", "n_tokens", "ids_crc32"],
                )

    segments = spark.read.schema(_SCHEMA).parquet(path)
    # One total per file: as many rows as the store has files.
    before, rows = 0, []
    for part, total in sorted((r.part, r.total) for r in segments.groupBy("part").agg(F.sum("n_ids").alias("total")).collect()):
        rows.append((part, before))
        before += total
    begins = spark.createDataFrame(rows, "part int, before long")
    found = segments.mapInArrow(run, "id long, part int, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(begins), "part").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The tokens at ``places`` (part, place within that file's ids), as (part, place, token)."""
    segments = spark.read.schema(_SCHEMA).parquet(path)
    near = (F.col("place") >= F.col("first")) & (F.col("place") < F.col("first") + F.col("n_ids"))
    wanted = places.join(segments.select("part", "first", "n_ids"), "part").where(near).groupBy("part", "first").agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked = np.array(batch.column("places")[row].as_py(), dtype=np.int64)
                tokens = _segment(batch, row)[2].at(asked - batch.column("first")[row].as_py())
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column("part")[row], len(asked)), pa.array(asked), pa.array(tokens.astype(np.int64))], names=["part", "place", "token"])

    return segments.join(wanted, ["part", "first"]).mapInArrow(run, "part int, place long, token long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
