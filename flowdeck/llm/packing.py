"""Documents packed into token sequences of one length.

Documents become token ids with an end id; only longer ones than a sequence
are cut.  A grouping genetic algorithm then looks for few, full sequences.
A solution is a set of bins.  Crossover copies whole well-filled bins of one
parent into the other, removes the bins that now hold a piece twice, and puts
the pieces these displaced back by best fit.

Pieces are dealt at random to groups of bounded size.  Several islands evolve
each group's solutions in tasks of their own and exchange their best between
rounds.  The emptiest bins of all groups are then opened and packed once
more, so the groups' remainders share sequences.  Small pieces from opened
bins stay together in bundles, so each level has far fewer items than the one
before, however short the texts are.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.llm.tokens import WordEncoder, encoder
from flowdeck.llm.words import text_slices
from flowdeck.workspace import stored

#: Pieces per group, islands per group, rounds with an exchange between, and generations in each.
GROUP, ISLANDS, ROUNDS, GENERATIONS = 2048, 2, 2, 12
#: Solutions an island keeps.
POPULATION = 4
#: Bins of each group that are opened for the next level.
OPENED = 4
#: Opened pieces of less than this part of a sequence are joined in bundles of about that size.
BUNDLE = 128


def best_fit(sizes: np.ndarray, capacity: int, bins: list[list[int]], pieces: list[int], rng: np.random.Generator | None = None) -> list[list[int]]:
    """``bins`` with ``pieces`` added, largest first, each to the fullest bin that can take it."""
    order = sorted(pieces, key=lambda i: -sizes[i] * (1 if rng is None else rng.uniform(0.9, 1.1)))
    free = sorted((capacity - int(sum(sizes[i] for i in b)), k) for k, b in enumerate(bins))
    for i in order:
        size = int(sizes[i])
        at = bisect.bisect_left(free, (size, -1))
        if at < len(free):
            room, k = free.pop(at)
            bins[k].append(i)
        else:
            room, k = capacity, len(bins)
            bins.append([i])
        bisect.insort(free, (room - size, k))
    return bins


def fitness(sizes: np.ndarray, capacity: int, bins: list[list[int]]) -> tuple[int, float]:
    """Fewer bins are better; among equals, unevenly filled ones, which are easier to empty."""
    return -len(bins), float(sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins))


def crossover(sizes: np.ndarray, capacity: int, a: list[list[int]], b: list[list[int]], rng: np.random.Generator) -> list[list[int]]:
    """``a`` with well-filled bins of ``b`` injected and displaced pieces put back by best fit."""
    full = sorted(b, key=lambda x: -sum(sizes[i] for i in x))[: max(len(b) // 2, 1)]
    injected = [full[k] for k in rng.choice(len(full), max(len(full) // 3, 1), replace=False)]
    held = {i for x in injected for i in x}
    kept, displaced = [list(x) for x in injected], []
    for x in a:
        if held.isdisjoint(x):
            kept.append(list(x))
        else:
            displaced += [i for i in x if i not in held]
    # The emptiest bin is opened too, so that every child tries to save one.
    weakest = min(range(len(kept)), key=lambda k: sum(sizes[i] for i in kept[k]))
    displaced += kept.pop(weakest)
    return best_fit(sizes, capacity, kept, displaced)


def evolve(sizes: np.ndarray, capacity: int, start: list[list[list[int]]], seed: int, generations: int = GENERATIONS) -> list[list[list[int]]]:
    """An island's solutions after some generations, best first."""
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // capacity)
    every = list(range(len(sizes)))
    people = list(start) or [best_fit(sizes, capacity, [], every)]
    while len(people) < POPULATION and len(people[0]) > least:
        people.append(best_fit(sizes, capacity, [], every, rng))
    rank = lambda x: fitness(sizes, capacity, x)
    people.sort(key=rank, reverse=True)
    for _ in range(generations):
        if len(people[0]) <= least:
            break
        a, b = rng.choice(len(people), 2, replace=False) if len(people) > 1 else (0, 0)
        people.append(crossover(sizes, capacity, people[a], people[b], rng))
        people = sorted(people, key=rank, reverse=True)[:POPULATION]
    return people


def _numbered(bins: list[list[int]], n: int) -> bytes:
    out = np.zeros(n, dtype=np.int32)
    for k, b in enumerate(bins):
        out[b] = k
    return out.tobytes()


def _bins(numbers: bytes) -> list[list[int]]:
    numbers = np.frombuffer(numbers, dtype=np.int32)
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _pack_level(items: DataFrame, capacity: int, groups: int, level: int) -> DataFrame:
    """Best solution of each group: ``team``, ``tags``, ``sizes``, ``solution``."""

    def found(team: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("tag")
        tags, sizes = rows["tag"].to_numpy(np.int64).tobytes(), rows["length"].to_numpy(np.int64).tobytes()
        return pd.DataFrame({"team": team[0], "island": range(ISLANDS), "tags": tags, "sizes": sizes, "solutions": [[]] * ISLANDS, "guest": None})

    def live(round_: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = []
                for r in frame.itertuples(index=False):
                    sizes = np.frombuffer(r.sizes, dtype=np.int64)
                    start = [_bins(x) for x in [*r.solutions, *([r.guest] if r.guest else [])]]
                    people = evolve(sizes, capacity, start, hash((r.team, r.island, round_, level)) & 0xFFFFFFFF)
                    rows.append((r.team, r.island, r.tags, r.sizes, [_numbered(x, len(sizes)) for x in people], *fitness(sizes, capacity, people[0])))
                yield pd.DataFrame(rows, columns=["team", "island", "tags", "sizes", "solutions", "score", "fill"])

        return run

    schema = "team long, island int, tags binary, sizes binary, solutions array<binary>"
    state = items.withColumn("team", F.pmod(F.xxhash64("tag", F.lit(level)), F.lit(groups))).groupBy("team").applyInPandas(found, schema + ", guest binary")
    for round_ in range(ROUNDS):
        state = stored(state.mapInPandas(live(round_), schema + ", score long, fill double"), f"packing-{level}-{round_}")
        if round_ < ROUNDS - 1:
            elite = state.select("team", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("solutions")[0].alias("guest"))
            state = state.drop("score", "fill").join(elite, ["team", "island"])
    best = F.max_by(F.struct("tags", "sizes", F.col("solutions")[0].alias("solution")), F.struct("score", "fill")).alias("best")
    return state.groupBy("team").agg(best).select("team", "best.*")


def bundled(tags: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces in order of their tags: each one's bundle, its place in it, and the bundle's length.

    Pieces below ``least`` tokens share bundles; any other is its own.  A
    bundle's name is its least tag.
    """
    small = np.flatnonzero(sizes < least)
    start = np.cumsum(sizes[small]) - sizes[small]
    _, first, which = np.unique(start // least, return_index=True, return_inverse=True)
    bundle, place, length = tags.copy(), np.zeros(len(tags), dtype=np.int64), sizes.copy()
    bundle[small], place[small] = tags[small[first]][which], start - start[first][which]
    length[small] = np.bincount(which, sizes[small]).astype(np.int64)[which]
    return bundle, place, length


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """(``tag``, ``sequence_id``, ``offset``) for pieces (``tag``: unique long, ``length``: up to ``capacity``).

    A sequence's id is the least tag in it; its pieces lie one after another.
    """
    items, levels = pieces.where(F.col("length") < capacity).select("tag", "length"), []
    while count := items.count():
        groups = -(-count // GROUP)

        def lay(frames: Iterator[pd.DataFrame], last: bool = groups == 1) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for r in frame.itertuples(index=False):
                    tags, sizes = np.frombuffer(r.tags, dtype=np.int64), np.frombuffer(r.sizes, dtype=np.int64)
                    bins = sorted(_bins(r.solution), key=lambda b: sizes[b].sum())
                    opened = 0 if last else OPENED
                    rows = [pd.DataFrame({"tag": tags[b], "length": sizes[b], "home": tags[b].min(), "offset": np.cumsum(sizes[b]) - sizes[b], "again": False}) for b in bins[opened:]]
                    if opened:
                        b = np.sort(np.concatenate(bins[:opened]))
                        home, offset, length = bundled(tags[b], sizes[b], -(-capacity // BUNDLE))
                        rows.append(pd.DataFrame({"tag": tags[b], "length": length, "home": home, "offset": offset, "again": True}))
                    yield pd.concat(rows)

        # A piece's home is its sequence or, if it is packed again, its bundle.
        schema = "tag long, length long, home long, offset long, again boolean"
        levels.append(stored(_pack_level(items, capacity, groups, len(levels)).mapInPandas(lay, schema), f"packed-{len(levels)}"))
        items = levels[-1].where("again AND tag = home").select("tag", "length")

    placed = None
    for level in reversed(levels):
        here = level.where("NOT again").select("tag", F.col("home").alias("sequence_id"), "offset")
        if placed is not None:
            bundles = placed.select(F.col("tag").alias("home"), "sequence_id", F.col("offset").alias("start"))
            here = here.unionByName(level.where("again").join(bundles, "home").select("tag", "sequence_id", (F.col("start") + F.col("offset")).alias("offset")))
        placed = here
    whole = pieces.where(F.col("length") >= capacity).select("tag", F.col("tag").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole if placed is None else whole.unionByName(placed)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False, most_words: int = WordEncoder.MOST_WORDS) -> DataFrame:
    """The documents' pieces: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, owner = [], []
            for k, ids in enumerate(encoder(tokenizer, most_words).encode(batch.column("text").to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    owner.append(k)
                    rows.append((piece, start, len(part), zlib.crc32(part), part.astype(np.int64) if with_ids else None))
            piece, start, length, crc, parts = zip(*rows, strict=True)
            columns = [batch.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, crc)]]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.list_(pa.int64()))] if with_ids else columns, names=[*names, "ids"] if with_ids else names)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False, most_words: int = WordEncoder.MOST_WORDS) -> DataFrame:
    """Every piece of every document with its place: the columns of ``cut_pieces``, ``sequence_id`` and ``offset``.

    Each Python process remembers the ids of up to ``most_words`` words; fewer
    take less memory and more time.

    Null and empty texts are an end id only; repeated rows are packed each.
    An empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids, most_words).withColumn("tag", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("tag", "length"), capacity), "tag").drop("tag")
