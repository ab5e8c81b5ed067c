"""Benchmark passages in documents, exact or edited.

Items and documents are compared as word sequences, ignoring case and
punctuation.  An item is found where at most a quarter of its words are
changed, added or left out.

1. Screen.  An edit breaks two word pairs at most, so about half of the item's
   pairs of neighbouring words remain.  Only places that hold so many pairs of
   items of one length are looked at; all others are certain not to match.
2. Search.  Windows as long as the items, from every start, go through the
   CGK embedding: a random walk that copies the current word to the output and
   moves on or waits, as a hash of step and word says.  After an edit two
   walks soon fall in step again, so a small edit distance becomes a small
   Hamming distance.  Windows that agree with an item in a few sampled outputs
   are candidates.  The sampling is repeated with new walks as often as trial
   edits of the items at the allowed limit need for the target recall.
   Walks through long texts drift apart, so long items are searched for by
   their parts: one part at least has no more than its share of the edits.
3. Verify.  The edit distance of each candidate, always the whole item, is
   computed exactly, with free ends in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.llm.words import ALPHANUMERIC, mix, text_slices, word_hashes
from flowdeck.workspace import stored, tagged

#: Edits allowed, as a share of the item's words.
EDITS = 0.25
#: Sampled outputs per repetition, and the share of trial edits to be found.
SAMPLES, RECALL = 2, 0.995
#: Least words in a part; items of twice as many or more are searched for by parts.
PART = 64
#: Words compared at once when candidates are verified.
CELLS = 2_000_000
#: Characters of benchmark text searched for in one pass; more are done in blocks.
BLOCK_CHARS = 20_000_000

_END = np.uint64(0)


@dataclass
class Repetition:
    """One walk: its salt and the steps whose outputs are compared."""

    salt: np.uint64
    steps: tuple[int, ...]

    def embed(self, words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the sampled outputs for the windows ``words[start:stop]``."""
        at, out = start.copy(), np.full(len(start), self.salt, dtype=np.uint64)
        for step in range(self.steps[-1] + 1):
            inside = at < stop
            word = np.where(inside, words[np.minimum(at, len(words) - 1)], _END)
            if step in self.steps:
                out = mix(out ^ word) + np.uint64(step)
            at += (mix(word + np.uint64(int(self.salt) * (2 * step + 1) % 2**64)) >> np.uint64(63)).astype(np.int64)
        return out


def distances(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance of each item (rows of n words) to a part of its window, and where that part ends."""
    width = windows.shape[1]
    steps = np.arange(width + 1)
    row = np.zeros((len(items), width + 1), dtype=np.int64)
    for i in range(items.shape[1]):
        change = row[:, :-1] + (windows != items[:, i : i + 1])
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], change)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(axis=1), row.argmin(axis=1)


class Benchmark:
    """Items prepared for search, in classes whose lengths differ by less than a factor of two."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS, recall: float = RECALL, seed: int = 7) -> None:
        words, at = word_hashes(pa.array([(text or "").lower() for _, text in items], pa.string()), ALPHANUMERIC)
        self.edits = edits
        self.items = [(name, words[a:b]) for (name, _), a, b in zip(items, at[:-1], at[1:], strict=True) if b > a]
        rng = np.random.default_rng(seed)
        self.texts = [x for _, x in self.items]
        self.parts, owner, offset = [], [], []
        for i, x in enumerate(self.texts):
            count = max(len(x) // PART, 1)
            cuts = [len(x) * k // count for k in range(count + 1)]
            self.parts += [x[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            owner += [i] * count
            offset += cuts[:-1]
        self.owner, self.offset = np.array(owner, dtype=np.int64), np.array(offset, dtype=np.int64)
        self.classes = []
        for level in sorted({len(x).bit_length() for x in self.parts}):
            rows = np.array([k for k, x in enumerate(self.parts) if len(x).bit_length() == level])
            self.classes.append(LengthClass(rows, [self.parts[k] for k in rows], edits, recall, rng))

    def search(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, first word, edits, item words) of the best place of each item in each row."""
        for length_class in self.classes if len(words) else ():
            part, start = length_class.candidates(words, at)
            row = np.searchsorted(at, start, "right") - 1
            best: dict[tuple[int, int], tuple[int, int]] = {}
            split = []
            for k, edits, first in self._verified(self.parts, part, row, start, 1, words, at):
                i = int(self.owner[part[k]])
                if len(self.texts[i]) > len(self.parts[part[k]]):
                    split.append(k)
                else:
                    best[int(row[k]), i] = min(best.get((int(row[k]), i), (edits, first)), (edits, first))
            if split:
                item, row = self.owner[part[split]], row[split]
                begin = np.maximum(start[split] - self.offset[part[split]], at[row])
                # Edits before a part move it, so the item may begin further away.
                for k, edits, first in self._verified(self.texts, item, row, begin, 3, words, at):
                    key = int(row[k]), int(item[k])
                    best[key] = min(best.get(key, (edits, first)), (edits, first))
            for (row_, i), (edits, first) in best.items():
                yield row_, int(self.items[i][0]), first, edits, len(self.texts[i])

    def _verified(self, texts: list[np.ndarray], which: np.ndarray, row: np.ndarray, begin: np.ndarray, away: int, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(candidate, edits, first word) where a text is found, up to ``away`` times the allowed edits from ``begin``."""
        lengths = np.array([len(texts[i]) for i in which], dtype=np.int64)
        for n in np.unique(lengths).tolist():
            mine, slack = np.flatnonzero(lengths == n), int(self.edits * n)
            # Starts of one text close to each other share a comparison.
            top = at[row[mine]]
            near = which[mine] * (len(words) + 1) + top + (begin[mine] - top) // (slack + 1)
            mine = mine[np.unique(near, return_index=True)[1]]
            for some in np.array_split(mine, len(mine) * n // CELLS + 1):
                low, high = at[row[some]], at[row[some] + 1]
                start = begin[some] - away * slack
                reach = start[:, None] + np.arange(n + (2 * away + 1) * slack + 1)
                valid = (reach >= low[:, None]) & (reach < high[:, None])
                windows = np.where(valid, words[np.clip(reach, 0, len(words) - 1)], _END)
                edits, last = distances(np.stack([texts[i] for i in which[some]]), windows)
                for k in np.flatnonzero(edits <= slack):
                    yield int(some[k]), int(edits[k]), max(int(start[k] + last[k] - n - low[k]), 0)


class LengthClass:
    """Items of similar length: word pairs to screen with, walks, and the items' embeddings."""

    def __init__(self, rows: np.ndarray, texts: list[np.ndarray], edits: float, recall: float, rng: np.random.Generator) -> None:
        self.rows = rows
        lengths = np.array([len(x) for x in texts])
        slack = (edits * lengths).astype(np.int64)
        self.size = int(lengths.max())
        self.span = int((lengths + slack).max())
        self.run = min(2, int(lengths.min()))
        self.need = max(int((lengths - self.run + 1 - self.run * slack).min()), 1)
        self.pairs = np.unique(np.concatenate([_runs(x, self.run)[: len(x) - self.run + 1] for x in texts]))

        own = self._padded(texts)
        sources = np.resize(np.arange(len(texts)), max(400, min(len(texts), 2000)))
        trials = self._padded([self._edited(texts[i], slack[i], rng) for i in sources])
        missed = np.ones(len(sources), dtype=bool)
        self.walks = []
        while not self.walks or missed.mean() > 1 - recall:
            steps = tuple(sorted(int(x) for x in rng.choice(max(2 * int(lengths.min()), SAMPLES), SAMPLES, replace=False)))
            walk = Repetition(np.uint64(rng.integers(1, 1 << 63)), steps)
            keys = walk.embed(*own)
            missed &= walk.embed(*trials) != keys[sources]
            order = np.argsort(keys)
            self.walks.append((walk, keys[order], order))

    def _padded(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts in a row, and where each begins and ends as a window."""
        lengths = np.array([min(len(x), self.size) for x in texts])
        begin = np.cumsum(np.array([len(x) for x in texts])) - np.array([len(x) for x in texts])
        return np.concatenate(texts), begin, begin + lengths

    @staticmethod
    def _edited(text: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
        """A copy with random words changed, added or left out."""
        out = list(text)
        for _ in range(edits):
            kind, spot = rng.integers(3), int(rng.integers(max(len(out), 1)))
            out[spot : spot + int(kind != 1)] = [] if kind == 2 and len(out) > 1 else [np.uint64(rng.integers(1, 1 << 63))]
        return np.array(out, dtype=np.uint64)

    def candidates(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the window starts where a repetition finds them."""
        end = np.repeat(at[1:], np.diff(at))
        spots = np.flatnonzero(_among(_runs(words, self.run), self.pairs) & (np.arange(len(words)) + self.run <= end))
        dense = np.flatnonzero(spots[self.need - 1 :] - spots[: max(len(spots) - self.need + 1, 0)] < self.span)
        if not len(dense):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        earliest = np.maximum(spots[dense + self.need - 1] - self.span + 1, 0)
        start = np.unique(np.concatenate([np.minimum(earliest + j, spots[dense]) for j in range(self.span)]))
        stop = np.minimum(start + self.size, end[start])
        found = []
        for walk, own, order in self.walks:
            keys = walk.embed(words, start, stop)
            lo, hi = np.searchsorted(own, keys, "left"), np.searchsorted(own, keys, "right")
            which = np.flatnonzero(hi > lo)
            times = (hi - lo)[which]
            item = order[np.repeat(lo[which], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
            found.append(np.repeat(which, times) * len(order) + item)
        pairs = np.unique(np.concatenate(found))
        return self.rows[pairs % len(self.rows)], start[pairs // len(self.rows)]


def _runs(words: np.ndarray, run: int) -> np.ndarray:
    """Hash of the words from each place on; the last places take in what follows."""
    out = np.zeros(len(words), dtype=np.uint64)
    for j in range(run):
        out = mix(out + np.concatenate([words[j:], np.zeros(min(j, len(words)), dtype=np.uint64)]))
    return out


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Membership in sorted ``known``, with a bitmap that spares most lookups."""
    bits = np.zeros(1 << 22, dtype=bool)
    bits[(known >> np.uint64(42)).astype(np.int64)] = True
    out = bits[(values >> np.uint64(42)).astype(np.int64)]
    spots = np.flatnonzero(out)
    at = np.minimum(np.searchsorted(known, values[spots]), len(known) - 1)
    out[spots] = known[at] == values[spots]
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items found in documents: ``id``, ``item_id``, ``first_word``, ``edits``, ``item_words``.

    One row for each item in each document, at its best place.  Null and empty
    texts, and items without words, match nothing; repeated rows each have
    their own results.  The items go to every task; a benchmark of more than
    ``BLOCK_CHARS`` characters is searched for block by block.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item_id long, first_word long, edits long, item_words long"
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = Benchmark([(r.item_id, r.text) for r in mine.toLocalIterator()])

        def run(batches: Iterator[pa.RecordBatch], wanted: Benchmark = wanted) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                rows = list(wanted.search(*word_hashes(batch.column("text"), ALPHANUMERIC)))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                ids = batch.column("id").take(pa.array(columns[0], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, pa.int64()) for c in columns[1:]]], names=["id", "item_id", "first_word", "edits", "item_words"])

        part = texts.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, whatever their ids."""
    rows, tag = tagged(docs, "searched-rows")
    leaks = stored(find_passages(rows, benchmark, tag, text_col).select("id").distinct(), "leaks")
    return rows.join(leaks, rows[tag] == leaks["id"], "left_anti").drop(tag)
