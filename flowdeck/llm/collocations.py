"""Phrases whose words stand together more often than apart.

Counts are kept in stripes: each prefix keys a counter of the words that
follow it.  The stripe of a language counts its words, the stripe of a word
the pairs that begin with it, and so on.  Every task merges its stripes before
it sends them, and equal stripes are added up elementwise, so one structure
gives phrase counts, the words of a language, and for each phrase the most
frequent longer one around it.

Texts are read twice.  The first reading counts words and pairs; the second
counts phrases of three and four words where all pairs in them are frequent.
A filter of fixed size says which pairs are.  It may pass others, which costs
time only, since phrases are counted in full.

Words are known by 64-bit hashes that include their language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowdeck.llm.words import mix, text_bytes, text_slices, word_places
from flowdeck.workspace import stored

#: Words in the longest phrase.
LONGEST = 4
#: Text that one bucket of stripes stands for, in bytes.
BUCKET = 16 << 20
#: Entries that a task gathers before it merges and sends them.
GATHERED = 2_000_000
#: Bits of the filter of frequent pairs, as a power of two: 32 MB.
FILTER = 28

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, *b"\t.,;:!?\n\v\f\r"]] = False
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _combined(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash of the values that stand side by side."""
    out: np.ndarray | None = None
    for column in columns:
        out = column if out is None else mix(out * _STEP + column)
    return out


def add_up(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Merge stripes: equal entries become one with the sum of their counts, those of a prefix side by side."""
    key = _combined(columns[:-1]) if len(columns) > 1 else columns[0]
    key = mix(key) ^ (mix(columns[-1]) >> np.uint64(24))  # entries of a prefix differ in the lower bits only
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, dtype=np.int64)
    sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return [c[order[first]] for c in columns], sums


def _languages(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Each row's language as a number into a list of names; null is ``und``."""
    coded = column.fill_null("und").dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _language_hash(names: list[str]) -> np.ndarray:
    raw, at = text_bytes(pa.array(names, pa.string()))
    every = np.ones(256, dtype=bool)
    hashes, starts, _ = word_places(raw, at, every)
    out = np.full(len(names), 7, dtype=np.uint64)
    out[np.searchsorted(at, starts, "right") - 1] = hashes
    return mix(out + _STEP)


class _Words:
    """The words of a batch: hashes, and how many follow each within its piece."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.raw, offsets = text_bytes(batch.column("text"))
        hashes, self.starts, self.ends = word_places(self.raw, offsets, _IS_WORD)
        row = np.searchsorted(offsets, self.starts, "right") - 1
        self.language, self.names = _languages(batch.column("lang"))
        self.language = self.language[row]
        self.prefix = _language_hash(self.names)[self.language]
        self.hashes = mix(hashes ^ self.prefix)
        piece = np.cumsum(_ENDS_PIECE[self.raw])[self.starts] + row if len(row) else row
        last = np.concatenate([np.flatnonzero(piece[1:] != piece[:-1]), [len(piece) - 1]]) if len(piece) else piece
        self.follow = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(piece))

    def phrases(self, at: np.ndarray, size: int) -> list[np.ndarray]:
        return [self.hashes[at + j] for j in range(size)]


class _Stripes:
    """Entries gathered by one task, sent by bucket."""

    def __init__(self, size: int, buckets: int) -> None:
        self.size, self.buckets, self.parts, self.n = size, buckets, [], 0

    def add(self, columns: list[np.ndarray]) -> None:
        self.parts.append(columns)
        self.n += len(columns[0])

    def send(self) -> Iterator[tuple[int, int, bytes]]:
        if not self.n:
            return
        columns, counts = add_up([np.concatenate(x) for x in zip(*self.parts, strict=True)], np.ones(self.n, dtype=np.int64))
        self.parts, self.n = [], 0
        # A prefix may hold a large share of all entries: its stripe is cut in several, more of them as the input grows.
        cut = mix(columns[-1]) % np.uint64(self.buckets // 8 + 1)
        bucket = (mix((_combined(columns[:-1]) if len(columns) > 1 else columns[0]) + cut) % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        at = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        for one in np.flatnonzero(np.diff(at)):
            some = order[at[one] : at[one + 1]]
            yield int(one), self.size, b"".join(x[some].tobytes() for x in (*columns, counts.astype(np.uint32)))


def _unpacked(size: int, packed: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    width = size + (size == 1)
    n = len(packed) // (8 * width + 4)
    whole = np.frombuffer(packed, dtype=np.uint64, count=n * width).reshape(width, n)
    return list(whole), np.frombuffer(packed, dtype=np.uint32, offset=8 * n * width).astype(np.int64)


_SENT = "bucket long, size int, packed binary, ids array<long>, langs array<string>, texts array<string>"
_COUNTED = "size int, words array<long>, n long, lang string, text string"


def _sent(rows: Iterator[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    for bucket, size, packed in rows:
        none = pa.nulls(1, pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([size], pa.int32()), pa.array([packed]), pa.nulls(1, pa.list_(pa.int64())), none, none], names=["bucket", "size", "packed", "ids", "langs", "texts"])


def _counted(size: int, words: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
    flat = np.stack(words, axis=1).ravel().view(np.int64) if len(n) else np.zeros(0, dtype=np.int64)
    lists = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * len(words), flat)
    none = pa.nulls(len(n), pa.string())
    return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(size, pa.int32()), len(n)), lists, pa.array(n), none, none], names=["size", "words", "n", "lang", "text"])


def _merged(sent: DataFrame, least: int) -> DataFrame:
    """Entries of at least ``least`` occurrences, per bucket; of a language's stripe also its total (size 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[list[np.ndarray], np.ndarray]]] = {}
        known: set[int] = set()
        now = None

        def finish() -> Iterator[pa.RecordBatch]:
            for size, parts in waiting.items():
                columns, n = add_up([np.concatenate(x) for x in zip(*(p[0] for p in parts), strict=True)], np.concatenate([p[1] for p in parts]))
                if size == 1:
                    languages, totals = add_up([columns[0]], n)
                    yield _counted(0, languages, totals)
                    columns = columns[1:]
                often = n >= least
                yield _counted(size, [c[often] for c in columns], n[often])
            waiting.clear()
            known.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                bucket = batch.column("bucket")[row].as_py()
                if bucket != now:
                    yield from finish()
                    now = bucket
                size = batch.column("size")[row].as_py()
                if size:
                    waiting.setdefault(size, []).append(_unpacked(size, batch.column("packed")[row].as_py()))
                    continue
                spelled = [x for x in zip(*(batch.column(name)[row].as_py() for name in ("ids", "langs", "texts")), strict=True) if x[0] not in known]
                known.update(x[0] for x in spelled)
                if spelled:
                    ids, langs, texts = zip(*spelled, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(-1, pa.int32()), len(ids)), pa.array([[x] for x in ids], pa.list_(pa.int64())), pa.nulls(len(ids), pa.int64()), pa.array(langs, pa.string()), pa.array(texts, pa.string())],
                        names=["size", "words", "n", "lang", "text"],
                    )
        yield from finish()

    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, _COUNTED)


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits at the hashes of frequent pairs; its size does not depend on their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = batch.column("words").flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, 2)
                spot = _spots(words[:, 0], words[:, 1])
                yield pa.RecordBatch.from_arrays([pa.array((spot >> 6).astype(np.int64)), pa.array((np.uint64(1) << (spot & 63).astype(np.uint64)).view(np.int64))], names=["place", "bits"])

    places = pairs.select("words").mapInArrow(run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER - 6), dtype=np.uint64)
    out[places["place"].to_numpy()] = places["bits"].to_numpy().view(np.uint64)
    return out


def _spots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (_combined([first, second]) >> np.uint64(64 - FILTER)).astype(np.int64)


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Stripes of (lang, text) rows: every phrase of one to four words that occurs ``least`` times, as (size, words, n).

    Rows of size 0 hold the words of a language, in parts, under its hash;
    rows of size -1 give language and text of a word's hash, repeatedly.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET + 8

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _Stripes(1, buckets), _Stripes(2, buckets)
        for batch in text_slices(batches):
            words = _Words(batch)
            one.add([words.prefix, words.hashes])
            two.add(words.phrases(np.flatnonzero(words.follow >= 1), 2))
            if two.n > GATHERED or one.n > GATHERED:
                yield from _sent(one.send())
                yield from _sent(two.send())
        yield from _sent(one.send())
        yield from _sent(two.send())

    short = stored(_merged(texts.mapInArrow(pairs, _SENT), least), "words-and-pairs")
    bits = texts.sparkSession.sparkContext.broadcast(_pair_filter(short.where("size = 2")))

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = [_Stripes(size, buckets) for size in range(3, LONGEST + 1)]
        told: set[int] = set()
        for batch in text_slices(batches):
            words = _Words(batch)
            at = np.flatnonzero(words.follow >= 1)
            spot = _spots(*words.phrases(at, 2))
            often = np.zeros(len(words.hashes) + LONGEST, dtype=bool)
            often[at] = (bits.value[spot >> 6] >> (spot & 63).astype(np.uint64)) & np.uint64(1) > 0
            spelled = often[: len(words.hashes)].copy()
            spelled[1:] |= often[: len(words.hashes) - 1][: max(len(words.hashes) - 1, 0)]
            yield from _spelled(words, np.flatnonzero(spelled), told, buckets)
            run = often[:-1] & often[1:]
            for stripe in stripes:
                stripe.add(words.phrases(np.flatnonzero(run[: len(words.hashes)]), stripe.size))
                run = run[:-1] & often[stripe.size - 1 :][: len(run) - 1]
            if stripes[0].n > GATHERED:
                for stripe in stripes:
                    yield from _sent(stripe.send())
        for stripe in stripes:
            yield from _sent(stripe.send())

    return short.unionByName(stored(_merged(texts.mapInArrow(longer, _SENT), least), "longer-phrases"))


def _spelled(words: _Words, at: np.ndarray, told: set[int], buckets: int) -> Iterator[pa.RecordBatch]:
    """The texts of words that the task has not told yet."""
    ids, first = np.unique(words.hashes[at], return_index=True)
    new = [i for i, x in enumerate(ids.tolist()) if x not in told]
    if not new:
        return
    if len(told) > 500_000:
        told.clear()
    told.update(ids[new].tolist())
    ids, place = ids[new], at[first[new]]
    lower = words.raw.tobytes().lower()  # bytes.lower changes A-Z only
    texts = [lower[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[place], words.ends[place], strict=True)]
    langs = [words.names[i] for i in words.language[place]]
    bucket = (ids % np.uint64(buckets)).astype(np.int64)
    for one in np.unique(bucket):
        some = np.flatnonzero(bucket == one)
        yield pa.RecordBatch.from_arrays(
            [pa.array([one]), pa.array([0], pa.int32()), pa.nulls(1, pa.binary()), pa.array([ids[some].view(np.int64)], pa.list_(pa.int64())), pa.array([[langs[i] for i in some]]), pa.array([[texts[i] for i in some]])],
            names=["bucket", "size", "packed", "ids", "langs", "texts"],
        )


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of two to four words that hold together best, ``top`` for each language.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and those
    into words at blanks and tabs; A-Z count as a-z.  A phrase needs ``least``
    occurrences.  Cut in two it has the score 2,000,000 * a / (l + r), rounded
    down, where ``a``, ``l`` and ``r`` count the phrase and its parts; the
    weakest cut counts, of equal ones the first.  A phrase is left out if a
    longer one around it occurs at least 80 % as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``, by falling score, then ``a``, then by
    phrase.  A null language is ``und``, a null text has no words, repeated
    rows count each time, and a table without frequent phrases gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = count_phrases(texts, least)
    known = counted.where("size > 0").select("size", "words", F.col("n").cast("decimal(20,0)").alias("a"))
    phrases = known.where("size > 1")

    # A longer phrase is at most as frequent as those within it, so one word more on either side is enough to look at.
    around = phrases.where("size > 2").select(F.explode(F.array(F.slice("words", 1, F.col("size") - 1), F.slice("words", F.lit(2), F.col("size") - 1))).alias("words"), "a")
    around = around.groupBy("words").agg(F.max("a").alias("longer"))
    apart = phrases.join(around, "words", "left").where("longer IS NULL OR 100 * longer < 80 * a")

    cuts = apart.select("words", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    part = lambda name: known.select(F.col("words").alias(f"{name}_words"), F.col("a").alias(name))
    cuts = cuts.withColumns({"l_words": F.slice("words", F.lit(1), F.col("k")), "r_words": F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = cuts.join(part("l"), "l_words").join(part("r"), "r_words").withColumn("score", F.expr("CAST(2000000 * a div (l + r) AS BIGINT)"))
    scored = cuts.groupBy("words").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spelling = counted.where("size = -1").groupBy(F.col("words")[0].alias("word")).agg(F.first("lang").alias("lang"), F.first("text").alias("text"))
    spelled = scored.select("words", "a", "cut", F.posexplode("words").alias("at", "word")).join(spelling, "word")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("at", "text"))), lambda x: x["text"])
    named = spelled.groupBy("words").agg(F.first("a").alias("a"), F.first("cut").alias("cut"), F.first("lang").alias("lang"), F.array_join(ordered, " ").alias("phrase"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    names = stored(ranked, "best-phrases")
    by_hash = counted.where("size = 0").groupBy(F.col("words")[0].alias("language")).agg(F.sum("n").alias("n"))
    languages = names.select("lang").distinct().mapInArrow(_hashed, "lang string, language long").join(by_hash, "language").select("lang", "n")
    long = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return names.join(F.broadcast(languages), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *long)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("lang").to_pylist()
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(_language_hash(names).view(np.int64))], names=["lang", "language"])
