"""Document grades by ordinal regression on hashed text.

Ratings are ordered grades (0, 1, 2, ...).  A cumulative-link model scores a
document once, with one set of weights for all grades, and ordered thresholds
cut the score:

    P(grade > k) = sigmoid(score - threshold[k])

From that come the expected grade and, for selection, the probability of a
grade above a limit.

The features are the document's different words as written, the beginnings of
its words, which inflected forms share, and marks for how much of it repeats,
is in capitals or consists of symbols; each is present or not.  Words are known by their hash.  They weigh only if enough rated
documents have them and the grades of those differ clearly from the mean, so
the many other words of a long document add no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowdeck.llm.words import ALPHANUMERIC, text_bytes, text_slices, word_hashes
from flowdeck.workspace import stored

#: Most rated documents used for fitting; those with the least hash of their id.
SAMPLE = 12_000
#: Rated documents that must have a word for it to weigh.
LEAST_DOCUMENTS = 8
#: Standard errors by which the mean grade with a word must differ from that of all.
CLEAR = 4.0
#: Bytes in the beginning of a word.
BEGINNING = 5
#: A document is kept if its chance of the best grade is at least this.
KEEP = 0.6

#: Feature numbers of the marks, which no word's hash is but by chance: for no words, and for shares above these limits.
_EMPTY = np.array([99], dtype=np.uint64)
_SHARES = {"repeated": (0.05, 0.2, 0.5), "capitals": (0.05, 0.2, 0.5), "symbols": (0.04, 0.1, 0.25)}
_MARKS = np.arange(1, 10, dtype=np.uint64)
_KIND = np.array([1 if 65 <= b <= 90 else 2 if 32 < b < 127 and chr(b) not in ".,;:'\"-?()" and not chr(b).isalnum() else 0 for b in range(256)])


def features(column: pa.Array) -> list[np.ndarray]:
    """Sorted feature hashes of each text; a null or empty text has the mark for no words only."""
    written, at = word_hashes(column)
    begun, begun_at = word_hashes(column, ALPHANUMERIC, beginning=BEGINNING)
    raw, byte_at = text_bytes(column)
    kind = _KIND[raw]
    capitals, symbols = (np.concatenate([[0], np.cumsum(kind == k)])[byte_at] for k in (1, 2))
    size = np.maximum(np.diff(byte_at), 1)
    limits = np.concatenate([*_SHARES.values()])
    out = []
    for row in range(len(column)):
        words = written[at[row] : at[row + 1]]
        if not len(words):
            out.append(_EMPTY)
            continue
        distinct = np.unique(words)
        repeated = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0
        shares = repeated, (capitals[row + 1] - capitals[row]) / size[row], (symbols[row + 1] - symbols[row]) / size[row]
        marks = _MARKS[np.repeat(shares, 3) > limits]
        out.append(np.unique(np.concatenate([marks, distinct, begun[begun_at[row] : begun_at[row + 1]] ^ np.uint64(1 << 63)])))
    return out


@dataclass
class GradeModel:
    """Feature hashes in order, their weights, and the ordered thresholds."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """One score for each feature list."""
        values = np.concatenate(rows) if rows else np.zeros(0, dtype=np.uint64)
        if not len(self.known):
            return np.zeros(len(rows))
        at = np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)
        weight = np.where(self.known[at] == values, self.weights[at], 0.0)
        total = np.concatenate([[0.0], np.cumsum(weight)])
        ends = np.cumsum([len(x) for x in rows], dtype=np.int64)
        return total[ends] - total[np.concatenate([[0], ends[:-1]])] if rows else np.zeros(0)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and each k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, steps: int = 300, decay: float = 2e-4, least: int = LEAST_DOCUMENTS) -> GradeModel:
    """Fit by gradient steps (Adam) on the ordinal log-likelihood, with weight decay."""
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    values = np.concatenate(rows)
    hashes, column, times = np.unique(values, return_inverse=True, return_counts=True)
    apart = np.bincount(column, (grades - grades.mean())[owner]) / np.sqrt(times) / max(grades.std(), 1e-9)
    known = hashes[(times >= least) & (np.abs(apart) >= CLEAR)]
    known = known if len(known) else np.zeros(1, dtype=np.uint64)
    column = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = known[column] == values
    owner, column = owner[hit], column[hit]
    top = int(grades.max(initial=1))
    over = grades[:, None] > np.arange(top)
    share = np.clip(over.mean(axis=0), 0.01, 0.99)
    first = -np.log(share / (1 - share))
    # Thresholds stay ordered: the first one, then positive gaps.
    parameters = np.concatenate([np.zeros(len(known)), first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    n, size = len(known), len(rows)
    for step in range(1, steps + 1):
        gaps = np.exp(parameters[n + 1 :])
        thresholds = parameters[n] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(owner, parameters[column], size)
        p = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        # P(grade) = p[grade - 1] - p[grade]; the slopes of its log by the two ends.
        p_full = np.concatenate([np.ones((size, 1)), p, np.zeros((size, 1))], axis=1)
        each = np.arange(size)
        upper, lower = p_full[each, grades], p_full[each, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slope_up, slope_low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = slope_up - slope_low
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades, -slope_up)
        np.add.at(by_threshold, grades + 1, slope_low)
        by_threshold = by_threshold[1:-1]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = -np.concatenate([np.bincount(column, by_score[owner], n), tail[:1], tail[1:] * gaps]) / size
        gradient[:n] += decay * parameters[:n]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        parameters -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return GradeModel(known, parameters[:n], parameters[n] + np.concatenate([[0.0], np.cumsum(np.exp(parameters[n + 1 :]))]))


def fit_documents(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", sample: int = SAMPLE) -> GradeModel:
    """Fit on at most ``sample`` rated documents; null grades are left out.

    The features that weigh are found in Spark; only these, out of the
    hundreds of each document, come to the driver.

    Without any rated document nothing speaks against a document: the model
    gives all the best grade, so that a selection by grade keeps them.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array([x.view(np.int64) for x in features(batch.column("text"))], pa.list_(pa.int64()))], names=["grade", "features"])

    chosen = ratings.where(F.col(grade_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).orderBy(F.xxhash64("id"), "grade").limit(sample)
    rated = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = stored(rated.select("grade", "text").mapInArrow(run, "grade int, features array<long>"), "rated-features")
    mean, spread = rows.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    if mean is None:
        return GradeModel(np.zeros(0, dtype=np.uint64), np.zeros(0), np.full(1, -30.0))
    apart = F.abs(F.sum(F.col("grade") - mean)) / F.sqrt(F.count("grade")) / max(spread, 1e-9)
    each = rows.select("grade", F.explode("features").alias("feature")).groupBy("feature")
    # A little less strict than the fit, which decides with its own arithmetic.
    clear = each.agg(F.count("grade").alias("times"), apart.alias("apart")).where((F.col("times") >= LEAST_DOCUMENTS) & (F.col("apart") >= 0.999 * CLEAR))
    known = spark.sparkContext.broadcast(np.sort(clear.select("feature").toArrow()["feature"].to_numpy()))

    def weighing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.intersect1d(x.values.to_numpy(), known.value, assume_unique=True) for x in batch.column("features")]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.list_(pa.int64()))], names=["grade", "features"])

    rows = rows.mapInArrow(weighing, "grade int, features array<long>").toArrow()
    return fit_grades([x.values.to_numpy().view(np.uint64) for x in rows.column("features")], rows.column("grade").to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``best_grade`` (probability of the best grade).

    These replace input columns of the same names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            above = model.above(model.scores(features(batch.column(text_col))))
            kept = [(name, batch.column(name)) for name in batch.schema.names if name not in ("expected_grade", "best_grade")]
            yield pa.RecordBatch.from_arrays([*[x for _, x in kept], pa.array(above.sum(axis=1)), pa.array(above[:, -1])], names=[*[x for x, _ in kept], "expected_grade", "best_grade"])

    fields = [f for f in docs.schema.fields if f.name not in ("expected_grade", "best_grade")]
    return docs.mapInArrow(run, StructType([*fields, StructField("expected_grade", DoubleType()), StructField("best_grade", DoubleType())]))
