"""Credentials in documents: fixed patterns, and a character network for the rest.

Three patterns always count: assignments to a name like ``password``, access
key ids, and long hexadecimal strings.  Beyond them every long string that
mixes letters and digits is a candidate.  A convolutional network reads the
characters of each candidate and those around it and says how likely it is a
credential; identifiers, addresses, checksums and file names look alike at
first sight but differ in make-up and context.

The network is trained in seconds on invented labelled findings.  On findings
kept aside its output is calibrated to probabilities, and the threshold is the
highest that still finds the wanted share of credentials.  All of them go
through the candidate search first; credentials that it misses count as lost.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.llm.words import text_slices

KINDS = ("assign", "access", "hex", "model")
#: Share of labelled credentials that the threshold must keep.
RECALL = 0.97

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings of 16 characters or more with digits and letters; an equals sign can only end them, so a name before it is no part.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}")

#: Characters read before a candidate, of it, and after it.
BEFORE, INSIDE, AFTER = 20, 40, 6
_LENGTH = BEFORE + INSIDE + AFTER
_CODES, _EMBEDDING, _WIDTH, _FILTERS = 100, 8, 5, 24


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, leftmost and without overlap within a kind."""
    spans = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    return sorted(spans)


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of a candidate and its surroundings; 0 is padding."""
    inside = text[start:end] if end - start <= INSIDE else text[start : start + INSIDE // 2] + text[end - INSIDE // 2 : end]
    whole = text[max(start - BEFORE, 0) : start].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 30, 1)).astype(np.int64)


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, greatest response per filter and zone, and a linear output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    @classmethod
    def new(cls, rng: np.random.Generator) -> CharacterNetwork:
        """Random starting weights."""
        return cls(rng.standard_normal((_CODES, _EMBEDDING)) * 0.5, rng.standard_normal((_WIDTH * _EMBEDDING, _FILTERS)) / 6, np.zeros(_FILTERS), rng.standard_normal(2 * _FILTERS + 1) / 7)

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Raw outputs for rows of character codes, and what the slopes need."""
        embedded = self.embedding[codes]
        windows = np.concatenate([embedded[:, k : _LENGTH - _WIDTH + 1 + k] for k in range(_WIDTH)], axis=2)
        response = np.maximum(windows @ self.filters + self.bias, 0)
        zones = (slice(0, BEFORE - 2), slice(BEFORE - 2, None))  # context before, and the candidate on
        peaks = [response[:, zone].argmax(axis=1) + (zone.start or 0) for zone in zones]
        pooled = np.concatenate([np.take_along_axis(response, p[:, None], axis=1)[:, 0] for p in peaks] + [np.ones((len(codes), 1))], axis=1)
        return pooled @ self.output, (windows, peaks, pooled)

    def step(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log-loss for embedding, filters, bias and output."""
        raw, (windows, peaks, pooled) = self.forward(codes)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
        by_filter, by_embedding = np.zeros_like(self.filters), np.zeros_like(self.embedding)
        by_bias = np.zeros_like(self.bias)
        rows = np.arange(len(codes))[:, None]
        for zone, peak in enumerate(peaks):
            columns = slice(zone * _FILTERS, (zone + 1) * _FILTERS)
            slope = error[:, None] * self.output[columns] * (pooled[:, columns] > 0)
            at_peak = windows[rows, peak]
            by_filter += np.einsum("rfd,rf->df", at_peak, slope)
            by_bias += slope.sum(axis=0)
            back = (slope[:, :, None] * self.filters.T).reshape(len(codes), _FILTERS, _WIDTH, _EMBEDDING)
            np.add.at(by_embedding, codes[rows[:, :, None], peak[:, :, None] + np.arange(_WIDTH)], back)
        return [by_embedding, by_filter, by_bias, pooled.T @ error]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each candidate is a credential."""
        slope, shift = self.calibration
        return 1 / (1 + np.exp(-np.clip(slope * self.forward(codes)[0] + shift, -30, 30)))


def labelled_finding(rng: np.random.Generator) -> tuple[str, int, int, bool]:
    """An invented text with a candidate in it, and whether that is a credential."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    some = lambda letters, low, high: "".join(pick(letters) for _ in range(rng.integers(low, high)))
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    mixed = lower + lower.upper() + digits
    word = lambda: some("bcdfghlmnprst", 1, 2) + some("aeiou", 1, 2) + some(lower, 0, 7)
    before, after = " ".join(word() for _ in range(rng.integers(0, 5))), " ".join(word() for _ in range(3))
    secret = bool(rng.random() < 0.5)
    if secret:
        value = pick([
            lambda: pick(["ghp_", "gho_", "glpat-", "npm_", "sk_live_", "rk_live_", "sk-", "xoxb-", "SG_"]) + some(mixed, 24, 44),
            lambda: "AIza" + some(mixed + "-_", 35, 36),
            lambda: "eyJ" + some(mixed, 30, 60),
            lambda: some(mixed + "+/", 32, 64) + pick(["", "=", "=="]),
            lambda: some(mixed, 20, 44),
        ])()
        label = pick(["key", "auth", "Bearer", "credential", "client_key", "access", "pwd", "private", "stripe_private_key", "", "", ""])
        before += " " + label + pick([": ", "=", ' = "', " ", "='"])
    else:
        value = pick([
            lambda: "-".join(some("0123456789abcdef", n, n + 1) for n in (8, 4, 4, 4, 12)),
            lambda: "-".join([word() for _ in range(rng.integers(2, 6))] + [some(digits, 1, 5)]),
            lambda: "_".join([word() for _ in range(rng.integers(2, 5))] + [some(digits, 1, 9)]),
            lambda: "/".join([word() for _ in range(rng.integers(2, 6))] + [some(digits, 1, 5)]),
            lambda: f"20{some(digits, 2, 3)}-0{pick('123456789')}-1{pick(digits)}T{some(digits, 6, 7)}Z",
            lambda: word() + word() + word() + word() + some(digits, 1, 4),
            lambda: pick(["ISBN", "DOI", "Order-", "INV-", "SKU"]) + some(digits, 12, 18),
            lambda: word() * 3 + some(digits, 1, 3) + word(),
        ])()
        before += pick([" ", " see ", " file ", " id ", " https://", " (", " /", " id=", ' href="', " name='", " file: "])
    text = before + value + pick([" ", '" ', "\n", ". ", ", "]) + after
    return text, len(before), len(before) + len(value), secret


def candidate_at(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The first candidate that overlaps a place in a text."""
    return next((m.span() for m in _CANDIDATE.finditer(text) if m.start() < end and start < m.end()), None)


def train(findings: int = 6000, rounds: int = 6, recall: float = RECALL, seed: int = 5) -> CharacterNetwork:
    """A network fitted to invented labelled findings, calibrated and with its threshold set on others."""
    rng = np.random.default_rng(seed)
    examples = [labelled_finding(rng) for _ in range(findings)]
    spans = [candidate_at(*x[:3]) for x in examples]
    aside = findings // 4
    credentials = sum(x[3] for x in examples[:aside])
    held = sum(span is not None for span in spans[:aside])
    seen = [(x[0], *span, x[3]) for x, span in zip(examples, spans, strict=True) if span]
    codes, labels = np.stack([encode(*x[:3]) for x in seen]), np.array([x[3] for x in seen], dtype=float)
    model = CharacterNetwork.new(rng)
    weights = [model.embedding, model.filters, model.bias, model.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    count = 0
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(np.arange(held, len(seen))), (len(seen) - held) // 64):
            count += 1
            for k, slope in enumerate(model.step(codes[part], labels[part])):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                weights[k] -= 0.01 * (mean[k] / (1 - 0.9**count)) / (np.sqrt(square[k] / (1 - 0.99**count)) + 1e-7)
    raw, truth = model.forward(codes[:held])[0], labels[:held]
    slope, shift = 1.0, 0.0
    for _ in range(500):  # logistic calibration of the raw output
        error = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30))) - truth
        slope, shift = slope - 0.05 * float((error * raw).mean()), shift - 0.05 * float(error.mean())
    model.calibration = slope, shift
    chances = np.zeros(credentials)
    chances[: int(truth.sum())] = model.probability(codes[:held])[truth > 0]
    model.threshold = float(np.quantile(chances, 1 - recall))
    return model


def find_secrets(model: CharacterNetwork, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of every finding in each text, in order; kinds number ``KINDS``."""
    found = [pattern_spans(text or "") for text in texts]
    owner, spans, codes = [], [], []
    for k, text in enumerate(texts):
        starts = [a for a, _, _ in found[k]]
        reach = list(accumulate((b for _, _, b in found[k]), max))  # how far the spans up to each one extend
        for match in _CANDIDATE.finditer(text or ""):
            start, end = match.span()
            before = bisect_left(starts, end)
            if not before or reach[before - 1] <= start:
                owner.append(k)
                spans.append((start, 3, end))
                codes.append(encode(text, start, end))
    for at in range(0, len(codes), 2000):
        for k in np.flatnonzero(model.probability(np.stack(codes[at : at + 2000])) >= model.threshold):
            found[owner[at + k]].append(spans[at + k])
    return [sorted(x) for x in found]


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: CharacterNetwork | None = None) -> DataFrame:
    """One row per document: ``id`` and ``findings``, an array of (kind, start, end).

    Places count code points, ends are exclusive.  Null and empty texts have
    no findings; repeated rows each have their own.
    """
    model = model or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finding = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in text_slices(batches):
            rows = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans] for spans in find_secrets(model, batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(finding))], names=["id", "findings"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, findings array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
