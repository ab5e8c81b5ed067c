"""Vector search, phrase mining and the conversation trie against brute force, on small rows with odd ones.

All vectors, texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowdeck.llm import collocations, conversation_trie, nearest

RNG = random.Random(11)


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1.0, 3) for i, v in rows], "vec_id long, embedding array<float>, score double, cell int")


def nearest_by_brute_force(rows, k):
    whole = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if i is not None and v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    for q, a in {i: v for i, v in whole if i % 20 == 0}.items():
        ranked = sorted((-float(a @ b), i) for i, b in whole if i != q)[:k]
        yield q, [(i, -s) for s, i in ranked]


@pytest.mark.parametrize("groups", [1, 40])
def test_nearest_vectors(spark, monkeypatch, groups):
    """Vectors of many lengths, spread or in groups, with a third of all rows equal, over several cells and tiles."""
    monkeypatch.setattr(nearest, "TILE", 300)
    rng = np.random.default_rng(groups)
    middle = rng.standard_normal((groups, 24)) * (groups > 1)
    rows = [(i, list(middle[i % groups] + rng.standard_normal(24) * rng.choice([0.5, 1]))) for i in range(1600)]
    rows += [(i, rows[40][1]) for i in range(1600, 2400)]
    odd = [(2400, None), (2401, []), (2402, [0.0] * 24), (2403, [None] + [1.0] * 23), (2420, [float("nan")] * 24), (2440, [float("inf")] * 24), (2460, [1.0, 2.0]), (None, [1.0] * 24)]
    table = vectors(spark, rows + odd)
    found = defaultdict(list)
    for r in sorted(nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).collect(), key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append((r.id, r.score))
        assert r["rank"] == len(found[r.query_id])
    expected = dict(nearest_by_brute_force(rows + odd, 10))
    assert found.keys() == expected.keys()
    hits = sum(len(dict(found[q]).keys() & dict(best).keys()) for q, best in expected.items())
    assert hits >= 0.95 * 10 * len(expected)
    hot = found[40]  # its copies come first, by id
    assert [i for i, _ in hot] == [i for i, _ in expected[40]] and np.allclose([s for _, s in hot], [s for _, s in expected[40]])


def test_nearest_of_few_or_no_vectors(spark):
    table = vectors(spark, [(0, [1, 0]), (1, [1, 1]), (2, [-1, 0]), (20, [1, 0])])
    found = [(r.query_id, r["rank"], r.id, r.score) for r in nearest.nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1, 1.0), (0, 2, 20, 1.0), (0, 3, 2, -1.0), (20, 1, 0, 1.0), (20, 2, 1, 1.0), (20, 3, 2, -1.0)]
    assert nearest.nearest_vectors(table.where("false"), table).count() == 0


def phrases_by_brute_force(rows, least, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + n])) for n in range(1, 5) for i in range(len(found) - n + 1))
    longer = Counter()
    for (lang, p), a in counts.items():
        if len(p) > 2 and a >= least:
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[lang, inner] = max(longer[lang, inner], a)
    best = defaultdict(list)
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least and 100 * longer[lang, p] < 80 * a:
            parts = [(k, counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, x, y in parts)
            best[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return [(lang, rank, p.decode(), -a, x, y, words[lang], -s) for lang, all_ in best.items() for rank, (s, a, p, x, y) in enumerate(sorted(all_)[:top], 1)]


def test_collocations(spark, monkeypatch):
    """Runs of one word, phrases within phrases, ties, a very long text; stripes are sent many times."""
    monkeypatch.setattr(collocations, "GATHERED", 3000)
    names = ["New York", "new york city hall", "of the", "ça va", "a a", "x", "ÉTÉ", "city", "york", "state of the art", "x y", "İstanbul"]
    texts = [" ".join(RNG.choices(names, k=RNG.randint(0, 60))) + RNG.choice([".", ", ", "\r\n", "\t", ";;", ""]) * 2 for _ in range(300)]
    rows = [(RNG.choice(["en", "fr", None, ""]), t + RNG.choice(texts)) for t in texts] + [("en", None), ("en", ""), (None, " \t "), ("de", "no frequent phrase"), ("en", " ".join(RNG.choices(names, k=30000)))]
    docs = spark.createDataFrame([(lang, text, 1, "k") for lang, text in rows], "lang string, text string, n int, words string").repartition(5)
    found = collocations.find_collocations(docs, least=12, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(phrases_by_brute_force(rows, 12, 40))
    assert collocations.find_collocations(docs.where("false")).count() == 0


def trie_by_brute_force(rows, more):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(turns[c])) for c in {*turns, *more}}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, ids in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += p not in children
            saved[p[:depth]] += (len(ids) - 1) * len(p[-1][1].encode()) if p else 0
    digest = lambda p, ids: hashlib.sha256(",".join(str(c) for c in ids if len(paths[c]) == len(p)).encode()).hexdigest()
    return [(ids[0], len(p), members[p[:-1]][0] if p else None, len(ids), children[p], leaves[p], saved[p], digest(p, ids)) for p, ids in members.items()]


@pytest.mark.parametrize("shard", [20, 1 << 14])
def test_conversation_trie(spark, monkeypatch, shard):
    """Shared and equal conversations, a very long one, one that grows turn by turn, nulls; shards of several sizes."""
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    says = [("user", "hi"), ("assistant", "hello é"), ("user", None), (None, "hi"), ("user", "")]
    rows = [(c, None if t == 0 and c % 3 else t, *RNG.choice(says[: 1 + t % 5])) for c in range(120) for t in range(RNG.randint(1, 7))]
    rows += [(200 + n, t, "user", f"line {t}") for n in range(12) for t in range(n + 1)] + [(300, t, "user", f"line {t}") for t in range(900)]
    rows += [(c, t, "user", "same") for c in range(400, 440) for t in range(3)] + [(None, 1, "user", "no conversation")]
    turns = spark.createDataFrame([(*r, "k", 2) for r in rows], "conv_id long, turn long, role string, text string, key string, depth int")
    more = spark.createDataFrame([(7,), (9000,), (None,)], "conv_id long")
    key = lambda r: (r[1], r[0], r[3], r[7])
    assert sorted(map(tuple, conversation_trie.prefix_trie(turns, more).collect()), key=key) == sorted(trie_by_brute_force(rows, [7, 9000]), key=key)
    assert conversation_trie.prefix_trie(turns.where("false")).count() == 0
