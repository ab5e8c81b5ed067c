"""Operators against brute-force results on small rows built here."""

from __future__ import annotations

import random
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from flowdeck.functions.text import clean_name, drop_date, email_domain, email_local, house_number
from flowdeck.operators.ordering import lag_within, number_rows, running_totals


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds about half of the rows; values repeat; some are null.
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        val = rnd.choice([None, 0, 1, 2, 2, 5, -3])
        out.append((i, key, val, rnd.randint(0, 20)))
    return out


def test_positions_running_totals_and_lags_across_blocks(spark):
    data = _rows()
    df = spark.createDataFrame(data, "id long, k string, v long, t long")
    numbered = number_rows(df, [F.col("k").asc_nulls_first(), F.col("t"), F.col("id")])
    run = running_totals(numbered, ["k"], {"s": F.coalesce("v", F.lit(0)), "c": F.col("v").isNotNull().cast("long")}, block_rows=7)
    lagged = lag_within(run, ["k"], ["v"], 2, block_rows=7)
    got = lagged.toPandas().sort_values("pos").reset_index(drop=True)

    pdf = pd.DataFrame(data, columns=["id", "k", "v", "t"])
    pdf["_k"] = pdf["k"].fillna("")
    pdf["_null"] = pdf["k"].isna()
    pdf = pdf.sort_values(["_null", "_k", "t", "id"], ascending=[False, True, True, True]).reset_index(drop=True)
    pdf["pos"] = range(1, len(pdf) + 1)
    g = pdf.groupby(["_null", "_k"], sort=False)
    pdf["s"] = g["v"].transform(lambda s: s.fillna(0).cumsum())
    pdf["c"] = g["v"].transform(lambda s: s.notna().cumsum())
    pdf["v_lag1"] = g["v"].shift(1)
    pdf["v_lag2"] = g["v"].shift(2)
    assert list(got["id"]) == list(pdf["id"])
    assert list(got["pos"]) == list(pdf["pos"])
    assert list(got["s"]) == list(pdf["s"].astype(int))
    assert list(got["c"]) == list(pdf["c"].astype(int))
    for c in ("v_lag1", "v_lag2"):
        assert [None if pd.isna(x) else int(x) for x in got[c]] == [None if pd.isna(x) else int(x) for x in pdf[c]]


def test_text_functions(spark):
    rows = [("people_20250230.csv", " 12 Oak", "  a@B.Example ", "  jOHN   o'neil "),
            ("people_20250701_x.csv", "99999999999 x", "no-at", None),
            ("nodate.csv", "+7 y", "x@y@z.org", "é"),
            ("people_2025070.csv", None, None, "")]
    df = spark.createDataFrame(rows, "f string, a string, e string, n string")
    out = df.select(
        drop_date(F.col("f")).cast("string").alias("d"),
        house_number(F.col("a")).alias("h"),
        email_local(F.col("e")).alias("l"),
        email_domain(F.col("e")).alias("dom"),
        clean_name(F.col("n")).alias("c"),
    ).collect()
    assert [r.d for r in out] == [None, "2025-07-01", None, None]
    assert [r.h for r in out] == [None, None, 7, None]
    assert [r.l for r in out] == ["a", None, "x@y", None]
    assert [r.dom for r in out] == ["b.example", None, "z.org", None]
    assert [r.c for r in out] == ["John O'neil", None, "É", ""]


def test_running_total_over_the_whole_order(spark):
    data = _rows(seed=11, n=120)
    df = spark.createDataFrame(data, "id long, k string, v long, t long")
    numbered = number_rows(df, [F.col("t"), F.col("id")])
    got = running_totals(numbered, [], {"s": F.coalesce("v", F.lit(0))}, block_rows=5).toPandas().sort_values("pos")
    pdf = pd.DataFrame(data, columns=["id", "k", "v", "t"]).sort_values(["t", "id"])
    assert list(got["id"]) == list(pdf["id"])
    assert list(got["s"]) == list(pdf["v"].fillna(0).cumsum().astype(int))


def test_hot_keys_are_split_without_losing_pairs(spark):
    from flowdeck.operators.similarity import keyed_pairs

    # One key shared by 60 records (made hot by a low threshold) and a few ordinary keys.
    rows = [(i, 7, f"r{i}") for i in range(60)] + [(100 + i, 100 + i % 3, f"s{i}") for i in range(9)]
    keyed = spark.createDataFrame(rows, "id long, _key long, tag string")
    expected = sorted(
        (a[0], b[0]) for a in rows for b in rows if a[1] == b[1] and a[0] < b[0]
    )
    for hot_rows in (10, 1000):
        got = keyed_pairs(keyed, "id", ["tag"], hot_rows=hot_rows, salt=8).select("a_id", "b_id").collect()
        assert sorted(tuple(r) for r in got) == expected
