"""Queries whose results are checked by a bound or a brute-force statement."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import identity_oracle
from flowdeck.jobs import accounts, identity, streams


def test_accounts_sample_is_repeatable_and_bounded(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = accounts.accounts_sample(spark, d)
    rows = sorted(r.id for r in a.collect())
    again = sorted(r.id for r in accounts.accounts_sample(spark, d).collect())
    n = spark.read.parquet(f"{d}/accounts.parquet").count()
    assert rows == again
    assert len(rows) == len(set(rows))
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_approx_holder_stats_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    acc = spark.read.parquet(f"{d}/accounts.parquet")
    exact = acc.where(F.col("name").isNotNull()).select("name").distinct().count()
    r = accounts.approx_holder_stats(spark, d).first()
    assert abs(r.distinct_names - exact) <= 0.05 * exact
    bal = sorted(x.balance for x in acc.where(F.col("balance").isNotNull()).select("balance").collect())
    n = len(bal)
    for value, q in ((r.p50, 0.5), (r.p99, 0.99)):
        ranks = [i + 1 for i, b in enumerate(bal) if b == value]
        assert ranks, f"{value} is not a balance"
        target = math.ceil(q * n)
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_duplicate_clusters_match_union_find(spark, data_root):
    for scale in ("sf0.01", "odd"):
        d = f"{data_root}/{scale}"
        got = sorted(tuple(r) for r in identity.person_duplicate_clusters(spark, d).collect())
        users = [tuple(r) for r in spark.read.parquet(f"{d}/users.parquet").select("id", "name", "email").collect()]
        assert got == sorted(identity_oracle.clusters(users))


def test_fuzzy_pairs_match_brute_force(spark, data_root):
    for scale in ("sf0.01", "odd"):
        d = f"{data_root}/{scale}"
        got = sorted(tuple(r) for r in identity.person_fuzzy_pairs(spark, d).collect())
        people = [tuple(r) for r in spark.read.parquet(f"{d}/people.parquet").collect()]
        assert got == sorted(identity_oracle.fuzzy_pairs(people))


def test_feed_daily_counts_cover_the_feed(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = streams.feed_stream_daily_counts(spark, d)
    total = got.agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(f"{d}/people.parquet").count()


def test_run_log_gaps_on_built_rows(spark, tmp_path):
    from flowdeck.jobs.logs import run_log_gaps

    # Made-up log lines: one large file with holes, one small file starting late.
    kept = [n for n in range(1, 3001) if n not in (5, 6, 7, 1000, 2999)]
    rows = [("/srv/etl/logs/p/w1.log", n, f"line {n}") for n in kept]
    rows += [("/srv/etl/logs/q/w2.log", n, "x") for n in (4, 5, 9)]
    spark.createDataFrame(rows, "log_file string, line_no bigint, line string").write.parquet(
        str(tmp_path / "run_log.parquet")
    )
    got = sorted(tuple(r) for r in run_log_gaps(spark, str(tmp_path)).collect())
    assert got == sorted([
        ("/srv/etl/logs/p/w1.log", 4, 5, 7, 3),
        ("/srv/etl/logs/p/w1.log", 999, 1000, 1000, 1),
        ("/srv/etl/logs/p/w1.log", 2998, 2999, 2999, 1),
        ("/srv/etl/logs/q/w2.log", 5, 6, 8, 3),
    ])
