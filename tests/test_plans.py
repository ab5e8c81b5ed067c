"""Physical plans: filters and columns reach the scans, bounded broadcasts, partial top-k."""

from __future__ import annotations

import duckdb

from flowdeck.jobs import accounts, feed, sql_surface
from flowdeck.operators.ordering import number_rows
from flowdeck.operators.similarity import expand_keys, keyed_pairs
from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_parquet_scan(spark, data_root):
    plan = _plan(accounts.overdrawn_open_accounts(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [Or(And(EqualTo(status,open)" in plan
    assert "ReadSchema: struct<id:bigint,name:string,balance:decimal(12,2),status:string>" in plan


def test_grouping_reads_two_columns_and_aggregates_partially(spark, data_root):
    plan = _plan(accounts.holders_many_accounts(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<name:string,balance:decimal(12,2)>" in plan
    assert "partial_count" in plan and "partial_sum" in plan


def test_top_k_per_holder_limits_before_the_shuffle(spark, data_root):
    plan = _plan(accounts.top3_accounts_per_holder(spark, f"{data_root}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2


def test_numbering_broadcasts_only_partition_offsets(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/accounts.parquet")
    plan = _plan(number_rows(df.select("id", "name"), [F.col("name"), F.col("id")]))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


def test_sort_returns_rows_in_order(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = [tuple(r) for r in sql_surface.sort(spark, d).collect()]
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    assert got == con.sql(sql_surface.SORT_SQL).fetchall()


def test_sorted_export_keeps_positions_dense(spark, data_root):
    out = accounts.accounts_sorted_export(spark, f"{data_root}/odd")
    pos = sorted(r.pos for r in out.select("pos").collect())
    assert pos == list(range(1, len(pos) + 1))


def test_partitioned_write_prunes_folders(spark, data_root, tmp_path):
    path = str(tmp_path / "by_drop")
    feed.people_partitioned_write(spark, f"{data_root}/odd", out_dir=path)
    one_day = spark.read.parquet(path).where(F.col("drop_date") == F.lit("2025-08-01").cast("date"))
    assert "PartitionFilters: [isnotnull(drop_date" in _plan(one_day)
    assert one_day.count() == spark.read.parquet(path).where("drop_date = DATE'2025-08-01'").count()


def test_exploded_keys_are_not_broadcast(spark):
    records = spark.createDataFrame([(i, f"name{i % 9}", "1") for i in range(30)], "id long, f string, house string")
    keyed = expand_keys(records, "house", ["f"])
    assert "BroadcastHashJoin" not in _plan(keyed_pairs(keyed, "id", ["f", "house"]))
    split = _plan(keyed_pairs(keyed, "id", ["f", "house"], hot_rows=5, salt=4))
    assert "SortMergeJoin [_key" in split and "_b" in split.split("SortMergeJoin [_key")[1].split("]")[0]
