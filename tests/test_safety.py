"""Inputs survive overwrites, streams and merges lose nothing, odd tables give defined results."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowdeck import Dataflow, SinkStep, SourceStep, SqlStep
from flowdeck.jobs import accounts, feed
from flowdeck.plans.documents import parse_documents
from flowdeck.sinks.files import write_csv
from flowdeck.streaming.jobs import drops_stream, run_people_upsert

PEOPLE = "id bigint, firstname string, lastname string, address string, source_file string, changed_at timestamp_ntz"
ACCOUNTS = "id bigint, name string, balance decimal(12,2), status string, opened_at timestamp_ntz"
USERS = "id bigint, name string, email string, address string, created_at timestamp_ntz, updated_at timestamp_ntz"


def _files(folder) -> list[str]:
    return sorted(f for f in os.listdir(folder) if f.endswith(".csv"))


@pytest.mark.parametrize("case", ["two sinks", "relative", "blank", "other source"])
def test_a_plan_never_overwrites_what_it_reads(spark, tmp_path, case):
    source = tmp_path / ("in put" if case == "blank" else "input")
    write_csv(spark.range(5), str(source))
    before = _files(source)
    target = os.path.relpath(source) if case == "relative" else str(source)
    steps = [SourceStep("a", "csv", path=str(source)), SqlStep("b", "SELECT * FROM a")]
    if case == "two sinks":
        steps.append(SinkStep("x", "b", "csv", path=str(tmp_path / "x")))
    if case == "other source":
        write_csv(spark.range(3), str(tmp_path / "second"))
        steps[1:] = [SourceStep("c", "csv", path=str(tmp_path / "second")), SqlStep("b", "SELECT * FROM c")]
    steps.append(SinkStep("y", "b", "csv", path=target))
    with pytest.raises(ValueError, match="refusing to overwrite"):
        Dataflow(tuple(steps)).run(spark)
    assert _files(source) == before
    assert not (tmp_path / "x").exists()


def _person(i: int, address: str, day: int) -> tuple:
    return i, "A", "B", address, f"people_202601{day:02d}.csv", datetime(2026, 1, day)


def _drop(spark, folder, *rows, old: bool = False) -> None:
    write_csv(spark.createDataFrame(rows, PEOPLE), str(folder), exact=True)
    if old:
        for f in os.listdir(folder):
            os.utime(folder / f, (1_600_000_000, 1_600_000_000))


def test_streams_take_old_files_and_new_checkpoints(spark, tmp_path):
    drops, table = tmp_path / "drops", str(tmp_path / "table")
    _drop(spark, drops / "1", _person(1, "x", 1))
    run_people_upsert(spark, drops_stream(spark, str(drops)), table, str(tmp_path / "c1"))
    _drop(spark, drops / "2", _person(2, "y", 2), old=True)
    now = run_people_upsert(spark, drops_stream(spark, str(drops)), table, str(tmp_path / "c1"))
    assert sorted(r.id for r in now.collect()) == [1, 2]
    _drop(spark, drops / "3", _person(3, "z", 3))
    now = run_people_upsert(spark, drops_stream(spark, str(drops)), table, str(tmp_path / "c2"))
    assert sorted(r.id for r in now.collect()) == [1, 2, 3]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merges_build_on_the_stored_table(spark, tmp_path, order):
    feeds = [[_person(1, "A", 1), _person(1, "C", 9)], [_person(1, "B", 5), _person(2, "D", 3)]]
    users = spark.createDataFrame([(i, "n", "e", "old", datetime(2025, 1, 1), None) for i in (1, 2)], USERS)
    for k, rows in enumerate([*feeds, feeds[0] + feeds[1]]):
        spark.createDataFrame(rows, PEOPLE).write.parquet(str(tmp_path / f"{k}/people.parquet"))
        users.write.parquet(str(tmp_path / f"{k}/users.parquet"))
    for job in (feed.people_address_history, feed.users_address_merge):
        for k in order:
            merged = job(spark, str(tmp_path / str(k)), str(tmp_path / job.__name__))
        at_once = job(spark, str(tmp_path / "2"), str(tmp_path / f"{job.__name__}-once"))
        assert sorted(map(str, merged.collect())) == sorted(map(str, at_once.collect()))


def test_a_sink_without_input_skips_function_definitions(spark, tmp_path):
    steps = (
        SqlStep("rows", "SELECT 1 AS a"),
        SqlStep("define", "CREATE OR REPLACE TEMPORARY FUNCTION plus_one(x INT) RETURNS INT RETURN x + 1"),
        SinkStep("out", None, "csv", path=str(tmp_path / "out")),
    )
    Dataflow(steps).run(spark)
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 1


def test_text_after_a_document_is_no_json(spark):
    bodies = ['{"a":1}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "", " {} "]
    docs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.valid_json for r in parse_documents(docs).orderBy("i").collect()] == [True, False, False, False, True, False, True]


def test_constant_and_missing_balances(spark, tmp_path):
    day = datetime(2026, 1, 1)
    rows = [(1, "a", 5, "open", day), (2, "a", 5, "open", datetime(2026, 2, 1)), (3, "b", None, "closed", day)]
    table = spark.createDataFrame([(i, n, b, s, d) for i, n, b, s, d in rows], ACCOUNTS.replace("decimal(12,2)", "int"))
    table.withColumn("balance", F.col("balance").cast("decimal(12,2)")).write.parquet(str(tmp_path / "accounts.parquet"))
    got = {r.status: r for r in accounts.balance_stats_by_status(spark, str(tmp_path)).collect()}
    assert got["open"].corr is None and got["open"].n == 2
    assert got["closed"].n == 0 and got["closed"].median is None


def test_empty_feeds_and_repeatable_samples(spark, tmp_path, data_root):
    spark.createDataFrame([], PEOPLE).write.parquet(str(tmp_path / "people.parquet"))
    spark.createDataFrame([], USERS).write.parquet(str(tmp_path / "users.parquet"))
    assert feed.people_partitioned_write(spark, str(tmp_path)).count() == 0
    assert feed.people_quarantine(spark, str(tmp_path)).count() == 0
    once = {r.id for r in accounts.accounts_sample(spark, f"{data_root}/sf0.001").collect()}
    spark.read.parquet(f"{data_root}/sf0.001/accounts.parquet").repartition(7).write.parquet(str(tmp_path / "accounts.parquet"))
    assert once and once == {r.id for r in accounts.accounts_sample(spark, str(tmp_path)).collect()}


def test_overwrite_of_a_path_inside_sql_is_refused(spark, tmp_path):
    """The dataset feeds two sinks, so it is persisted, which hides its files."""
    path = str(tmp_path / "kept")
    spark.range(5).write.option("header", "true").csv(path)
    steps = (SqlStep("t", f"SELECT * FROM csv.`{path}`"), SinkStep("a", "t", "csv", path=str(tmp_path / "out")), SinkStep("b", "t", "csv", path=path))
    with pytest.raises(ValueError, match="refusing to overwrite"):
        Dataflow(steps).run(spark)
    assert spark.read.option("header", "true").csv(path).count() == 5
