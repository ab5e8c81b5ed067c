"""Dataflow and workflow-runner behaviour on small rows built here."""

from __future__ import annotations

import tempfile
import uuid
from decimal import Decimal

import pytest

from flowdeck.plans.dataflow import Dataflow, SinkStep, SourceStep, SqlStep
from flowdeck.sinks.files import write_csv, write_dat, write_json, write_parquet
from flowdeck.sinks.jdbc import append_jdbc
from flowdeck.sources.files import read_csv, read_dat
from flowdeck.sources.jdbc import JdbcProfile, read_jdbc

PEOPLE = [(1, "Ada", "Reed", "1 Oak St"), (2, "Bo", "Reed", "2 Oak St"), (3, "Cy", "Lund", "3 Oak St"),
          (4, "Di", "Marsh", "4 Oak St"), (5, "Ed", "Reed", "5 Oak St"), (6, "Flo Ann", "Voss", "06 Oak St")]
USERS = [(1, "ada", "ada@example.com", "10 Elm Rd"), (2, "bo", None, "20 Elm Rd"),
         (3, None, "cy@example.com", "30 Elm Rd"), (4, "di", "di@example.com", "40 Elm Rd")]
ACCOUNTS = [(11, "ada", Decimal("100.50")), (12, "ada", Decimal("-7.25")), (13, "bo", Decimal("0.00")),
            (14, None, Decimal("9.00")), (15, "di", Decimal("40.00")), (16, "ADA", Decimal("1.00"))]
EXPECTED = sorted([
    ("Ada", "Reed", "ada", Decimal("100.50"), "ada@example.com", "10 Elm Rd"),
    ("Ada", "Reed", "ada", Decimal("-7.25"), "ada@example.com", "10 Elm Rd"),
    ("Bo", "Reed", "bo", Decimal("0.00"), None, "20 Elm Rd"),
], key=str)


def _dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


@pytest.fixture(scope="module")
def db(spark):
    profile = JdbcProfile(url=f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true",
                          driver="org.apache.derby.jdbc.EmbeddedDriver")
    append_jdbc(spark.createDataFrame(USERS, "id int, name string, email string, address string"), profile, "users")
    append_jdbc(spark.createDataFrame(ACCOUNTS, "id int, name string, balance decimal(12,2)"), profile, "accounts")
    return profile


@pytest.fixture(scope="module")
def people_csv(spark):
    path = _dir()
    write_csv(spark.createDataFrame(PEOPLE, "id int, firstname string, lastname string, address string"), path)
    return path


def test_sink_writes_the_named_input(spark, tmp_path):
    src = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    src.createOrReplaceTempView("src_rows")
    out = str(tmp_path / "first")
    Dataflow((
        SqlStep("first", "SELECT k FROM src_rows"),
        SqlStep("second", "SELECT v FROM src_rows"),
        SinkStep("w", "first", "parquet", path=out),
    )).run(spark)
    assert spark.read.parquet(out).columns == ["k"]


def test_write_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "k int, v string")
    csv = str(tmp_path / "csv")
    write_csv(df, csv)
    write_csv(df, csv)
    assert spark.read.option("header", True).csv(csv).count() == 1
    for writer in (write_json, write_parquet):
        path = str(tmp_path / writer.__name__)
        writer(df, path)
        with pytest.raises(Exception):
            writer(df, path)


def test_overwrite_of_an_input_is_refused(spark, tmp_path):
    path = str(tmp_path / "in")
    write_csv(spark.createDataFrame([(1,)], "k int"), path)
    df = read_csv(spark, path)
    with pytest.raises(ValueError):
        write_csv(df, path)
    assert read_csv(spark, path).count() == 1


def test_unknown_format_raises(spark, tmp_path):
    with pytest.raises(ValueError):
        Dataflow((SourceStep("x", "xml", path=str(tmp_path)),)).run(spark)


def test_exact_text_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up values chosen to break naive CSV handling.
    rows = [(1, "", None, ' pad ', 'a "quoted", value'), (2, "line\nbreak", "Café", "\\N?", "x|y")]
    df = spark.createDataFrame(rows, "k int, a string, b string, c string, d string")
    path = str(tmp_path / "exact")
    write_csv(df, path, sep="|", exact=True)
    back = read_csv(spark, path, sep="|", schema="k int, a string, b string, c string, d string", exact=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_large_text_files_are_read_in_blocks(spark, tmp_path):
    # Made-up rows with line breaks and quotes, in one file of many small blocks.
    values = ["plain", "two\nlines", 'said "a\nb"', "\n\n", "\r\n", "", None, "x" * 300 + "\n" + "y" * 300, '"', " end ", "\r"]
    df = spark.createDataFrame([(i, values[i % 11], values[i * 7 % 11]) for i in range(500)], "k int, a string, `b c` string")
    path, limit = str(tmp_path / "one"), "spark.sql.files.maxPartitionBytes"
    write_csv(df.coalesce(1), path, exact=True)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "500")
    try:
        back = read_csv(spark, path, schema=df.schema, exact=True)
        assert sorted(back.collect(), key=lambda r: r.k) == df.collect()
    finally:
        spark.conf.set(limit, before)
    assert back.schema == df.schema
    assert max(p.stat().st_size for p in (tmp_path / "one").glob("part-*")) > 20_000
    (blocks,) = {f.rsplit("/", 1)[0] for f in back.inputFiles()}
    assert spark.read.parquet(blocks).select("block").distinct().count() > 20


def test_folder_names_carry_columns_of_exact_text(spark, tmp_path):
    # Made-up rows; a folder name keeps its declared type.
    df = spark.createDataFrame([(1, "a\nb", "007"), (2, "c", "7"), (3, None, None)], "k int, a string, part string")
    write_dat(df, str(tmp_path / "parts"), exact=True, partition_by=["part"])
    back = read_dat(spark, str(tmp_path / "parts"), schema=df.schema, exact=True)
    assert back.schema == df.schema and sorted(back.collect()) == df.collect()


def test_text_lines_may_end_with_carriage_returns(spark, tmp_path):
    # A made-up drop with Windows line ends and blank lines.
    (tmp_path / "drop.csv").write_bytes(b'\r\nk,a\r\n1,x\r\n\r\n2,"y\r\nz"\r\n3,"w"')
    back = read_csv(spark, str(tmp_path / "drop.csv"), schema="k int, a string", exact=True)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, "y\r\nz"), (3, "w")]


def test_partitioned_jdbc_read_covers_every_row(spark, db):
    full = read_jdbc(spark, db, "accounts", partition_column="id", num_partitions=4)
    assert full.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in full.collect()) == [a[0] for a in ACCOUNTS]


def test_dat_export_replaces_its_folder(spark, data_root, tmp_path):
    from flowdeck.jobs.accounts import accounts_dat_write

    out = str(tmp_path / "dat")
    d = f"{data_root}/odd"
    accounts_dat_write(spark, d, out_dir=out)
    again = accounts_dat_write(spark, d, out_dir=out)
    assert again.count() == spark.read.parquet(f"{d}/accounts.parquet").count()
    with open(next((tmp_path / "dat").glob("part-*"))) as fh:
        assert fh.readline().rstrip("\n") == "id|name|balance|status|opened_at"


def test_quarantine_splits_every_row(spark, data_root, tmp_path):
    from flowdeck.jobs.feed import people_quarantine

    d = f"{data_root}/odd"
    root = str(tmp_path / "checked")
    people_quarantine(spark, d, out_dir=root)
    clean, held = spark.read.parquet(f"{root}/table=clean"), spark.read.parquet(f"{root}/table=quarantine")
    assert clean.count() + held.count() == spark.read.parquet(f"{d}/people.parquet").count()
    assert clean.where("reason IS NOT NULL").count() == 0
    assert held.where("reason IS NULL").count() == 0
