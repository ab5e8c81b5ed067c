"""Source, sink and composition jobs: each writes or binds a table and returns
what a reader gets back, so a round trip can be compared with the original.

Writes go to fresh folders under the session's checkpoint folder.  Text
formats are written with the exact options, so values come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowdeck.plans.dataflow import Dataflow, SourceStep, SqlStep
from flowdeck.sinks.files import write_csv, write_dat, write_json, write_parquet
from flowdeck.sources.files import read_csv, read_dat, read_json, read_parquet
from flowdeck.workspace import fresh_dir, read_table, table_path


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def roundtrip_csv(spark: SparkSession, df: DataFrame, sep: str = ",", out_dir: str | None = None) -> DataFrame:
    path = out_dir or fresh_dir(spark, "csv")
    write_csv(df, path, header=True, sep=sep, exact=True)
    return read_csv(spark, path, sep=sep, schema=_ddl(df), exact=True)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers as CSV with a header (replacing the folder) and read them back."""
    return roundtrip_csv(spark, read_table(spark, data_dir, "customer"))


def sink_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parts as pipe-separated text and read them back."""
    df = read_table(spark, data_dir, "part")
    path = fresh_dir(spark, "dat")
    write_dat(df, path, sep="|", exact=True)
    return read_dat(spark, path, sep="|", schema=_ddl(df), exact=True)


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events as JSON Lines (failing if the folder exists) and read them back."""
    df = read_table(spark, data_dir, "events")
    path = fresh_dir(spark, "json")
    write_json(df, path)
    return read_json(spark, path, schema=_ddl(df))


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders as Parquet (failing if the folder exists) and read them back."""
    df = read_table(spark, data_dir, "orders")
    path = fresh_dir(spark, "parquet")
    write_parquet(df, path)
    return read_parquet(spark, path)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by event type and read them back."""
    df = read_table(spark, data_dir, "events")
    path = fresh_dir(spark, "parquet-by-type")
    write_parquet(df.hint("rebalance", "event_type"), path, partition_by=["event_type"])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


CUSTOMER_TABLE_SQL = "SELECT * FROM customer"
PART_TABLE_SQL = "SELECT * FROM part"
EVENTS_TABLE_SQL = "SELECT * FROM events"
ORDERS_TABLE_SQL = "SELECT * FROM orders"


def _source(data_dir: str, name: str, view: str | None = None) -> SourceStep:
    return SourceStep(name=view or name, format="parquet", path=table_path(data_dir, name))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders through a Parquet source step."""
    return Dataflow((_source(data_dir, "orders"),)).run(spark)["orders"]


def named_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind a name, rebind it to a narrower result, and read the latest binding."""
    flow = Dataflow(
        (
            _source(data_dir, "customer", "c"),
            SqlStep("c", "SELECT c_custkey, c_name, c_nationkey FROM c WHERE c_nationkey < 10"),
            SqlStep("picked", "SELECT c_custkey, c_name FROM c"),
        )
    )
    return flow.run(spark)["picked"]


NAMED_VIEW_SQL = "SELECT c_custkey, c_name FROM customer WHERE c_nationkey < 10"


def sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """One SQL step over a bound table."""
    flow = Dataflow(
        (
            _source(data_dir, "customer"),
            SqlStep("segments", "SELECT c_mktsegment, count(*) AS n, round(sum(c_acctbal), 2) AS bal FROM customer GROUP BY c_mktsegment"),
        )
    )
    return flow.run(spark)["segments"]


SQL_TRANSFORM_SQL = "SELECT c_mktsegment, count(*) AS n, round(sum(c_acctbal), 2) AS bal FROM customer GROUP BY c_mktsegment"


def sql_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stacked SQL steps, planned as one query."""
    flow = Dataflow(
        (
            _source(data_dir, "customer"),
            _source(data_dir, "orders"),
            SqlStep("big", "SELECT o_custkey, o_totalprice FROM orders WHERE o_totalprice > 100000"),
            SqlStep("per_cust", "SELECT o_custkey, count(*) AS n FROM big GROUP BY o_custkey"),
            SqlStep("named", "SELECT c_name, n FROM per_cust JOIN customer ON o_custkey = c_custkey"),
        )
    )
    return flow.run(spark)["named"]


SQL_CHAIN_SQL = """
SELECT c_name, n FROM (SELECT o_custkey, count(*) AS n FROM orders WHERE o_totalprice > 100000 GROUP BY o_custkey) p
JOIN customer ON o_custkey = c_custkey
"""
SCAN_PARQUET_SQL = ORDERS_TABLE_SQL
