"""Streaming jobs over job logs and feed drops.

All of them read files as they arrive (``readStream``), keep their progress
in a checkpoint folder, and can be stopped and restarted at any point.  The
``*_stream`` functions build the streaming DataFrame; the ``run_*``
functions start a query that drains what is available and return the
resulting table.  Table and checkpoint folders are arguments so that a
restarted job resumes from the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import logs as L
from flowdeck.functions.time import instant_as_ntz, ntz_as_instant
from flowdeck.jobs.feed import LATEST_ORDER, PEOPLE_DDL
from flowdeck.operators.merge import read_current, upsert_latest
from flowdeck.sources.files import exact_text_read_options
from flowdeck.streaming.upsert import replace_by_key, run_to_end, start_upsert
from flowdeck.workspace import is_dir

RUN_LOG_DDL = "log_file string, line_no bigint, line string"
ERROR_COUNTS_DDL = "project string, window_start timestamp_ntz, window_end timestamp_ntz, errors bigint"
RUN_STATUS_DDL = (
    "run_id string, project string, started_at timestamp_ntz, ended_at timestamp_ntz, steps_done int, "
    "failed_step int, status string, exit_code int"
)
DAILY_COUNTS_DDL = "day_start timestamp_ntz, day_end timestamp_ntz, rows bigint"


#: Files count as new however old they are; by default a file a week older than the newest is skipped.
ANY_AGE = "36500d"


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a named Parquet table of a data folder (a file or a folder of files)."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def drops_stream(spark: SparkSession, drops_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream feed drop files (headered, exactly written CSV) from a folder tree."""
    reader = (
        spark.readStream.schema(PEOPLE_DDL)
        .option("header", "true")
        .options(**exact_text_read_options())
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(drops_dir)


# --- job logs ------------------------------------------------------------------


def error_counts_stream(run_log: DataFrame) -> DataFrame:
    """ERROR header lines per project and ten-minute window (a running aggregate)."""
    line = F.col("line")
    errors = run_log.where(L.is_header(line) & (L.header_level(line) == "ERROR")).select(
        L.project_of_file(F.col("log_file")).alias("project"), L.header_ts(line).alias("ts")
    )
    counts = errors.groupBy("project", F.window("ts", "10 minutes").alias("w")).agg(F.count(F.lit(1)).alias("errors"))
    return counts.select("project", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")


def run_status_updates(run_log: DataFrame) -> DataFrame:
    """Per run: start, latest end, completed steps and first failed step so far.

    Every field is a minimum, maximum or set, so a line written twice in a
    row changes nothing and lines may arrive in any order.
    """
    line = F.col("line")
    msg = L.header_message(line)
    ev = run_log.where(L.is_header(line)).select(
        L.header_run(line).alias("run_id"),
        L.header_ts(line).alias("ts"),
        "line_no",
        L.start_project(msg).alias("sp"),
        L.done_step(msg).alias("ds"),
        L.failed_step(msg).alias("fs"),
        L.end_status(msg).alias("es"),
        L.end_exit(msg).alias("ee"),
    )
    start, end = F.col("sp").isNotNull(), F.col("es").isNotNull()
    order = F.struct("ts", "line_no")
    agg = ev.groupBy("run_id").agg(
        F.min_by(F.when(start, F.struct("sp", "ts")), F.when(start, order)).alias("_s"),
        F.max_by(F.when(end, F.struct("ts", "es", "ee")), F.when(end, order)).alias("_e"),
        F.collect_set("ds").alias("_done"),
        F.min("fs").alias("failed_step"),
    )
    return agg.select(
        "run_id",
        F.col("_s.sp").alias("project"),
        F.col("_s.ts").alias("started_at"),
        F.col("_e.ts").alias("ended_at"),
        F.size("_done").cast("int").alias("steps_done"),
        "failed_step",
        F.coalesce(F.col("_e.es"), F.lit("unfinished")).alias("status"),
        F.col("_e.ee").alias("exit_code"),
    )


def run_error_counts(spark: SparkSession, run_log: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Drain the log stream into the error-count table; return the table."""
    run_to_end(
        start_upsert(error_counts_stream(run_log), table_root, checkpoint, ERROR_COUNTS_DDL, replace_by_key(["project", "window_start"]))
    )
    return read_current(spark, table_root, ERROR_COUNTS_DDL)


def run_run_status(spark: SparkSession, run_log: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Drain the log stream into the run-status table; return runs with a start line."""
    run_to_end(start_upsert(run_status_updates(run_log), table_root, checkpoint, RUN_STATUS_DDL, replace_by_key(["run_id"])))
    return read_current(spark, table_root, RUN_STATUS_DDL).where(F.col("project").isNotNull())


# --- feed drops ----------------------------------------------------------------


def daily_counts_stream(people: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Feed changes per day of change time; rows later than ``lateness`` behind
    the newest change time seen are dropped by the watermark."""
    events = people.withColumn("_event", ntz_as_instant(F.col("changed_at")))
    counts = (
        events.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select(
        instant_as_ntz(F.col("w.start")).alias("day_start"), instant_as_ntz(F.col("w.end")).alias("day_end"), "rows"
    )


def run_daily_counts(spark: SparkSession, people: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Drain the feed stream into the per-day count table; return the table."""
    run_to_end(start_upsert(daily_counts_stream(people), table_root, checkpoint, DAILY_COUNTS_DDL, replace_by_key(["day_start"])))
    return read_current(spark, table_root, DAILY_COUNTS_DDL)


def _latest_merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert_latest(current, batch, ["id"], [F.col(c) for c in LATEST_ORDER])


def run_people_upsert(spark: SparkSession, drops: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Upsert every arriving drop into the current-state table keyed by id."""
    run_to_end(start_upsert(drops, table_root, checkpoint, PEOPLE_DDL, _latest_merge, output_mode="append"))
    return read_current(spark, table_root, PEOPLE_DDL)


def run_incremental_append(spark: SparkSession, drops: DataFrame, history_dir: str, checkpoint: str) -> DataFrame:
    """Append the rows of drop files not loaded before to the history table.

    The file source remembers every file it has consumed and the Parquet sink
    commits each batch's files in its log together with that progress, so a
    rerun skips loaded files and a stopped run leaves no visible partial file.
    """
    query = (
        drops.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(history_dir)
    )
    run_to_end(query)
    return spark.read.schema(PEOPLE_DDL).parquet(history_dir)
