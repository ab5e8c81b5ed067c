"""Streaming jobs over the given log and feed tables.

Each reads its table as a file stream, drains it with an available-now
trigger into a table under the session's checkpoint folder, and returns the
table.  The same functions in ``flowdeck.streaming.jobs`` take explicit
table and checkpoint folders, which is how a long-running deployment
resumes after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowdeck.jobs.feed import PEOPLE_DDL
from flowdeck.jobs.logs import RUN_OUTCOMES_SQL
from flowdeck.streaming.jobs import (
    RUN_LOG_DDL,
    run_daily_counts,
    run_error_counts,
    run_run_status,
    table_stream,
)
from flowdeck.workspace import fresh_dir


def log_errors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR lines per project in ten-minute windows, maintained from the log stream."""
    stream = table_stream(spark, data_dir, "run_log", RUN_LOG_DDL)
    return run_error_counts(spark, stream, fresh_dir(spark, "log-errors"), fresh_dir(spark, "log-errors-ckpt"))


LOG_ERRORS_STREAM_SQL = r"""
WITH e AS (SELECT CASE WHEN starts_with(log_file, '/srv/etl/logs/') THEN split_part(substr(log_file, 15), '/', 1) END AS project,
    CAST(strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMP) AS ts
  FROM run_log WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \| ERROR \| run=\S+ '))
SELECT project, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
  time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end, count(*) AS errors
FROM e GROUP BY 1, 2, 3
"""


def run_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every run, maintained from the log stream."""
    stream = table_stream(spark, data_dir, "run_log", RUN_LOG_DDL)
    return run_run_status(spark, stream, fresh_dir(spark, "run-status"), fresh_dir(spark, "run-status-ckpt"))


RUN_STATUS_STREAM_SQL = RUN_OUTCOMES_SQL


def feed_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed changes per day from the feed stream, with a two-day lateness allowance."""
    stream = table_stream(spark, data_dir, "people", PEOPLE_DDL)
    return run_daily_counts(spark, stream, fresh_dir(spark, "feed-daily"), fresh_dir(spark, "feed-daily-ckpt"))
