"""Streaming jobs: stops and restarts neither lose nor repeat input."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from flowdeck.jobs.logs import RUN_OUTCOMES_SQL
from flowdeck.jobs.streams import LOG_ERRORS_STREAM_SQL
from flowdeck.streaming.jobs import RUN_LOG_DDL, run_error_counts, run_run_status


def _split_log(spark, data_dir, parts):
    """Write the log table as several files in a folder, in a scrambled order of arrival."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{data_dir}/run_log.parquet")
    chunks = log.randomSplit([1.0] * parts, seed=3)
    folders = []
    for i, chunk in enumerate(chunks):
        folder = f"{root}/batch{i}"
        chunk.write.parquet(folder)
        folders.append(folder)
    return root, folders


def test_run_status_survives_restarts(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, folders = _split_log(spark, d, 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{work}/inbox"
    table, ckpt = f"{work}/status", f"{work}/ckpt"
    for i, folder in enumerate(folders):
        # Files arrive one folder at a time; each arrival is handled by a fresh start.
        spark.read.parquet(folder).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(RUN_LOG_DDL).option("maxFilesPerTrigger", 1).parquet(inbox)
        result = run_run_status(spark, stream, table, ckpt)
    assert_same_rows(result.collect(), duck(d).sql(RUN_OUTCOMES_SQL).fetchall(), "run_status")


def test_error_counts_survive_restarts(spark, data_root):
    d = f"{data_root}/odd"
    _, folders = _split_log(spark, d, 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{work}/inbox"
    table, ckpt = f"{work}/errors", f"{work}/ckpt"
    for folder in folders:
        spark.read.parquet(folder).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(RUN_LOG_DDL).parquet(inbox)
        result = run_error_counts(spark, stream, table, ckpt)
    result = run_error_counts(spark, spark.readStream.schema(RUN_LOG_DDL).parquet(inbox), table, ckpt)
    assert_same_rows(result.collect(), duck(d).sql(LOG_ERRORS_STREAM_SQL).fetchall(), "errors")
    assert result.where(F.col("errors") <= 0).count() == 0
