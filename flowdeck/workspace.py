"""Shared storage for the intermediate and output folders a job creates.

Jobs that write files (sinks, merge tables, streaming checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is on shared storage on a real cluster, so any executor can read what another
wrote and a lost executor loses nothing.  Each call takes a fresh, uniquely
named sub-folder, so concurrent runs never collide and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _configured_root(spark: SparkSession) -> str | None:
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    return spark.conf.get("spark.checkpoint.dir", None) or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and Spark runs in local mode (one machine), a
    new scratch folder is taken; on a cluster a missing setting is an error,
    since a machine-local folder is not visible to other executors.
    """
    root = _configured_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job outputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = _configured_root(spark)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    Cuts its lineage, so lost work restarts from the files, and tells the
    planner its true size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tagged(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` stored with a column that tells all rows apart, whatever their ids, and the name of that column."""
    name, taken = "row_tag", {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return stored(df.withColumn(name, F.monotonically_increasing_id()), label), name
