"""File sinks: CSV, delimited text (DAT), JSON Lines and Parquet.

A sink writes a folder of part files, one per Spark partition, in parallel.
Write modes follow the workflow semantics: CSV and DAT replace the folder;
JSON and Parquet refuse to write into an existing folder.  Any mode can be
overridden.  Overwriting a folder that the same plan reads from would destroy
the input before it is read, so such a write is rejected up front.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from flowdeck.sources.files import NULL_MARKER, TIMESTAMP_FORMAT, TIMESTAMP_NTZ_FORMAT


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and working folder, up to the first wildcard."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(re.split(r"[*?{\[]", path)[0] or ".")
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jpath).toString().rstrip("/")


def overlap(a: str, b: str) -> bool:
    """Whether one of two full paths is or contains the other."""
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def guard_overwrite(df: DataFrame, path: str) -> None:
    """Raise when ``path`` is, contains, or lies inside a file read by ``df``."""
    guard_files(df.sparkSession, df.inputFiles(), path)


def guard_files(spark: SparkSession, files: Iterable[str], path: str) -> None:
    """Raise when ``path`` is, contains, or lies inside one of ``files``."""
    target = full_path(spark, path)
    for f in files:
        if overlap(re.sub(r"^file:/+", "file:/", unquote(f)), target):
            raise ValueError(f"refusing to overwrite {path}: the dataset reads from it ({f})")


def exact_text_write_options() -> dict[str, str]:
    """Writer options for a lossless text round trip (see the exact reader)."""
    return {
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
    }


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    mode: str = "overwrite",
    exact: bool = False,
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Write CSV; by default replaces the folder and writes a header line."""
    if mode == "overwrite":
        guard_overwrite(df, path)
    writer = df.write.mode(mode).option("header", str(bool(header)).lower()).option("sep", sep)
    if exact:
        writer = writer.options(**exact_text_write_options())
    if options:
        writer = writer.options(**options)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)


def write_dat(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = "|",
    mode: str = "overwrite",
    exact: bool = False,
    **options: str,
) -> None:
    """Write delimited text with a chosen separator (pipe by default)."""
    write_csv(df, path, header=header, sep=sep, mode=mode, exact=exact, **options)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None, **options: str) -> None:
    """Write JSON Lines with explicit nulls and microsecond timestamps."""
    if mode == "overwrite":
        guard_overwrite(df, path)
    writer = (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if options:
        writer = writer.options(**options)
    (writer.partitionBy(*partition_by) if partition_by else writer).json(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Write Parquet, optionally partitioned into one sub-folder per value."""
    if mode == "overwrite":
        guard_overwrite(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.parquet(path)


def write_file(
    df: DataFrame,
    file_format: str,
    path: str,
    header: bool = True,
    sep: str | None = None,
    mode: str | None = None,
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Write by format name, matched in any case; unknown formats raise."""
    fmt = file_format.lower()
    if fmt == "csv":
        write_csv(df, path, header=header, sep=sep or ",", mode=mode or "overwrite", partition_by=partition_by, **options)
    elif fmt == "dat":
        write_dat(df, path, header=header, sep=sep or ",", mode=mode or "overwrite", partition_by=partition_by, **options)
    elif fmt == "json":
        write_json(df, path, mode=mode or "errorifexists", partition_by=partition_by, **options)
    elif fmt == "parquet":
        write_parquet(df, path, mode=mode or "errorifexists", partition_by=partition_by, **options)
    else:
        raise ValueError(f"unsupported output format {file_format!r}")
