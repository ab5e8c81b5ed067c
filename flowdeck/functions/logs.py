"""Column expressions that read job log lines.

A header line reads ``YYYY-MM-DD HH:MM:SS,mmm | LEVEL | run=<id> <message>``;
other lines (traceback text) belong to the header line before them.
Messages: ``start project=P steps=K``, ``step=I begin category=C``,
``step=I done``, ``step=I slow seconds=S``, ``step=I failed: TEXT`` and
``end status=S exit=E``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) \| ([A-Z]+) \| run=(\S+) (.*)$"
START = r"^start project=(\S+) steps=(\d+)"
BEGIN = r"^step=(\d+) begin category=(\S*)"
DONE = r"^step=(\d+) done"
FAILED = r"^step=(\d+) failed: (.*)$"
END = r"^end status=(\S+) exit=(-?\d+)"
LOG_ROOT = "/srv/etl/logs/"


def is_header(line: Column) -> Column:
    return line.rlike(HEADER)


def header_ts(line: Column) -> Column:
    """The stamp with its milliseconds, as a timestamp without time zone."""
    stamp = F.concat(F.regexp_extract(line, HEADER, 1), F.lit("."), F.regexp_extract(line, HEADER, 2))
    return F.to_timestamp_ntz(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))


def header_level(line: Column) -> Column:
    return F.regexp_extract(line, HEADER, 3)


def header_run(line: Column) -> Column:
    return F.regexp_extract(line, HEADER, 4)


def header_message(line: Column) -> Column:
    return F.regexp_extract(line, HEADER, 5)


def _group(msg: Column, pattern: str, idx: int) -> Column:
    return F.when(msg.rlike(pattern), F.regexp_extract(msg, pattern, idx))


def start_project(msg: Column) -> Column:
    return _group(msg, START, 1)


def begin_step(msg: Column) -> Column:
    return _group(msg, BEGIN, 1).try_cast("int")


def begin_category(msg: Column) -> Column:
    return _group(msg, BEGIN, 2)


def done_step(msg: Column) -> Column:
    return _group(msg, DONE, 1).try_cast("int")


def failed_step(msg: Column) -> Column:
    return _group(msg, FAILED, 1).try_cast("int")


def failed_text(msg: Column) -> Column:
    return _group(msg, FAILED, 2)


def end_status(msg: Column) -> Column:
    return _group(msg, END, 1)


def end_exit(msg: Column) -> Column:
    return _group(msg, END, 2).try_cast("int")


def project_of_file(log_file: Column) -> Column:
    """Path segment after the log root; null when the file lies elsewhere."""
    rest = F.substring(log_file, len(LOG_ROOT) + 1, 1 << 30)
    return F.when(log_file.startswith(LOG_ROOT), F.substring_index(rest, "/", 1))
