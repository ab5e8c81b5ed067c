"""JDBC sources and connection profiles.

A profile holds the URL, user, password and driver class of a database.  It
can come from an INI section with ``url``, ``username`` (or ``user``),
``password`` and ``driver`` keys; other keys such as ``schema`` are ignored.
Credentials are passed to Spark as separate options and never logged.

A relation is either a table name, an aliased subquery ``(SELECT ...) AS t``
(sent as ``dbtable``), or a bare ``SELECT`` statement (sent as ``query``).
Either way the database evaluates the relation, and Spark additionally pushes
filters and column selections into the generated SQL.

Reads are parallel when a numeric ``partition_column`` is given: the id range
is split into ``num_partitions`` strides, the first stride also taking nulls
and values below the lower bound and the last taking values above the upper
bound, so every row is read exactly once.  Without explicit bounds they are
taken from the database with one ``min``/``max`` query.
"""

from __future__ import annotations

import configparser
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_BARE_SELECT = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)


@dataclass(frozen=True)
class JdbcProfile:
    """Connection settings of one database."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts

    def __repr__(self) -> str:
        return f"JdbcProfile(url={self.url!r}, user={self.user!r}, driver={self.driver!r})"


def load_profile(ini_path: str, section: str) -> JdbcProfile:
    """Read a connection profile from a section of an INI file."""
    parser = configparser.ConfigParser(interpolation=None)
    if not parser.read(ini_path):
        raise FileNotFoundError(f"connection profile file not found: {ini_path}")
    if section not in parser:
        raise KeyError(f"profile {section!r} not found in {ini_path}")
    sec = parser[section]
    return JdbcProfile(
        url=sec["url"],
        user=sec.get("username", sec.get("user")),
        password=sec.get("password"),
        driver=sec.get("driver"),
    )


def relation_options(relation: str) -> dict[str, str]:
    """``query`` for a bare SELECT, ``dbtable`` for a table or aliased subquery."""
    if _BARE_SELECT.match(relation):
        return {"query": relation}
    return {"dbtable": relation}


def _bounds_query(relation: str, column: str, quote: str) -> str:
    col = f"{quote}{column}{quote}"
    return f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {relation}"


def read_jdbc(
    spark: SparkSession,
    profile: JdbcProfile,
    relation: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetchsize: int | None = None,
    quote: str = '"',
    **options: str,
) -> DataFrame:
    """Read a table, aliased subquery or SELECT statement from a database."""
    reader = spark.read.format("jdbc").options(**profile.options())
    if fetchsize:
        reader = reader.option("fetchsize", str(fetchsize))
    if options:
        reader = reader.options(**options)
    if partition_column is None:
        return reader.options(**relation_options(relation)).load()

    if _BARE_SELECT.match(relation):
        # Spark does not combine `query` with partitioned reads; wrap it.
        relation = f"({relation}) q_src"
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .options(**profile.options())
            .option("query", _bounds_query(relation, partition_column, quote))
            .load()
            .first()
        )
        lo, hi = bounds[0], bounds[1]
        if lo is None:  # empty relation: one partition reads it all
            return reader.option("dbtable", relation).load()
        lower_bound = int(lo) if lower_bound is None else lower_bound
        upper_bound = int(hi) + 1 if upper_bound is None else upper_bound
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return (
        reader.option("dbtable", relation)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(max(1, parts)))
        .load()
    )
