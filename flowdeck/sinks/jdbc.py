"""JDBC sinks: append a dataset to a database table, or merge it in by key.

Every Spark partition opens its own connection and inserts its rows in
batches, so the write runs in parallel.  An append is neither idempotent nor
atomic across partitions: rerunning a job appends its rows again.  Use
``num_partitions`` to cap the number of concurrent connections.

A merge is both.  Its rows are first written to a staging table of their own,
in parallel; then the database replaces the rows of equal key in one
transaction.  A run that stops midway leaves the table as it was, and a
repeated run gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flowdeck.sources.jdbc import JdbcProfile


def append_jdbc(
    df: DataFrame,
    profile: JdbcProfile,
    table: str,
    num_partitions: int | None = None,
    batch_size: int | None = None,
    column_types: str | None = None,
    **options: str,
) -> None:
    """Append the rows of ``df`` to ``table``, creating it when missing."""
    writer = df.write.format("jdbc").mode("append").options(**profile.options())
    writer = writer.option("dbtable", table)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if batch_size:
        writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if options:
        writer = writer.options(**options)
    writer.save()


def run_statements(spark: SparkSession, profile: JdbcProfile, statements: Iterable[str]) -> None:
    """Run SQL statements in the database, all in one transaction."""
    jvm = spark._jvm
    settings = jvm.java.util.Properties()
    for key, value in profile.options().items():
        if key in ("user", "password"):
            settings.setProperty(key, value)
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    driver = jvm.java.lang.Class.forName(profile.driver, True, loader).newInstance() if profile.driver else jvm.java.sql.DriverManager.getDriver(profile.url)
    connection = driver.connect(profile.url, settings)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.executeUpdate(sql)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def merge_jdbc(df: DataFrame, profile: JdbcProfile, table: str, key: str, quote: str = '"', **options: str) -> None:
    """Put the rows of ``df`` into ``table``, in place of those with the same ``key``.

    ``df`` has each key once.  The table must exist and have the columns of
    ``df``.  The staging table made for the merge is dropped at its end.
    """
    staging = f"{table}_new_{uuid.uuid4().hex[:10]}"
    append_jdbc(df, profile, staging, **options)
    columns = ", ".join(f"{quote}{c}{quote}" for c in df.columns)
    name = f"{quote}{key}{quote}"
    run_statements(df.sparkSession, profile, [
        f"DELETE FROM {table} WHERE {name} IN (SELECT {name} FROM {staging})",
        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
        f"DROP TABLE {staging}",
    ])
