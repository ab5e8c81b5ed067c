"""Profiles of source tables: what each column holds, before workflows build on it.

Each table is scanned once.  Its columns become rows of (column, value), which
are counted per different value before anything else, so a frequent value
crosses the shuffle as one row per task and only different values travel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowdeck.workspace import read_table

SOURCES = {
    "people": "id firstname lastname address source_file changed_at",
    "users": "id name email address created_at updated_at",
    "accounts": "id name balance status opened_at",
    "workflow_docs": "doc_id path body",
    "run_log": "log_file line_no line",
}


def _column_sql(table: str, column: str) -> str:
    text = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if column.endswith("_at") else "CAST({} AS VARCHAR)"
    top = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls,
       count(*) FILTER (regexp_full_match(CAST({column} AS VARCHAR), '[\\s\\x0B\\x{{85}}\\p{{Z}}]*')) AS blanks,
       count(DISTINCT {column}) AS distinct_values, {text.format(f"min({column})")} AS min_value, {text.format(f"max({column})")} AS max_value,
       (SELECT {text.format(column)} {top}) AS top_value, (SELECT count(*) {top}) AS top_rows
FROM {table}"""


SOURCE_PROFILE_SQL = " UNION ALL ".join(_column_sql(table, column) for table, columns in SOURCES.items() for column in columns.split())


def _comparable(column: Column, kind: T.DataType) -> Column:
    """A value as text, led by its number if it has an exact one, so that values sort as they should."""
    text, number = column.cast("string"), F.lit(None)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    elif isinstance(kind, (T.IntegralType, T.DecimalType)):
        number = column
    return F.struct(number.cast("decimal(38,6)").alias("number"), text.alias("text"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its rows, gaps, different values, extremes and most frequent value.

    ``blanks`` counts texts that are empty or all white space.  Text sorts by
    code point, whole numbers and decimals (up to six places) by value, times
    by time, anything else by its text.  Of equally frequent values the least
    is named.  Columns without values, and those of an empty table, have a row too.
    """
    names = df.columns
    # Positions stand in for names, which may repeat or hold dots.
    columns = [_comparable(F.col(f"c{k}"), field.dataType).alias(f"c{k}") for k, field in enumerate(df.schema)]
    cells = df.toDF(*[f"c{k}" for k in range(len(names))]).select(*columns).unpivot([], [f"c{k}" for k in range(len(names))], "at", "value")
    counted = cells.groupBy("at", "value").agg(F.count("*").alias("n"))
    text = F.col("value.text")
    found = counted.groupBy("at").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(text.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(text.rlike(r"(?U)\A\s*\z"), F.col("n")).otherwise(0)).alias("blanks"),
        F.count(text).alias("distinct_values"),
        F.min(F.when(text.isNotNull(), F.col("value"))).alias("least"),
        F.max(F.when(text.isNotNull(), F.col("value"))).alias("most"),
        F.min(F.when(text.isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    all_columns = df.sparkSession.createDataFrame([(f"c{k}", name) for k, name in enumerate(names)], "at string, column_name string")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("rows", "nulls", "blanks", "distinct_values")]
    return all_columns.join(found, "at", "left").select(
        "column_name", *counts,
        F.col("least.text").alias("min_value"), F.col("most.text").alias("max_value"),
        F.col("top.value.text").alias("top_value"), (-F.col("top.n")).alias("top_rows"),
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the feed, both database tables, the workflow documents and the job logs."""
    found = [
        profile_columns(read_table(spark, data_dir, table).select(*columns.split())).select(F.lit(table).alias("table_name"), "*")
        for table, columns in SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, found)
