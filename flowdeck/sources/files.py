"""File sources: CSV, delimited text (DAT), JSON Lines and Parquet.

The defaults follow the workflow semantics: CSV and DAT files have a header
and their column types are inferred; JSON and Parquet carry their own
schema.  A declared schema (a DDL string or ``StructType``) skips the extra
inference pass over the data, which matters on large inputs, and together
with ``exact=True`` makes a text round trip lossless: empty text stays
distinct from null, blanks are kept, quoted fields may hold separators,
quotes and line breaks, and timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowdeck.workspace import stored

# Text of a null value in exactly written delimited files; distinct from ''.
NULL_MARKER = "\\N"
# Timestamp layout with microseconds, used on both sides of a text round trip.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for the columns that folder names carry, where there are none.
NO_FOLDER = "_none"

FILE_FORMATS = ("csv", "dat", "json", "parquet")


def exact_text_read_options() -> dict[str, str]:
    """Reader options that undo exactly what the exact text writer does."""
    return {
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "mode": "FAILFAST",
    }


def quoted_records(spark: SparkSession, path: str | list[str], schema: StructType, header: bool = True) -> DataFrame:
    """One row (``value``) per record of delimited files whose quoted fields may hold line breaks.

    Columns that the folder names carry follow, as the single column ``folder``.

    Files are read in blocks, so a large one is spread over many tasks.  Quotes
    stand only around and, doubled, inside fields: a line with an odd number of
    them begins or ends a record of several lines, and the count of such lines
    before a line tells which record it belongs to, also across blocks.
    """
    file, place = F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line")
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2
    text = spark.read.text(path, lineSep="\n")
    if len(text.columns) > 1:
        named = [f for f in schema if f.name in text.columns[1:]]
        text = spark.read.schema(StructType([StructField("value", StringType()), *named])).text(path, lineSep="\n")
    folder = F.struct(*text.columns[1:]) if len(text.columns) > 1 else F.struct(F.lit(0).alias(NO_FOLDER))
    text = text.select(file, folder.alias("folder"), F.col("_metadata.file_block_start").alias("block"), place, "value", odd.alias("odd"))
    lines = stored(text, "text-lines")

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("n")).select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.col("value").rlike(r"[^\r]")
    lines = lines.withColumns({"seen": F.sum("odd").over(so_far) - F.col("odd"), "first": filled & (F.col("block") == 0) & (F.count_if(filled).over(so_far) == 1)})
    lines = lines.join(blocks, ["file", "block"]).withColumn("seen", F.col("seen") + F.col("before"))

    whole = (F.col("seen") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = lines.where(~whole).groupBy("file", F.floor(F.col("seen") / 2).alias("record")).agg(F.array_join(parts["value"], "\n").alias("value"), F.max("first").alias("first"), F.first("folder").alias("folder"))
    records = lines.where(whole & filled).select("value", "first", "folder").unionByName(joined.select("value", "first", "folder"))
    return records.where(~F.col("first") | F.lit(not header)).select("folder", F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    header: bool = True,
    schema: str | StructType | None = None,
    exact: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV (or any single-character-separated text) with a header.

    Without a schema the types are inferred, as the workflow runner does.
    With ``exact`` the reader uses the lossless options of the exact writer.
    Such files may hold line breaks inside quoted fields.  With a schema they
    are still read in blocks; without one, or with further options, each file
    is read by one task.
    """
    if exact and schema is not None and not options:
        schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        records = quoted_records(spark, path, schema, header)
        in_folders = records.schema["folder"].dataType.names
        ddl = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema if f.name not in in_folders)
        row = F.from_csv("value", ddl, exact_text_read_options() | {"sep": sep})
        return records.select(row.alias("row"), "folder").select("row.*", *[F.col("folder")[c].alias(c) for c in in_folders if c != NO_FOLDER])
    reader = spark.read.option("header", str(bool(header)).lower()).option("sep", sep)
    if exact:
        reader = reader.options(**exact_text_read_options())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    if options:
        reader = reader.options(**options)
    return reader.csv(path)


def read_dat(
    spark: SparkSession,
    path: str | list[str],
    sep: str = "|",
    header: bool = True,
    schema: str | StructType | None = None,
    exact: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited text with a chosen separator (pipe by default)."""
    return read_csv(spark, path, sep=sep, header=header, schema=schema, exact=exact, **options)


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType | None = None,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read JSON Lines (or one document per file with ``multi_line``).

    Timestamps written by the exact JSON writer are read back with their
    microseconds when a schema declares them.
    """
    reader = spark.read.option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).option(
        "timestampFormat", TIMESTAMP_FORMAT
    )
    if multi_line:
        reader = reader.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read Parquet; filters and column selections reach the scan."""
    reader = spark.read
    if options:
        reader = reader.options(**options)
    if isinstance(path, list):
        return reader.parquet(*path)
    return reader.parquet(path)


def read_file(
    spark: SparkSession,
    file_format: str,
    path: str,
    sep: str | None = None,
    schema: str | StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a file dataset by format name, matched in any case."""
    fmt = file_format.lower()
    if fmt == "csv":
        return read_csv(spark, path, sep=sep or ",", schema=schema, **options)
    if fmt == "dat":
        if not sep:
            raise ValueError("a dat source needs a separator")
        return read_dat(spark, path, sep=sep, schema=schema, **options)
    if fmt == "json":
        return read_json(spark, path, schema=schema, **options)
    if fmt == "parquet":
        return read_parquet(spark, path, **options)
    raise ValueError(f"unsupported input format {file_format!r}; expected one of {FILE_FORMATS}")
