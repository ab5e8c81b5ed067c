"""Exact duplicates by progressive refinement.

Rows are told apart by the cheapest property first: the length of the text,
then a hash of its first characters, and only where both are shared a digest
of the whole content.  Texts count as equal when they are identical after
every run of white space (space, ``\\t \\n \\v \\f \\r``) becomes one space.

Everything is DataFrame expressions.  Groups are counted with partial
aggregation and joined back.  The few groups that hold a large part of the
rows go to every task for that and their rows stay spread, so a text with very
many copies is never gathered in one task.  The digests live in a written
table, which also lets a lost executor's work restart from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowdeck.workspace import stored

#: Characters of the text in the second key.
PREFIX = 256
#: A group is large if it has more than this part of the rows, so there are fewer large groups than this number.
LARGE = 1000
#: Runs that one space replaces; a lone space needs no replacement.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _RUNS, " ")


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int, deal: str) -> DataFrame:
    """``rows`` with their ``group``: the other columns of ``groups``, or null.

    ``groups`` has each of the keys once, with its ``size``; the sizes add up
    to ``total`` at most.  Rows of large groups match nothing in the second
    join and are dealt over its tasks by the column ``deal``.
    """
    found, large = F.struct(*[c for c in groups.columns if c not in keys]), F.col(size) > total // LARGE
    first = groups.where(large).select(*keys, found.alias("large_group"))
    # Always 0, but not as a literal: the optimizer would take that out of the keys, and with it the deal.
    second = groups.where(~large).select(*keys, large.cast("long").alias("dealt"), found.alias("small_group"))
    dealt = F.when(F.col("large_group").isNull(), 0).otherwise(F.xxhash64(deal))
    joined = rows.join(F.broadcast(first), keys, "left").withColumn("dealt", dealt).join(second, [*keys, "dealt"], "left")
    return joined.withColumn("group", F.coalesce("large_group", "small_group")).drop("dealt", "large_group", "small_group")


def mark_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] | None = None, digest_all: bool = False
) -> DataFrame:
    """Every row of ``docs`` with its duplicate group.

    Returns the ``carry`` columns (default: all) plus ``keep_id`` (id of the
    row that stays), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the
    normalised text; null for rows already unique by length and prefix,
    unless ``digest_all``).  These replace input columns of the same names.

    The row with the smallest id stays.  Null texts equal empty ones; a null
    id comes after all others; of repeated rows with one id, exactly one
    stays.  An empty table gives an empty result.
    """
    carry = tuple(docs.columns) if carry is None else carry
    text = normalized(F.col(text_col))
    keyed = docs.select(
        F.struct(*[F.col(c) for c in carry]).alias("row"), F.col(id_col).alias("id"), text.alias("text")
    ).withColumns({"length": F.length("text"), "prefix": F.xxhash64(F.substring("text", 1, PREFIX))})

    # One narrow pass finds the lengths, then the prefixes, that several rows share.
    counts = keyed.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("rows"))
    lengths = counts.groupBy("length").agg(F.sum("rows").alias("same_length")).where("same_length > 1")
    shared = counts.where("rows > 1").join(lengths, "length", "left_semi").select("length", "prefix", "rows")
    shared = stored(shared, "dedup-groups")
    total = shared.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    whole = F.sha2("text", 256)
    found = _join_groups(keyed, shared, ["length", "prefix"], "rows", total, deal="id").withColumn("shared", F.col("group").isNotNull())
    rows = found.select(
        "row", "id", "shared", F.monotonically_increasing_id().alias("tag"), (whole if digest_all else F.when(F.col("shared"), whole)).alias("digest")
    )
    rows = stored(rows, "dedup-rows")

    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "tag")).alias("first")
    classes = rows.where("shared").groupBy("digest").agg(first, F.count(F.lit(1)).alias("group_size"))
    copies = _join_groups(rows.where("shared"), classes, ["digest"], "group_size", total, deal="tag").select(
        "row", F.col("group.first.id").alias("keep_id"), "group.group_size", (F.col("tag") == F.col("group.first.tag")).alias("kept"), "digest"
    )
    single = rows.where("NOT shared").select("row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    added = ("keep_id", "group_size", "kept", "digest")
    return single.unionByName(copies).select(*[F.col("row")[c].alias(c) for c in carry if c not in added], *added)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns only."""
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("whole"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kept = mark_duplicates(whole, "id", "text", carry=("whole",)).where("kept")
    return kept.select(*[F.col("whole")[c].alias(c) for c in docs.columns])
