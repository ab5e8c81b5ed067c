"""Candidate pairs of near-identical text within a blocking key.

Two strings within edit distance 1 always share a member of their deletion
neighbourhoods (the string itself and every string with one character
removed).  Records are expanded into (block, variant) keys and joined on
them, so only records that can still qualify meet; every candidate is then
checked exactly with the edit distance, and repeats of a pair found through
several keys collapse in a grouped aggregate.

A key shared by very many records (for example many copies of one record)
would put all of its pairs in one task.  Such hot keys are detected with a
grouped count and split: the left side of a hot key is spread over
``salt`` buckets and the right side is copied to every bucket, so its pairs
are produced by ``salt`` tasks.  No pair is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(s: Column) -> Column:
    """The string and every string obtained by removing one character."""
    n = F.length(s)
    dels = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30))),
    )
    return F.array_distinct(F.array_union(F.array(s), F.when(n > 0, dels).otherwise(F.array())))


def expand_keys(records: DataFrame, block: str, fields: list[str]) -> DataFrame:
    """One row per (record, key): a 64-bit hash of the block and one deletion
    variant of each field.  Equal keys always hash alike, so no candidate is
    lost; the rare unequal keys that collide are removed by the exact checks
    on the candidates (equal block, edit distances)."""
    out = records
    for f in fields:
        out = out.withColumn(f"_v_{f}", F.explode(deletion_variants(F.col(f))))
    return out.withColumn("_key", F.xxhash64(F.col(block), *[F.col(f"_v_{f}") for f in fields])).drop(
        *[f"_v_{f}" for f in fields]
    )


def keyed_pairs(
    keyed: DataFrame,
    id_col: str,
    payload: list[str],
    hot_rows: int = 10_000,
    salt: int = 64,
    max_broadcast_keys: int = 1_000_000,
) -> DataFrame:
    """Pairs (a < b) of records sharing a key, hot keys split over ``salt`` tasks.

    Keys with more than ``hot_rows`` records are found with a grouped count
    over the 64-bit keys.  Their list holds at most rows / ``hot_rows``
    entries; it is broadcast when its measured size is at most
    ``max_broadcast_keys`` and joined otherwise.  Without hot keys the pairs
    come from a plain self-join.  The pairing is always a merge join: the
    planner takes the keys, exploded from few records, for as small as these
    and would gather all of them in the driver for a broadcast.
    """
    cols = [id_col, *payload]
    left = keyed.select("_key", *[F.col(c).alias(f"a_{c}") for c in cols])
    right = keyed.select("_key", *[F.col(c).alias(f"b_{c}") for c in cols])
    hot = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select(
        "_key", F.lit(True).alias("_hot")
    )
    n_hot = hot.count()
    if n_hot == 0:
        pairs = left.join(right.hint("merge"), "_key")
    else:
        hot_side = F.broadcast(hot) if n_hot <= max_broadcast_keys else hot
        bucket = F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(f"a_{id_col}")), F.lit(salt))).otherwise(F.lit(0))
        copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt - 1))).otherwise(F.array(F.lit(0)))
        lt = left.join(hot_side, "_key", "left").withColumn("_b", bucket).drop("_hot")
        rt = right.join(hot_side, "_key", "left").withColumn("_b", F.explode(copies)).drop("_hot")
        pairs = lt.join(rt.hint("merge"), ["_key", "_b"]).drop("_b")
    return pairs.where(F.col(f"a_{id_col}") < F.col(f"b_{id_col}")).drop("_key")
