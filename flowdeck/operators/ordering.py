"""Ordered analytics without single-task windows.

A window ``PARTITION BY k ORDER BY o`` puts every row of a key into one task.
When one key holds a large share of the table (a pooled account holder, a
status with three values) that task holds a large share of the data.  These
operators compute the same results from a global sort instead:

* ``number_rows`` range-partitions on the order (so a hot key is spread over
  many tasks), numbers the rows inside each partition, and adds the row
  counts of all earlier partitions.  The per-partition counts form a table
  of at most ``numPartitions`` rows, which is broadcast.
* Rank-like values per key then follow from the global positions with
  ordinary grouped aggregates (partial aggregation handles hot keys) joined
  back on the key (adaptive execution splits skewed join partitions).
* ``running_totals`` forms prefix sums over fixed-size blocks of positions:
  block totals give a small block-level prefix, and a window per block (at
  most ``block_rows`` rows) adds the rows before each row in its block.
* ``lag_within`` reads the values of the previous rows of the same key
  through the same blocks, with the last rows of each block copied into the
  next one.

The numbered table is checkpointed to the session's shared checkpoint folder,
so the numbering is computed once, is consistent between the branches that
read it, and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowdeck.workspace import checkpoint_root

_LOW_BITS = (1 << 33) - 1
DEFAULT_BLOCK_ROWS = 200_000


def number_rows(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Add ``pos``: the 1-based position of each row in the total ``order``."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per partition of the sort: a bounded broadcast.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(pos, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_mid", "_pid", "_off")
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null equals null; keeps one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def segment_bounds(numbered: DataFrame, keys: list[str], pos: str = "pos") -> DataFrame:
    """Per key: first position ``_start`` and row count ``_n``."""
    return numbered.groupBy(*keys).agg(
        F.min(pos).alias("_start"), F.count(F.lit(1)).alias("_n")
    )


def running_totals(
    numbered: DataFrame,
    keys: list[str],
    values: dict[str, Column],
    pos: str = "pos",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add, for each name in ``values``, the sum of that value over this row
    and all earlier rows (by ``pos``) with the same keys (all rows when
    ``keys`` is empty).  Values must be
    non-null numbers; wrap nullable values in ``coalesce`` and count the
    non-null ones as a separate value."""
    names = list(values)
    blk = F.floor((F.col(pos) - 1) / F.lit(block_rows)).alias("_blk")
    with_vals = numbered.withColumns({f"_v_{n}": v for n, v in values.items()}).withColumn(
        "_blk", blk
    )
    # Block totals: one row per block of positions.
    totals = with_vals.groupBy("_blk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    prior = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = totals.select(
        "_blk", *[F.coalesce(F.sum(f"_t_{n}").over(prior), F.lit(0)).alias(f"_p_{n}") for n in names]
    )
    in_block = Window.partitionBy("_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    cum = with_vals.join(block_prefix, "_blk").withColumns(
        {f"_c_{n}": F.col(f"_p_{n}") + F.sum(f"_v_{n}").over(in_block) for n in names}
    )
    if not keys:
        # One running total over the whole order.
        return cum.withColumns({n: F.col(f"_c_{n}") for n in names}).drop(
            "_blk", *[f"_{p}_{n}" for n in names for p in ("v", "p", "c")]
        )
    # Global cumulative value just before each key's first row.
    base = cum.groupBy(*keys).agg(
        *[F.min_by(F.col(f"_c_{n}") - F.col(f"_v_{n}"), F.col(pos)).alias(f"_b_{n}") for n in names]
    )
    out = null_safe_join(cum, base, keys)
    return out.withColumns({n: F.col(f"_c_{n}") - F.col(f"_b_{n}") for n in names}).drop(
        "_blk",
        *[f"_{p}_{n}" for n in names for p in ("v", "p", "c", "b")],
    )


def lag_within(
    numbered: DataFrame,
    keys: list[str],
    columns: list[str],
    max_lag: int,
    pos: str = "pos",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``{col}_lag{k}`` for k = 1..max_lag: the value ``k`` rows earlier
    with the same keys (null when that row belongs to another key)."""
    blk = F.floor((F.col(pos) - 1) / F.lit(block_rows))
    base = numbered.withColumn("_blk", blk).withColumn("_halo", F.lit(False))
    tail = (
        base.where((F.col(pos) - 1) % F.lit(block_rows) >= F.lit(block_rows - max_lag))
        .withColumn("_blk", F.col("_blk") + 1)
        .withColumn("_halo", F.lit(True))
    )
    w = Window.partitionBy("_blk").orderBy(pos)
    both = base.unionByName(tail)
    exprs = {}
    for k in range(1, max_lag + 1):
        same = None
        for key in keys:
            c = F.lag(F.col(key), k).over(w).eqNullSafe(F.col(key))
            same = c if same is None else same & c
        same = same & (F.lag(F.col(pos), k).over(w) == F.col(pos) - k)
        for c in columns:
            exprs[f"{c}_lag{k}"] = F.when(same, F.lag(F.col(c), k).over(w))
    return both.withColumns(exprs).where(~F.col("_halo")).drop("_blk", "_halo")
