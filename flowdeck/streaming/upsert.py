"""Exactly-once upserts of micro-batches into versioned tables.

Each micro-batch is merged with the table's current version and written as
the next version, named for the query and the batch.  The query's checkpoint
records which input has been consumed; if the query stops after writing a
version but before recording its progress, the restarted query replays that
batch, finds its version and skips it.  A query with a new checkpoint is
another query, whose batches are all applied.  Checkpoints and tables belong on shared storage.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowdeck.operators.merge import commit_version, committed, read_current

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def replace_by_key(keys: list[str]) -> Merge:
    """Merge rule for aggregates emitted in update mode: new rows replace old ones."""

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        touched = batch.select(*keys).distinct()
        kept = current.join(touched, [current[k].eqNullSafe(touched[k]) for k in keys], "left_anti")
        return kept.unionByName(batch)

    return merge


def start_upsert(
    stream: DataFrame,
    table_root: str,
    checkpoint: str,
    schema: str,
    merge: Merge,
    output_mode: str = "update",
    available_now: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that merges every micro-batch into the table at ``table_root``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        tag = f"{query}-{batch_id}"
        if committed(spark, table_root, tag):
            return
        rows = prepare(batch) if prepare else batch
        current = read_current(spark, table_root, schema)
        merged = merge(current, rows.select(*[F.col(c) for c in current.columns]))
        commit_version(merged, table_root, tag=tag)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
