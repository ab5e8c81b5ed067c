"""Connected components of a graph held in DataFrames.

Two grouped steps alternate until nothing changes.  Each points edges at the
least neighbour a node knows:

    large star: every greater neighbour of a node goes to the least one
    small star: the node and its smaller neighbours go to the least one

Both keep components as they are and shorten paths by about half, so a chain
of n nodes closes in about log n rounds, and what remains is one star per
component.  Least neighbours are grouped minimums, reduced before the
shuffle, and joined back, so a node with very many neighbours is not gathered
in one task.  Each round is written to the session's checkpoint folder: a round restarts from the previous one after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.workspace import stored


def _least(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where("v > u").join(_least(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least(edges)
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def linked_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges`` with a neighbour; component = least node.

    Links hold in both directions; links to oneself or to null are ignored.
    """
    pairs = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    state = None
    while True:
        pairs = stored(_small_star(_large_star(pairs)), "components")
        now = tuple(pairs.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.withColumn("component", F.col("node")))


def connected_components(edges: DataFrame, entity: str = "id", key: str = "key") -> DataFrame:
    """(entity, component) for entities linked by shared keys; component = least entity id.

    Each entity is linked to the least entity of each of its keys, so a key
    shared by a huge number of entities forms no pairs.
    """
    e = stored(edges.select(F.col(entity).alias("id"), F.col(key).alias("key")).distinct(), "entity-keys")
    links = e.join(e.groupBy("key").agg(F.min("id").alias("least")), "key").where("id <> least")
    found = linked_components(links, "id", "least")
    return (
        e.select("id").distinct().join(found, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(entity), F.coalesce("component", "id").alias("component"))
    )
