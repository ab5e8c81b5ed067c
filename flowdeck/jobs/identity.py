"""Identity resolution: which users or feed persons are probably the same.

* ``person_duplicate_clusters`` links users sharing a normalised email or an
  exact handle and closes the links transitively (connected components).
* ``person_fuzzy_pairs`` pairs feed persons whose newest names are within
  one edit of each other and who live at the same house number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions.text import email_key, house_digits, is_blank, norm_name
from flowdeck.jobs.feed import latest_people
from flowdeck.operators.graph import connected_components
from flowdeck.operators.similarity import expand_keys, keyed_pairs
from flowdeck.workspace import checkpoint_root, read_table, stored


def user_components(u: DataFrame) -> DataFrame:
    """(id, component) of users with an email key or a handle, linked where these are shared."""
    by_email = u.select("id", F.concat(F.lit("e:"), email_key(F.col("email"))).alias("key"))
    by_name = u.select("id", F.concat(F.lit("n:"), F.col("name")).alias("key"))
    edges = by_email.unionByName(by_name).where(F.col("key").isNotNull())
    return connected_components(edges, "id", "key")


def person_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in clusters of two or more, linked by shared email key or handle."""
    cc = user_components(read_table(spark, data_dir, "users"))
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        cc.join(sizes, "component")
        .where(F.col("size") >= 2)
        .select("id", F.col("component").alias("cluster"), "size")
    )


def users_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving record for all registrations of a person, with their accounts.

    Each attribute comes from the latest changed registration that has it.
    Equal handles always share a cluster, so accounts are totalled per handle
    first and every handle counts once in its cluster.
    """
    u = read_table(spark, data_dir, "users")
    members = u.join(user_components(u), "id", "left").withColumns(
        {"component": F.coalesce("component", "id"), "changed": F.greatest("created_at", "updated_at")}
    )
    members = stored(members, "user-clusters")
    newest = F.struct("changed", "id")
    survivors = [F.max_by(F.when(~is_blank(F.col(c)), F.col(c)), F.when(~is_blank(F.col(c)), newest)).alias(c) for c in ("name", "email", "address")]
    records = members.groupBy("component").agg(F.count("id").alias("users"), *survivors, F.max("changed").alias("changed_at"))

    held = read_table(spark, data_dir, "accounts").groupBy("name").agg(F.count("id").alias("accounts"), F.sum("balance").alias("total"))
    handles = members.select("component", F.col("name")).distinct().join(held, "name")
    held = handles.groupBy("component").agg(F.sum("accounts").alias("accounts"), F.sum("total").cast("decimal(22,2)").alias("total"))
    return records.join(held, "component", "left").select(
        F.col("component").alias("id"), "users", "name", "email", "address", "changed_at", F.coalesce("accounts", F.lit(0)).alias("accounts"), "total"
    )


def person_fuzzy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed id pairs with near-identical newest names at the same house number."""
    latest = latest_people(read_table(spark, data_dir, "people"))
    records = latest.select(
        "id",
        norm_name(F.col("firstname")).alias("f"),
        norm_name(F.col("lastname")).alias("l"),
        house_digits(F.col("address")).alias("house"),
    ).where(F.col("f").isNotNull() & F.col("l").isNotNull() & F.col("house").isNotNull())
    # One row per person: computed once (Unicode normalisation included) for the
    # several branches of the pairing below.
    checkpoint_root(spark)
    records = records.checkpoint(eager=True)
    pairs = keyed_pairs(expand_keys(records, "house", ["f", "l"]), "id", ["f", "l", "house"])
    scored = pairs.where(F.col("a_house") == F.col("b_house")).select(
        F.col("a_id").alias("id_a"),
        F.col("b_id").alias("id_b"),
        F.levenshtein("a_f", "b_f").alias("first_dist"),
        F.levenshtein("a_l", "b_l").alias("last_dist"),
    )
    return scored.where((F.col("first_dist") <= 1) & (F.col("last_dist") <= 1)).distinct()
