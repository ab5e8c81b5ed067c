"""Person-feed jobs: matching, auditing, cleaning, merging and history.

``people`` holds one row per line of the daily CSV drops: repeated ids with
changing addresses and spellings, exact copies of rows (files sent twice),
null and padded names, and late rows.  Jobs compare ids and text exactly
unless they say otherwise; the drop date is read from the file name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowdeck.functions.text import (
    clean_name,
    drop_date,
    email_ok,
    is_blank,
    nfc,
    norm_name,
    strip_ws,
)
from flowdeck.operators.merge import commit_version, latest_per_key, read_current, upsert_latest
from flowdeck.operators.ordering import lag_within, number_rows, running_totals
from flowdeck.sinks.files import write_parquet
from flowdeck.sources.files import read_parquet
from flowdeck.workspace import checkpoint_root, fresh_dir, read_table

log = logging.getLogger(__name__)

PEOPLE_COLUMNS = ["id", "firstname", "lastname", "address", "source_file", "changed_at"]
PEOPLE_DDL = (
    "id bigint, firstname string, lastname string, address string, source_file string, "
    "changed_at timestamp_ntz"
)
# The version order of feed rows for one person: newest change wins, ties by
# file, then address, first and last name (code point order, null lowest).
LATEST_ORDER = ["changed_at", "source_file", "address", "firstname", "lastname"]


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def _user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _users(spark, data_dir).select("id")


def _feed_ids(people: DataFrame) -> DataFrame:
    # Partial aggregation: repeated ids collapse before the shuffle.
    return people.select("id").distinct()


def _midnight_before_drop(source_file) -> F.Column:
    return F.date_sub(drop_date(source_file), 1).cast("timestamp_ntz")


# --- matching feed and users ----------------------------------------------------


def people_user_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its user's handle and email, matched or not."""
    p = _people(spark, data_dir).select("id", "source_file", "changed_at")
    u = _users(spark, data_dir).select("id", "name", "email", F.lit(True).alias("matched"))
    return p.join(u, "id", "left").select(
        "id", "source_file", "changed_at", "name", "email", F.coalesce("matched", F.lit(False)).alias("matched")
    )


PEOPLE_USER_MATCH_SQL = """
SELECT p.id, p.source_file, p.changed_at, u.name, u.email, u.id IS NOT NULL AS matched
FROM people p LEFT JOIN users u ON p.id = u.id
"""


def users_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users appearing at least once in the feed."""
    return _users(spark, data_dir).join(_feed_ids(_people(spark, data_dir)), "id", "left_semi").select("id", "name")


USERS_IN_FEED_SQL = "SELECT id, name FROM users u WHERE EXISTS (SELECT 1 FROM people p WHERE p.id = u.id)"


def ids_in_feed_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids present in both the feed and the users table."""
    return _feed_ids(_people(spark, data_dir)).intersect(_user_ids(spark, data_dir))


IDS_IN_FEED_AND_USERS_SQL = "SELECT id FROM people INTERSECT SELECT id FROM users"


def feed_ids_without_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed ids with no user row, with their feed row count."""
    counts = _people(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(_user_ids(spark, data_dir), "id", "left_anti")


FEED_IDS_WITHOUT_USER_SQL = """
SELECT id, count(*) AS rows FROM people p WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.id) GROUP BY id
"""


def feed_users_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in both sources, only in the feed, or only in the users table."""
    counts = _people(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("feed_rows"))
    users = _user_ids(spark, data_dir).withColumn("_u", F.lit(True))
    j = counts.join(users, "id", "full")
    in_feed = F.col("feed_rows").isNotNull()
    in_users = F.col("_u").isNotNull()
    return j.select(
        "id",
        in_feed.alias("in_feed"),
        in_users.alias("in_users"),
        F.when(in_feed & in_users, "both").when(in_feed, "feed_only").otherwise("users_only").alias("state"),
        F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
    )


FEED_USERS_RECONCILE_SQL = """
SELECT coalesce(f.id, u.id) AS id, f.id IS NOT NULL AS in_feed, u.id IS NOT NULL AS in_users,
  CASE WHEN f.id IS NOT NULL AND u.id IS NOT NULL THEN 'both' WHEN f.id IS NOT NULL THEN 'feed_only' ELSE 'users_only' END AS state,
  coalesce(f.n, 0) AS feed_rows
FROM (SELECT id, count(*) AS n FROM people GROUP BY id) f FULL JOIN users u ON f.id = u.id
"""


def users_with_accounts_not_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding an account under their exact name who never appear in the feed."""
    names = read_table(spark, data_dir, "accounts").where(F.col("name").isNotNull()).select("name").distinct()
    u = _users(spark, data_dir).where(F.col("name").isNotNull()).select("id", "name")
    return u.join(names, "name", "left_semi").join(_feed_ids(_people(spark, data_dir)), "id", "left_anti").select(
        "id", "name"
    )


USERS_WITH_ACCOUNTS_NOT_IN_FEED_SQL = """
SELECT id, name FROM users u WHERE name IS NOT NULL
  AND EXISTS (SELECT 1 FROM accounts a WHERE a.name = u.name)
  AND NOT EXISTS (SELECT 1 FROM people p WHERE p.id = u.id)
"""


def feed_after_user_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows changed within a week after their user's last update."""
    p = _people(spark, data_dir).select("id", "source_file", "changed_at")
    u = _users(spark, data_dir).where(F.col("updated_at").isNotNull()).select("id", "updated_at")
    return p.join(u, "id").where(
        (F.col("changed_at") > F.col("updated_at"))
        & (F.col("changed_at") <= F.col("updated_at") + F.expr("INTERVAL 168 HOURS"))
    )


FEED_AFTER_USER_UPDATE_SQL = """
SELECT p.id, p.source_file, p.changed_at, u.updated_at FROM people p JOIN users u ON p.id = u.id
WHERE u.updated_at IS NOT NULL AND p.changed_at > u.updated_at AND p.changed_at <= u.updated_at + INTERVAL 168 HOUR
"""


def all_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses from users and feed, flagged by where they occur."""
    u = _users(spark, data_dir).select("address", F.lit(True).alias("in_users"), F.lit(False).alias("in_feed"))
    p = _people(spark, data_dir).select("address", F.lit(False).alias("in_users"), F.lit(True).alias("in_feed"))
    return (
        u.unionByName(p)
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.bool_or("in_users").alias("in_users"), F.bool_or("in_feed").alias("in_feed"))
    )


ALL_KNOWN_ADDRESSES_SQL = """
SELECT address, bool_or(in_users) AS in_users, bool_or(in_feed) AS in_feed FROM (
  SELECT address, true AS in_users, false AS in_feed FROM users
  UNION ALL SELECT address, false, true FROM people) WHERE address IS NOT NULL GROUP BY address
"""


# --- names -------------------------------------------------------------------


def people_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (first, last) names after NFC, trimming and lower-casing."""
    p = _people(spark, data_dir).where(F.col("firstname").isNotNull() & F.col("lastname").isNotNull())
    return p.groupBy(
        norm_name(F.col("firstname")).alias("first"), norm_name(F.col("lastname")).alias("last")
    ).agg(F.count(F.lit(1)).alias("rows"))


def people_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in one Unicode form, without stray blanks, with consistent capitals."""
    p = _people(spark, data_dir)
    first, last = clean_name(F.col("firstname")), clean_name(F.col("lastname"))
    return p.select(
        "id",
        "source_file",
        "changed_at",
        first.alias("first"),
        last.alias("last"),
        F.concat_ws(" ", first, last).alias("_full"),
    ).select(
        "id",
        "source_file",
        "changed_at",
        "first",
        "last",
        F.when(F.col("first").isNotNull() & F.col("last").isNotNull(), F.col("_full")).alias("full_name"),
    )


# --- drop-file audits --------------------------------------------------------


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that reached a drop more than a day after they changed."""
    p = _people(spark, data_dir).withColumn("drop_date", drop_date(F.col("source_file")))
    micros = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("drop_date").cast("timestamp_ntz"))
    delay = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return (
        p.where(F.col("drop_date").isNotNull())
        .withColumn("delay_days", delay)
        .where(F.col("delay_days") >= 1)
        .select("id", "source_file", "changed_at", "drop_date", "delay_days")
    )


LATE_FEED_ROWS_SQL = """
SELECT id, source_file, changed_at, drop_date, delay_days FROM (
  SELECT *, CAST(floor(date_diff('microsecond', changed_at, CAST(drop_date AS TIMESTAMP)) / 86400000000.0) AS INT) AS delay_days
  FROM (SELECT *, CAST(try_strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d') AS DATE) AS drop_date FROM people))
WHERE drop_date IS NOT NULL AND delay_days >= 1
"""


def feed_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file: rows, distinct ids, late rows, missing addresses, exact repeats."""
    p = _people(spark, data_dir)
    late = F.col("changed_at") < _midnight_before_drop(F.col("source_file"))
    return p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.col("address").isNull()).alias("null_addresses"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in PEOPLE_COLUMNS]))).alias(
            "repeated_rows"
        ),
    )


FEED_FILE_STATS_SQL = """
WITH p AS (SELECT *, CAST(try_strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d') AS DATE) AS d FROM people)
SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(*) FILTER (WHERE d IS NOT NULL AND changed_at < CAST(d - INTERVAL 1 DAY AS TIMESTAMP)) AS late_rows,
  count(*) FILTER (WHERE address IS NULL) AS null_addresses,
  count(*) - count(DISTINCT (id, firstname, lastname, address, source_file, changed_at)) AS repeated_rows
FROM p GROUP BY source_file
"""


def feed_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed row counts by drop month, by last-name initial, and overall."""
    p = _people(spark, data_dir)
    last = F.upper(strip_ws(nfc(F.col("lastname"))))
    initial = F.when(F.length(last) > 0, F.substring(last, 1, 1))
    enriched = p.select(
        F.trunc(drop_date(F.col("source_file")), "month").alias("month"), initial.alias("initial")
    )
    enriched.createOrReplaceTempView("feed_month_initial")
    return enriched.sparkSession.sql(
        """
        SELECT CASE grouping_id(month, initial) WHEN 1 THEN 'month' WHEN 2 THEN 'initial' ELSE 'all' END AS grouping,
               month, initial, count(*) AS rows
        FROM feed_month_initial GROUP BY GROUPING SETS ((month), (initial), ())
        """
    )


def feed_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed changes per calendar day of change time (tumbling one-day windows)."""
    p = _people(spark, data_dir)
    g = p.groupBy(F.window("changed_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")
    )
    return g.select(F.col("w.start").alias("day_start"), F.col("w.end").alias("day_end"), "rows", "ids")


FEED_ROWS_PER_DAY_SQL = """
SELECT date_trunc('day', changed_at) AS day_start, date_trunc('day', changed_at) + INTERVAL 1 DAY AS day_end,
  count(*) AS rows, count(DISTINCT id) AS ids FROM people GROUP BY 1, 2
"""


# --- validation and quarantine -----------------------------------------------


def classify_feed(people: DataFrame, users: DataFrame) -> DataFrame:
    """Every feed row plus ``reason``: the first rule it fails, null if none.

    Among identical rows one is kept for further checks and the rest are
    ``duplicate``.  The kept row is chosen by a grouped minimum of a row tag,
    so a huge group of copies is reduced map-side, never gathered in a task.
    """
    checkpoint_root(people.sparkSession)
    tagged = people.withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    keepers = tagged.groupBy(*PEOPLE_COLUMNS).agg(F.min("_tag").alias("_tag")).select(
        "_tag", F.lit(True).alias("_keep")
    )
    known = users.select("id").distinct().withColumn("_known", F.lit(True))
    j = tagged.join(keepers, "_tag", "left").join(known, "id", "left")
    late = F.coalesce(F.col("changed_at") < _midnight_before_drop(F.col("source_file")), F.lit(False))
    reason = (
        F.when(F.col("_keep").isNull(), "duplicate")
        .when(is_blank(F.col("firstname")) | is_blank(F.col("lastname")), "missing_name")
        .when(is_blank(F.col("address")), "missing_address")
        .when(F.col("_known").isNull(), "unknown_id")
        .when(late, "late")
    )
    return j.select(*PEOPLE_COLUMNS, reason.alias("reason"))


def people_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the feed into a clean table and a quarantine table with reasons.

    One write produces both tables as the folders ``table=clean`` (rows
    without a reason) and ``table=quarantine`` (rows with one) under
    ``out_dir``; readers of one table read only its folder.  The result is
    every row read back with its reason; rows per reason are logged.
    """
    root = out_dir or fresh_dir(spark, "feed-checked")
    classified = classify_feed(_people(spark, data_dir), _users(spark, data_dir))
    target = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked = classified.withColumn("table", target)
    write_parquet(checked, root, partition_by=["table"])
    written = spark.read.schema(checked.schema).parquet(root)
    # At most six reasons (null included): a bounded result for the log.
    for row in reason_counts(written).collect():
        log.info("feed rows with reason %s: %d", row["reason"] or "none", row["rows"])
    return written.select(*PEOPLE_COLUMNS, "reason")


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per reason (null reason = clean)."""
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


PEOPLE_QUARANTINE_SQL = r"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY id, firstname, lastname, address, source_file, changed_at) AS k,
             CAST(try_strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d') AS DATE) AS d FROM people)
SELECT id, firstname, lastname, address, source_file, changed_at,
  CASE WHEN k > 1 THEN 'duplicate'
       WHEN firstname IS NULL OR regexp_matches(firstname, '^\s*$') OR lastname IS NULL OR regexp_matches(lastname, '^\s*$') THEN 'missing_name'
       WHEN address IS NULL OR regexp_matches(address, '^\s*$') THEN 'missing_address'
       WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.id) THEN 'unknown_id'
       WHEN d IS NOT NULL AND changed_at < CAST(d - INTERVAL 1 DAY AS TIMESTAMP) THEN 'late' END AS reason
FROM p
"""


# --- current state and history -----------------------------------------------


def latest_people(people: DataFrame) -> DataFrame:
    """One row per person id: its most recent feed version."""
    return latest_per_key(people, ["id"], [F.col(c) for c in LATEST_ORDER])


def people_latest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the feed into a current-state table keyed by id; return the new state.

    The merge is ``latest_per_key`` over current state and the new rows, so a
    replayed or reordered batch leaves the state unchanged.
    """
    root = table_dir or fresh_dir(spark, "people-latest")
    current = read_current(spark, root, PEOPLE_DDL)
    merged = upsert_latest(current, _people(spark, data_dir).select(*PEOPLE_COLUMNS), ["id"], [F.col(c) for c in LATEST_ORDER])
    path = commit_version(merged, root)
    return read_parquet(spark, path)


PEOPLE_LATEST_SQL = """
SELECT id, firstname, lastname, address, source_file, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, source_file DESC NULLS LAST,
    address DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST) AS rn FROM people) WHERE rn = 1
"""
PEOPLE_LATEST_REPLAY_SQL = f"""
WITH f AS (SELECT source_file, row_number() OVER (ORDER BY source_file) AS k, count(*) OVER () AS n FROM (SELECT DISTINCT source_file FROM people))
SELECT l.*, CASE WHEN k > n / 3.0 THEN 'A' ELSE 'B' END AS batch FROM ({PEOPLE_LATEST_SQL}) l JOIN f USING (source_file)
"""


def accounts_opening_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address that each account's holder had, by the feed, when the account was opened.

    Feed rows become one version for each change time, valid until the next,
    so every account meets one version of its holder at most.
    """
    held = read_table(spark, data_dir, "accounts").select(F.col("id").alias("account_id"), "name", "opened_at")
    held = held.join(_users(spark, data_dir).select(F.col("id").alias("user_id"), "name"), "name").drop("name")
    known = _people(spark, data_dir).where(~is_blank(F.col("address")))
    versions = known.groupBy("id", "changed_at").agg(F.max(F.struct("source_file", "address")).alias("last"))
    until = F.lead("changed_at").over(Window.partitionBy("id").orderBy("changed_at"))
    versions = versions.select("id", F.col("last.address").alias("address"), F.col("changed_at").alias("address_since"), until.alias("until"))
    valid = (F.col("opened_at") >= F.col("address_since")) & (F.col("until").isNull() | (F.col("opened_at") < F.col("until")))
    return held.join(versions, (F.col("user_id") == F.col("id")) & valid, "left").select("account_id", "user_id", "opened_at", "address", "address_since")


ACCOUNTS_OPENING_ADDRESS_SQL = r"""
SELECT a.id AS account_id, u.id AS user_id, any_value(a.opened_at) AS opened_at,
  arg_max(p.address, (p.changed_at, p.source_file, p.address)) AS address, max(p.changed_at) AS address_since
FROM accounts a JOIN users u ON a.name = u.name
LEFT JOIN people p ON p.id = u.id AND p.changed_at <= a.opened_at AND NOT regexp_matches(p.address, '^\s*$') GROUP BY a.id, u.id
"""


REPLAYED_DDL = f"{PEOPLE_DDL}, batch string"


def apply_batch(spark: SparkSession, root: str, rows: DataFrame, batch: str) -> DataFrame:
    """Put newer rows into the stored table of persons and note which batch brought them; equal rows change nothing."""
    current = read_current(spark, root, REPLAYED_DDL).withColumn("_stored", F.lit(True))
    new = rows.select(*PEOPLE_COLUMNS, F.lit(batch).alias("batch"), F.lit(False).alias("_stored"))
    merged = upsert_latest(current, new, ["id"], [F.col(c) for c in (*LATEST_ORDER, "_stored")])
    return spark.read.schema(REPLAYED_DDL).parquet(commit_version(merged.drop("_stored"), root))


def people_latest_replay(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current persons after the later two thirds of all drops (batch A), then the earlier two thirds (batch B)."""
    root, people = table_dir or fresh_dir(spark, "people-replayed"), _people(spark, data_dir)
    drops = people.select("source_file").distinct()  # one row for each drop
    numbered = drops.select("source_file", F.row_number().over(Window.orderBy("source_file")).alias("drop"), F.count("source_file").over(Window.partitionBy()).alias("drops"))
    rows = people.join(numbered, "source_file")
    apply_batch(spark, root, rows.where("3 * drop > drops"), "A")
    return apply_batch(spark, root, rows.where("3 * drop <= 2 * drops"), "B")


def people_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each drop did to the table of current persons, loaded in file order.

    A drop replaces a stored row unless it brings an earlier change.  So the
    row that a drop meets is the latest version of all drops before it, ties
    going to the later drop, and one window over an id's versions, at most one
    for each drop, tells them all.
    """
    fields = ["firstname", "lastname", "address"]
    version = F.struct("changed_at", "address", "firstname", "lastname")
    versions = _people(spark, data_dir).groupBy("id", "source_file").agg(F.max(version).alias("v"))
    before = Window.partitionBy("id").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    met = versions.withColumn("old", F.max_by("v", F.struct("v.changed_at", "source_file")).over(before))
    same = F.lit(True)
    for name in fields:
        same = same & F.col(f"v.{name}").eqNullSafe(F.col(f"old.{name}"))
    outcome = F.when(F.col("old").isNull(), "added").when(F.col("v.changed_at") < F.col("old.changed_at"), "outdated").when(same, "confirmed").otherwise("changed")
    counts = met.withColumn("outcome", outcome).groupBy("source_file").agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("added", "changed", "confirmed", "outdated")]
    )
    # One row per drop from here on.
    return counts.withColumn("table_rows", F.sum("added").over(Window.orderBy("source_file")))


PEOPLE_LOAD_AUDIT_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, source_file ORDER BY changed_at DESC,
      address DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST) AS rn FROM people) WHERE rn = 1),
o AS (SELECT v.*, (SELECT arg_max(row(firstname, lastname, address, changed_at), (changed_at, source_file)) FROM v p
      WHERE p.id = v.id AND p.source_file < v.source_file) AS old FROM v),
c AS (SELECT source_file, CASE WHEN old IS NULL THEN 'added' WHEN changed_at < old[4] THEN 'outdated'
      WHEN (firstname, lastname, address) IS DISTINCT FROM (old[1], old[2], old[3]) THEN 'changed' ELSE 'confirmed' END AS k FROM o)
SELECT source_file, count(*) FILTER (WHERE k = 'added') AS added, count(*) FILTER (WHERE k = 'changed') AS changed,
  count(*) FILTER (WHERE k = 'confirmed') AS confirmed, count(*) FILTER (WHERE k = 'outdated') AS outdated,
  sum(count(*) FILTER (WHERE k = 'added')) OVER (ORDER BY source_file) AS table_rows
FROM c GROUP BY source_file
"""


def address_history(people: DataFrame) -> DataFrame:
    """Type-2 address history: one row per address version of each person.

    Consecutive rows (by change time, file, address) with the same address
    extend one version.  Versions are numbered by a running count over a
    global sort, so one person with very many rows is spread over tasks.
    """
    rows = people.where(F.col("address").isNotNull()).select("id", "changed_at", "source_file", "address").distinct()
    numbered = number_rows(rows, [F.col("id"), F.col("changed_at"), F.col("source_file"), F.col("address")])
    prev = lag_within(numbered, ["id"], ["address"], 1)
    starts = prev.withColumn(
        "_new", (F.col("address_lag1").isNull() | (F.col("address_lag1") != F.col("address"))).cast("bigint")
    )
    versioned = running_totals(starts, ["id"], {"version": F.col("_new")}).where(F.col("_new") == 1)
    versions = versioned.select(
        "id", F.col("version").cast("int").alias("version"), "address", F.col("changed_at").alias("valid_from")
    )
    nxt = versions.select(
        "id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    last = versions.groupBy("id").agg(F.max("version").alias("_last"))
    return (
        versions.join(nxt, ["id", "version"], "left")
        .join(last, "id")
        .select("id", "version", "address", "valid_from", "valid_to", (F.col("version") == F.col("_last")).alias("is_current"))
    )


ADDRESS_ROW = ("id", "changed_at", "source_file", "address")
HISTORY_DDL = "id bigint, version int, address string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def people_address_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the address history from the feed and merge it into a history table
    keyed by (id, version); the new table version is returned.

    The distinct feed rows are kept beside the table, since a late row may
    split an older version; persons in the new feed are rebuilt from them."""
    root = table_dir or fresh_dir(spark, "address-history")
    current = read_current(spark, f"{root}/versions", HISTORY_DDL)
    feed = _people(spark, data_dir).where(F.col("address").isNotNull()).select(*ADDRESS_ROW)
    known = read_current(spark, f"{root}/rows", "id bigint, changed_at timestamp_ntz, source_file string, address string")
    rows = read_parquet(spark, commit_version(known.unionByName(feed).distinct(), f"{root}/rows"))
    touched = feed.select("id").distinct()
    history = address_history(rows.join(touched, rows["id"].eqNullSafe(touched["id"]), "left_semi"))
    # Rebuilt ids replace their old versions; ids absent from this feed keep theirs.
    kept = current.join(history.select("id").distinct(), "id", "left_anti")
    path = commit_version(kept.unionByName(history), f"{root}/versions")
    return read_parquet(spark, path)


PEOPLE_ADDRESS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT id, changed_at, source_file, address FROM people WHERE address IS NOT NULL),
l AS (SELECT *, lag(address) OVER (PARTITION BY id ORDER BY changed_at, source_file, address) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> address THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY changed_at, source_file, address ROWS UNBOUNDED PRECEDING) AS version,
        prev IS NULL OR prev <> address AS is_new FROM l),
v AS (SELECT id, CAST(version AS INT) AS version, address, changed_at AS valid_from FROM s WHERE is_new)
SELECT id, version, address, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
  version = max(version) OVER (PARTITION BY id) AS is_current FROM v
"""


def address_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct feed row: previous address, next change time, first address."""
    rows = _people(spark, data_dir).distinct()
    order = [F.col("id")] + [F.col(c).asc_nulls_first() for c in ["changed_at", "source_file", "address", "firstname", "lastname"]]
    numbered = number_rows(rows, order)
    prev = lag_within(numbered, ["id"], ["address"], 1)
    nxt = numbered.select(F.col("id").alias("_nid"), (F.col("pos") - 1).alias("pos"), F.col("changed_at").alias("_next"))
    first = numbered.groupBy("id").agg(F.min_by("address", "pos").alias("first_address"))
    j = prev.join(nxt, "pos", "left").join(first, "id")
    return j.select(
        "id",
        "changed_at",
        "source_file",
        "address",
        F.col("address_lag1").alias("prev_address"),
        F.when(F.col("_nid") == F.col("id"), F.col("_next")).alias("next_changed_at"),
        "first_address",
    )


ADDRESS_CHANGE_LAG_SQL = """
WITH r AS (SELECT DISTINCT * FROM people)
SELECT id, changed_at, source_file, address, lag(address) OVER w AS prev_address,
  lead(changed_at) OVER w AS next_changed_at, first_value(address) OVER w AS first_address
FROM r WINDOW w AS (PARTITION BY id ORDER BY changed_at ASC NULLS FIRST, source_file ASC NULLS FIRST,
  address ASC NULLS FIRST, firstname ASC NULLS FIRST, lastname ASC NULLS FIRST
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


USERS_MERGED_DDL = (
    "id bigint, name string, email string, address string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, changed boolean"
)


def merge_feed_addresses(users: DataFrame, people: DataFrame) -> DataFrame:
    """Users with each person's newest non-blank feed address applied when newer."""
    feed = latest_per_key(
        people.where(~is_blank(F.col("address"))).select("id", "changed_at", "source_file", "address"),
        ["id"],
        [F.col("changed_at"), F.col("source_file"), F.col("address")],
    ).select("id", F.col("address").alias("_faddr"), F.col("changed_at").alias("_fts"))
    j = users.join(feed, "id", "left")
    newer = F.coalesce(F.col("_fts") > F.coalesce(F.col("updated_at"), F.col("created_at")), F.lit(False))
    return j.select(
        "id",
        "name",
        "email",
        F.when(newer, F.col("_faddr")).otherwise(F.col("address")).alias("address"),
        "created_at",
        F.when(newer, F.col("_fts")).otherwise(F.col("updated_at")).alias("updated_at"),
        newer.alias("changed"),
    )


def users_address_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge newer feed addresses into the users table by id (a new table version).

    Name, email and creation are the user's own.  An address merged before
    stays unless the user was updated since; ``changed`` says whether the
    address in the table comes from a feed."""
    root = table_dir or fresh_dir(spark, "users-merged")
    stored = read_current(spark, root, USERS_MERGED_DDL)
    users = _users(spark, data_dir)
    before = stored.where("changed").select("id", F.col("address").alias("_address"), F.col("updated_at").alias("_at")).distinct()
    start = users.join(before, "id", "left").withColumn("_kept", F.coalesce(F.col("_at") > F.coalesce("updated_at", "created_at"), F.lit(False)))
    start = start.withColumns({c: F.when(F.col("_kept"), F.col(old)).otherwise(F.col(c)) for c, old in (("address", "_address"), ("updated_at", "_at"))})
    kept = start.where("_kept").select("id", "_kept")
    merged = merge_feed_addresses(start, _people(spark, data_dir)).join(kept, "id", "left")
    merged = merged.withColumn("changed", F.col("changed") | F.coalesce("_kept", F.lit(False))).drop("_kept")
    path = commit_version(merged, root)
    return read_parquet(spark, path)


USERS_ADDRESS_MERGE_SQL = r"""
WITH f AS (SELECT id, address, changed_at FROM (
   SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, source_file DESC NULLS LAST, address DESC) AS rn
   FROM people WHERE address IS NOT NULL AND NOT regexp_matches(address, '^\s*$')) WHERE rn = 1)
SELECT u.id, u.name, u.email,
  CASE WHEN f.changed_at > coalesce(u.updated_at, u.created_at) THEN f.address ELSE u.address END AS address,
  u.created_at,
  CASE WHEN f.changed_at > coalesce(u.updated_at, u.created_at) THEN f.changed_at ELSE u.updated_at END AS updated_at,
  coalesce(f.changed_at > coalesce(u.updated_at, u.created_at), false) AS changed
FROM users u LEFT JOIN f ON u.id = f.id
"""


def user_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user: newest feed record, holdings, contact quality."""
    latest = latest_people(_people(spark, data_dir)).select(
        "id", F.col("address").alias("feed_address"), F.col("changed_at").alias("feed_changed_at")
    )
    holdings = (
        read_table(spark, data_dir, "accounts")
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("balance").cast("decimal(22,2)").alias("total"),
            F.count_if(F.col("balance") < 0).alias("overdrawn"),
        )
    )
    u = _users(spark, data_dir).select("id", "name", "email")
    return (
        u.join(latest, "id", "left")
        .join(holdings, "name", "left")
        .select(
            "id",
            "feed_address",
            "feed_changed_at",
            F.coalesce("accounts", F.lit(0)).alias("accounts"),
            "total",
            F.coalesce("overdrawn", F.lit(0)).alias("overdrawn"),
            email_ok(F.col("email")).alias("email_ok"),
        )
    )


USER_PROFILE_SUMMARY_SQL = r"""
WITH f AS (SELECT id, address, changed_at FROM (
   SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, source_file DESC NULLS LAST,
     address DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST) AS rn FROM people) WHERE rn = 1),
h AS (SELECT name, count(*) AS n, CAST(sum(balance) AS DECIMAL(22,2)) AS total, count(*) FILTER (WHERE balance < 0) AS od
      FROM accounts WHERE name IS NOT NULL GROUP BY name)
SELECT u.id, f.address AS feed_address, f.changed_at AS feed_changed_at, coalesce(h.n, 0) AS accounts, h.total,
  coalesce(h.od, 0) AS overdrawn,
  coalesce(regexp_matches(regexp_replace(u.email, '^\s+|\s+$', '', 'g'), '^[^@\s]+@[^@\s]+\.[A-Za-z]+$'), false) AS email_ok
FROM users u LEFT JOIN f ON u.id = f.id LEFT JOIN h ON h.name = u.name
"""


# --- partitioned export --------------------------------------------------------


def people_partitioned_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed as Parquet partitioned by drop date and read it back.

    Each drop date becomes one sub-folder (null dates share one), so a reader
    filtering on ``drop_date`` lists and reads only the matching folders.
    A rebalance by date before the write keeps files per date few, while
    adaptive execution splits a date that holds a large share of rows.
    """
    path = out_dir or fresh_dir(spark, "people-by-drop")
    p = _people(spark, data_dir).withColumn("drop_date", drop_date(F.col("source_file")))
    write_parquet(p.hint("rebalance", "drop_date"), path, partition_by=["drop_date"])
    return spark.read.schema(p.schema).parquet(path).select(*PEOPLE_COLUMNS, "drop_date")


PEOPLE_PARTITIONED_WRITE_SQL = """
SELECT *, CAST(try_strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d') AS DATE) AS drop_date FROM people
"""
PEOPLE_TABLE_SQL = "SELECT id, firstname, lastname, address, source_file, changed_at FROM people"


PEOPLE_DISTINCT_NAMES_SQL = r"""
SELECT lower(regexp_replace(nfc_normalize(firstname), '^\s+|\s+$', '', 'g')) AS first,
  lower(regexp_replace(nfc_normalize(lastname), '^\s+|\s+$', '', 'g')) AS last, count(*) AS rows
FROM people WHERE firstname IS NOT NULL AND lastname IS NOT NULL GROUP BY 1, 2
"""

PEOPLE_NAME_CLEAN_SQL = r"""
WITH c AS (SELECT id, source_file, changed_at,
  array_to_string(list_transform(string_split(regexp_replace(regexp_replace(nfc_normalize(firstname), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '),
    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first,
  array_to_string(list_transform(string_split(regexp_replace(regexp_replace(nfc_normalize(lastname), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '),
    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last
  FROM people)
SELECT id, source_file, changed_at, first, last, first || ' ' || last AS full_name FROM c
"""

FEED_GROUPING_SETS_SQL = r"""
WITH p AS (SELECT CAST(date_trunc('month', CAST(try_strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d') AS DATE)) AS DATE) AS month,
    CASE WHEN length(l) > 0 THEN l[1] END AS initial
  FROM (SELECT *, upper(regexp_replace(nfc_normalize(lastname), '^\s+|\s+$', '', 'g')) AS l FROM people))
SELECT CASE grouping(month, initial) WHEN 1 THEN 'month' WHEN 2 THEN 'initial' ELSE 'all' END AS grouping,
  month, initial, count(*) AS rows
FROM p GROUP BY GROUPING SETS ((month), (initial), ())
"""
