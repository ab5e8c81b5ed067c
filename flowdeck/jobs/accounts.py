"""Account analytics over the ``accounts`` table.

``accounts`` (id, name, balance decimal(12,2), status, opened_at) is the
largest table, and one pooled holder owns a large share of its rows.  Jobs
that group or order by holder name therefore avoid windows partitioned by
name: they use partial aggregation (hot keys collapse map-side) or the
global-sort operators of ``flowdeck.operators.ordering``.

Each job is a function of (spark, data_dir); constants ending in ``_SQL``
state the same result in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowdeck.operators.ordering import (
    lag_within,
    null_safe_join,
    number_rows,
    running_totals,
    segment_bounds,
)
from flowdeck.sinks.files import write_dat, write_parquet
from flowdeck.sources.files import read_dat, read_parquet
from flowdeck.workspace import fresh_dir, read_table

# Instant at which account ages are measured.
AGE_AS_OF = "2026-07-01 00:00:00"
ACCOUNTS_DDL = "id bigint, name string, balance decimal(12,2), status string, opened_at timestamp_ntz"


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def age_days(opened_at):
    """Whole days from ``opened_at`` to ``AGE_AS_OF``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", opened_at, F.lit(AGE_AS_OF).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


# --- row-wise classifications ---------------------------------------------------


def account_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account from balance and status, with defaults for gaps."""
    a = _accounts(spark, data_dir)
    b = F.col("balance")
    return a.select(
        "id",
        F.when(b.isNull(), "unknown")
        .when(b < 0, "overdrawn")
        .when(b == 0, "empty")
        .otherwise("ok")
        .alias("health"),
        F.coalesce(F.col("status"), F.lit("unknown")).alias("status"),
        F.when(F.col("status") == "open", b).alias("active_balance"),
    )


ACCOUNT_HEALTH_SQL = """
SELECT id,
  CASE WHEN balance IS NULL THEN 'unknown' WHEN balance < 0 THEN 'overdrawn'
       WHEN balance = 0 THEN 'empty' ELSE 'ok' END AS health,
  coalesce(status, 'unknown') AS status,
  CASE WHEN status = 'open' THEN balance END AS active_balance
FROM accounts
"""

# Status labels: open -> active, closed -> inactive, frozen -> blocked.
STATUS_LABELS = [("open", "active"), ("closed", "inactive"), ("frozen", "blocked")]


def account_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account's status through a small inline mapping table."""
    labels = spark.createDataFrame(STATUS_LABELS, "status string, label string")
    a = _accounts(spark, data_dir).select("id", "status")
    # The mapping has three rows: broadcasting it is bounded by construction.
    return a.join(F.broadcast(labels), "status", "left").select(
        "id", "status", F.coalesce("label", F.lit("unknown")).alias("label")
    )


ACCOUNT_STATUS_LABELS_SQL = """
SELECT a.id, a.status, coalesce(m.label, 'unknown') AS label
FROM accounts a LEFT JOIN (VALUES ('open','active'), ('closed','inactive'), ('frozen','blocked')) m(status, label)
  ON a.status = m.status
"""


def accounts_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance in cents, overdrawn flag and age in whole days."""
    a = _accounts(spark, data_dir)
    return a.select(
        "id",
        (F.col("balance") * 100).cast("bigint").alias("balance_cents"),
        (F.col("balance") < 0).alias("overdrawn"),
        age_days(F.col("opened_at")).alias("age_days"),
    )


ACCOUNTS_CENTS_SQL = """
SELECT id, CAST(balance * 100 AS BIGINT) AS balance_cents, balance < 0 AS overdrawn,
  CAST(floor(date_diff('microsecond', opened_at, TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0) AS INT) AS age_days
FROM accounts
"""


def overdrawn_open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open accounts overdrawn by more than 100, or frozen ones still holding money."""
    a = _accounts(spark, data_dir)
    cond = ((F.col("status") == "open") & (F.col("balance") < F.lit(-100).cast("decimal(12,2)"))) | (
        (F.col("status") == "frozen") & (F.col("balance") != 0)
    )
    return a.where(cond).select("id", "name", "balance", "status")


OVERDRAWN_OPEN_ACCOUNTS_SQL = """
SELECT id, name, balance, status FROM accounts
WHERE (status = 'open' AND balance < -100.00) OR (status = 'frozen' AND balance <> 0)
"""


# --- whole-table and grouped figures --------------------------------------------


def accounts_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, extremes, exact total and mean of balances."""
    a = _accounts(spark, data_dir)
    return a.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("balance").alias("with_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        F.sum("balance").cast("decimal(22,2)").alias("total"),
    ).withColumn("mean", F.col("total").cast("double") / F.col("with_balance"))


ACCOUNTS_BALANCE_SUMMARY_SQL = """
SELECT count(*) AS accounts, count(balance) AS with_balance, min(balance) AS min_balance,
  max(balance) AS max_balance, CAST(sum(balance) AS DECIMAL(22,2)) AS total,
  CAST(sum(balance) AS DOUBLE) / count(balance) AS mean
FROM accounts
"""


def holders_many_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder names with more than five accounts."""
    a = _accounts(spark, data_dir).where(F.col("name").isNotNull())
    return (
        a.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("balance").cast("decimal(22,2)").alias("total"),
            F.count_if(F.col("balance") < 0).alias("overdrawn"),
        )
        .where(F.col("accounts") > 5)
    )


HOLDERS_MANY_ACCOUNTS_SQL = """
SELECT name, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(22,2)) AS total,
  count(*) FILTER (WHERE balance < 0) AS overdrawn
FROM accounts WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 5
"""


def balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances by status and opening year, status subtotals and a grand total."""
    a = _accounts(spark, data_dir).withColumn("year", F.year("opened_at"))
    g = a.rollup("status", "year").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast("decimal(22,2)").alias("total"),
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "status").otherwise("total")
    return g.select(level.alias("level"), "status", "year", "accounts", "total")


BALANCE_ROLLUP_SQL = """
SELECT CASE grouping(status, year) WHEN 0 THEN 'detail' WHEN 1 THEN 'status' ELSE 'total' END AS level,
  status, year, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(22,2)) AS total
FROM (SELECT *, CAST(year(opened_at) AS INT) AS year FROM accounts)
GROUP BY ROLLUP (status, year)
"""


def _sign(b):
    return F.when(b < 0, "negative").when(b == 0, "zero").when(b > 0, "positive")


def balance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account counts for every combination of status and balance sign."""
    a = _accounts(spark, data_dir).withColumn("sign", _sign(F.col("balance")))
    return a.cube("status", "sign").agg(
        (F.grouping("status") == 1).alias("all_status"),
        (F.grouping("sign") == 1).alias("all_sign"),
        F.count(F.lit(1)).alias("accounts"),
    ).select("status", "sign", "all_status", "all_sign", "accounts")


BALANCE_CUBE_SQL = """
SELECT status, sign, grouping(status) = 1 AS all_status, grouping(sign) = 1 AS all_sign, count(*) AS accounts
FROM (SELECT *, CASE WHEN balance < 0 THEN 'negative' WHEN balance = 0 THEN 'zero'
                     WHEN balance > 0 THEN 'positive' END AS sign FROM accounts)
GROUP BY CUBE (status, sign)
"""


def balance_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per order of magnitude of the balance (exact, from the digits)."""
    a = _accounts(spark, data_dir).where(F.col("balance").isNotNull() & (F.col("balance") != 0))
    cents = F.abs(F.col("balance") * 100).cast("decimal(14,0)").cast("string")
    return a.groupBy((F.length(cents) - 3).cast("int").alias("magnitude")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("balance") < 0).alias("negative")
    )


BALANCE_MAGNITUDES_SQL = """
SELECT CAST(length(CAST(CAST(abs(balance) * 100 AS DECIMAL(14,0)) AS VARCHAR)) - 3 AS INT) AS magnitude,
  count(*) AS accounts, count(*) FILTER (WHERE balance < 0) AS negative
FROM accounts WHERE balance IS NOT NULL AND balance <> 0 GROUP BY 1
"""


# Balance bands: lower bound inclusive, upper bound exclusive, null = open end.
BALANCE_BANDS = [
    ("negative", None, "0"),
    ("zero", "0", "0.01"),
    ("small", "0.01", "1000"),
    ("medium", "1000", "100000"),
    ("large", "100000", None),
]


def balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to bands of a band table by range and total each band."""
    bands = spark.createDataFrame(BALANCE_BANDS, "band string, lo string, hi string").select(
        "band", F.col("lo").cast("decimal(12,2)").alias("lo"), F.col("hi").cast("decimal(12,2)").alias("hi")
    )
    a = _accounts(spark, data_dir).where(F.col("balance").isNotNull()).select("balance")
    b = F.col("balance")
    in_band = (F.col("lo").isNull() | (b >= F.col("lo"))) & (F.col("hi").isNull() | (b < F.col("hi")))
    # Five bands: the range join is a broadcast nested loop against a fixed table.
    per_band = (
        a.join(F.broadcast(bands), in_band)
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("total"))
    )
    return (
        bands.select("band")
        .join(per_band, "band", "left")
        .select(
            "band",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            F.coalesce("total", F.lit(0)).cast("decimal(22,2)").alias("total"),
        )
    )


BALANCE_BANDS_SQL = """
WITH bands(band, lo, hi) AS (VALUES ('negative', NULL, 0.00), ('zero', 0.00, 0.01),
  ('small', 0.01, 1000.00), ('medium', 1000.00, 100000.00), ('large', 100000.00, NULL))
SELECT bands.band, count(a.balance) AS accounts, CAST(coalesce(sum(a.balance), 0) AS DECIMAL(22,2)) AS total
FROM bands LEFT JOIN accounts a
  ON a.balance IS NOT NULL AND (bands.lo IS NULL OR a.balance >= bands.lo) AND (bands.hi IS NULL OR a.balance < bands.hi)
GROUP BY bands.band
"""


def balance_by_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total balance per opening year, one column per status."""
    a = _accounts(spark, data_dir).withColumn("year", F.year("opened_at"))
    p = a.groupBy("year").pivot("status", ["open", "closed", "frozen"]).agg(F.sum("balance"))
    return p.select(
        "year",
        *[F.col(s).cast("decimal(22,2)").alias(f"{s}_total") for s in ("open", "closed", "frozen")],
    )


BALANCE_BY_STATUS_PIVOT_SQL = """
SELECT CAST(year(opened_at) AS INT) AS year,
  CAST(sum(balance) FILTER (WHERE status = 'open') AS DECIMAL(22,2)) AS open_total,
  CAST(sum(balance) FILTER (WHERE status = 'closed') AS DECIMAL(22,2)) AS closed_total,
  CAST(sum(balance) FILTER (WHERE status = 'frozen') AS DECIMAL(22,2)) AS frozen_total
FROM accounts GROUP BY 1
"""


def balance_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, exact median and balance/age correlation per status.

    The exact median comes from global positions (the middle one or two rows
    of each status in balance order), not from gathering a status's values.
    """
    every = _accounts(spark, data_dir).select("id", "status", "balance", age_days(F.col("opened_at")).alias("age"))
    a = every.where(F.col("balance").isNotNull())
    balance = F.when(F.col("age").isNotNull(), F.col("balance").cast("double"))
    age = F.when(F.col("balance").isNotNull(), F.col("age").cast("double"))
    stats = every.groupBy("status").agg(
        F.count("balance").alias("n"),
        F.stddev_samp(F.col("balance").cast("double")).alias("sd"),
        # The correlation by its definition: null, not an error, when one side is constant.
        F.try_divide(F.covar_pop(balance, age), F.stddev_pop(balance) * F.stddev_pop(age)).alias("corr"),
    )
    numbered = number_rows(
        a.select("status", "balance", "id"),
        [F.col("status").asc_nulls_first(), F.col("balance"), F.col("id")],
    )
    bounds = segment_bounds(numbered, ["status"])
    mid = null_safe_join(numbered, bounds, ["status"]).where(
        (F.col("pos") == F.col("_start") + F.floor((F.col("_n") - 1) / 2))
        | (F.col("pos") == F.col("_start") + F.floor(F.col("_n") / 2))
    )
    med = mid.groupBy("status").agg(F.avg(F.col("balance").cast("double")).alias("median"))
    return null_safe_join(stats, med, ["status"], "left").select(
        "status", "n", F.col("sd"), "median", "corr"
    )


BALANCE_STATS_BY_STATUS_SQL = """
SELECT status, count(balance) AS n, stddev_samp(CAST(balance AS DOUBLE)) AS sd,
  median(CAST(balance AS DOUBLE)) AS median,
  corr(CAST(balance AS DOUBLE), CAST(floor(date_diff('microsecond', opened_at, TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0) AS DOUBLE)) AS corr
FROM accounts GROUP BY status
"""


def approx_holder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct holder count and balance quantiles."""
    a = _accounts(spark, data_dir)
    return a.agg(
        F.approx_count_distinct("name", 0.01).cast("bigint").alias("distinct_names"),
        F.percentile_approx("balance", 0.5, 10000).cast("decimal(12,2)").alias("p50"),
        F.percentile_approx("balance", 0.99, 10000).cast("decimal(12,2)").alias("p99"),
    )


def user_account_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder name: account count, all account ids ascending, richest account."""
    a = _accounts(spark, data_dir).where(F.col("name").isNotNull())
    return a.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("id")).alias("account_ids"),
        F.min_by(
            F.col("id"),
            F.when(F.col("balance").isNotNull(), F.struct((-F.col("balance")).alias("b"), F.col("id").alias("i"))),
        ).alias("richest"),
    )


USER_ACCOUNT_LISTS_SQL = """
SELECT name, count(*) AS n, list(id ORDER BY id) AS account_ids,
  arg_max(id, balance ORDER BY balance DESC, id) FILTER (WHERE balance IS NOT NULL) AS richest
FROM accounts WHERE name IS NOT NULL GROUP BY name
"""


def holder_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding their holder's highest balance (ties kept)."""
    a = _accounts(spark, data_dir).where(F.col("name").isNotNull() & F.col("balance").isNotNull())
    top = a.groupBy("name").agg(F.max("balance").alias("balance"))
    return a.join(top, ["name", "balance"]).select("id", "name", "balance")


HOLDER_TOP_ACCOUNTS_SQL = """
SELECT id, name, balance FROM accounts a
WHERE name IS NOT NULL AND balance = (SELECT max(balance) FROM accounts b WHERE b.name = a.name)
"""


def top3_accounts_per_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest accounts of every holder.

    ``row_number() <= 3`` lets Spark insert a partial group limit before the
    shuffle, so even the pooled holder sends only three rows per map task.
    """
    a = _accounts(spark, data_dir).where(F.col("name").isNotNull())
    w = Window.partitionBy("name").orderBy(F.col("balance").desc_nulls_last(), F.col("id"))
    return (
        a.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= 3)
        .select("name", F.col("pos").cast("int"), "id", "balance")
    )


TOP3_ACCOUNTS_PER_HOLDER_SQL = """
SELECT name, CAST(pos AS INT) AS pos, id, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY balance DESC NULLS LAST, id) AS pos
  FROM accounts WHERE name IS NOT NULL) WHERE pos <= 3
"""


def largest_balances_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions 21 to 40 of the accounts ranked by balance (a top-k with offset)."""
    a = _accounts(spark, data_dir)
    order = [F.col("balance").desc_nulls_last(), F.col("id")]
    page = a.orderBy(*order).offset(20).limit(20)
    w = Window.orderBy(*order)
    # The page holds twenty rows: numbering it in one task is bounded.
    return page.select((F.row_number().over(w) + 20).cast("bigint").alias("pos"), "id", "name", "balance")


LARGEST_BALANCES_PAGE_SQL = """
SELECT pos, id, name, balance FROM (
  SELECT row_number() OVER (ORDER BY balance DESC NULLS LAST, id) AS pos, id, name, balance FROM accounts)
WHERE pos BETWEEN 21 AND 40
"""


def accounts_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of accounts, chosen by a hash of id and seed, however the files are split."""
    return _accounts(spark, data_dir).where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000))


GRID_STATUSES = ("open", "closed", "frozen")


def status_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts opened per status and month over July 2025 - June 2026, zeros filled."""
    a = _accounts(spark, data_dir).where(
        F.col("status").isin("open", "closed", "frozen")
        & (F.col("opened_at") >= F.lit("2025-07-01").cast("timestamp_ntz"))
        & (F.col("opened_at") < F.lit("2026-07-01").cast("timestamp_ntz"))
    )
    counts = a.groupBy("status", F.trunc(F.to_date("opened_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("opened")
    )
    # The grid is fixed: 3 statuses x 12 months, spelled out as one literal array.
    cells = [(status, f"{2025 + (6 + m) // 12}-{(6 + m) % 12 + 1:02d}-01") for status in GRID_STATUSES for m in range(12)]
    grid = spark.range(1).select(
        F.explode(
            F.array(*[F.struct(F.lit(st).alias("status"), F.lit(day).cast("date").alias("month")) for st, day in cells])
        ).alias("c")
    ).select("c.status", "c.month")
    return grid.join(F.broadcast(counts), ["status", "month"], "left").select(
        "status", "month", F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened")
    )


STATUS_MONTH_GRID_SQL = """
WITH grid AS (SELECT s.status, CAST(m.month AS DATE) AS month
  FROM (VALUES ('open'), ('closed'), ('frozen')) s(status),
       (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS month) m)
SELECT g.status, g.month, count(a.id) AS opened
FROM grid g LEFT JOIN accounts a ON a.status = g.status AND CAST(date_trunc('month', a.opened_at) AS DATE) = g.month
GROUP BY g.status, g.month
"""


def accounts_opened_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts opened per seven-day window, one window starting each midnight."""
    a = _accounts(spark, data_dir)
    g = a.groupBy(F.window("opened_at", "7 days", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("opened"), F.count_if(F.col("status") == "open").alias("open_now")
    )
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "opened", "open_now"
    )


ACCOUNTS_OPENED_SLIDING_SQL = """
SELECT CAST(date_trunc('day', opened_at) AS TIMESTAMP) - to_days(k) AS window_start,
  CAST(date_trunc('day', opened_at) AS TIMESTAMP) - to_days(k) + INTERVAL 7 DAY AS window_end,
  count(*) AS opened, count(*) FILTER (WHERE status = 'open') AS open_now
FROM accounts, (SELECT unnest(range(0, 7)) AS k) ks GROUP BY 1, 2
"""


# --- ordered analytics per holder or status -------------------------------------


def accounts_sorted_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All accounts in one total order with their position, written in that order."""
    a = _accounts(spark, data_dir).select("id", "status", "balance")
    order = [F.col("status").asc_nulls_last(), F.col("balance").desc_nulls_last(), F.col("id")]
    numbered = number_rows(a, order).select("pos", "id", "status", "balance")
    path = out_dir or fresh_dir(spark, "accounts-sorted")
    write_parquet(numbered.orderBy("pos"), path)
    return read_parquet(spark, path)


ACCOUNTS_SORTED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY status ASC NULLS LAST, balance DESC NULLS LAST, id) AS pos, id, status, balance
FROM accounts
"""


def balance_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank and cumulative distribution of balances within each status."""
    a = _accounts(spark, data_dir).where(F.col("balance").isNotNull()).select("id", "status", "balance")
    numbered = number_rows(a, [F.col("status").asc_nulls_first(), F.col("balance"), F.col("id")])
    seg = segment_bounds(numbered, ["status"])
    ties = numbered.groupBy("status", "balance").agg(
        F.min("pos").alias("_first"), F.max("pos").alias("_last")
    )
    j = null_safe_join(null_safe_join(numbered, seg, ["status"]), ties, ["status", "balance"])
    rank = F.col("_first") - F.col("_start") + 1
    return j.select(
        "id",
        F.when(F.col("_n") == 1, F.lit(0.0))
        .otherwise((rank - 1).cast("double") / (F.col("_n") - 1))
        .alias("pct_rank"),
        ((F.col("_last") - F.col("_start") + 1).cast("double") / F.col("_n")).alias("cume"),
    )


BALANCE_PERCENTILE_SQL = """
SELECT id, percent_rank() OVER w AS pct_rank, cume_dist() OVER w AS cume
FROM accounts WHERE balance IS NOT NULL
WINDOW w AS (PARTITION BY status ORDER BY balance)
"""


def _ntile4(row_no, n):
    """ntile(4) of a 1-based row number in a partition of n rows."""
    q = F.floor(n / 4)
    r = n % 4
    big = r * (q + 1)
    return F.when(row_no <= big, F.ceil(row_no / (q + 1))).otherwise(r + F.ceil((row_no - big) / q))


def holder_account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, dense rank, row number and quartile of accounts within each holder."""
    a = _accounts(spark, data_dir).select("id", "name", "balance")
    order = [F.col("name").asc_nulls_first(), F.col("balance").desc_nulls_last(), F.col("id")]
    numbered = number_rows(a, order)
    seg = segment_bounds(numbered, ["name"])
    ties = numbered.groupBy("name", "balance").agg(F.min("pos").alias("_first"))
    dense_n = number_rows(
        ties.select("name", "balance"),
        [F.col("name").asc_nulls_first(), F.col("balance").desc_nulls_last()],
        pos="_dpos",
    )
    dseg = dense_n.groupBy("name").agg(F.min("_dpos").alias("_dstart"))
    tie_info = null_safe_join(null_safe_join(ties, dense_n, ["name", "balance"]), dseg, ["name"])
    j = null_safe_join(null_safe_join(numbered, seg, ["name"]), tie_info, ["name", "balance"])
    row_no = F.col("pos") - F.col("_start") + 1
    return j.select(
        "id",
        "name",
        (F.col("_first") - F.col("_start") + 1).cast("bigint").alias("rnk"),
        (F.col("_dpos") - F.col("_dstart") + 1).cast("bigint").alias("dense"),
        row_no.cast("bigint").alias("row_no"),
        _ntile4(row_no, F.col("_n")).cast("bigint").alias("quartile"),
    )


HOLDER_ACCOUNT_RANK_SQL = """
SELECT id, name, rank() OVER w AS rnk, dense_rank() OVER w AS dense,
  row_number() OVER u AS row_no, ntile(4) OVER u AS quartile
FROM accounts
WINDOW w AS (PARTITION BY name ORDER BY balance DESC NULLS LAST),
       u AS (PARTITION BY name ORDER BY balance DESC NULLS LAST, id)
"""


def holder_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance total and three-account moving average per holder."""
    a = _accounts(spark, data_dir).where(F.col("name").isNotNull()).select(
        "id", "name", "balance", "opened_at"
    )
    numbered = number_rows(a, [F.col("name"), F.col("opened_at"), F.col("id")])
    cents = F.coalesce((F.col("balance") * 100).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    run = running_totals(
        numbered,
        ["name"],
        {"_cents": cents, "_nn": F.col("balance").isNotNull().cast("bigint")},
    )
    lagged = lag_within(run, ["name"], ["balance"], 2)
    vals = [F.col("balance"), F.col("balance_lag1"), F.col("balance_lag2")]
    total = sum((F.coalesce(v.cast("double"), F.lit(0.0)) for v in vals), F.lit(0.0))
    count = sum((v.isNotNull().cast("int") for v in vals), F.lit(0))
    return lagged.select(
        "id",
        F.when(F.col("_nn") > 0, (F.col("_cents") / 100).cast("decimal(22,2)")).alias("running_total"),
        F.when(count > 0, total / count).alias("moving_avg"),
    )


HOLDER_RUNNING_TOTAL_SQL = """
SELECT id,
  CAST(sum(balance) OVER (PARTITION BY name ORDER BY opened_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total,
  avg(CAST(balance AS DOUBLE)) OVER (PARTITION BY name ORDER BY opened_at, id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM accounts WHERE name IS NOT NULL
"""


def holder_opened_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts the same holder opened in the thirty days up to each account.

    Each account contributes a data row and a probe at ``opened_at - 30
    days``; in one global sort by (name, time, kind) the number of data rows
    before a position is a running count, so the answer is the count up to
    the account's instant minus the count before its probe.
    """
    a = _accounts(spark, data_dir).where(F.col("name").isNotNull()).select("id", "name", "opened_at")
    # kind 0: probe at t - 30 days (sorts before data at that instant: closed lower bound)
    # kind 1: the account itself; kind 2: probe at t (after all data at that instant)
    events = a.select(
        "id",
        "name",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("kind"), (F.col("opened_at") - F.expr("INTERVAL 30 DAYS")).alias("t")),
                F.struct(F.lit(1).alias("kind"), F.col("opened_at").alias("t")),
                F.struct(F.lit(2).alias("kind"), F.col("opened_at").alias("t")),
            )
        ).alias("e"),
    ).select("id", "name", "e.kind", "e.t")
    numbered = number_rows(events, [F.col("name"), F.col("t"), F.col("kind"), F.col("id")])
    counted = running_totals(numbered, ["name"], {"_seen": (F.col("kind") == 1).cast("bigint")})
    probes = counted.where(F.col("kind") != 1).groupBy("id").agg(
        F.max(F.when(F.col("kind") == 2, F.col("_seen"))).alias("_upto"),
        F.max(F.when(F.col("kind") == 0, F.col("_seen"))).alias("_before"),
    )
    return probes.select("id", (F.col("_upto") - F.col("_before")).cast("bigint").alias("opened_30d"))


HOLDER_OPENED_30D_SQL = """
SELECT a.id, count(*) AS opened_30d FROM accounts a JOIN accounts b
  ON a.name = b.name AND b.opened_at BETWEEN a.opened_at - INTERVAL 30 DAY AND a.opened_at
WHERE a.name IS NOT NULL GROUP BY a.id
"""


# --- file round trips ----------------------------------------------------------


def accounts_parquet_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accounts to a new Parquet folder (failing if it exists) and read it back."""
    path = out_dir or fresh_dir(spark, "accounts-parquet")
    write_parquet(_accounts(spark, data_dir), path, mode="errorifexists")
    return read_parquet(spark, path)


def accounts_dat_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export accounts as pipe-separated text with a header, replacing earlier exports."""
    path = out_dir or fresh_dir(spark, "accounts-dat")
    write_dat(_accounts(spark, data_dir), path, sep="|", header=True, mode="overwrite", exact=True)
    return read_dat(spark, path, sep="|", schema=ACCOUNTS_DDL, exact=True)


ACCOUNTS_TABLE_SQL = "SELECT id, name, balance, status, opened_at FROM accounts"
