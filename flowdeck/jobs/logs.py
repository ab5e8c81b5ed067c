"""Job-log analytics over ``run_log`` (log_file, line_no, line).

Lines are parsed with built-in regular expressions.  Attaching traceback
lines to their header, spotting a line repeated right after itself, and
splitting sessions all need the previous line of the same file; a single log
file may be very large, so these use the global-sort operators instead of a
window per file.  Everything after parsing is grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import logs as L
from flowdeck.operators.ordering import lag_within, number_rows, running_totals
from flowdeck.plans.documents import document_fields, parse_documents
from flowdeck.workspace import read_table


def _run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def parse_log(run_log: DataFrame) -> DataFrame:
    """One row per header line: log_file, line_no, ts, level, run_id, message,
    detail (following non-header lines joined by line breaks) and repeat
    (the line equals the previous line of the same file)."""
    base = run_log.select("log_file", "line_no", "line", L.is_header(F.col("line")).alias("_h"))
    numbered = number_rows(base, [F.col("log_file"), F.col("line_no")])
    lagged = lag_within(numbered, ["log_file"], ["line"], 1)
    # Ordinal of the latest header line at or before each line, over all files;
    # paired with the file name it names the header a traceback line follows.
    counted = running_totals(lagged, [], {"_hk": F.col("_h").cast("bigint")})
    details = (
        counted.where(~F.col("_h") & (F.col("_hk") > 0))
        .groupBy("log_file", "_hk")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_d"))
        .select("log_file", "_hk", F.array_join(F.transform("_d", lambda x: x["line"]), "\n").alias("detail"))
    )
    line = F.col("line")
    headers = counted.where(F.col("_h")).select(
        "log_file",
        "line_no",
        "_hk",
        L.header_ts(line).alias("ts"),
        L.header_level(line).alias("level"),
        L.header_run(line).alias("run_id"),
        L.header_message(line).alias("message"),
        F.coalesce(F.col("line_lag1") == line, F.lit(False)).alias("repeat"),
    )
    return headers.join(details, ["log_file", "_hk"], "left").drop("_hk")


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of header lines with their traceback text attached."""
    return parse_log(_run_log(spark, data_dir)).select(
        "log_file", "line_no", "ts", "level", "run_id", "message", "detail"
    )


RUN_LOG_PARSE_SQL = r"""
WITH x AS (SELECT *, regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \| [A-Z]+ \| run=\S+ ') AS h FROM run_log),
k AS (SELECT *, sum(CASE WHEN h THEN 1 ELSE 0 END) OVER (PARTITION BY log_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hk FROM x),
d AS (SELECT log_file, hk, string_agg(line, chr(10) ORDER BY line_no) AS detail FROM k WHERE NOT h AND hk > 0 GROUP BY 1, 2)
SELECT k.log_file, k.line_no,
  CAST(strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMP) AS ts,
  regexp_extract(line, '^\S+ \S+ \| ([A-Z]+) \|', 1) AS level,
  regexp_extract(line, '\| run=(\S+) ', 1) AS run_id,
  regexp_extract(line, '\| run=\S+ (.*)$', 1) AS message, d.detail
FROM k LEFT JOIN d ON k.log_file = d.log_file AND k.hk = d.hk WHERE k.h
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines without immediate repeats, with message fields parsed."""
    m = F.col("message")
    return parse_log(_run_log(spark, data_dir)).where(~F.col("repeat")).select(
        "log_file",
        "line_no",
        "ts",
        "level",
        "run_id",
        L.start_project(m).alias("start_project"),
        L.begin_step(m).alias("begin_step"),
        L.begin_category(m).alias("begin_category"),
        L.done_step(m).alias("done_step"),
        L.failed_step(m).alias("failed_step"),
        L.failed_text(m).alias("failed_text"),
        L.end_status(m).alias("end_status"),
        L.end_exit(m).alias("end_exit"),
    )


def outcomes_from_events(events: DataFrame) -> DataFrame:
    """One row per run that has a start line."""
    order = F.struct("ts", "line_no")
    is_start, is_end = F.col("start_project").isNotNull(), F.col("end_status").isNotNull()
    g = events.groupBy("run_id").agg(
        F.min_by(F.when(is_start, F.struct("start_project", "ts")), F.when(is_start, order)).alias("_s"),
        F.max_by(F.when(is_end, F.struct("ts", "end_status", "end_exit")), F.when(is_end, order)).alias("_e"),
        F.count_distinct("done_step").cast("int").alias("steps_done"),
        F.min("failed_step").alias("failed_step"),
    )
    return g.where(F.col("_s").isNotNull()).select(
        "run_id",
        F.col("_s.start_project").alias("project"),
        F.col("_s.ts").alias("started_at"),
        F.col("_e.ts").alias("ended_at"),
        "steps_done",
        "failed_step",
        F.coalesce(F.col("_e.end_status"), F.lit("unfinished")).alias("status"),
        F.col("_e.end_exit").alias("exit_code"),
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project, start, end, completed steps, status and exit code of every run."""
    return outcomes_from_events(_events(spark, data_dir))


_EVENTS_SQL = r"""
WITH x AS (SELECT *, regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \| [A-Z]+ \| run=\S+ ') AS h,
             lag(line) OVER (PARTITION BY log_file ORDER BY line_no) AS prev FROM run_log),
e AS (SELECT log_file, line_no, CAST(strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMP) AS ts,
        regexp_extract(line, '^\S+ \S+ \| ([A-Z]+) \|', 1) AS level,
        regexp_extract(line, '\| run=(\S+) ', 1) AS run_id,
        regexp_extract(line, '\| run=\S+ (.*)$', 1) AS msg FROM x WHERE h AND (prev IS NULL OR prev <> line)),
ev AS (SELECT *,
  CASE WHEN regexp_matches(msg, '^start project=\S+ steps=\d+') THEN regexp_extract(msg, '^start project=(\S+)', 1) END AS sp,
  CASE WHEN regexp_matches(msg, '^step=\d+ begin category=') THEN CAST(regexp_extract(msg, '^step=(\d+)', 1) AS INT) END AS bs,
  CASE WHEN regexp_matches(msg, '^step=\d+ begin category=') THEN regexp_extract(msg, 'category=(\S*)', 1) END AS bc,
  CASE WHEN regexp_matches(msg, '^step=\d+ done') THEN CAST(regexp_extract(msg, '^step=(\d+)', 1) AS INT) END AS ds,
  CASE WHEN regexp_matches(msg, '^step=\d+ failed: ') THEN CAST(regexp_extract(msg, '^step=(\d+)', 1) AS INT) END AS fs,
  CASE WHEN regexp_matches(msg, '^step=\d+ failed: ') THEN regexp_extract(msg, '^step=\d+ failed: (.*)$', 1) END AS ft,
  CASE WHEN regexp_matches(msg, '^end status=\S+ exit=-?\d+') THEN regexp_extract(msg, '^end status=(\S+)', 1) END AS es,
  CASE WHEN regexp_matches(msg, '^end status=\S+ exit=-?\d+') THEN CAST(regexp_extract(msg, 'exit=(-?\d+)', 1) AS INT) END AS ee
  FROM e)
"""

RUN_OUTCOMES_SQL = _EVENTS_SQL + r"""
, o AS (SELECT run_id,
    arg_min(sp, (ts, line_no)) FILTER (WHERE sp IS NOT NULL) AS project,
    min(ts) FILTER (WHERE sp IS NOT NULL) AS started_at,
    arg_max(ts, (ts, line_no)) FILTER (WHERE es IS NOT NULL) AS ended_at,
    CAST(count(DISTINCT ds) AS INT) AS steps_done, min(fs) AS failed_step,
    arg_max(es, (ts, line_no)) FILTER (WHERE es IS NOT NULL) AS es,
    arg_max(ee, (ts, line_no)) FILTER (WHERE es IS NOT NULL) AS exit_code
  FROM ev GROUP BY run_id)
SELECT run_id, project, started_at, ended_at, steps_done, failed_step, coalesce(es, 'unfinished') AS status, exit_code
FROM o WHERE project IS NOT NULL
"""


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each step of each run took, with project, category and outcome."""
    ev = _events(spark, data_dir)
    begins = ev.where(F.col("begin_step").isNotNull()).groupBy("run_id", F.col("begin_step").alias("step_no")).agg(
        F.min_by(F.struct("ts", "begin_category"), F.struct("ts", "line_no")).alias("_b")
    )
    ends = ev.where(F.col("done_step").isNotNull() | F.col("failed_step").isNotNull()).select(
        "run_id",
        F.coalesce("done_step", "failed_step").alias("step_no"),
        F.col("ts").alias("end_ts"),
        "line_no",
        F.when(F.col("done_step").isNotNull(), "done").otherwise("failed").alias("outcome"),
    )
    paired = (
        begins.join(ends, ["run_id", "step_no"])
        .where(F.col("end_ts") >= F.col("_b.ts"))
        .groupBy("run_id", "step_no")
        .agg(
            F.first("_b").alias("_b"),
            F.min_by(F.struct("end_ts", "outcome"), F.struct("end_ts", "line_no")).alias("_e"),
        )
    )
    projects = ev.where(F.col("start_project").isNotNull()).groupBy("run_id").agg(
        F.min_by("start_project", F.struct("ts", "line_no")).alias("project")
    )
    secs = F.timestamp_diff("MILLISECOND", F.col("_b.ts"), F.col("_e.end_ts")) / 1000.0
    return paired.join(projects, "run_id", "left").select(
        "run_id",
        F.col("step_no").cast("int"),
        "project",
        F.col("_b.begin_category").alias("category"),
        F.col("_e.outcome").alias("outcome"),
        secs.cast("double").alias("seconds"),
    )


STEP_DURATIONS_SQL = _EVENTS_SQL + r"""
, b AS (SELECT run_id, bs AS step_no, arg_min(ts, (ts, line_no)) AS bts, arg_min(bc, (ts, line_no)) AS category
        FROM ev WHERE bs IS NOT NULL GROUP BY 1, 2),
en AS (SELECT run_id, coalesce(ds, fs) AS step_no, ts, line_no, CASE WHEN ds IS NOT NULL THEN 'done' ELSE 'failed' END AS outcome
       FROM ev WHERE ds IS NOT NULL OR fs IS NOT NULL),
p AS (SELECT b.run_id, b.step_no, b.bts, b.category, arg_min(en.ts, (en.ts, en.line_no)) AS ets,
        arg_min(en.outcome, (en.ts, en.line_no)) AS outcome
      FROM b JOIN en ON b.run_id = en.run_id AND b.step_no = en.step_no AND en.ts >= b.bts GROUP BY 1, 2, 3, 4),
pr AS (SELECT run_id, arg_min(sp, (ts, line_no)) AS project FROM ev WHERE sp IS NOT NULL GROUP BY 1)
SELECT p.run_id, CAST(p.step_no AS INT) AS step_no, pr.project, p.category, p.outcome,
  date_diff('millisecond', p.bts, p.ets) / 1000.0 AS seconds
FROM p LEFT JOIN pr ON p.run_id = pr.run_id
"""


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct failure reasons per step category, with first and last occurrence."""
    ev = _events(spark, data_dir)
    fails = ev.where(F.col("failed_step").isNotNull()).select(
        "run_id", F.col("failed_step").alias("step_no"), "ts",
        F.regexp_replace("failed_text", "[0-9]+", "#").alias("reason"),
    )
    cats = (
        ev.where(F.col("begin_step").isNotNull())
        .groupBy("run_id", F.col("begin_step").alias("step_no"))
        .agg(F.min_by("begin_category", F.struct("ts", "line_no")).alias("category"))
    )
    return (
        fails.join(cats, ["run_id", "step_no"], "left")
        .groupBy("category", "reason")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


FAILURE_REASONS_SQL = _EVENTS_SQL + r"""
, c AS (SELECT run_id, bs AS step_no, arg_min(bc, (ts, line_no)) AS category FROM ev WHERE bs IS NOT NULL GROUP BY 1, 2)
SELECT c.category, regexp_replace(ev.ft, '[0-9]+', '#', 'g') AS reason, count(DISTINCT ev.run_id) AS runs,
  min(ev.ts) AS first_seen, max(ev.ts) AS last_seen
FROM ev LEFT JOIN c ON ev.run_id = c.run_id AND ev.fs = c.step_no WHERE ev.fs IS NOT NULL GROUP BY 1, 2
"""


def run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per log file, split by more than thirty idle minutes."""
    headers = parse_log(_run_log(spark, data_dir)).select("log_file", "line_no", "ts", "level", "run_id")
    numbered = number_rows(headers, [F.col("log_file"), F.col("ts"), F.col("line_no")])
    lagged = lag_within(numbered, ["log_file"], ["ts"], 1)
    gap = F.col("ts_lag1").isNull() | (F.col("ts") > F.col("ts_lag1") + F.expr("INTERVAL 30 MINUTES"))
    sessions = running_totals(lagged, ["log_file"], {"_session": gap.cast("bigint")})
    return sessions.groupBy("log_file", "_session").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
    ).drop("_session")


RUN_SESSIONS_SQL = r"""
WITH h AS (SELECT log_file, line_no, CAST(strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMP) AS ts,
             regexp_extract(line, '^\S+ \S+ \| ([A-Z]+) \|', 1) AS level, regexp_extract(line, '\| run=(\S+) ', 1) AS run_id
           FROM run_log WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \| [A-Z]+ \| run=\S+ ')),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS b
      FROM h WINDOW w AS (PARTITION BY log_file ORDER BY ts, line_no)),
s AS (SELECT *, sum(b) OVER (PARTITION BY log_file ORDER BY ts, line_no ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT log_file, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines, count(DISTINCT run_id) AS runs,
  count(*) FILTER (WHERE level = 'ERROR') AS errors FROM s GROUP BY log_file, sid
"""


def project_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started, succeeded, failed and unfinished per project and day, with median duration."""
    o = run_outcomes(spark, data_dir)
    secs = F.timestamp_diff("MILLISECOND", F.col("started_at"), F.col("ended_at")) / 1000.0
    return o.groupBy("project", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("ended_at").isNull()).alias("unfinished"),
        F.median(secs).cast("double").alias("median_seconds"),
    )


PROJECT_DAILY_RUNS_SQL = RUN_OUTCOMES_SQL.replace(
    "SELECT run_id, project, started_at, ended_at, steps_done, failed_step, coalesce(es, 'unfinished') AS status, exit_code\nFROM o WHERE project IS NOT NULL",
    """, r AS (SELECT run_id, project, started_at, ended_at, coalesce(es, 'unfinished') AS status FROM o WHERE project IS NOT NULL)
SELECT project, CAST(started_at AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE ended_at IS NULL) AS unfinished,
  median(date_diff('millisecond', started_at, ended_at) / 1000.0) AS median_seconds
FROM r GROUP BY 1, 2""",
)


def runs_of_inactive_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged runs whose project has no active, readable workflow document."""
    o = run_outcomes(spark, data_dir)
    docs = document_fields(parse_documents(read_table(spark, data_dir, "workflow_docs")))
    state = (
        docs.where(F.col("doc").isNotNull() & F.col("project").isNotNull())
        .groupBy("project")
        .agg(F.bool_or(F.coalesce(F.col("wf_status") == "A", F.lit(False))).alias("_active"))
    )
    return (
        o.join(state, "project", "left")
        .where(~F.coalesce(F.col("_active"), F.lit(False)))
        .select(
            "run_id",
            "project",
            "started_at",
            "status",
            F.when(F.col("_active").isNull(), "missing").otherwise("inactive").alias("doc_state"),
        )
    )


RUNS_OF_INACTIVE_WORKFLOWS_SQL = RUN_OUTCOMES_SQL.replace(
    "SELECT run_id, project, started_at, ended_at, steps_done, failed_step, coalesce(es, 'unfinished') AS status, exit_code\nFROM o WHERE project IS NOT NULL",
    """, r AS (SELECT run_id, project, started_at, coalesce(es, 'unfinished') AS status FROM o WHERE project IS NOT NULL),
d AS (SELECT CAST(body AS JSON) AS j FROM workflow_docs WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
p AS (SELECT j->>'TASK_PROJECT' AS project, bool_or(coalesce(j->>'WF_STATUS' = 'A', false)) AS active
      FROM d WHERE j->>'TASK_PROJECT' IS NOT NULL GROUP BY 1)
SELECT r.run_id, r.project, r.started_at, r.status, CASE WHEN p.project IS NULL THEN 'missing' ELSE 'inactive' END AS doc_state
FROM r LEFT JOIN p ON r.project = p.project WHERE NOT coalesce(p.active, false)""",
)


def run_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of line numbers missing inside each log file (lost log lines).

    One row per gap: the last line before it, the first and last missing
    line numbers and how many are missing.  Line numbers before a file's
    first stored line are not counted.
    """
    lines = _run_log(spark, data_dir).select("log_file", "line_no")
    numbered = number_rows(lines, [F.col("log_file"), F.col("line_no")])
    prev = lag_within(numbered, ["log_file"], ["line_no"], 1)
    gaps = prev.where(F.col("line_no") - F.col("line_no_lag1") > 1)
    return gaps.select(
        "log_file",
        F.col("line_no_lag1").alias("after_line"),
        (F.col("line_no_lag1") + 1).alias("missing_from"),
        (F.col("line_no") - 1).alias("missing_to"),
        (F.col("line_no") - F.col("line_no_lag1") - 1).alias("missing"),
    )


RUN_LOG_GAPS_SQL = """
SELECT log_file, prev AS after_line, prev + 1 AS missing_from, line_no - 1 AS missing_to, line_no - prev - 1 AS missing
FROM (SELECT log_file, line_no, lag(line_no) OVER (PARTITION BY log_file ORDER BY line_no) AS prev FROM run_log)
WHERE line_no - prev > 1
"""


def project_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's series of unsuccessful runs, up to the next successful one.

    Successful runs are counted along one global order, so all runs between
    two of them share a count, and a project with most of the runs spreads
    over many tasks.
    """
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    runs = number_rows(run_outcomes(spark, data_dir), [F.col("project"), F.col("started_at"), F.col("run_id")])
    runs = running_totals(runs.withColumn("_ok", ok), [], {"_after": F.col("_ok").cast("bigint")})
    outages = runs.where(~F.col("_ok")).groupBy("project", "_after").agg(
        F.min_by(F.struct("run_id", "started_at"), "pos").alias("first"), F.count("pos").alias("runs")
    )
    recoveries = runs.where("_ok").select(
        "project", (F.col("_after") - 1).alias("_after"), F.col("run_id").alias("recovered_run_id"), F.col("ended_at").alias("recovered_at")
    )
    return outages.join(recoveries, ["project", "_after"], "left").select(
        "project", F.col("first.run_id").alias("first_run_id"), F.col("first.started_at").alias("started_at"), "runs", "recovered_run_id", "recovered_at"
    )


PROJECT_OUTAGES_SQL = f"""
WITH r AS ({RUN_OUTCOMES_SQL}),
g AS (SELECT *, sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) OVER (PARTITION BY project ORDER BY started_at, run_id) AS oks FROM r),
o AS (SELECT project, oks, arg_min(run_id, (started_at, run_id)) AS first_run_id, min(started_at) AS started_at, count(*) AS runs
      FROM g WHERE status <> 'ok' GROUP BY project, oks)
SELECT o.project, first_run_id, o.started_at, runs, g.run_id, g.ended_at
FROM o LEFT JOIN g ON g.project = o.project AND g.status = 'ok' AND g.oks = o.oks + 1
"""


def hourly_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many runs were active in each hour, at most at once, and for how long in total.

    Runs are cut at full hours.  Along one global order of all starts and ends
    the running balance is the number of active runs, since every cut run ends
    within its hour; so no hour is gathered in one task.
    """
    epoch, starts = F.lit("1970-01-01").cast("timestamp_ntz"), F.col("start_project").isNotNull()
    runs = _events(spark, data_dir).groupBy("run_id").agg(F.min(F.when(starts, F.col("ts"))).alias("from"), F.max("ts").alias("to")).where("`to` > `from`")
    millis = {name: F.timestamp_diff("MILLISECOND", epoch, F.col(name)) for name in ("from", "to")}
    runs = runs.select(*[x.alias(name) for name, x in millis.items()])
    hour = 3_600_000
    cut = runs.withColumn("hour", F.explode(F.sequence(F.floor(F.col("from") / hour), F.floor((F.col("to") - 1) / hour)))).select(
        "hour", F.greatest("from", F.col("hour") * hour).alias("from"), F.least("to", (F.col("hour") + 1) * hour).alias("to")
    )
    change = F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("to").alias("at"), F.lit(-1).alias("change"))))
    changes = cut.select("hour", (F.col("to") - F.col("from")).alias("busy"), change.alias("c")).select("hour", "busy", "c.at", "c.change")
    changes = number_rows(changes, [F.col("hour"), F.col("at"), F.col("change")])  # an end comes before a start at the same moment
    active = running_totals(changes, [], {"active": F.col("change").cast("bigint")})
    began = F.col("change") == 1
    return active.groupBy("hour").agg(F.count_if(began).alias("runs"), F.max("active").alias("peak"), F.sum(F.when(began, F.col("busy"))).alias("busy_ms")).select(
        F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("hour_start"), "runs", "peak", "busy_ms"
    )


HOURLY_RUN_LOAD_SQL = _EVENTS_SQL + """
, r AS (SELECT run_id, min(ts) FILTER (WHERE sp IS NOT NULL) AS s, max(ts) AS e FROM ev GROUP BY run_id),
c AS (SELECT h, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
      FROM (SELECT s, e, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM r WHERE e > s) WHERE h < e)
SELECT h AS hour_start, count(*) AS runs, max(active) AS peak, sum(epoch_ms(e) - epoch_ms(s)) AS busy_ms
FROM (SELECT c.*, (SELECT count(*) FROM c d WHERE d.h = c.h AND d.s <= c.s AND c.s < d.e) AS active FROM c) GROUP BY h
"""
