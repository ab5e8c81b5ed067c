"""Audits of the workflow documents themselves (``workflow_docs``).

All parsing happens in Spark (``flowdeck.plans.documents``), one document
per row, so these jobs scale with the number of documents without any
driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.plans.documents import DB_READ_CATEGORIES, document_fields, document_steps, parse_documents, validate_documents, variant_text
from flowdeck.sinks.files import full_path
from flowdeck.workspace import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_docs")


def workflow_steps_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared step, settings looked up by key."""
    s = document_steps(_docs(spark, data_dir)).where(F.col("is_step"))
    return s.select(
        "doc_id",
        "project",
        "active",
        "step_no",
        "task_name",
        "category",
        "format",
        F.col("path_value").alias("path"),
        "separator",
        "sql",
        "input_name",
        "config_loc",
    )


def workflow_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared steps per (category, format) across readable documents."""
    s = workflow_steps_flat(spark, data_dir)
    return s.groupBy("category", "format").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_distinct("doc_id").alias("documents"),
        F.count_if("active").alias("active_steps"),
    )


def workflow_multi_sql_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform steps carrying more than one SQL statement, and what a run drops."""
    s = document_steps(_docs(spark, data_dir)).where(
        F.col("is_step") & F.col("is_transform") & F.col("params").isNotNull() & (F.size("params") > 1)
    )
    return s.select(
        "doc_id",
        "step_no",
        F.size("params").cast("int").alias("statements"),
        F.transform(F.slice("params", 2, 1 << 20), variant_text).alias("dropped"),
    )


def workflow_step_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step's PARAM objects as a map from lower-cased Key to value (later wins)."""
    s = document_steps(_docs(spark, data_dir)).where(F.col("params").isNotNull())
    entries = F.transform(
        F.filter(
            "params",
            lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT<"), F.lit(False))
            & F.try_variant_get(x, "$.Key", "string").isNotNull(),
        ),
        lambda x: F.struct(
            F.lower(F.try_variant_get(x, "$.Key", "string")).alias("k"),
            variant_text(F.try_variant_get(x, "$.value", "variant")).alias("v"),
        ),
    )
    # Keep the last entry of each key: drop entries whose key reappears later.
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, 1 << 20), lambda f: f["k"] == e["k"]),
    )
    return (
        s.withColumn("_e", last)
        .where(F.size("_e") > 0)
        .select("doc_id", "step_no", F.map_from_entries("_e").alias("options"))
    )


def workflow_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule violation by document and step."""
    return validate_documents(_docs(spark, data_dir))


def workflow_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earlier step feeds each transform and sink.

    A transform depends on every earlier step name used as a whole word in
    its SQL; an output on its INPUT; a DBWrite on its first PARAM value.  A
    name binds to the latest earlier step carrying it (case ignored).  Words
    and names meet in an equi-join on (document, name), so no step pairs are
    enumerated.
    """
    s = document_steps(_docs(spark, data_dir)).where(F.col("is_step"))
    first_param = variant_text(F.try_variant_get(F.get("params", 0), "$.value", "variant"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("sql", F.lit(r"([A-Za-z0-9_]+)"), 1), F.lower))
    wanted = (
        F.when(F.col("is_transform"), words)
        .when(F.col("category") == "output", F.array(F.lower("input_name")))
        .when(F.col("category") == "DBWrite", F.array(F.lower(first_param)))
    )
    uses = s.select("doc_id", "step_no", F.explode_outer(wanted).alias("_name")).where(F.col("_name").isNotNull())
    named = s.where(F.col("task_name").isNotNull()).select(
        "doc_id",
        F.col("step_no").alias("source_step_no"),
        F.lower("task_name").alias("_name"),
        F.col("task_name").alias("source_name"),
    )
    cand = uses.join(named, ["doc_id", "_name"]).where(F.col("source_step_no") < F.col("step_no"))
    best = cand.groupBy("doc_id", "step_no", "_name").agg(
        F.max_by(F.struct("source_step_no", "source_name"), "source_step_no").alias("_b")
    )
    return best.select(
        "doc_id", "step_no", F.col("_b.source_step_no").alias("source_step_no"), F.col("_b.source_name").alias("source_name")
    ).distinct()


def workflow_source_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source that each sink draws on, directly or through transforms.

    Steps depend on earlier ones only, so one pass over a document's steps in
    order, adding up the sources of what each uses, closes all chains; several
    ways to one source give it once.  What a sink wrote is no source of later
    steps.
    """
    docs = _docs(spark, data_dir)
    s = document_steps(docs).where("is_step")
    kind = F.when(F.col("category").isin("output", "DBWrite"), "sink").when(F.col("category").isin("input", *DB_READ_CATEGORIES), "source")
    first = variant_text(F.try_variant_get(F.get("params", 0), "$.value", "variant"))
    place = F.when(F.col("category").isin("input", "output"), F.col("path_value")).otherwise(first)
    s = s.select("doc_id", "active", "step_no", kind.alias("kind"), place.alias("place"))
    uses = workflow_lineage(spark, data_dir).join(
        s.where("kind IS DISTINCT FROM 'sink'").select("doc_id", F.col("step_no").alias("source_step_no")), ["doc_id", "source_step_no"]
    )
    uses = uses.groupBy("doc_id", "step_no").agg(F.collect_set("source_step_no").alias("uses"))
    steps = s.join(uses, ["doc_id", "step_no"], "left").groupBy("doc_id", "active").agg(
        F.array_sort(F.collect_list(F.struct("step_no", "kind", "place", F.coalesce("uses", F.array().cast("array<int>")).alias("uses")))).alias("steps")
    )

    def with_sources(done, step):
        used = F.flatten(F.transform(F.filter(done, lambda d: F.array_contains(step["uses"], d["step_no"])), lambda d: d["sources"]))
        own = F.when(step["kind"] == "source", F.array(step["step_no"])).otherwise(F.array_distinct(used))
        return F.concat(done, F.array(F.struct(step["step_no"].alias("step_no"), own.alias("sources"))))

    start = F.array().cast("array<struct<step_no:int,sources:array<int>>>")
    reached = steps.withColumn("reached", F.aggregate("steps", start, with_sources))
    pairs = reached.select("doc_id", "active", "steps", F.explode(F.arrays_zip("steps", "reached")).alias("at")).where("at.steps.kind = 'sink'").select(
        "doc_id", "active", "steps", F.col("at.steps").alias("sink"), F.explode("at.reached.sources").alias("source_step_no")
    )
    source = F.get(F.filter("steps", lambda x: x["step_no"] == F.col("source_step_no")), 0)
    return pairs.select(
        "doc_id", "active", F.col("sink.step_no").alias("sink_step_no"), F.col("sink.place").alias("sink"), "source_step_no", source["place"].alias("source")
    )


def read_workflow_files(spark: SparkSession, root: str, skip_folders: int = 0) -> DataFrame:
    """Read workflow documents stored one per file under ``root``, one row for each file.

    A file that is not exactly one valid JSON object becomes a row flagged
    ``corrupt`` instead of failing the job.  ``path`` is the file's path below
    ``root``, without its first ``skip_folders`` folders.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    below = F.expr(f"substring(path, {len(full_path(spark, root)) + 1})")
    path = F.regexp_replace(below, f"^(/[^/]*){{{skip_folders}}}", "")
    docs = document_fields(parse_documents(files.select(path.alias("path"), F.col("content").cast("string").alias("body"))))
    return docs.select(
        "path", F.col("doc").isNull().alias("corrupt"), "project", "wf_status", "log_location", F.size("steps").cast("int").alias("steps")
    )


WORKFLOW_INVENTORY_SQL = """
WITH d AS (SELECT doc_id, CAST(body AS JSON) AS j FROM workflow_docs
           WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
s AS (SELECT doc_id, coalesce(j->>'WF_STATUS' = 'A', false) AS active, unnest(CAST(j->'TASK_NAME' AS JSON[])) AS st
      FROM d WHERE json_type(j->'TASK_NAME') = 'ARRAY')
SELECT st->>'TASK_CATEGORY' AS category,
  lower(CASE WHEN json_type(st->'TASK_VALUE') = 'OBJECT' THEN st->'TASK_VALUE'->>'TYPE' END) AS format,
  count(*) AS steps, count(DISTINCT doc_id) AS documents, count(*) FILTER (WHERE active) AS active_steps
FROM s WHERE json_type(st) = 'OBJECT' GROUP BY 1, 2
"""
