"""Workflow documents parsed and checked with Spark SQL.

A workflow document is a JSON object with ``TASK_PROJECT``, ``WF_STATUS``
(``A`` = active), ``LOG_LOCATION`` and ``TASK_NAME``, the ordered list of
steps.  A step has ``TASK_NAME`` (the view name), ``TASK_CATEGORY``
(``input``, ``DBRead`` or its legacy spelling ``DataBase``, ``transform``,
``output``, ``DBWrite``) and ``TASK_VALUE`` with ``TYPE``, a positional
``PARAM`` list of ``{"Key": ..., "value": ...}`` objects (a list of SQL
strings for a transform), and for some kinds ``INPUT`` or ``CONFIG_LOC``.
A step without a category whose ``TYPE`` is ``sql`` is a transform.

Documents are parsed into Spark's VARIANT type, so every function here is a
row-local projection or generator over a table of documents: no shuffle and
no Python, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Step categories a runner understands, compared exactly.
KNOWN_CATEGORIES = ("input", "DBRead", "DataBase", "DBWrite", "transform", "output")
DB_READ_CATEGORIES = ("DBRead", "DataBase")
# File formats of input and output steps, compared in any case.
FILE_FORMATS = ("csv", "dat", "json", "parquet")


def _get(v: Column, path: str, type_: str | None = None) -> Column:
    return F.try_variant_get(v, path, type_ or "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY<"), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def variant_text(v: Column) -> Column:
    """A variant value as written: strings as text, objects and arrays as JSON."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT<") | schema.startswith("ARRAY<"), F.to_json(v))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed object, null unless the body is one JSON object)
    and ``valid_json`` (the body parses as JSON at all).

    Where an object repeats a key, its last value counts; the session is set
    to accept such objects.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(body)
    # The parser stops after the first value; inside brackets and braces, anything after it is an error.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    parsed = F.when(whole, F.try_parse_json(text))
    return docs.withColumn("_parsed", parsed).select(
        "*",
        F.col("_parsed").isNotNull().alias("valid_json"),
        F.when(_is_object(F.col("_parsed")), F.col("_parsed")).alias("doc"),
    ).drop("_parsed")


def document_fields(parsed: DataFrame) -> DataFrame:
    """Top-level fields of parsed documents: project, status, log location, steps."""
    doc = F.col("doc")
    return parsed.select(
        "*",
        _get(doc, "$.TASK_PROJECT", "string").alias("project"),
        _get(doc, "$.WF_STATUS", "string").alias("wf_status"),
        _get(doc, "$.LOG_LOCATION", "string").alias("log_location"),
        F.when(_is_array(_get(doc, "$.TASK_NAME")), _get(doc, "$.TASK_NAME", "array<variant>")).alias(
            "steps"
        ),
    )


def _param_lookup(params: Column, key: str) -> Column:
    """Value of the first PARAM object whose Key equals ``key`` in any case."""
    hits = F.filter(
        params,
        lambda x: _is_object(x) & (F.lower(_get(x, "$.Key", "string")) == F.lit(key.lower())),
    )
    return variant_text(_get(F.get(hits, 0), "$.value"))


def document_steps(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of TASK_NAME of every JSON document that has a list.

    Columns beyond the document's own: project, wf_status, active, step_no
    (1-based), is_step (element is an object), task_name, category (as
    written), has_value (TASK_VALUE is an object), type, format (TYPE
    lower-cased), params (PARAM when it is a list), path, separator, sql
    (first PARAM element when it is a string), input_name, config_loc,
    is_transform, and names (lower-cased TASK_NAME of every step, in order).
    """
    fields = document_fields(parse_documents(docs, body)).where(F.col("steps").isNotNull())
    names = F.transform(F.col("steps"), lambda s: F.lower(_get(s, "$.TASK_NAME", "string")))
    exploded = fields.select(
        "*",
        names.alias("names"),
        F.posexplode("steps").alias("_pos", "step"),
    )
    step = F.col("step")
    value = F.when(_is_object(_get(step, "$.TASK_VALUE")), _get(step, "$.TASK_VALUE"))
    params_v = _get(value, "$.PARAM")
    params = F.when(_is_array(params_v), _get(value, "$.PARAM", "array<variant>"))
    first = F.get(params, 0)
    category = F.when(_is_object(step), _get(step, "$.TASK_CATEGORY", "string"))
    type_ = _get(value, "$.TYPE", "string")
    out = exploded.select(
        *[c for c in docs.columns],
        "project",
        "wf_status",
        F.coalesce(F.col("wf_status") == F.lit("A"), F.lit(False)).alias("active"),
        (F.col("_pos") + 1).cast("int").alias("step_no"),
        _is_object(step).alias("is_step"),
        F.when(_is_object(step), _get(step, "$.TASK_NAME", "string")).alias("task_name"),
        category.alias("category"),
        value.isNotNull().alias("has_value"),
        type_.alias("type"),
        F.lower(type_).alias("format"),
        params.alias("params"),
        _param_lookup(params, "path").alias("path_value"),
        _param_lookup(params, "separator").alias("separator"),
        F.when(_is_string(first), _get(first, "$", "string")).alias("sql"),
        _get(value, "$.INPUT", "string").alias("input_name"),
        _get(value, "$.CONFIG_LOC", "string").alias("config_loc"),
        F.coalesce(
            (category == F.lit("transform"))
            | (category.isNull() & (F.lower(type_) == F.lit("sql"))),
            F.lit(False),
        ).alias("is_transform"),
        "names",
    )
    return out


def _problem(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


def validate_documents(docs: DataFrame, body: str = "body", key: str = "doc_id") -> DataFrame:
    """One row per problem: (key, step_no, code); valid documents give none.

    Codes: bad_json (no other rows then), missing_field (document level,
    step_no null), and per step bad_step (exclusive), unknown_category,
    unknown_format, missing_path, sql_count, unknown_input, missing_config.
    """
    parsed = document_fields(parse_documents(docs, body))
    doc_level = parsed.select(
        F.col(key),
        F.lit(None).cast("int").alias("step_no"),
        F.explode(
            F.array_compact(
                F.array(
                    _problem(~F.col("valid_json"), "bad_json"),
                    _problem(
                        F.col("valid_json")
                        & (
                            F.col("doc").isNull()
                            | F.col("project").isNull()
                            | F.col("wf_status").isNull()
                            | F.col("log_location").isNull()
                            | F.col("steps").isNull()
                        ),
                        "missing_field",
                    ),
                )
            )
        ).alias("code"),
    )

    steps = document_steps(docs, body)
    cat = F.col("category")
    fmt = F.col("format")
    is_file_step = F.coalesce(cat.isin("input", "output"), F.lit(False))
    params = F.col("params")
    has_path = F.coalesce(
        F.exists(
            params,
            lambda x: _is_object(x) & (F.lower(_get(x, "$.Key", "string")) == F.lit("path")),
        ),
        F.lit(False),
    )
    one_sql = F.coalesce((F.size(params) == 1) & F.col("sql").isNotNull(), F.lit(False))
    earlier = F.slice(F.col("names"), 1, F.col("step_no") - 1)
    input_known = F.coalesce(F.array_contains(earlier, F.lower(F.col("input_name"))), F.lit(False))
    bad_step = ~F.col("is_step") | ~F.col("has_value")
    codes = F.when(bad_step, F.array(F.lit("bad_step"))).otherwise(
        F.array_compact(
            F.array(
                _problem(
                    ~(
                        F.coalesce(cat.isin(*KNOWN_CATEGORIES), F.lit(False))
                        | (cat.isNull() & F.coalesce(fmt == F.lit("sql"), F.lit(False)))
                    ),
                    "unknown_category",
                ),
                _problem(
                    is_file_step & ~F.coalesce(fmt.isin(*FILE_FORMATS), F.lit(False)), "unknown_format"
                ),
                _problem(is_file_step & ~has_path, "missing_path"),
                _problem(F.col("is_transform") & ~one_sql, "sql_count"),
                _problem(
                    F.coalesce(cat == F.lit("output"), F.lit(False))
                    & ~input_known,
                    "unknown_input",
                ),
                _problem(
                    F.coalesce(cat.isin("DBRead", "DataBase", "DBWrite"), F.lit(False))
                    & F.col("config_loc").isNull(),
                    "missing_config",
                ),
            )
        )
    )
    step_level = steps.select(F.col(key), F.col("step_no"), F.explode(codes).alias("code"))
    return doc_level.unionByName(step_level)
