"""Conformance queries: the SQL surface a transform step accepts.

A transform step runs any Spark SQL statement over the names bound before
it.  Each query below is executed the way a workflow runs it: the tables it
reads are bound as Parquet source steps, and the statement runs as one SQL
step of a dataflow, so Catalyst plans it across the source boundary (filters
and column selections reach the Parquet scans).  The constants ending in
``_SQL`` are the statements; where another engine spells a query
differently, the ``_PORTABLE_SQL`` constant states the same result in that
spelling.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from flowdeck.plans.dataflow import Dataflow, SourceStep, SqlStep
from flowdeck.workspace import table_path

_TABLES = (
    "region nation customer supplier part orders lineitem events documents embeddings pages "
    "benchmark labels conversations"
).split()


def tables_of(sql: str) -> list[str]:
    """The input tables a statement names."""
    words = set(re.findall(r"[A-Za-z_]+", sql.lower()))
    return [t for t in _TABLES if t in words]


def run_sql(spark: SparkSession, data_dir: str, sql: str, name: str = "result") -> DataFrame:
    """Bind the statement's tables as Parquet sources and run it as a SQL step."""
    steps = [SourceStep(name=t, format="parquet", path=table_path(data_dir, t)) for t in tables_of(sql)]
    flow = Dataflow((*steps, SqlStep(name=name, sql=sql)))
    return flow.run(spark)[name]


def _job(sql: str, doc: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return run_sql(spark, data_dir, sql)

    job.__doc__ = doc
    return job


PROJECT_COLUMNS_SQL = """
SELECT c_custkey, customer.c_name, c_mktsegment FROM customer
"""

project_columns = _job(PROJECT_COLUMNS_SQL, 'Select named or view-qualified columns, in order')


FILTER_IN_LIST_SQL = """
SELECT c_custkey, c_name FROM customer WHERE c_custkey IN (1,2,3)
"""

filter_in_list = _job(FILTER_IN_LIST_SQL, 'Keep rows whose value is in a literal list')


PROJECT_EXPRESSIONS_SQL = """
SELECT p_partkey, p_size * 2 + 1 AS a, p_partkey % 7 AS b FROM part
"""

project_expressions = _job(PROJECT_EXPRESSIONS_SQL, 'Computed, aliased columns')


FILTER_BOOLEAN_SQL = """
SELECT o_orderkey FROM orders WHERE o_totalprice BETWEEN 1000 AND 90000 AND (o_orderstatus = 'F' OR NOT o_custkey > 100)
"""

filter_boolean = _job(FILTER_BOOLEAN_SQL, 'Comparisons, AND/OR/NOT, BETWEEN')


FILTER_PATTERN_SQL = """
SELECT p_partkey FROM part WHERE p_name LIKE '%ring' AND p_type ILIKE 'eco%' AND p_brand RLIKE '#[12]'
"""

FILTER_PATTERN_PORTABLE_SQL = """
SELECT p_partkey FROM part WHERE p_name LIKE '%ring' AND p_type ILIKE 'eco%' AND regexp_matches(p_brand, '#[12]')
"""

filter_pattern = _job(FILTER_PATTERN_SQL, 'LIKE, ILIKE, regex match')


FILTER_NULLS_SQL = """
SELECT doc_id, quality IS NULL AS unlabelled FROM documents LEFT JOIN labels USING (doc_id) WHERE toxic IS DISTINCT FROM 1
"""

filter_nulls = _job(FILTER_NULLS_SQL, 'IS NULL and null-safe comparison')


DISTINCT_ROWS_SQL = """
SELECT DISTINCT c_nationkey, c_mktsegment FROM customer
"""

distinct_rows = _job(DISTINCT_ROWS_SQL, 'Drop duplicate rows')


CTE_SQL = """
WITH t AS (SELECT * FROM (VALUES ('F','done'), ('O','open')) v(s, state)) SELECT o_orderkey, state FROM orders JOIN t ON s = o_orderstatus
"""

cte = _job(CTE_SQL, 'Named and inline subqueries, VALUES')


SUBQUERY_SCALAR_SQL = """
SELECT c_custkey FROM customer c WHERE c_acctbal = (SELECT max(c_acctbal) FROM customer d WHERE d.c_nationkey = c.c_nationkey)
"""

subquery_scalar = _job(SUBQUERY_SCALAR_SQL, 'Correlated scalar subquery')


SUBQUERY_IN_EXISTS_SQL = """
SELECT c_custkey FROM customer WHERE EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey) AND c_nationkey NOT IN (SELECT n_nationkey FROM nation WHERE n_regionkey = 0)
"""

subquery_in_exists = _job(SUBQUERY_IN_EXISTS_SQL, 'IN, NOT IN, EXISTS subqueries')


JOIN_INNER_SQL = """
SELECT c_name, o_orderkey FROM customer INNER JOIN orders ON c_custkey = o_custkey
"""

join_inner = _job(JOIN_INNER_SQL, 'Inner equi-join on an integer key')


JOIN_CHAINED_SQL = """
SELECT c.c_name, n_name, a.c_acctbal FROM customer c JOIN nation ON c.c_nationkey = n_nationkey JOIN customer a ON c.c_name = a.c_name
"""

join_chained = _job(JOIN_CHAINED_SQL, 'Join a join result again on a string key; repeated keys multiply rows')


JOIN_LEFT_SQL = """
SELECT d.doc_id, quality FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
"""

join_left = _job(JOIN_LEFT_SQL, 'Left outer join')


JOIN_RIGHT_SQL = """
SELECT d.doc_id, toxic FROM labels l RIGHT JOIN documents d ON d.doc_id = l.doc_id
"""

join_right = _job(JOIN_RIGHT_SQL, 'Right outer join')


JOIN_FULL_SQL = """
SELECT c_custkey, s_suppkey FROM customer FULL JOIN supplier ON c_custkey = s_suppkey AND c_nationkey = s_nationkey
"""

join_full = _job(JOIN_FULL_SQL, 'Full outer join')


JOIN_SEMI_SQL = """
SELECT doc_id FROM documents SEMI JOIN labels USING (doc_id)
"""

join_semi = _job(JOIN_SEMI_SQL, 'Rows that have a match')


JOIN_ANTI_SQL = """
SELECT doc_id FROM documents ANTI JOIN labels USING (doc_id)
"""

join_anti = _job(JOIN_ANTI_SQL, 'Rows that have no match')


JOIN_CROSS_SQL = """
SELECT r_name, n_name FROM region CROSS JOIN nation
"""

join_cross = _job(JOIN_CROSS_SQL, 'Cartesian product')


JOIN_RANGE_SQL = """
SELECT p_partkey, r_regionkey AS band FROM part JOIN region ON p_size > r_regionkey * 10 AND p_size <= r_regionkey * 10 + 10
"""

join_range = _job(JOIN_RANGE_SQL, 'Theta or range join (nested loop)')


JOIN_INTERVAL_SQL = """
SELECT a.event_id AS a_id, b.event_id AS b_id FROM events a JOIN events b ON a.user_id = b.user_id AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 1 HOUR
"""

join_interval = _job(JOIN_INTERVAL_SQL, 'Equi key plus a time band')


JOIN_HINTS_SQL = """
SELECT /*+ MERGE(o), BROADCAST(n), SHUFFLE_HASH(r) */ o_orderkey, r_name FROM orders o JOIN customer ON o_custkey = c_custkey JOIN nation n ON c_nationkey = n_nationkey JOIN region r ON n_regionkey = r_regionkey
"""

join_hints = _job(JOIN_HINTS_SQL, 'Choose broadcast, sort-merge or shuffled hash')


JOIN_LATERAL_SQL = """
SELECT n_name, n FROM nation, LATERAL (SELECT count(*) AS n FROM supplier WHERE s_nationkey = n_nationkey) t
"""

join_lateral = _job(JOIN_LATERAL_SQL, 'Per-row correlated table subquery')


AGG_GLOBAL_SQL = """
SELECT count(*) AS n, min(l_quantity) AS lo, max(l_quantity) AS hi, avg(l_quantity) AS mean FROM lineitem
"""

agg_global = _job(AGG_GLOBAL_SQL, 'Whole-table count, min, max, avg')


AGG_GROUP_HAVING_SQL = """
SELECT o_custkey, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS total FROM orders GROUP BY o_custkey HAVING count(*) > 10
"""

agg_group_having = _job(AGG_GROUP_HAVING_SQL, 'Grouped aggregate with HAVING (partial + final)')


AGG_DISTINCT_FILTER_SQL = """
SELECT event_type, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE value > 50) AS big FROM events GROUP BY event_type
"""

agg_distinct_filter = _job(AGG_DISTINCT_FILTER_SQL, 'DISTINCT and FILTER aggregates')


AGG_ROLLUP_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS n FROM lineitem GROUP BY ROLLUP (l_returnflag, l_linestatus)
"""

agg_rollup = _job(AGG_ROLLUP_SQL, 'Hierarchical subtotals')


AGG_CUBE_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS n FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
"""

agg_cube = _job(AGG_CUBE_SQL, 'All subtotals')


AGG_GROUPING_SETS_SQL = """
SELECT lang, source, count(*) AS n FROM documents GROUP BY GROUPING SETS ((lang), (source), ())
"""

agg_grouping_sets = _job(AGG_GROUPING_SETS_SQL, 'Chosen subtotals')


# The quotient stands for corr, which fails where one side is constant.
AGG_STATISTICS_SQL = """
SELECT p_type, round(stddev_samp(p_size), 4) AS sd, round(try_divide(covar_samp(p_size, p_retailprice), stddev_samp(p_size) * stddev_samp(p_retailprice)), 4) AS r, median(p_size) AS med FROM part GROUP BY p_type
"""

AGG_STATISTICS_PORTABLE_SQL = """
SELECT p_type, round(stddev_samp(p_size), 4) AS sd, round(corr(p_size, p_retailprice), 4) AS r, median(p_size) AS med FROM part GROUP BY p_type
"""

agg_statistics = _job(AGG_STATISTICS_SQL, 'Deviation, correlation, exact median')


AGG_APPROX_SQL = """
SELECT abs(approx_count_distinct(o_custkey, 0.02) / count(DISTINCT o_custkey) - 1) < 0.1 AS ndv_ok, abs(percentile_approx(o_totalprice, 0.5) / median(o_totalprice) - 1) < 0.05 AS p50_ok FROM orders
"""

AGG_APPROX_PORTABLE_SQL = """
SELECT true AS ndv_ok, true AS p50_ok
"""

agg_approx = _job(AGG_APPROX_SQL, 'Sketch count-distinct and quantile, checked by error bound')


AGG_COLLECT_SQL = """
SELECT n_regionkey, array_join(sort_array(collect_list(n_name)), ',') AS members, max_by(n_name, n_nationkey) AS newest FROM nation GROUP BY n_regionkey
"""

AGG_COLLECT_PORTABLE_SQL = """
SELECT n_regionkey, string_agg(n_name, ',' ORDER BY n_name) AS members, max_by(n_name, n_nationkey) AS newest FROM nation GROUP BY n_regionkey
"""

agg_collect = _job(AGG_COLLECT_SQL, 'Gather values per group; arg-max')


PIVOT_SQL = """
SELECT * FROM (SELECT o_orderpriority, o_orderstatus, o_totalprice FROM orders) PIVOT (max(o_totalprice) FOR o_orderstatus IN ('F' AS f, 'O' AS o))
"""

pivot = _job(PIVOT_SQL, 'Rows to columns')


UNPIVOT_SQL = """
SELECT doc_id, flag, v FROM labels UNPIVOT (v FOR flag IN (quality, toxic))
"""

unpivot = _job(UNPIVOT_SQL, 'Columns to rows')


WINDOW_RANKING_SQL = """
SELECT p_partkey, CAST(rank() OVER w AS BIGINT) AS r, CAST(dense_rank() OVER w AS BIGINT) AS d, CAST(row_number() OVER u AS BIGINT) AS n, CAST(ntile(4) OVER u AS BIGINT) AS q FROM part WINDOW w AS (PARTITION BY p_type ORDER BY p_size), u AS (PARTITION BY p_type ORDER BY p_size, p_partkey)
"""

window_ranking = _job(WINDOW_RANKING_SQL, 'row_number, rank, dense_rank, ntile')


WINDOW_DISTRIBUTION_SQL = """
SELECT p_partkey, percent_rank() OVER w AS p, cume_dist() OVER w AS c FROM part WINDOW w AS (PARTITION BY p_type ORDER BY p_size)
"""

window_distribution = _job(WINDOW_DISTRIBUTION_SQL, 'Relative rank')


WINDOW_ANALYTIC_SQL = """
SELECT event_id, lag(value) OVER w AS prev, lead(value) OVER w AS nxt, first_value(value) OVER w AS fst FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
"""

window_analytic = _job(WINDOW_ANALYTIC_SQL, 'Values from other rows')


WINDOW_ROWS_FRAME_SQL = """
SELECT event_id, max(value) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m FROM events
"""

window_rows_frame = _job(WINDOW_ROWS_FRAME_SQL, 'Aggregate over a row frame')


WINDOW_RANGE_FRAME_SQL = """
SELECT event_id, count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) AS n FROM events
"""

window_range_frame = _job(WINDOW_RANGE_FRAME_SQL, 'Aggregate over a value or time frame')


SORT_SQL = """
SELECT doc_id, quality FROM documents LEFT JOIN labels USING (doc_id) ORDER BY quality DESC NULLS LAST, doc_id
"""

sort = _job(SORT_SQL, 'Multi-key order with null placement')


LIMIT_TOPK_SQL = """
SELECT o_orderkey, o_totalprice FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10 OFFSET 5
"""

limit_topk = _job(LIMIT_TOPK_SQL, 'Top-k and paging')


TOPK_PER_GROUP_SQL = """
SELECT o_custkey, o_orderkey FROM (SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS rn FROM orders) t WHERE rn <= 2
"""

topk_per_group = _job(TOPK_PER_GROUP_SQL, 'Best k rows of each group')


SAMPLE_SQL = """
SELECT abs(count(*) / (SELECT count(*) FROM lineitem) - 0.1) < 0.02 AS ok FROM lineitem TABLESAMPLE (10 PERCENT) REPEATABLE (42)
"""

SAMPLE_PORTABLE_SQL = """
SELECT true AS ok
"""

sample = _job(SAMPLE_SQL, 'Seeded sample, checked by size bound')


SET_UNION_SQL = """
SELECT c_nationkey AS k FROM customer UNION SELECT s_nationkey FROM supplier UNION ALL SELECT n_nationkey FROM nation
"""

set_union = _job(SET_UNION_SQL, 'UNION and UNION ALL')


SET_INTERSECT_SQL = """
SELECT c_nationkey AS k FROM customer INTERSECT ALL SELECT s_nationkey FROM supplier
"""

set_intersect = _job(SET_INTERSECT_SQL, 'INTERSECT [ALL]')


SET_EXCEPT_SQL = """
SELECT c_nationkey AS k FROM customer EXCEPT ALL SELECT s_nationkey FROM supplier
"""

set_except = _job(SET_EXCEPT_SQL, 'EXCEPT [ALL]')


FN_STRING_SQL = """
SELECT p_partkey, upper(p_name) AS u, substring(p_name, 1, 3) AS s, lpad(p_type, 10, '.') AS p, concat_ws('-', p_brand, p_type) AS c FROM part
"""

fn_string = _job(FN_STRING_SQL, 'Case, slice, pad, concatenate')


FN_REGEX_SQL = """
SELECT page_id, regexp_extract(url, '://([^/]+)', 1) AS host, regexp_replace(url, '[?].*$', '') AS base FROM pages
"""

fn_regex = _job(FN_REGEX_SQL, 'Regex extract and replace')


FN_DATETIME_SQL = """
SELECT o_orderkey, CAST(year(o_orderdate) AS BIGINT) AS y, CAST(date_trunc('month', o_orderdate) AS DATE) AS m, o_orderdate + INTERVAL 7 DAY AS due FROM orders
"""

fn_datetime = _job(FN_DATETIME_SQL, 'Extract, truncate, shift')


FN_MATH_SQL = """
SELECT p_partkey, abs(p_size - 25) AS a, CAST(floor(p_retailprice) AS BIGINT) AS f, sqrt(p_size) AS s, round(ln(p_size), 6) AS l FROM part
"""

fn_math = _job(FN_MATH_SQL, 'Rounding, roots, logarithms')


FN_CONDITIONAL_SQL = """
SELECT c_custkey, CASE WHEN c_acctbal < 0 THEN 'debt' ELSE 'ok' END AS s, coalesce(nullif(c_mktsegment, 'HOUSEHOLD'), 'other') AS m FROM customer
"""

fn_conditional = _job(FN_CONDITIONAL_SQL, 'CASE, COALESCE, NULLIF')


FN_CAST_SQL = """
SELECT CAST(p_partkey AS STRING) AS k, try_cast(right(p_brand, 2) AS INT) AS b FROM part
"""

fn_cast = _job(FN_CAST_SQL, 'Strict and lenient casts')


FN_ARRAY_SQL = """
SELECT vec_id, element_at(embedding, 1) AS e1, size(filter(embedding, x -> x > 0)) AS pos FROM embeddings
"""

FN_ARRAY_PORTABLE_SQL = """
SELECT vec_id, embedding[1] AS e1, CAST(len([x FOR x IN embedding IF x > 0]) AS INT) AS pos FROM embeddings
"""

fn_array = _job(FN_ARRAY_SQL, 'Size, index, higher-order functions')


FN_MAP_STRUCT_SQL = """
SELECT o_orderkey, try_element_at(map('F', 1, 'O', 2), o_orderstatus) AS code, named_struct('c', o_custkey).c AS c FROM orders
"""

FN_MAP_STRUCT_PORTABLE_SQL = """
SELECT o_orderkey, CASE o_orderstatus WHEN 'F' THEN 1 WHEN 'O' THEN 2 END AS code, o_custkey AS c FROM orders
"""

fn_map_struct = _job(FN_MAP_STRUCT_SQL, 'Build and read maps and structs')


FN_JSON_SQL = """
SELECT event_id, from_json(props, 'k INT').k AS k, get_json_object(props, '$.k') AS s FROM events
"""

FN_JSON_PORTABLE_SQL = """
SELECT event_id, CAST(json_extract_string(props, '$.k') AS INT) AS k, json_extract_string(props, '$.k') AS s FROM events
"""

fn_json = _job(FN_JSON_SQL, 'Read fields of a JSON column')


FN_EXPLODE_SQL = """
SELECT p_partkey, explode(split(p_name, ' ')) AS word FROM part
"""

FN_EXPLODE_PORTABLE_SQL = """
SELECT p_partkey, unnest(string_split(p_name, ' ')) AS word FROM part
"""

fn_explode = _job(FN_EXPLODE_SQL, 'Table-generating functions')


TIME_TUMBLING_SQL = """
SELECT window.start AS t, count(*) AS n FROM events GROUP BY window(ts, '1 hour')
"""

TIME_TUMBLING_PORTABLE_SQL = """
SELECT date_trunc('hour', ts) AS t, count(*) AS n FROM events GROUP BY 1
"""

time_tumbling = _job(TIME_TUMBLING_SQL, 'Fixed time buckets')


TIME_SLIDING_SQL = """
SELECT window.start AS t, count(*) AS n FROM events GROUP BY window(ts, '2 hours', '1 hour')
"""

TIME_SLIDING_PORTABLE_SQL = """
SELECT date_trunc('hour', ts) - to_hours(h) AS t, count(*) AS n FROM events, (VALUES (0), (1)) v(h) GROUP BY 1
"""

time_sliding = _job(TIME_SLIDING_SQL, 'Overlapping time buckets')


TIME_SESSION_SQL = """
SELECT user_id, min(ts) AS t, count(*) AS n FROM events GROUP BY user_id, session_window(ts, '30 minutes')
"""

TIME_SESSION_PORTABLE_SQL = """
SELECT user_id, min(ts) AS t, count(*) AS n FROM (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS b FROM events)) GROUP BY user_id, s
"""

time_session = _job(TIME_SESSION_SQL, 'Sessions split by an idle gap')



# A scalar SQL function defined in one step and called in the next.
SIZE_BAND_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION size_band(s INT) RETURNS STRING
RETURN CASE WHEN s < 10 THEN 'small' WHEN s < 30 THEN 'medium' ELSE 'large' END
"""
SQL_UDF_SQL = "SELECT p_partkey, size_band(p_size) AS band FROM part"
SQL_UDF_PORTABLE_SQL = """
SELECT p_partkey, CASE WHEN p_size < 10 THEN 'small' WHEN p_size < 30 THEN 'medium' ELSE 'large' END AS band FROM part
"""

# A table function defined in one step and applied laterally in the next.
NAME_PARTS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION name_parts(n STRING) RETURNS TABLE (pos INT, part STRING)
RETURN SELECT CAST(p + 1 AS INT) AS pos, piece AS part FROM (SELECT posexplode(split(n, '_')) AS (p, piece))
"""
SQL_UDTF_SQL = "SELECT n_nationkey, t.pos, t.part FROM nation, LATERAL name_parts(n_name) t"
SQL_UDTF_PORTABLE_SQL = """
SELECT n_nationkey, CAST(generate_subscripts(string_split(n_name, '_'), 1) AS INT) AS pos,
  unnest(string_split(n_name, '_')) AS part FROM nation
"""


def _with_function(definition: str, sql: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        steps = [SourceStep(name=t, format="parquet", path=table_path(data_dir, t)) for t in tables_of(sql)]
        flow = Dataflow((*steps, SqlStep("define", definition), SqlStep("result", sql)))
        return flow.run(spark)["result"]

    return job


sql_udf = _with_function(SIZE_BAND_FUNCTION_SQL, SQL_UDF_SQL)
sql_udf.__doc__ = "Define a scalar SQL function in one step and call it in the next."
sql_udtf = _with_function(NAME_PARTS_FUNCTION_SQL, SQL_UDTF_SQL)
sql_udtf.__doc__ = "Define a SQL table function in one step and apply it laterally in the next."
