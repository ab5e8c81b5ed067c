"""Loads into and unloads from an in-process database, repeated, out of order and after a stop.

All persons and users here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from flowdeck.jobs import feed
from flowdeck.sinks.jdbc import append_jdbc, merge_jdbc, run_statements
from flowdeck.sources.jdbc import JdbcProfile, read_jdbc
from flowdeck.workspace import fresh_dir


@pytest.fixture
def profile():
    return JdbcProfile(f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true", driver="org.apache.derby.jdbc.EmbeddedDriver")


def rows(df):
    return sorted(map(str, df.collect()))


def day(n, micros=0):
    return dt.datetime(2026, 5, n, 12, 0, 0, micros)


PEOPLE = [
    (1, "Ann", "Lee", "1 Old Rd", "people_20260502.csv", day(2)), (1, "Ann", "Lee", "2 New Rd", "people_20260503.csv", day(2, 1)),
    (1, "Ann", "Lee", "0 Late Rd", "people_20260504.csv", day(1)), (2, " Bo ", "", None, "people_20260502.csv", day(2)),
    (2, " Bo ", "Ek", 'a, "b"\n', "people_20260503.csv", day(3)), (2, " Bo ", "Ek", 'a, "b"\n', "people_20260503.csv", day(3)), (9, "No", "User", "x", "people_20260503.csv", day(3)),
]


def test_merge_is_whole_or_absent(spark, profile):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    append_jdbc(table, profile, "t")
    with pytest.raises(Exception):
        run_statements(spark, profile, ["DELETE FROM t", "DELETE FROM no_such_table"])
    assert rows(read_jdbc(spark, profile, "t")) == rows(table)
    merge_jdbc(spark.createDataFrame([(2, ""), (3, None)], "id bigint, v string"), profile, "t", "id")
    assert rows(read_jdbc(spark, profile, "t")) == rows(spark.createDataFrame([(1, "a"), (2, ""), (3, None)], "id bigint, v string"))


def test_replayed_batches_change_nothing(spark):
    table, people = fresh_dir(spark, "replayed"), spark.createDataFrame(PEOPLE, feed.PEOPLE_DDL)
    later, earlier = people.where("source_file > 'people_20260502.csv'"), people.where("source_file < 'people_20260504.csv'")
    feed.apply_batch(spark, table, later, "A")
    once = rows(feed.apply_batch(spark, table, earlier, "B"))
    assert rows(feed.apply_batch(spark, table, later, "A")) == rows(feed.apply_batch(spark, table, earlier, "B")) == once
