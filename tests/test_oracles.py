"""Each query against SQL stating the same result, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same_rows, duck
ROUND_TRIPS = [
    ("flowdeck.jobs.accounts", "accounts_parquet_roundtrip", "ACCOUNTS_TABLE_SQL"),
    ("flowdeck.jobs.accounts", "accounts_dat_write", "ACCOUNTS_TABLE_SQL"),
    ("flowdeck.jobs.io", "sink_csv", "CUSTOMER_TABLE_SQL"),
    ("flowdeck.jobs.io", "sink_dat", "PART_TABLE_SQL"),
    ("flowdeck.jobs.io", "sink_json", "EVENTS_TABLE_SQL"),
    ("flowdeck.jobs.io", "sink_parquet", "ORDERS_TABLE_SQL"),
    ("flowdeck.jobs.io", "sink_parquet_partitioned", "EVENTS_TABLE_SQL"),
]
SQL_SURFACE = importlib.import_module("flowdeck.jobs.sql_surface")
SURFACE_KEYS = [
    n[:-4].lower()
    for n in dir(SQL_SURFACE)
    if n.endswith("_SQL") and not n.endswith("_PORTABLE_SQL") and callable(getattr(SQL_SURFACE, n[:-4].lower(), None))
]


def _oracle(mod, name):
    for suffix in ("_PORTABLE_SQL", "_SQL"):
        if hasattr(mod, name.upper() + suffix):
            return getattr(mod, name.upper() + suffix)
    raise AssertionError(f"no SQL for {name}")


@pytest.fixture(scope="module")
def cons(data_root):
    return {k: duck(f"{data_root}/{k}") for k in ("sf0.01", "odd")}


@pytest.mark.parametrize("module,name,sql", ROUND_TRIPS)
def test_round_trip_equals_table(spark, data_root, cons, module, name, sql):
    mod = importlib.import_module(module)
    got = getattr(mod, name)(spark, f"{data_root}/odd").collect()
    assert_same_rows(got, cons["odd"].sql(getattr(mod, sql)).fetchall(), name)


@pytest.mark.parametrize("name", SURFACE_KEYS)
def test_sql_surface(spark, data_root, cons, name):
    got = getattr(SQL_SURFACE, name)(spark, f"{data_root}/sf0.01").collect()
    assert_same_rows(got, cons["sf0.01"].sql(_oracle(SQL_SURFACE, name)).fetchall(), name)
