"""Column profiles of odd tables, and masked copies that keep joins but hide their texts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowdeck.jobs.masking import PERSONAL, masked_copy, masked_database_copy
from flowdeck.jobs.profile import profile_columns

KEY = b"made up for the test"


def test_profile_of_odd_columns(spark):
    schema = "`a.b` long, t string, d decimal(12,2), at timestamp_ntz, none string"
    rows = [
        (10, "  ", Decimal("-3.10"), dt.datetime(2025, 3, 30, 2, 30, 0, 120000), None),
        (9, "", Decimal("20.00"), dt.datetime(2025, 3, 30, 2, 30), None),
        (9, "b", Decimal("3.00"), None, None),
        (-1, "B", None, None, None),
        (None, "b", None, None, None),
        (10, "é\n", None, None, None),
    ]
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "a.b": (6, 1, 0, 3, "-1", "10", "9", 2),
        "t": (6, 0, 2, 5, "", "é\n", "b", 2),
        "d": (6, 3, 0, 3, "-3.10", "20.00", "-3.10", 1),
        "at": (6, 4, 0, 2, "2025-03-30 02:30:00.000000", "2025-03-30 02:30:00.120000", "2025-03-30 02:30:00.000000", 1),
        "none": (6, 6, 0, 0, None, None, None, None),
    }
    empty = profile_columns(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 5 and all(tuple(r)[1:] == (0, 0, 0, 0, None, None, None, None) for r in empty)


def test_masked_copy_keeps_joins_and_hides_texts(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    got = masked_database_copy(spark, source, KEY, str(tmp_path / "copy")).collect()
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in PERSONAL}
    copies = {name: spark.read.parquet(str(tmp_path / "copy" / name)) for name in PERSONAL}
    assert len(got) == sum(t.count() for t in tables.values())
    originals = {v for name, t in tables.items() for r in t.select(*PERSONAL[name]).collect() for v in r if v is not None}
    assert originals.isdisjoint(v for r in got for v in r[2:] if v is not None)
    for name, columns in PERSONAL.items():
        others = [c for c in tables[name].columns if c not in columns]
        assert copies[name].columns == tables[name].columns
        assert copies[name].select(*others).exceptAll(tables[name].select(*others)).isEmpty()
        for column in columns:
            sizes = [sorted((r[column] is None, r["count"]) for r in t[name].groupBy(column).count().collect()) for t in (tables, copies)]
            assert sizes[0] == sizes[1]
    joined = [t["users"].join(t["accounts"], "name").count() for t in (tables, copies)]
    assert joined[0] == joined[1] > 0


def test_pseudonyms_depend_on_text_kind_and_key_only(spark):
    texts = [("a", "a"), ("A", "a "), ("é", "é"), ("", None), ("a", "a")]
    df = spark.createDataFrame(texts, "name string, email string")
    first = masked_copy(df, ["name", "email"], KEY)
    rows = first.collect()
    assert rows[0] == rows[4] and rows[3].email is None
    assert len({v for r in rows for v in r if v is not None}) == 7
    assert masked_copy(df.where("name = 'a'").limit(1), ["name", "email"], KEY).first() == rows[0]
    assert masked_copy(df, ["name", "email"], KEY + b"2").first().name != rows[0].name
    plan = first.select(F.col("name"))._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan
    with pytest.raises(ValueError):
        masked_copy(df, ["name"], b"short")
