"""Workflow document audits against a plain-Python statement of the rules."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

import workflow_oracle as oracle
from compare import assert_same_rows
from flowdeck.jobs import workflows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def docs(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    rows = [(r.doc_id, r.body) for r in spark.read.parquet(f"{d}/workflow_docs.parquet").collect()]
    return d, rows


def test_steps_flat(spark, docs):
    d, rows = docs
    assert_same_rows(workflows.workflow_steps_flat(spark, d).collect(), oracle.steps_flat(rows), "steps_flat")


def test_multi_sql_steps(spark, docs):
    d, rows = docs
    assert_same_rows(workflows.workflow_multi_sql_steps(spark, d).collect(), oracle.multi_sql(rows), "multi_sql")


def test_step_options(spark, docs):
    d, rows = docs
    assert_same_rows(workflows.workflow_step_options(spark, d).collect(), oracle.step_options(rows), "options")


def test_validate(spark, docs):
    d, rows = docs
    assert_same_rows(workflows.workflow_validate(spark, d).collect(), oracle.validate(rows), "validate")


def test_lineage(spark, docs):
    d, rows = docs
    assert_same_rows(workflows.workflow_lineage(spark, d).collect(), oracle.lineage(rows), "lineage")


def test_source_impact(spark, docs):
    """Sources found by following each chain on its own; chains that meet give a source once."""
    d, rows = docs
    steps = {}
    for doc_id, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("TASK_NAME"), list):
            steps[doc_id] = doc["WF_STATUS"] == "A" if "WF_STATUS" in doc else False, doc["TASK_NAME"]
    uses = {}
    for doc_id, step, source, _ in oracle.lineage(rows):
        uses.setdefault((doc_id, step), set()).add(source)

    def category(doc_id, no):
        return steps[doc_id][1][no - 1].get("TASK_CATEGORY")

    def place(doc_id, no):
        params = steps[doc_id][1][no - 1]["TASK_VALUE"].get("PARAM") or [{}]
        if category(doc_id, no) in ("input", "output"):
            params = [p for p in params if p.get("Key", "").lower() == "path"] or [{}]
        return params[0].get("value")

    def sources(doc_id, no):
        for used in uses.get((doc_id, no), ()):
            if category(doc_id, used) in ("input", "DBRead", "DataBase"):
                yield used
            elif category(doc_id, used) not in ("output", "DBWrite"):
                yield from sources(doc_id, used)

    expected = [
        (i, active, no, place(i, no), used, place(i, used))
        for i, (active, listed) in steps.items() for no, step in enumerate(listed, 1)
        if isinstance(step, dict) and step.get("TASK_CATEGORY") in ("output", "DBWrite") for used in set(sources(i, no))
    ]
    assert len(expected) > 100
    assert_same_rows(workflows.workflow_source_impact(spark, d).collect(), expected, "impact")


def test_inventory_counts_flat_steps(spark, docs):
    d, rows = docs
    flat = oracle.steps_flat(rows)
    inv = workflows.workflow_inventory(spark, d).collect()
    assert sum(r.steps for r in inv) == len(flat)


def test_read_workflow_files_flags_corrupt(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up documents for the test; the second is cut short on purpose.
    good = {"TASK_PROJECT": "P1", "WF_STATUS": "A", "LOG_LOCATION": "/l", "TASK_NAME": [{"TASK_NAME": "a"}, {}]}
    files = {"/wf/good.json": json.dumps(good, indent=3), "/wf/bad.json": '{"TASK_PROJECT": "P2", "TASK_NA'}
    for path, body in files.items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "w") as fh:
            fh.write(body)
    got = {r.path: r for r in workflows.read_workflow_files(spark, root).collect()}
    assert set(got) == set(files)
    assert not got["/wf/good.json"].corrupt and got["/wf/good.json"].steps == 2
    assert got["/wf/good.json"].project == "P1"
    assert got["/wf/bad.json"].corrupt and got["/wf/bad.json"].project is None
