"""Surviving records of users against brute force over clusters, members and accounts."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

import identity_oracle
from compare import assert_same_rows
from flowdeck.jobs.identity import users_golden_records


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_golden_records(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    users = spark.read.parquet(f"{d}/users.parquet").collect()
    cluster = {i: least for i, least, _ in identity_oracle.clusters([(u.id, u.name, u.email) for u in users])}
    members, holdings = defaultdict(list), defaultdict(list)
    for u in users:
        members[cluster.get(u.id, u.id)].append((max(t for t in (u.created_at, u.updated_at) if t), u.id, u))
    for a in spark.read.parquet(f"{d}/accounts.parquet").collect():
        holdings[a.name].append(a.balance)
    expected = []
    for least, found in members.items():
        found.sort(reverse=True)
        newest = [next((u[c] for _, _, u in found if u[c] and u[c].strip()), None) for c in ("name", "email", "address")]
        held = [b for name in {u.name for _, _, u in found} - {None} for b in holdings[name]]
        known = [b for b in held if b is not None]
        expected.append((least, len(found), *newest, found[0][0], len(held), sum(known, Decimal(0)) if known else None))
    got = users_golden_records(spark, d).collect()
    assert_same_rows(got, expected, "golden records")
    assert sum(r.users for r in got) == len(users)
