"""Brute-force statements of the identity-resolution rules."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

_WS = re.compile(r"^[\s\u0085   -     　]+|[\s\u0085   -     　]+$")


def _strip(s):
    return _WS.sub("", s)


def clusters(users):
    """users: (id, name, email) -> sorted (id, cluster, size) for clusters of 2+."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for uid, name, email in users:
        keys = []
        if email is not None:
            e = _strip(email).lower()
            if "@" in e:
                keys.append("e:" + e)
        if name is not None:
            keys.append("n:" + name)
        if keys:
            parent.setdefault(uid, uid)
        for k in keys:
            by_key[k].append(uid)
    for ids in by_key.values():
        root = find(ids[0])
        for other in ids[1:]:
            r = find(other)
            if r != root:
                parent[max(r, root)] = min(r, root)
                root = min(r, root)
    groups = defaultdict(list)
    for uid in parent:
        groups[find(uid)].append(uid)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            out += [(m, min(members), len(members)) for m in members]
    return out


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _key(v):
    return (v is not None, v if v is not None else "")


def fuzzy_pairs(people):
    """people rows (id, firstname, lastname, address, source_file, changed_at) -> qualifying pairs."""
    best = {}
    for r in people:
        k = (r[5], _key(r[4]), _key(r[3]), _key(r[1]), _key(r[2]))
        if r[0] not in best or k > best[r[0]][0]:
            best[r[0]] = (k, r)
    houses = defaultdict(list)
    for _, r in best.values():
        if r[1] is None or r[2] is None or r[3] is None:
            continue
        tok = r[3].split(" ")[0]
        if not re.fullmatch(r"[0-9]+", tok):
            continue
        f = _strip(unicodedata.normalize("NFC", r[1])).lower()
        last = _strip(unicodedata.normalize("NFC", r[2])).lower()
        houses[tok].append((r[0], f, last))
    out = []
    for recs in houses.values():
        for i in range(len(recs)):
            for j in range(len(recs)):
                a, b = recs[i], recs[j]
                if a[0] < b[0]:
                    fd, ld = lev(a[1], b[1]), lev(a[2], b[2])
                    if fd <= 1 and ld <= 1:
                        out.append((a[0], b[0], fd, ld))
    return out
