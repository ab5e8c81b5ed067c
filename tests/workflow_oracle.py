"""Plain-Python statement of the workflow-document rules, used as a brute-force check."""

from __future__ import annotations

import json
import re

KNOWN = {"input", "DBRead", "DataBase", "DBWrite", "transform", "output"}
FORMATS = {"csv", "dat", "json", "parquet"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _load(body):
    try:
        d = json.loads(body)
    except ValueError:
        return None, False
    return (d if isinstance(d, dict) else None), True


def _params(step):
    tv = step.get("TASK_VALUE")
    if not isinstance(tv, dict):
        return None
    p = tv.get("PARAM")
    return p if isinstance(p, list) else None


def _lookup(params, key):
    for p in params or []:
        if isinstance(p, dict) and isinstance(p.get("Key"), str) and p["Key"].lower() == key:
            return _text(p.get("value"))
    return None


def _is_transform(step):
    tv = step.get("TASK_VALUE") if isinstance(step.get("TASK_VALUE"), dict) else {}
    cat = step.get("TASK_CATEGORY")
    t = tv.get("TYPE")
    return cat == "transform" or (cat is None and isinstance(t, str) and t.lower() == "sql")


def steps(rows):
    for doc_id, body in rows:
        d, _ = _load(body)
        if d is None or not isinstance(d.get("TASK_NAME"), list):
            continue
        for i, s in enumerate(d["TASK_NAME"], 1):
            yield doc_id, d, i, s


def steps_flat(rows):
    out = []
    for doc_id, d, i, s in steps(rows):
        if not isinstance(s, dict):
            continue
        tv = s.get("TASK_VALUE") if isinstance(s.get("TASK_VALUE"), dict) else {}
        params = _params(s)
        t = _text(tv.get("TYPE"))
        first = params[0] if params else None
        out.append((
            doc_id, _text(d.get("TASK_PROJECT")), d.get("WF_STATUS") == "A", i, _text(s.get("TASK_NAME")),
            _text(s.get("TASK_CATEGORY")), t.lower() if t is not None else None,
            _lookup(params, "path"), _lookup(params, "separator"),
            first if isinstance(first, str) else None, _text(tv.get("INPUT")), _text(tv.get("CONFIG_LOC")),
        ))
    return out


def multi_sql(rows):
    out = []
    for doc_id, d, i, s in steps(rows):
        if isinstance(s, dict) and _is_transform(s):
            p = _params(s)
            if p is not None and len(p) > 1:
                out.append((doc_id, i, len(p), [_text(x) for x in p[1:]]))
    return out


def step_options(rows):
    out = []
    for doc_id, d, i, s in steps(rows):
        if not isinstance(s, dict):
            continue
        p = _params(s)
        if p is None:
            continue
        m = {}
        for x in p:
            if isinstance(x, dict) and isinstance(x.get("Key"), str):
                m[x["Key"].lower()] = _text(x.get("value"))
        if m:
            out.append((doc_id, i, m))
    return out


def validate(rows):
    out = []
    for doc_id, body in rows:
        d, ok = _load(body)
        if not ok:
            out.append((doc_id, None, "bad_json"))
            continue
        if d is None or any(d.get(k) is None for k in ("TASK_PROJECT", "WF_STATUS", "LOG_LOCATION")) or not isinstance(
            d.get("TASK_NAME"), list
        ):
            out.append((doc_id, None, "missing_field"))
        if d is None or not isinstance(d.get("TASK_NAME"), list):
            continue
        names = [s.get("TASK_NAME").lower() if isinstance(s, dict) and isinstance(s.get("TASK_NAME"), str) else None
                 for s in d["TASK_NAME"]]
        for i, s in enumerate(d["TASK_NAME"], 1):
            if not isinstance(s, dict) or not isinstance(s.get("TASK_VALUE"), dict):
                out.append((doc_id, i, "bad_step"))
                continue
            tv = s["TASK_VALUE"]
            cat = s.get("TASK_CATEGORY")
            t = tv.get("TYPE")
            fmt = t.lower() if isinstance(t, str) else None
            if not (cat in KNOWN or (cat is None and fmt == "sql")):
                out.append((doc_id, i, "unknown_category"))
            if cat in ("input", "output"):
                if fmt not in FORMATS:
                    out.append((doc_id, i, "unknown_format"))
                if _lookup(_params(s), "path") is None and not any(
                    isinstance(p, dict) and isinstance(p.get("Key"), str) and p["Key"].lower() == "path"
                    for p in (_params(s) or [])
                ):
                    out.append((doc_id, i, "missing_path"))
            if _is_transform(s):
                p = _params(s)
                if not (p is not None and len(p) == 1 and isinstance(p[0], str)):
                    out.append((doc_id, i, "sql_count"))
            if cat == "output":
                if not isinstance(tv.get("INPUT"), str) or tv["INPUT"].lower() not in names[: i - 1]:
                    out.append((doc_id, i, "unknown_input"))
            if cat in ("DBRead", "DataBase", "DBWrite") and tv.get("CONFIG_LOC") is None:
                out.append((doc_id, i, "missing_config"))
    return out


def lineage(rows):
    out = set()
    for doc_id, d, i, s in steps(rows):
        if not isinstance(s, dict):
            continue
        tv = s.get("TASK_VALUE") if isinstance(s.get("TASK_VALUE"), dict) else {}
        cat = s.get("TASK_CATEGORY")
        wanted = []
        if _is_transform(s):
            p = _params(s)
            if p and isinstance(p[0], str):
                wanted = {w.lower() for w in re.findall(r"[A-Za-z0-9_]+", p[0])}
        elif cat == "output":
            if isinstance(tv.get("INPUT"), str):
                wanted = [tv["INPUT"].lower()]
        elif cat == "DBWrite":
            p = _params(s)
            if p and isinstance(p[0], dict) and p[0].get("value") is not None:
                wanted = [_text(p[0]["value"]).lower()]
        for name in wanted:
            best = None
            for j, e in enumerate(d["TASK_NAME"][: i - 1], 1):
                if isinstance(e, dict) and isinstance(e.get("TASK_NAME"), str) and e["TASK_NAME"].lower() == name:
                    best = (j, e["TASK_NAME"])
            if best:
                out.add((doc_id, i, best[0], best[1]))
    return sorted(out)
