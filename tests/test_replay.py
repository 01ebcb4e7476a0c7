"""The run replay against a sequential, row-by-row simulation of the same rules."""

import json

import duckdb
import pytest
from starfold.plans import ingest_jobs

TEXT = ["year", "month", "day", "title", "safe_title", "img", "alt", "link", "news", "transcript", "extra_parts"]
LIMITS = {"year": 5, "month": 5, "day": 5, "title": 500, "safe_title": 500, "img": 500, "alt": 500, "link": 1000,
          "news": 2500, "extra_parts": 2500}
REQUIRED = ["year", "month", "day", "title", "safe_title", "img"]


def parse(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def stageable(obj):
    num = obj.get("num")
    if not (isinstance(num, int) and not isinstance(num, bool) and -2**63 <= num < 2**63):
        return None
    for c in REQUIRED:
        if obj.get(c) is None:
            return None
    for c, n in LIMITS.items():
        v = obj.get(c)
        if v is not None:
            text = v if isinstance(v, str) else json.dumps(v)
            if len(text) > n:
                return None
    return num


def simulate(root):
    con = duckdb.connect()
    runs = con.execute(f"SELECT run_id, triggered_at, fullload_param FROM '{root}/trigger_runs.parquet' "
                       "ORDER BY triggered_at, run_id").fetchall()
    control = {e: w for e, w in con.execute(f"SELECT entity_id, watermark FROM '{root}/entity_control.parquet'").fetchall()}
    resp = con.execute(f"SELECT response_id, entity_id, key, status, body, fetched_at FROM '{root}/api_responses.parquet'").fetchall()
    out = {}
    for i, (run_id, at, param) in enumerate(runs):
        until = runs[i + 1][1] if i + 1 < len(runs) else None
        seen = [r for r in resp if until is None or r[5] < until]
        for entity in control:
            mine = [r for r in seen if r[1] == entity]
            oks = [r[2] for r in mine if r[3] == 200]
            w = control[entity]
            lo = hi = None
            staged = rejected = 0
            if oks:
                high = max(oks)
                first = 1 if (param == "1" or w is None) else (w + 1 if w < high else None)
                if first is not None and first <= high:
                    lo, hi = first, high
                    by_key = {}
                    for r in mine:
                        if lo <= r[2] <= hi:
                            by_key.setdefault(r[2], []).append(r)
                    first_error, nums = None, {}
                    outcomes = {}
                    for k, rs in by_key.items():
                        usable = [r for r in rs if r[3] == 200 and parse(r[4]) is not None]
                        pick = max(usable or rs, key=lambda r: (r[5], r[0]))
                        if usable:
                            num = stageable(parse(pick[4]))
                            outcomes[k] = "ok" if num is not None else "contract"
                            if num is not None:
                                nums.setdefault(num, []).append(k)
                        else:
                            outcomes[k] = "not_found" if pick[3] == 404 else ("parse" if pick[3] == 200 else "fetch")
                            if outcomes[k] == "fetch":
                                first_error = k if first_error is None else min(first_error, k)
                    for k, o in outcomes.items():
                        rejected += o != "ok"
                    for num, ks in nums.items():
                        if len(ks) == 1:
                            staged += 1
                        else:
                            rejected += len(ks)
                    cand = first_error - 1 if first_error is not None else hi
                    w = cand if w is None else max(w, cand)
            control[entity] = w
            out[(run_id, entity)] = (lo, hi, staged, rejected, w)
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_replay_matches_sequential_simulation(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    got = {(r["run_id"], r["entity_id"]): (r["lo"], r["hi"], r["staged"], r["rejected"], r["watermark"])
           for r in ingest_jobs.ingest_run_replay(spark, root).collect()}
    assert got == simulate(root)
