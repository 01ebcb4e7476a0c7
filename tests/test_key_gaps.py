"""Loads that remember settled keys, against plain Python sets."""

import json

import pytest

from starfold.plans import ingest_jobs
from starfold.sources.tables import Tables


# One watermark is far above any key that the source has.
TOP = 20_000


def usable(response):
    try:
        return response.status == 200 and isinstance(json.loads(response.body), dict)
    except (TypeError, ValueError):
        return False


def by_sets(spark, root):
    """Replay run by run with a set of settled keys per entity; returns rows and the sets after each run."""
    t = Tables(spark, root)
    runs = sorted(t.trigger_runs.collect(), key=lambda r: (r.triggered_at, r.run_id))
    responses = sorted(t.api_responses.collect(), key=lambda r: (r.fetched_at, r.response_id))
    settled = {c.entity_id: set(range(1, min(c.watermark or 0, TOP) + 1)) for c in t.entity_control.collect()}
    high, outcome, seen, rows, states = {}, {}, 0, [], {}
    for i, run in enumerate(runs):
        until = runs[i + 1].triggered_at if i + 1 < len(runs) else None
        while seen < len(responses) and (until is None or responses[seen].fetched_at < until):
            r = responses[seen]
            seen += 1
            if r.status == 200:
                high[r.entity_id] = max(high.get(r.entity_id, 0), r.key)
            if outcome.get((r.entity_id, r.key)) != "ok":
                outcome[r.entity_id, r.key] = "ok" if usable(r) else "done" if r.status in (200, 404) else "failed"
        for entity, done in settled.items():
            keys = range(1, high.get(entity, 0) + 1)
            planned = list(keys) if run.fullload_param == "1" else [k for k in keys if k not in done]
            done |= {k for k in planned if outcome.get((entity, k)) != "failed"}
            start = None
            for k, following in zip(planned, [*planned[1:], None]):
                start = k if start is None else start
                if following != k + 1:
                    rows.append((run.run_id, entity, start, k, k - start + 1, sum(x not in done for x in range(start, k + 1))))
                    start = None
        states[run.run_id] = {entity: frozenset(done) for entity, done in settled.items()} if i % 300 == 150 else None
    return sorted(rows), runs, states


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sets_and_resumes(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    expected, runs, states = by_sets(spark, root)
    assert sorted(map(tuple, ingest_jobs.load_gap_replay(spark, root, out_dir=f"{scratch}/all").collect())) == expected

    stop = next(run for run in runs if states[run.run_id])
    settled = ingest_jobs.settled_keys(spark, f"{scratch}/all", stop.triggered_at, stop.run_id)
    keys = {entity: set() for entity in states[stop.run_id]}
    for row in settled.collect():
        keys[row.entity_id] |= set(range(row.lo, min(row.hi, TOP) + 1))
    assert keys == states[stop.run_id]
    later = {run.run_id for run in runs[runs.index(stop) + 1:]}
    resumed = ingest_jobs.load_gap_replay(spark, root, settled, stop.run_id, f"{scratch}/resumed")
    assert sorted(map(tuple, resumed.collect())) == [row for row in expected if row[0] in later]
