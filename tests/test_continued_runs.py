"""Runs that continue from one another, tables of several part files, and odd arguments."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starfold.operators import ingest
from starfold.operators.history import build_history
from starfold.plans import ( ingest_jobs, review_jobs
                            )
from starfold.sources.tables import SCHEMAS, Tables
from tests.helpers import rows_of


def folder_like(source, target, without):
    """A folder that links to all tables of ``source`` but one."""
    for name in os.listdir(source):
        if name != f"{without}.parquet":
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    return target


def test_load_continues_from_its_own_control_table(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    first = ingest_jobs.run_ingest(t.entity_control, t.api_responses, "0", dt.datetime(2024, 1, 1), scratch)
    control = spark.read.parquet(first["control"])
    second = ingest_jobs.run_ingest(control, t.api_responses, "0", dt.datetime(2024, 1, 2), scratch)
    assert spark.read.parquet(second["control"]).count() == control.count() == t.entity_control.count()


def test_upsert_resumes(spark, sf0001, scratch):
    """Stopping after some runs and resuming gives the staging and history of one pass."""
    times = [r[0] for r in Tables(spark, sf0001).trigger_runs.select("triggered_at").orderBy("triggered_at").collect()]
    stop = times[len(times) // 2]
    root = folder_like(sf0001, f"{scratch}", "trigger_runs")
    runs = spark.read.parquet(f"{sf0001}/trigger_runs.parquet")
    # The stopped pass also ends at the next trigger, which bounds what its last run can see.
    runs.where(F.col("triggered_at") <= F.lit(stop)).coalesce(1).write.parquet(f"{root}/trigger_runs.parquet")
    seen = Tables(spark, sf0001).api_responses.where(F.col("fetched_at") < F.lit(times[len(times) // 2 + 1]))
    os.unlink(f"{root}/api_responses.parquet")
    seen.coalesce(1).write.parquet(f"{root}/api_responses.parquet")
    for job, name in ((ingest_jobs.staging_upsert_by_key, "staging"), (ingest_jobs.ingested_comic_history, "history")):
        half = job(spark, root, out_dir=f"{scratch}/{name}-half")
        control = spark.read.parquet(f"{scratch}/{name}-half/control")
        resumed = job(spark, sf0001, control=control, after=stop, **{name: half})
        assert rows_of(resumed) == rows_of(job(spark, sf0001))


def test_text_behind_an_object_is_rejected(spark):
    bodies = ['{"num": 1}', '{"num": 1} xyz', '{"num": 1} {"num": 2}', '{"num": 1}, {"num": 2}', " {} ", "[1]", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in rows.select(F.coalesce(ingest.is_json_object(F.col("body")), F.lit(False))).collect()]
    assert got == [True, False, False, False, True, False, False, False]


def test_high_mark_of_zero_has_no_missing_keys(spark):
    rows = [(1, 1, 0, "u", 200, "{}", None, dt.datetime(2024, 1, 1)), (2, 2, 2, "u", 200, "{}", None, dt.datetime(2024, 1, 1))]
    missing = ingest.missing_keys(spark.createDataFrame(rows, SCHEMAS["api_responses"]))
    assert [(r.entity_id, r.key) for r in missing.collect()] == [(2, 1)]


def test_reports_leave_comments_unread(spark, sf0001):
    plan = review_jobs.weekday_review_pattern(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "review_duration_s" in plan and "review_comments" not in plan


def test_field_profile(spark):
    bodies = ['{"a": 1, "b": "caf\\u00e9", "c": null}', '{"a": 1.0, "b": {"x": 1}, "A": [1]}',
              '{"a": 123456789012345678901, "c": true}', "{}", "no object"]
    rows = [(i, 1, i, "u", 200, b, None, dt.datetime(2024, 1, 1)) for i, b in enumerate(bodies)]
    got = {r.field: tuple(r)[2:] for r in ingest.field_profile(spark.createDataFrame(rows, SCHEMAS["api_responses"])).collect()}
    assert got == {"a": (3, 1, 0, ["integer", "number"], None, True), "b": (2, 2, 0, ["object", "string"], 4, True),
                   "c": (2, 2, 1, ["boolean"], None, True), "A": (1, 3, 0, ["array"], None, True)}


def test_version_after_conflicting_runs(spark, scratch):
    """Two runs within one second stage different rows of a comic, which leaves its history as it was; the next
    run stages the second row again, and that starts a version."""
    times = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 0, 0, 0, 100), dt.datetime(2024, 1, 2, 0, 0, 0, 900), dt.datetime(2024, 1, 3)]
    body = '{"num": 1, "year": "2024", "month": "1", "day": "1", "title": "%s", "safe_title": "t", "img": "i"}'
    rows = {
        "entity_control": [(1, "comics", None, None, "u", 1)],
        "trigger_runs": [(i, at, "1") for i, at in enumerate(times, start=1)],
        "api_responses": [(i, 1, 1, "u", 200, body % title, None, at) for i, (title, at) in enumerate(zip("ABC", times), start=1)]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    history = ingest_jobs.ingested_comic_history(spark, scratch)

    control, staged = Tables(spark, scratch).entity_control, []
    for at, until in zip(times, [*times[1:], dt.datetime(2025, 1, 1)]):
        seen = Tables(spark, scratch).api_responses.where(F.col("fetched_at") < F.lit(until).cast("timestamp_ntz"))
        paths = ingest_jobs.run_ingest(control, seen, "1", at, f"{scratch}/runs")
        control = spark.read.parquet(paths["control"])
        staged.append(ingest_jobs.read_staging(spark, paths["staging"]).withColumn("loaded_at", F.lit(at).cast("timestamp_ntz")))
    batches = staged[0].unionAll(staged[1]).unionAll(staged[2]).unionAll(staged[3])
    assert rows_of(history) == rows_of(build_history(batches))
    assert [r.title for r in history.orderBy("valid_from").collect()] == ["A", "C"]
