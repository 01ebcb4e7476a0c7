"""Audits of landed reviews and of what the source serves."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starfold.functions.columns import TRACKED_COLUMNS
from starfold.operators import ingest, reviews
from starfold.operators.history import build_history, current, source_drift
from starfold.plans import ingest_jobs, review_jobs
from starfold.sources.tables import SCHEMAS, Tables
from tests.helpers import rows_of


def test_audit_goes_on_from_known_reviews(spark, sf0001, scratch):
    """Auditing two stretches of days, the second from what the first kept, gives the rows of one audit."""
    whole = review_jobs.review_landing_audit(spark, sf0001, out_dir=f"{scratch}/whole")
    days = [r[0] for r in whole.select("landed_on").orderBy("landed_on").collect()]
    stop = days[len(days) // 2]
    landed = Tables(spark, sf0001).comic_reviews
    assert whole.agg(F.sum("new_reviews")).first()[0] == landed.select("review_id").distinct().count()

    early = landed.where(F.to_date("loaded_at") <= F.lit(stop))
    early.write.parquet(f"{scratch}/early/comic_reviews.parquet")
    first = review_jobs.review_landing_audit(spark, f"{scratch}/early", out_dir=f"{scratch}/first")
    second = review_jobs.review_landing_audit(spark, sf0001, spark.read.parquet(f"{scratch}/first/known"), stop)
    assert rows_of(first.unionByName(second)) == rows_of(whole)


def test_moved_null_is_a_change(spark):
    """A review whose duration turns into its amount differs, though both rows hold the same values."""
    days = [dt.datetime(2020, 1, day) for day in (1, 2, 3)]
    rows = spark.createDataFrame([(1, Decimal(5), None, days[0]), (1, None, Decimal(5), days[1]), (1, None, Decimal(5), days[2])],
                                 "review_id long, review_duration_s decimal(8,2), reward_amount decimal(8,2), loaded_at timestamp_ntz")
    landings = spark.createDataFrame([], SCHEMAS["comic_reviews"]).unionByName(rows, allowMissingColumns=True)
    audit = reviews.audit_landings(reviews.landed_states(landings), spark.createDataFrame([], reviews.KNOWN_REVIEW_SCHEMA))
    assert [tuple(r)[1:] for r in audit.orderBy("landed_on").collect()] == [(1, 1, 0, 0), (1, 0, 1, 0), (1, 0, 0, 1)]


def test_next_contract(spark):
    control = spark.createDataFrame([(1,), (2,)], "entity_id long")
    fields = [(1, "title", ["string"], 700), (1, "alt", ["string"], 20), (1, "num", ["integer", "string"], 900), (1, "thumb", ["string"], 40),
              (1, "Title", ["integer"], None), (1, "score", ["integer", "number"], None), (1, "seen", ["boolean"], None),
              (1, "mixed", ["boolean", "string"], 3), (1, "empty", [], None), (3, "title", ["string"], 900)]
    profile = spark.createDataFrame(fields, "entity_id long, field string, types array<string>, max_length int")
    rows = {(r.entity_id, r.column_name): tuple(r)[2:] for r in ingest.next_contract(control, profile).collect()}
    assert len(rows) == 12 + 12 + 6
    assert rows[1, "title"] == ("string", False, 700, "widened") and rows[2, "title"] == ("string", False, 500, "same")
    assert rows[1, "num"] == ("bigint", False, None, "same") and rows[1, "transcript"] == ("string", True, None, "same")
    assert {name: rows[1, name] for name in ("thumb", "Title", "score", "seen", "mixed", "empty")} == {
        "thumb": ("string", True, 40, "added"), "Title": ("bigint", True, None, "added"), "score": ("double", True, None, "added"),
        "seen": ("boolean", True, None, "added"), "mixed": ("string", True, None, "added"), "empty": ("string", True, None, "added")}


def test_drift_vanishes_once_the_source_is_loaded(spark, sf001):
    report = ingest_jobs.source_drift_report(spark, sf001)
    assert report.where("state = 'changed'").count() > 0
    staged = ingest_jobs.incremental_ingest(spark, sf001, mode="1").where("entity_id = 1").drop("entity_id")
    batches = Tables(spark, sf001).comic_batches
    loaded = batches.unionByName(staged.withColumn("loaded_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")))
    versions = current(build_history(loaded))
    assert {r.state for r in source_drift(staged, versions).collect()} <= {"only_warehouse"}
    with pytest.raises(ValueError):
        ingest_jobs.source_drift_report(spark, sf001, entity=99)


@pytest.mark.parametrize("source, warehouse, changed", [
    ('{"a": 1, "b": [2]}', '{"b":[2],"a":1}', []), ("a ", "a", ["extra_parts"]), (None, "", []), ("[1]", "[2]", ["extra_parts"])])
def test_drift_compares_json_by_value(spark, source, warehouse, changed):
    rest = [F.lit(None).cast("string").alias(c) for c in TRACKED_COLUMNS if c != "extra_parts"]
    left = spark.createDataFrame([(1, source)], "num long, extra_parts string").select("*", *rest)
    right = spark.createDataFrame([(1, warehouse)], "comic_id long, extra_parts string").select("*", *rest)
    assert [r.changed_columns for r in source_drift(left, right).collect()] == ([changed] if changed else [])
