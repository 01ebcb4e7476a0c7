"""Loads that remember which keys are settled, as ranges, instead of one watermark per entity.

A key is settled once a run planned it and got any answer but a transient failure. Delta runs plan the
gaps between settled keys, so one failed key doesn't make them ask again for all keys above it. All
steps work on ranges of keys; only keys that were fetched are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.operators.ingest import is_json_object, planned_candidates

# Above any key.
LAST_KEY = 1 << 62


def gaps_between(taken: DataFrame, within: DataFrame, *by: str) -> DataFrame:
    """The parts (``by``, lo, hi) of the ranges ``within`` that no range of ``taken`` covers.

    ``within`` has one range for each value of ``by``, and the ranges ``taken`` lie inside it; they may overlap.
    """
    ends = within.select(*by, F.explode(F.array(F.col("lo") - 1, F.col("hi") + 1)).alias("lo"))
    rows = taken.select(*by, "lo", "hi").unionByName(ends.withColumn("hi", F.col("lo")))
    before = F.max("hi").over(Window.partitionBy(*by).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.select(*by, (before + 1).alias("lo"), (F.col("lo") - 1).alias("hi")).where("lo <= hi"))


def touching_ranges(ranges: DataFrame, *by: str, total: str | None = None) -> DataFrame:
    """Join ranges (``by``, lo, hi) that touch or overlap, adding up the column ``total``."""
    in_order = Window.partitionBy(*by).orderBy("lo", "hi")
    reached = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (ranges.withColumn("starts", F.coalesce((F.col("lo") > reached + 1).cast("int"), F.lit(1)))
                .withColumn("stretch", F.sum("starts").over(in_order)))
    sums = [F.sum(total).alias(total)] if total else []
    return numbered.groupBy(*by, "stretch").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), *sums).drop("stretch")


def newly_reached(responses: DataFrame) -> DataFrame:
    """Per entity and run that finds newer keys at the source: the range of keys (lo, hi) it reaches first.

    ``bucket`` is the first run that sees a response.
    """
    so_far = Window.partitionBy("entity_id").orderBy("run_idx")
    marks = (responses.where("status = 200 AND key >= 1").groupBy("entity_id", F.col("bucket").alias("run_idx"))
             .agg(F.max("key").alias("key")).withColumn("hi", F.max("key").over(so_far)))
    return (marks.withColumn("lo", F.coalesce(F.lag("hi").over(so_far), F.lit(0)) + 1).where("lo <= hi")
            .select("entity_id", "run_idx", "lo", "hi"))


def first_planned(reached: DataFrame, settled: DataFrame, entities: DataFrame) -> DataFrame:
    """Ranges (entity_id, since, lo, hi) of keys not settled before, with the run ``since`` that plans them first."""
    everything = entities.select("entity_id", F.lit(1).cast("bigint").alias("lo"), F.lit(LAST_KEY).alias("hi"))
    gaps = gaps_between(settled, everything, "entity_id").toDF("entity_id", "gap_lo", "gap_hi")
    return (reached.join(gaps, "entity_id").where("gap_lo <= hi AND gap_hi >= lo")
            .select("entity_id", F.col("run_idx").alias("since"), F.greatest("lo", "gap_lo").alias("lo"),
                    F.least("hi", "gap_hi").alias("hi")))


def failing_ranges(responses: DataFrame, planned: DataFrame) -> DataFrame:
    """Ranges of keys whose first planned run only got a transient failure.

    Returns (entity_id, since, first_lo, lo, hi, until): the range of ``planned`` they are in, by its run and start, and
    the run that settles them (null: none does).
    """
    tagged = planned.withColumn("first_lo", F.col("lo"))
    fetched = planned_candidates(responses, tagged, by=("since", "first_lo"))
    key = ["entity_id", "since", "first_lo", "key"]
    usable = F.coalesce((F.col("status") == 200) & is_json_object(F.col("body")), F.lit(False))
    seen = fetched.groupBy(*key, "bucket").agg(
        F.max(usable).alias("usable"),
        F.max_by(F.coalesce("status", F.lit(0)), F.struct("fetched_at", "response_id")).alias("status"))
    so_far = Window.partitionBy(*key).orderBy("bucket")
    fails = ~F.max("usable").over(so_far) & ~F.col("status").isin(200, 404)
    keys = (seen.withColumn("fails", fails).groupBy(*key).agg(
        F.max_by("fails", F.when(F.col("bucket") <= F.col("since"), F.col("bucket"))).alias("failed"),
        F.min(F.when((F.col("bucket") > F.col("since")) & ~F.col("fails"), F.col("bucket"))).alias("until"))
        .where("failed").select(*key[:3], "until", F.col("key").alias("lo"), F.col("key").alias("hi")))
    return touching_ranges(keys, "entity_id", "since", "first_lo", "until")


def settled_by_run(planned: DataFrame, failing: DataFrame) -> DataFrame:
    """Ranges (entity_id, run_idx, lo, hi) of the keys that each run settles."""
    by = ["entity_id", "since", "first_lo"]
    at_once = gaps_between(failing, planned.withColumn("first_lo", F.col("lo")), *by)
    later = failing.where("until IS NOT NULL").select("entity_id", F.col("until").alias("run_idx"), "lo", "hi")
    return at_once.select("entity_id", F.col("since").alias("run_idx"), "lo", "hi").unionByName(later)


def planned_by_run(runs: DataFrame, reached: DataFrame, planned: DataFrame, failing: DataFrame) -> DataFrame:
    """Per run and entity, each stretch (lo, hi) of planned keys and how many of them stay unsettled.

    ``runs`` has run_idx and full. A full run plans every key up to the newest, a delta run those not settled.
    """
    size = F.col("hi") - F.col("lo") + 1
    last = F.coalesce("until", F.lit(runs.count()))
    again = (failing.where(last > F.col("since"))
             .select("entity_id", "lo", "hi", "until", F.explode(F.sequence(F.col("since") + 1, last)).alias("run_idx"))
             .withColumn("unsettled", F.when(F.col("until") == F.col("run_idx"), 0).otherwise(size)))
    at_first = failing.groupBy("entity_id", "since", F.col("first_lo").alias("lo")).agg(F.sum(size).alias("unsettled"))
    new = (planned.join(at_first, ["entity_id", "since", "lo"], "left")
           .select("entity_id", F.col("since").alias("run_idx"), "lo", "hi", F.coalesce("unsettled", F.lit(0)).alias("unsettled")))
    asked = new.unionByName(again.select(*new.columns)).join(runs, "run_idx")
    delta = touching_ranges(asked.where("full = 0"), "run_idx", "entity_id", total="unsettled")

    left = asked.where("full = 1").groupBy("run_idx", "entity_id").agg(F.sum("unsettled").alias("unsettled"))
    full_runs = runs.where("full = 1").agg(F.collect_list("run_idx").alias("full_runs"))
    steps = reached.select("entity_id", "run_idx", "hi").unionByName(
        reached.select("entity_id").distinct().join(F.broadcast(full_runs))
        .select("entity_id", F.explode("full_runs").alias("run_idx"), F.lit(None).cast("bigint").alias("hi")))
    tops = (steps.withColumn("hi", F.max("hi").over(Window.partitionBy("entity_id").orderBy("run_idx")))
            .join(runs.where("full = 1"), "run_idx").groupBy("run_idx", "entity_id").agg(F.max("hi").alias("hi")).where("hi >= 1"))
    full = tops.join(left, ["run_idx", "entity_id"], "left").select(
        "run_idx", "entity_id", F.lit(1).cast("bigint").alias("lo"), "hi", F.coalesce("unsettled", F.lit(0)).alias("unsettled"))
    return delta.unionByName(full)
