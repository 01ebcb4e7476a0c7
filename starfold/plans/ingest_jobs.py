"""Ingestion jobs over the control table and landed API responses.

Each ``*_SQL`` constant states the same result as plain SQL (DuckDB syntax) over the
landed tables; the tests run it against the job.
"""

from __future__ import annotations

import bisect
import datetime as dt
import uuid
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starfold.functions.columns import STAGED_COLUMNS
from starfold.operators import ingest, key_gaps
from starfold.operators.history import HISTORY_SCHEMA, build_history, current, empty_history, merge_batches, source_drift
from starfold.operators.run_counts import count_by_run, first_stagings, last_staged, left_out
from starfold.session import new_work_path
from starfold.sources.tables import Tables

DEFAULT_MODE = "0"


def default_run_time(spark: SparkSession, root: str) -> dt.datetime:
    """The default ``at`` of a load: the newest scheduled run's time or, without a schedule, the newest fetch."""
    t = Tables(spark, root)
    return (t.trigger_runs.agg(F.max("triggered_at")).first()[0] or t.api_responses.agg(F.max("fetched_at")).first()[0]
            or dt.datetime(1970, 1, 1))


def _plan(spark: SparkSession, root: str, mode: str | None):
    t = Tables(spark, root)
    responses = t.api_responses
    plan = ingest.load_range_plan(t.entity_control, ingest.source_high_marks(responses), mode)
    return t, responses, plan


def load_mode_resolve(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE) -> DataFrame:
    """Control rows with the run's resolved load mode."""
    return ingest.load_mode_resolve(Tables(spark, root).entity_control, mode)


LOAD_MODE_RESOLVE_SQL = """SELECT entity_id, entity_name, watermark, last_attempt_at, endpoint,
       CAST(CASE WHEN '0' = '1' THEN 1 ELSE 0 END AS INTEGER) AS full_load FROM entity_control"""


def source_high_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per source entity: the newest key served successfully and response counts."""
    return ingest.source_high_marks(Tables(spark, root).api_responses)


SOURCE_HIGH_MARKS_SQL = """SELECT entity_id, max(key) FILTER (WHERE status = 200) AS high_mark,
       count(*) AS responses, count(*) FILTER (WHERE status = 200) AS ok_responses
FROM api_responses GROUP BY entity_id"""

_PLAN_CTE = """marks AS (SELECT entity_id, max(key) FILTER (WHERE status = 200) AS h FROM api_responses GROUP BY entity_id),
plan AS (
  SELECT c.entity_id,
         CASE WHEN m.h IS NULL THEN NULL WHEN c.watermark IS NULL THEN 1
              WHEN c.watermark < m.h THEN c.watermark + 1 END AS lo,
         m.h AS hi
  FROM entity_control c LEFT JOIN marks m ON c.entity_id = m.entity_id)"""


def load_range_plan(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE) -> DataFrame:
    """Each entity's inclusive key range for a run in ``mode``."""
    return _plan(spark, root, mode)[2]


LOAD_RANGE_PLAN_SQL = f"""WITH {_PLAN_CTE}
SELECT entity_id, lo, hi, hi - lo + 1 AS keys, 0 AS full_load FROM plan WHERE lo IS NOT NULL AND lo <= hi"""


def planned_fetch_urls(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE) -> DataFrame:
    """One fetch URL per planned key."""
    t, _, plan = _plan(spark, root, mode)
    return ingest.planned_fetch_urls(plan, t.entity_control)


PLANNED_FETCH_URLS_SQL = f"""WITH {_PLAN_CTE}
SELECT p.entity_id, k.key, replace(c.endpoint, '/info', '/' || CAST(k.key AS VARCHAR) || '/info') AS url
FROM plan p JOIN entity_control c ON p.entity_id = c.entity_id,
     LATERAL (SELECT unnest(range(p.lo, p.hi + 1)) AS key) k
WHERE p.lo IS NOT NULL AND p.lo <= p.hi"""


def chosen_responses(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE) -> DataFrame:
    t, responses, plan = _plan(spark, root, mode)
    return ingest.choose_responses(ingest.planned_candidates(responses, plan))


def multi_entity_extract(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE) -> DataFrame:
    """Per planned key: the landed response a load uses, or the failure explaining why
    none is usable."""
    return chosen_responses(spark, root, mode).select(
        "entity_id", "key", "response_id", "fetched_at", "status", "outcome", "body")


MULTI_ENTITY_EXTRACT_SQL = f"""WITH {_PLAN_CTE},
cand AS (
  SELECT r.*, coalesce(r.status = 200 AND CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' END, false) AS usable
  FROM api_responses r JOIN plan p ON r.entity_id = p.entity_id AND r.key BETWEEN p.lo AND p.hi),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id, key ORDER BY usable DESC, fetched_at DESC, response_id DESC) AS rn
  FROM cand)
SELECT entity_id, key, response_id, fetched_at, status,
       CASE WHEN usable THEN 'ok' WHEN status = 404 THEN 'not_found' WHEN status = 200 THEN 'parse_error'
            ELSE 'fetch_error' END AS outcome, body
FROM ranked WHERE rn = 1"""


def _classified(spark: SparkSession, root: str, mode: str | None) -> DataFrame:
    return ingest.classify_chosen(chosen_responses(spark, root, mode))


def fetch_reject_report(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE) -> DataFrame:
    """Every planned key a load does not stage, with the reason."""
    return ingest.reject_rows(_classified(spark, root, mode))


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each landed JSON object body as the twelve staging columns plus unknown fields."""
    return ingest.payload_parse(Tables(spark, root).api_responses)


def staging_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Parsed staging rows against NOT NULL, type and length rules; one row per violation."""
    return ingest.staging_contract_check(Tables(spark, root).api_responses)


def control_advance(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE,
                    at: dt.datetime | None = None) -> DataFrame:
    """The next control table after a load (not written)."""
    t, responses, plan = _plan(spark, root, mode)
    chosen = ingest.choose_responses(ingest.planned_candidates(responses, plan))
    return ingest.control_advance(t.entity_control, plan, chosen, mode, at or default_run_time(spark, root))


def stage_run(control: DataFrame, responses: DataFrame, mode: str | None, at: dt.datetime,
              out_dir: str) -> tuple[dict[str, str], DataFrame]:
    """One load up to its staging: plan, extract, parse, check and stage every control entity and
    quarantine rejects. Returns the written locations and the next control table, not yet
    written.

    Everything goes to a new folder under ``out_dir``, so a run never writes over tables that
    it, or a run before it, reads. The classified keys are written once; staging, rejects and
    the control update read that copy instead of repeating the extract.
    """
    spark, run_dir = control.sparkSession, f"{out_dir}/run-{uuid.uuid4().hex}"
    plan = ingest.load_range_plan(control, ingest.source_high_marks(responses), mode)
    chosen = ingest.choose_responses(ingest.planned_candidates(responses, plan))
    paths = {name: f"{run_dir}/{name}" for name in ("classified", "staging", "rejects", "control")}
    rows = ingest.classify_chosen(chosen)
    rows.write.parquet(paths["classified"])
    classified = spark.read.schema(rows.schema).parquet(paths["classified"])
    ingest.staged_rows(classified).write.partitionBy("entity_id").parquet(paths["staging"])
    ingest.reject_rows(classified).write.parquet(paths["rejects"])
    return paths, ingest.control_advance(control, plan, classified, mode, at)


def run_ingest(control: DataFrame, responses: DataFrame, mode: str | None, at: dt.datetime,
               out_dir: str) -> dict[str, str]:
    """One whole load: :func:`stage_run`, then the advanced control table. Returns the written
    locations; the next run takes its control table from ``control``."""
    paths, advanced = stage_run(control, responses, mode, at, out_dir)
    advanced.write.parquet(paths["control"])
    return paths


STAGING_SCHEMA = ("entity_id bigint, num bigint, year string, month string, day string, title string, "
                  "safe_title string, img string, alt string, link string, news string, transcript string, "
                  "extra_parts string")


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMA).option("basePath", staging).parquet(staging).select(
        "entity_id", *STAGED_COLUMNS)


def incremental_ingest(spark: SparkSession, root: str, mode: str | None = DEFAULT_MODE,
                       at: dt.datetime | None = None, out_dir: str | None = None,
                       control: DataFrame | None = None) -> DataFrame:
    """Load every control entity's planned range into per-entity staging; returns the
    staged rows read back. Rejects and the advanced control table are written beside.
    ``control`` continues from the control table that an earlier load wrote."""
    t = Tables(spark, root)
    out = out_dir or new_work_path(spark, "ingest")
    paths = run_ingest(control if control is not None else t.entity_control, t.api_responses, mode,
                       at or default_run_time(spark, root), out)
    return read_staging(spark, paths["staging"])


def missing_comic_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Comic numbers up to each entity's high mark never served successfully."""
    return ingest.missing_keys(Tables(spark, root).api_responses)


MISSING_COMIC_NUMBERS_SQL = """WITH marks AS (
  SELECT entity_id, max(key) FILTER (WHERE status = 200) AS h FROM api_responses GROUP BY entity_id),
keys AS (SELECT entity_id, unnest(range(1, h + 1)) AS key FROM marks WHERE h IS NOT NULL),
per AS (SELECT entity_id, key, count(*) AS fetched, count(*) FILTER (WHERE status = 200) AS ok,
               arg_max(status, (fetched_at, response_id)) AS last_status
        FROM api_responses GROUP BY entity_id, key)
SELECT k.entity_id, k.key, coalesce(p.fetched, 0) AS fetched, p.last_status
FROM keys k LEFT JOIN per p ON k.entity_id = p.entity_id AND k.key = p.key
WHERE coalesce(p.ok, 0) = 0"""


# ---------------------------------------------------------------------------------------
# Replay of the whole schedule


def _schedule(runs: DataFrame) -> list[tuple[int, dt.datetime, int]]:
    """The trigger schedule in time order as (run_id, triggered_at, full)."""
    rows = runs.select("run_id", "triggered_at", "fullload_param").orderBy("triggered_at", "run_id").collect()
    return [(r[0], r[1], ingest.resolve_full(r[2])) for r in rows]


def _first_visible_run(schedule) -> F.pandas_udf:
    """Index (1-based) of the first run that sees a response fetched at a given time: run i
    sees every response fetched before run i+1 starts."""
    import numpy as np

    boundaries = np.array([s[1] for s in schedule[1:]], dtype="datetime64[us]")

    @F.pandas_udf(LongType())
    def first_run(fetched: pd.Series) -> pd.Series:
        values = fetched.values.astype("datetime64[us]")
        return pd.Series(np.searchsorted(boundaries, values, side="right") + 1, dtype="int64")

    return first_run


def _fold_watermarks(schedule):
    """Per-entity watermark recursion over the schedule (runs strictly in time order).

    The group holds the entity's control row, its newest-successful-key per run and its
    transient-failure intervals (one row per failing key spell), never responses.
    """
    runs = [(run_id, full) for run_id, _, full in schedule]

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        entity = int(pdf["entity_id"].iloc[0])
        control = pdf[pdf["kind"] == "c"]
        w = control["watermark"].iloc[0] if len(control) else None
        w = None if w is None or pd.isna(w) else int(w)
        marks = {int(b): int(k) for b, k in pdf[pdf["kind"] == "h"][["bucket", "key"]].itertuples(index=False)}
        starts: dict[int, list[int]] = {}
        ends: dict[int, list[int]] = {}
        for b, k, e in pdf[pdf["kind"] == "f"][["bucket", "key", "until"]].itertuples(index=False):
            starts.setdefault(int(b), []).append(int(k))
            if not pd.isna(e):
                ends.setdefault(int(e), []).append(int(k))
        active: list[int] = []
        high = None
        out = []
        for i, (run_id, full) in enumerate(runs, start=1):
            if i in marks:
                high = marks[i] if high is None else max(high, marks[i])
            for k in ends.get(i, []):
                active.remove(k)
            for k in starts.get(i, []):
                bisect.insort(active, k)
            lo = hi = None
            if high is not None:
                first = 1 if (full or w is None) else w + 1
                if first <= high:
                    lo, hi = first, high
                    j = bisect.bisect_left(active, lo)
                    e = active[j] if j < len(active) and active[j] <= hi else None
                    cand = e - 1 if e is not None else hi
                    w = cand if w is None else max(w, cand)
            out.append((run_id, i, entity, full, lo, hi, w))
        return pd.DataFrame(out, columns=["run_id", "run_idx", "entity_id", "full", "lo", "hi", "watermark"])

    return fold


@dataclass
class Replay:
    """Every run's planned ranges, the parsed responses, the outcome of each planned key of each
    run, and the control table left.

    ``classified`` has a row per run and key, so it suits single runs or short schedules.
    """

    schedule: list[tuple[int, dt.datetime, int]]
    ranges: DataFrame
    responses: DataFrame
    classified: DataFrame
    control: DataFrame


def replay_runs(spark: SparkSession, root: str, control: DataFrame | None = None,
                after: dt.datetime | None = None, out_dir: str | None = None) -> Replay:
    """Carry the control table through every scheduled run in time order.

    Run i uses its own mode parameter and sees the responses fetched before run i+1 starts.
    ``control`` and ``after`` resume from the last written control table: only runs after
    ``after`` are applied. The final control table is returned, not written.
    """
    t = Tables(spark, root)
    runs = t.trigger_runs if after is None else t.trigger_runs.where(
        F.col("triggered_at") > F.lit(after).cast("timestamp_ntz"))
    schedule = _schedule(runs)
    start = control if control is not None else t.entity_control
    first_run = _first_visible_run(schedule)
    responses = t.api_responses.withColumn("bucket", first_run(F.col("fetched_at")))
    usable = F.coalesce((F.col("status") == 200) & ingest.is_json_object(F.col("body")), F.lit(False))
    order = F.struct("fetched_at", "response_id")

    # Newest successful key first visible at each run.
    marks = responses.where(F.col("status") == 200).groupBy("entity_id", "bucket").agg(F.max("key").alias("key"))
    # Outcome of every (entity, key) after each run that sees new responses for it, then
    # the spells during which that outcome is a transient fetch failure.
    by_time = Window.partitionBy("entity_id", "key").orderBy("fetched_at", "response_id")
    state = (F.when(F.max(usable.cast("int")).over(by_time) == 1, "ok").when(F.col("status") == 404, "not_found")
             .when(F.col("status") == 200, "parse_error").otherwise("fetch_error"))
    per_run = responses.withColumn("state", state).groupBy("entity_id", "key", "bucket").agg(
        F.max_by("state", order).alias("state"))
    spells = per_run.withColumn("until", F.lead("bucket").over(
        Window.partitionBy("entity_id", "key").orderBy("bucket"))).where(F.col("state") == "fetch_error")

    kinds = (
        start.select("entity_id", F.lit("c").alias("kind"), F.lit(None).cast("bigint").alias("bucket"),
                     F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("bigint").alias("until"),
                     F.col("watermark").cast("bigint"))
        .unionByName(marks.select("entity_id", F.lit("h").alias("kind"), "bucket", "key",
                                  F.lit(None).cast("bigint").alias("until"), F.lit(None).cast("bigint").alias("watermark")))
        .unionByName(spells.select("entity_id", F.lit("f").alias("kind"), "bucket", "key", F.col("until").cast("bigint"),
                                   F.lit(None).cast("bigint").alias("watermark")))
    )
    known = start.select("entity_id")
    folded = kinds.join(known, "entity_id", "left_semi").groupBy("entity_id").applyInPandas(
        _fold_watermarks(schedule),
        "run_id bigint, run_idx bigint, entity_id bigint, full int, lo bigint, hi bigint, watermark bigint")
    place, name = out_dir or new_work_path(spark, "ingest-replay"), uuid.uuid4().hex
    ranges = _kept(folded, f"{place}/ranges-{name}")

    # Outcome of every planned key of every run: planned keys meet the responses visible to
    # that run through an equi-join on (entity, key). Bodies are parsed once per response;
    # only the parsed number and a contract flag travel through the per-run choice.
    parsed = _kept(ingest.parsed_flags(responses.withColumn("usable", usable)), f"{place}/responses-{name}")
    planned = ingest.expand_keys(ranges.where(F.col("lo").isNotNull()), by=("run_id", "run_idx"))
    candidates = planned.join(parsed, ["entity_id", "key"]).where(F.col("bucket") <= F.col("run_idx"))
    pick = F.struct("response_id", "status", "usable", "num", "clean")
    chosen = candidates.groupBy("run_id", "entity_id", "key").agg(
        F.max_by(pick, F.struct("usable", "fetched_at", "response_id")).alias("c")).select(
        "run_id", "entity_id", "key", "c.*")
    classified = ingest.classify_flags(chosen, by=("run_id",))
    return Replay(schedule, ranges, parsed, classified, control_after(start, ranges, schedule, len(schedule)))


def control_after(start: DataFrame, ranges: DataFrame, schedule: list[tuple[int, dt.datetime, int]], run_idx: int) -> DataFrame:
    """The control table that the ``run_idx``-th run of a replay leaves; 0 is the table it started from."""
    if not run_idx:
        return start
    _, at, full = schedule[run_idx - 1]
    left = ranges.where(F.col("run_idx") == run_idx).select("entity_id", F.col("watermark").alias("_w"))
    return start.join(left, "entity_id", "left").select(
        "entity_id", "entity_name", F.coalesce("_w", "watermark").alias("watermark"),
        F.lit(at.replace(microsecond=0)).cast("timestamp_ntz").alias("last_attempt_at"),
        "endpoint", F.lit(full).cast("int").alias("full_load"))


def ingest_run_replay(spark: SparkSession, root: str, control: DataFrame | None = None,
                      after: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Replay every scheduled run in time order against the landed responses: each run's
    planned range, staged and rejected counts and the watermark it leaves.

    ``control`` and ``after`` resume a stopped replay from the control table that it wrote to
    ``<out_dir>/control``. Resuming takes another ``out_dir``.
    """
    out = out_dir or new_work_path(spark, "ingest-replay")
    replay = replay_runs(spark, root, control, after, out)
    replay.control.write.parquet(f"{out}/control")
    return count_by_run(replay.ranges, replay.responses).select(
        "run_id", "entity_id", "lo", "hi", "staged", "rejected", "watermark")


def load_gap_replay(spark: SparkSession, root: str, settled: DataFrame | None = None, after: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Replay every scheduled run with delta runs that ask only for keys still open.

    Returns a row per run, entity and stretch of consecutive planned keys: its bounds, the number of keys and
    how many of them are not settled afterwards. The keys that each run settles are written to ``<out_dir>/settled``;
    at first those up to an entity's watermark are. :func:`settled_keys` reads them as of a run, and
    ``settled`` and ``after`` (that run's id) resume from there.
    """
    t, out = Tables(spark, root), out_dir or new_work_path(spark, "gap-replay")
    runs = t.trigger_runs
    if after is not None:
        last = runs.where(F.col("run_id") == after).select(F.struct("triggered_at", "run_id").alias("last"))
        runs = runs.join(F.broadcast(last), F.struct("triggered_at", "run_id") > F.col("last")).drop("last")
    schedule = _schedule(runs)
    order = spark.createDataFrame([(i, run_id, at, full) for i, (run_id, at, full) in enumerate(schedule, start=1)],
                                  "run_idx bigint, run_id bigint, triggered_at timestamp_ntz, full int")
    entities = t.entity_control.select("entity_id")
    known = settled if settled is not None else t.entity_control.where("watermark >= 1").select(
        "entity_id", F.lit(1).cast("bigint").alias("lo"), F.col("watermark").alias("hi"))

    responses = (t.api_responses.join(entities, "entity_id", "left_semi")
                 .withColumn("bucket", _first_visible_run(schedule)(F.col("fetched_at"))))
    reached = _kept(key_gaps.newly_reached(responses if schedule else responses.limit(0)), f"{out}/reached")
    planned = _kept(key_gaps.first_planned(reached, known, entities), f"{out}/planned")
    failing = _kept(key_gaps.failing_ranges(responses, planned), f"{out}/failing")

    by_run = key_gaps.settled_by_run(planned, failing).join(order, "run_idx")
    first = known.select("entity_id", "lo", "hi", F.lit(None).cast("bigint").alias("run_id"),
                         F.lit(None).cast("timestamp_ntz").alias("triggered_at"))
    first.unionByName(by_run.select(*first.columns)).write.parquet(f"{out}/settled")
    return (key_gaps.planned_by_run(order.select("run_idx", "full"), reached, planned, failing).join(order, "run_idx")
            .select("run_id", "entity_id", "lo", "hi", (F.col("hi") - F.col("lo") + 1).alias("keys"), "unsettled"))


def _kept(rows: DataFrame, path: str) -> DataFrame:
    """Write one step of a job and go on from the written table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settled_keys(spark: SparkSession, replay_dir: str, at: dt.datetime, run_id: int) -> DataFrame:
    """Ranges (entity_id, lo, hi) of the keys settled once the run ``run_id``, triggered ``at``, was over, as
    :func:`load_gap_replay` wrote them to ``replay_dir``."""
    run = F.struct(F.lit(at).cast("timestamp_ntz").alias("triggered_at"), F.lit(run_id).cast("bigint").alias("run_id"))
    rows = spark.read.parquet(f"{replay_dir}/settled")
    return rows.where(F.col("run_id").isNull() | (F.struct("triggered_at", "run_id") <= run)).select("entity_id", "lo", "hi")


def _parsed_by_response(spark: SparkSession, root: str) -> DataFrame:
    return ingest.payload_parse(Tables(spark, root).api_responses).select("response_id", *STAGED_COLUMNS[1:])


def staging_upsert_by_key(spark: SparkSession, root: str, staging: DataFrame | None = None,
                          control: DataFrame | None = None, after: dt.datetime | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """One cumulative staging table: every comic number of every entity as the last scheduled
    run that staged it left it.

    The runs' winners are found on response ids alone, and only those bodies are parsed. A stopped
    upsert resumes from the ``staging`` and ``control`` tables written under ``out_dir`` by the run
    at ``after``; control is written last, both to new places.
    """
    out = out_dir or new_work_path(spark, "staging-upsert")
    replay = replay_runs(spark, root, control, after, out)
    winners = last_staged(replay.ranges, replay.responses)
    rows = winners.join(_parsed_by_response(spark, root), "response_id").select(
        "entity_id", *STAGED_COLUMNS, "run_id")
    if staging is not None:
        rows = rows.unionByName(staging.join(winners, ["entity_id", "num"], "left_anti"))
    rows.write.parquet(f"{out}/staging")
    replay.control.write.parquet(f"{out}/control")
    return spark.read.schema(rows.schema).parquet(f"{out}/staging")


def staged_batches(spark: SparkSession, root: str, replay: Replay, entity: int) -> DataFrame:
    """The comics that the runs of a replay stage, as batches for the history.

    A comic that a run stages from the same response as the run before cannot change its
    history and is left out before bodies are parsed, so a comic has a row per response and not per run. Runs that
    share a second form one batch and keep all their rows, as do the runs after them: rows in conflict
    there left the history as it was.
    """
    seconds = Counter(at.replace(microsecond=0) for _, at, _ in replay.schedule)
    runs = spark.createDataFrame([(i, at) for i, (_, at, _) in enumerate(replay.schedule, start=1)],
                                 "run_idx long, loaded_at timestamp_ntz")
    shared = [i for i, (_, at, _) in enumerate(replay.schedule, start=1) if seconds[at.replace(microsecond=0)] > 1]
    mine = F.col("entity_id") == entity
    staged = first_stagings(replay.ranges.where(mine), replay.responses.where(mine), shared).join(F.broadcast(runs), "run_idx")
    return staged.select("num", "response_id", "loaded_at").join(_parsed_by_response(spark, root), "response_id")


def ingested_comic_history(spark: SparkSession, root: str, entity: int = 1, history: DataFrame | None = None,
                           control: DataFrame | None = None, after: dt.datetime | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """History of one entity's comics built from what the scheduled runs themselves stage, each
    run being a batch loaded at its time.

    Resumes from the ``history`` and ``control`` tables written under ``out_dir``; rejects are written
    beside them, planned keys that runs didn't stage to ``<out_dir>/left_out`` with the reason, and control last.
    """
    out = out_dir or new_work_path(spark, "ingested-history")
    replay = replay_runs(spark, root, control, after, out)
    left_out(replay.ranges, replay.responses).write.parquet(f"{out}/left_out")
    batches = _kept(staged_batches(spark, root, replay, entity), f"{out}/batches")
    merged, rejects = merge_batches(history if history is not None else empty_history(spark), batches)
    merged.write.parquet(f"{out}/history")
    rejects.write.parquet(f"{out}/rejects")
    replay.control.write.parquet(f"{out}/control")
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/history")


def source_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields each source entity serves in its JSON bodies: how often they are present, missing and
    null, their types and the longest text, from which staging columns can be declared."""
    return ingest.field_profile(Tables(spark, root).api_responses)


def staging_contract_evolve(spark: SparkSession, root: str) -> DataFrame:
    """Each source entity's next staging table definition, so that new fields and longer texts fit."""
    return ingest.next_contract(Tables(spark, root).entity_control, source_field_profile(spark, root))


def source_drift_report(spark: SparkSession, root: str, entity: int = 1) -> DataFrame:
    """Comics whose current warehouse version differs from what the source last served."""
    t = Tables(spark, root)
    control = ingest.control_scan(t.entity_control, [entity])
    responses = t.api_responses.where(F.col("entity_id") == entity)
    plan = ingest.load_range_plan(control, ingest.source_high_marks(responses), "1")
    chosen = ingest.choose_responses(ingest.planned_candidates(responses, plan))
    return source_drift(ingest.staged_rows(ingest.classify_chosen(chosen)), current(build_history(t.comic_batches)))
