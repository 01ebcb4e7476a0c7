"""Type 2 history of comics: projection, batch folding and history inspection.

A staged batch is every row sharing one load time (truncated to whole seconds). Folding
the batches in load order into history keeps one version per distinct content run of a
comic, each valid over a half-open ``[valid_from, valid_to)`` interval. The open version
ends at ``9999-12-31`` and every comic's first version is backdated to ``1900-01-01``.

Two equivalent forms are provided:

* :func:`build_history` folds *all* batches at once. Because batches apply in ascending
  time, the version valid when a batch lands is always the comic's last accepted row, so
  the fold is a ``lag``/``lead`` pass over each comic's rows: one shuffle by comic id,
  with each comic's rows bounded by the number of loads.
* :func:`merge_batch` folds *one* batch into an existing history (the incremental and
  streaming path). Only comics the batch changes go through the per-comic window; the
  rest of the history passes through untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.columns import (
    FIRST_START,
    OPEN_END,
    STAGED_COLUMNS,
    TRACKED_COLUMNS,
    date_key_from_parts,
    row_checksum,
    second_floor,
    text_cost,
)

# Text columns of a dimension row, in dimension order.
DIMENSION_TEXT_COLUMNS = [
    "year", "month", "day", "title", "safe_title", "img", "alt", "link", "news", "transcript",
    "extra_parts",
]
DIMENSION_COLUMNS = ["comic_id", "date_key", "cost", "checksum", *DIMENSION_TEXT_COLUMNS]
HISTORY_COLUMNS = [*DIMENSION_COLUMNS, "valid_from", "valid_to", "loaded_at"]
HISTORY_SCHEMA = (
    "comic_id bigint, date_key int, cost decimal(8,2), checksum string, year string, month string, "
    "day string, title string, safe_title string, img string, alt string, link string, news string, "
    "transcript string, extra_parts string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "loaded_at timestamp_ntz"
)



def open_end():
    """The open-end sentinel as a column literal."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def first_start():
    """The backdated first-version start as a column literal."""
    return F.lit(FIRST_START).cast("timestamp_ntz")


def dimension_project(staged: DataFrame) -> DataFrame:
    """Staged comic rows as dimension rows: comic id, date key, cost and checksum, with the
    eleven text columns and ``loaded_at`` copied unchanged. One row per input row."""
    return staged.select(
        F.col("num").alias("comic_id"),
        date_key_from_parts("year", "month", "day").alias("date_key"),
        text_cost("title").alias("cost"),
        row_checksum(TRACKED_COLUMNS).alias("checksum"),
        *DIMENSION_TEXT_COLUMNS,
        "loaded_at",
    )


def _batched(staged: DataFrame) -> DataFrame:
    return staged.select(*STAGED_COLUMNS, second_floor("loaded_at").alias("batch_at"))


def batch_variants(staged: DataFrame) -> DataFrame:
    """Distinct staged rows per batch with, for each, how many distinct rows its comic
    has in that batch (``variants``) and how many raw rows (``rows``).

    The data is hash-partitioned by comic number once; the duplicate removal and both
    per-(batch, comic) windows then run without another shuffle.
    """
    b = _batched(staged).repartition("num")
    per_key = Window.partitionBy("num", "batch_at")
    counted = b.withColumn("rows", F.count(F.lit(1)).over(per_key))
    distinct = counted.dropDuplicates([*STAGED_COLUMNS, "batch_at"])
    return distinct.withColumn("variants", F.count(F.lit(1)).over(per_key))


def batch_conflicts(staged: DataFrame) -> DataFrame:
    """(batch_at, num) pairs whose batch holds two or more different rows for the comic;
    the history fold skips the comic in that batch."""
    return (
        batch_variants(staged).where(F.col("variants") >= 2)
        .select("batch_at", "num", "rows", "variants").dropDuplicates(["batch_at", "num"])
        .withColumn("reason", F.lit("conflicting_duplicate"))
    )


def accepted_batch_rows(staged: DataFrame) -> DataFrame:
    """The rows each batch contributes to history: exact repeats once, conflicts skipped,
    projected as dimension rows with ``loaded_at`` set to the batch time."""
    rows = batch_variants(staged).where(F.col("variants") == 1).drop("rows", "variants")
    return dimension_project(rows.withColumn("loaded_at", F.col("batch_at"))).withColumnRenamed(
        "loaded_at", "batch_at")


def build_history(staged: DataFrame) -> DataFrame:
    """Fold every staged batch, in load order, into type 2 history."""
    rows = accepted_batch_rows(staged)
    by_time = Window.partitionBy("comic_id").orderBy("batch_at")
    changes = rows.withColumn("_prev", F.lag("checksum").over(by_time)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("checksum")))
    return (
        changes.withColumn("_next", F.lead("batch_at").over(by_time))
        .withColumn("_first", F.row_number().over(by_time) == 1)
        .select(
            *DIMENSION_COLUMNS,
            F.when(F.col("_first"), first_start()).otherwise(F.col("batch_at")).alias("valid_from"),
            F.coalesce(F.col("_next"), open_end()).alias("valid_to"),
            F.col("batch_at").alias("loaded_at"),
        )
    )


def merge_batches(history: DataFrame, staged: DataFrame):
    """Fold staged rows of one or more batches into ``history`` in ascending batch time;
    returns ``(next_history, rejects)``.

    Rows of batches later than their comic's last load extend the comic's chain exactly
    as :func:`build_history` would, seeded with the comic's open version. Rows of a batch
    at or before the comic's last load (a replay) change nothing when they equal the
    version valid at their time; otherwise they cannot be placed in order and are
    rejected as ``out_of_order`` rather than creating overlapping versions. Comics the
    batches do not change pass through untouched.
    """
    rows = accepted_batch_rows(staged)
    conflicts = batch_conflicts(staged)
    last_load = history.groupBy("comic_id").agg(F.max("loaded_at").alias("_last_load"))
    cand = rows.join(last_load, "comic_id", "left")
    in_order = F.col("_last_load").isNull() | (F.col("batch_at") > F.col("_last_load"))

    old = cand.where(~in_order)
    valid = history.select("comic_id", F.col("checksum").alias("_h_checksum"), "valid_from", "valid_to")
    late = old.alias("r").join(
        valid.alias("h"),
        (F.col("r.comic_id") == F.col("h.comic_id")) & (F.col("r.checksum") == F.col("h._h_checksum"))
        & (F.col("h.valid_from") <= F.col("r.batch_at")) & (F.col("h.valid_to") > F.col("r.batch_at")),
        "left_anti",
    ).select(F.col("batch_at"), F.col("comic_id").alias("num"), F.lit(1).cast("bigint").alias("rows"),
             F.lit(1).cast("bigint").alias("variants"), F.lit("out_of_order").alias("reason"))

    new = cand.where(in_order).drop("_last_load")
    seeds = current(history).join(new.select("comic_id").distinct(), "comic_id", "left_semi").select(
        "comic_id", "checksum", F.col("loaded_at").alias("batch_at"), F.lit(True).alias("_seed"))
    chain = new.select("comic_id", "checksum", "batch_at", F.lit(False).alias("_seed")).unionByName(seeds)
    by_time = Window.partitionBy("comic_id").orderBy("batch_at")
    change_keys = chain.withColumn("_prev", F.lag("checksum").over(by_time)).where(
        ~F.col("_seed") & (F.col("_prev").isNull() | (F.col("_prev") != F.col("checksum")))).select(
        "comic_id", "batch_at")
    changes = new.join(change_keys, ["comic_id", "batch_at"], "left_semi")
    first_change = changes.groupBy("comic_id").agg(F.min("batch_at").alias("_first_change"))

    known = last_load.select("comic_id", F.lit(True).alias("_known"))
    ordered = Window.partitionBy("comic_id").orderBy("batch_at")
    new_versions = changes.join(known, "comic_id", "left").select(
        *DIMENSION_COLUMNS,
        F.when(F.col("_known").isNull() & (F.row_number().over(ordered) == 1), first_start())
        .otherwise(F.col("batch_at")).alias("valid_from"),
        F.coalesce(F.lead("batch_at").over(ordered), open_end()).alias("valid_to"),
        F.col("batch_at").alias("loaded_at"),
    )
    touched = history.join(first_change, "comic_id", "inner").withColumn(
        "valid_to",
        F.when(F.col("valid_to") == open_end(), F.col("_first_change")).otherwise(F.col("valid_to")),
    ).select(*HISTORY_COLUMNS)
    untouched = history.join(first_change, "comic_id", "left_anti").select(*HISTORY_COLUMNS)
    next_history = untouched.unionByName(touched).unionByName(new_versions)
    return next_history, conflicts.unionByName(late)


def merge_batch(history: DataFrame, batch: DataFrame, at: dt.datetime | None = None):
    """Fold one staged batch into ``history`` at ``at`` (default: the batch's own load
    time); returns ``(next_history, rejects)``. See :func:`merge_batches`."""
    b = batch if at is None else batch.withColumn("loaded_at", F.lit(at).cast("timestamp_ntz"))
    return merge_batches(history, b)


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def as_of(history: DataFrame, at) -> DataFrame:
    """Versions valid at ``at`` (a literal or a column): ``valid_from <= at < valid_to``."""
    t = F.lit(at).cast("timestamp_ntz") if isinstance(at, (dt.datetime, dt.date, str)) else at
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to") > t))


def current(history: DataFrame) -> DataFrame:
    """The open version of every comic."""
    return history.where(F.col("valid_to") == open_end())


def latest_batch_time(staged: DataFrame) -> dt.datetime | None:
    """The newest batch time (one aggregated scalar)."""
    return staged.agg(F.max(second_floor("loaded_at"))).first()[0]


def change_detect(staged: DataFrame, batch_at: dt.datetime | None = None) -> DataFrame:
    """Rows of one batch that are new or changed against the version valid at its time,
    judged on the history of the earlier batches only. Matching uses comic id and checksum
    together; conflicting rows of one comic each give a row."""
    t_value = batch_at if batch_at is not None else latest_batch_time(staged)
    t = F.lit(t_value).cast("timestamp_ntz")
    hist = as_of(build_history(staged.where(second_floor("loaded_at") < t)), t).select(
        "comic_id", F.col("checksum").alias("h_checksum"))
    this = dimension_project(staged.where(second_floor("loaded_at") == t)).select(
        "comic_id", "checksum", "title")
    change = F.when(F.col("h_checksum").isNull(), "new").when(
        F.col("h_checksum") != F.col("checksum"), "changed")
    return (
        this.join(hist, "comic_id", "left")
        .select("comic_id", "checksum", change.alias("change"), "title")
        .where(F.col("change").isNotNull())
        .groupBy("comic_id", "checksum", "change").agg(F.min("title").alias("title"))
    )


def version_stats(history: DataFrame) -> DataFrame:
    """Per comic: versions, first and latest start, first and last load."""
    return history.groupBy("comic_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_start"),
        F.max("valid_from").alias("latest_start"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def integrity_audit(history: DataFrame) -> DataFrame:
    """Broken validity chains: open-version count, gaps, overlaps, bad starts, empties."""
    w = Window.partitionBy("comic_id").orderBy("valid_from")
    h = history.select("comic_id", "valid_from", "valid_to").withColumn(
        "_next_from", F.lead("valid_from").over(w))
    per = h.groupBy("comic_id").agg(
        F.sum(F.when(F.col("valid_to") == open_end(), 1).otherwise(0)).cast("bigint").alias("open_count"),
        F.sum(F.when(F.col("valid_to") < F.col("_next_from"), 1).otherwise(0)).cast("bigint").alias("gap"),
        F.sum(F.when(F.col("valid_to") > F.col("_next_from"), 1).otherwise(0)).cast("bigint").alias("overlap"),
        F.when(F.min("valid_from") != first_start(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("bad_start"),
        F.sum(F.when(F.col("valid_from") >= F.col("valid_to"), 1).otherwise(0)).cast("bigint").alias("empty"),
    )
    problems = F.array(
        F.when(F.col("open_count") != 1, F.struct(F.lit("open_count").alias("problem"), F.col("open_count").alias("detail"))),
        F.when(F.col("gap") > 0, F.struct(F.lit("gap").alias("problem"), F.col("gap").alias("detail"))),
        F.when(F.col("overlap") > 0, F.struct(F.lit("overlap").alias("problem"), F.col("overlap").alias("detail"))),
        F.when(F.col("bad_start") > 0, F.struct(F.lit("bad_start").alias("problem"), F.col("bad_start").alias("detail"))),
        F.when(F.col("empty") > 0, F.struct(F.lit("empty").alias("problem"), F.col("empty").alias("detail"))),
    )
    return (
        per.select("comic_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
        .select("comic_id", "p.problem", "p.detail")
    )


def change_log(history: DataFrame) -> DataFrame:
    """For each version after a comic's first, the tracked columns that changed from the
    previous version (NULL equal to the empty string)."""
    w = Window.partitionBy("comic_id").orderBy("valid_from")
    prev = history.select(
        "comic_id", "valid_from", "title",
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED_COLUMNS],
        *[F.col(c).alias(f"_c_{c}") for c in TRACKED_COLUMNS],
        F.lag("title").over(w).alias("previous_title"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_n") > 1)
    flags = [
        F.when(F.coalesce(F.col(f"_p_{c}"), F.lit("")) != F.coalesce(F.col(f"_c_{c}"), F.lit("")), F.lit(c))
        for c in TRACKED_COLUMNS
    ]
    return prev.select(
        "comic_id", "valid_from", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed_columns"),
        "previous_title", "title")


def churn_top(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` comics with the most versions (ties to the smaller comic id)."""
    top = version_stats(history).select("comic_id", "versions").orderBy(
        F.col("versions").desc(), F.col("comic_id").asc()).limit(k)
    w = Window.orderBy(F.col("versions").desc(), F.col("comic_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "comic_id", "versions")


def _comparable(value: Column) -> Column:
    """Text that is equal for equal values: NULL is the empty string, and JSON objects and arrays are written anew."""
    parsed = F.try_parse_json(F.when(value.rlike(r"^\s*[\[{]"), value))
    return F.coalesce(F.to_json(parsed), value, F.lit(""))


def source_drift(source: DataFrame, versions: DataFrame) -> DataFrame:
    """Comics that differ between the source's staged rows and the current versions, with the columns that do."""
    def side(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.select(F.col(key).alias("comic_id"), F.col("title").alias(f"{name}_title"),
                           F.struct(*[_comparable(F.col(c)).alias(c) for c in TRACKED_COLUMNS]).alias(name))

    both = side(source, "num", "source").join(side(versions, "comic_id", "warehouse"), "comic_id", "full_outer")
    differs = F.array(*[F.when(F.col(f"source.{c}") != F.col(f"warehouse.{c}"), F.lit(c)) for c in TRACKED_COLUMNS])
    state = (F.when(F.col("source").isNull(), "only_warehouse").when(F.col("warehouse").isNull(), "only_source")
             .when(F.size("changed_columns") > 0, "changed"))
    return (both.withColumn("changed_columns", F.filter(differs, lambda c: c.isNotNull())).withColumn("state", state)
            .where("state IS NOT NULL")
            .select("comic_id", "state", "changed_columns", "source_title", "warehouse_title"))
