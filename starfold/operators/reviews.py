"""Review landings: reduce repeated and corrected landings to the newest version.

Landed reviews repeat exactly (the same row twice) and are corrected by later landings
that carry a greater ``loaded_at``. Every report works on the newest version of each
review. The reduction shuffles once, on ``review_id``; review ids have only a handful of
landings each, so no group grows with the data.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starfold.sources.tables import REVIEW_COLUMNS

# Review value columns compared by the correction report, in table order.
CORRECTABLE_COLUMNS = [c for c in REVIEW_COLUMNS if c not in ("review_id", "loaded_at")]
# Order that settles landings with equal times. The comments, by far the widest column, come
# last: leaving them out never changes which other values win.
TIE_COLUMNS = [c for c in CORRECTABLE_COLUMNS if c != "review_comments"] + ["review_comments"]


def landing_order(with_comments: bool = True):
    """Sort key of a review's landings: ``loaded_at``, then the values.

    Distinct landings can share a ``loaded_at``; ordering the tie on the values (NULL
    lowest) keeps the same one on every run and in every retried task, whatever order the
    shuffle delivers rows in.
    """
    return F.struct("loaded_at", *(TIE_COLUMNS if with_comments else TIE_COLUMNS[:-1]))


def distinct_landings(reviews: DataFrame) -> DataFrame:
    """Distinct landed rows, hash-partitioned by ``review_id``.

    The explicit repartition makes the exact-duplicate removal and every later per-review
    aggregate run inside the same partitioning, so the whole reduction costs one shuffle.
    """
    return reviews.select(*REVIEW_COLUMNS).repartition("review_id").dropDuplicates()


def latest_reviews(reviews: DataFrame, with_versions: bool = True, with_comments: bool = True) -> DataFrame:
    """One row per review: its landing with the greatest ``loaded_at``, and on request
    ``versions``, the number of distinct rows the review landed as.

    Without versions and comments, which few jobs need, the comments are neither read nor
    shuffled.
    """
    columns = [c for c in REVIEW_COLUMNS if with_comments or c != "review_comments"]
    landed = distinct_landings(reviews) if with_versions else reviews.select(*columns).repartition("review_id")
    newest = landed.groupBy("review_id").agg(F.max(landing_order(with_comments)).alias("_latest"),
                                             F.count(F.lit(1)).alias("versions"))
    out = newest.select("review_id", *[F.col(f"_latest.{c}").alias(c) for c in columns[1:]], "versions")
    return out if with_versions else out.drop("versions")


def _first_seeing_run(run_times: list[dt.datetime]):
    """1-based index of the first run (times ascending) at or after a load time; one past
    the last run when no run sees it. A vectorised binary search over the run times."""
    times = np.array(sorted(run_times), dtype="datetime64[us]")

    @F.pandas_udf(IntegerType())
    def first_run(loaded: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(times, loaded.values.astype("datetime64[us]"), side="left") + 1,
                         dtype="int32")

    return first_run


def newest_landing_spans(reviews: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """Each review landing that is the newest for some run of a schedule (a run sees rows
    loaded at or before its time), with the 1-based runs ``[first_run, end_run)`` for
    which it is. One shuffle on ``review_id`` serves every run, and each landing is kept
    once: in landing order the first run that sees a landing never decreases, so a
    landing is the newest from its own first run up to the first run of the next one.
    """
    n = len(run_times)
    order = Window.partitionBy("review_id").orderBy(
        "loaded_at", *[F.col(c).asc_nulls_first() for c in TIE_COLUMNS])
    seen = distinct_landings(reviews).withColumn("first_run", _first_seeing_run(run_times)(F.col("loaded_at")))
    spans = seen.where(F.col("first_run") <= n).withColumn(
        "end_run", F.coalesce(F.lead("first_run").over(order), F.lit(n + 1)))
    return spans.where(F.col("end_run") > F.col("first_run")).select(*REVIEW_COLUMNS, "first_run", "end_run")


def newest_as_of_run(spans: DataFrame, run_idx: int) -> DataFrame:
    """The newest landing of every review as run ``run_idx`` saw it: a filter, no shuffle."""
    i = F.lit(run_idx)
    return spans.where((F.col("first_run") <= i) & (F.col("end_run") > i)).select(*REVIEW_COLUMNS)


def correction_report(reviews: DataFrame) -> DataFrame:
    """Reviews that landed as two or more distinct rows, with the columns that differ
    between the first and the last landing (NULL equal to NULL)."""
    payload = F.struct(*CORRECTABLE_COLUMNS)
    g = distinct_landings(reviews).groupBy("review_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.min_by(payload, landing_order()).alias("_first"),
        F.max_by(payload, landing_order()).alias("_last"),
    ).where(F.col("versions") >= 2)
    flags = [
        F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c))
        for c in CORRECTABLE_COLUMNS
    ]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return g.select("review_id", "versions", "first_loaded", "last_loaded", changed.alias("changed"))


def lateness_profile(reviews: DataFrame) -> DataFrame:
    """Days from writing to first landing, bucketed, per year of review."""
    first = reviews.groupBy("review_id").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.min_by("review_date", landing_order(with_comments=False)).alias("review_date"),
    )
    lag = F.datediff(F.to_date("first_loaded"), F.col("review_date"))
    bucket = (
        F.when(lag < 0, "negative").when(lag <= 2, "0-2").when(lag <= 30, "3-30")
        .when(lag <= 365, "31-365").otherwise("over_365")
    )
    return (
        first.select(F.year("review_date").alias("review_year"), bucket.alias("bucket"), lag.alias("lag"))
        .groupBy("review_year", "bucket")
        .agg(F.count(F.lit(1)).alias("reviews"), F.max("lag").cast("int").alias("max_lag_days"))
    )


def reward_mismatch_kind():
    """Kind of reward flag and amount disagreement, NULL when they agree.

    A set flag needs an amount; a clear flag must carry none (0.00 is still an amount).
    A NULL flag never fails.
    """
    flag, amount = F.col("is_reward"), F.col("reward_amount")
    return (
        F.when(flag & amount.isNull(), F.lit("flag_without_amount"))
        .when(~flag & amount.isNotNull(), F.lit("amount_without_flag"))
    )


def reward_mismatches(latest: DataFrame) -> DataFrame:
    """Reviews whose reward flag disagrees with the reward amount."""
    kind = reward_mismatch_kind()
    return latest.where(kind.isNotNull()).select(
        "review_id", "comic_num", "is_reward", "reward_amount", kind.alias("kind"))


def ratings_out_of_range(latest: DataFrame, low: float = 1.0, high: float = 10.0) -> DataFrame:
    """Reviews rated outside the intended range; NULL ratings pass."""
    rate = F.col("reviewer_rate")
    lo, hi = F.lit(str(low)).cast("decimal(4,2)"), F.lit(str(high)).cast("decimal(4,2)")
    return latest.where((rate < lo) | (rate > hi)).select("review_id", "reviewer_rate")


def reward_restatement(reviews: DataFrame) -> DataFrame:
    """Reviews and reward total of each review month as known at the end of every later month.

    Each landing counts from the month it lands in until the month of the review's next landing,
    so the landings become additions and withdrawals per pair of months, and the months are
    running sums over them. Only month pairs, not reviews, go through the running sum.
    """
    def month(c):
        return F.trunc(F.to_date(c), "month")

    rows = reviews.select(*[c for c in REVIEW_COLUMNS if c != "review_comments"])
    last = F.lit(rows.agg(F.max(month("loaded_at"))).first()[0]).cast("date")
    by_time = Window.partitionBy("review_id").orderBy(
        "loaded_at", *[F.col(c).asc_nulls_first() for c in TIE_COLUMNS[:-1]])
    amount = F.when(F.col("is_reward"), F.col("reward_amount")).cast("decimal(18,2)")
    landed = rows.repartition("review_id").dropDuplicates().select(
        month("review_date").alias("review_month"), month("loaded_at").alias("added"),
        month(F.lead("loaded_at").over(by_time)).alias("withdrawn"), F.coalesce(amount, F.lit(0)).alias("amount"))
    changes = landed.select("review_month", F.explode(F.array(
        F.struct(F.col("added").alias("at"), F.lit(1).alias("reviews"), F.col("amount")),
        F.struct(F.col("withdrawn").alias("at"), F.lit(-1).alias("reviews"), (-F.col("amount")).alias("amount")))).alias("c"))
    sums = (changes.where(F.col("c.at").isNotNull())
            .groupBy("review_month", F.greatest("review_month", "c.at").alias("as_of_month"))
            .agg(F.sum("c.reviews").alias("reviews"), F.sum("c.amount").alias("amount")))
    months = rows.select(month("review_date").alias("review_month")).distinct().where(
        F.col("review_month") <= last).select("review_month", F.explode(F.sequence(
            F.col("review_month"), last, F.expr("INTERVAL 1 MONTH"))).alias("as_of_month"))
    order = Window.partitionBy("review_month").orderBy("as_of_month")
    known = months.join(sums, ["review_month", "as_of_month"], "left").select(
        "review_month", "as_of_month", F.coalesce(F.sum("reviews").over(order), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("amount").over(order), F.lit(0)).cast("decimal(18,2)").alias("reward_total"))
    return known.withColumn("change", (F.col("reward_total") - F.lag("reward_total").over(order)).cast("decimal(18,2)"))


def append_to_buckets(rows: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Append landed reviews to a catalog table with files at ``path``, stored in buckets of the review id."""
    (rows.select(*REVIEW_COLUMNS).repartition(buckets, "review_id").write.mode("append").format("parquet").option("path", path)
     .bucketBy(buckets, "review_id").sortBy("review_id").saveAsTable(table))


def newest_in_buckets(landed: DataFrame) -> DataFrame:
    """The latest reviews of a table stored by :func:`append_to_buckets`: all landings of a review lie in one bucket, so
    nothing is shuffled."""
    newest = landed.groupBy("review_id").agg(F.max(landing_order()).alias("_latest"))
    return newest.select("review_id", *[F.col(f"_latest.{c}").alias(c) for c in REVIEW_COLUMNS[1:]])


KNOWN_REVIEW_SCHEMA = "review_id bigint, landed_on date, state struct<a:bigint,b:bigint>"


def landed_states(reviews: DataFrame) -> DataFrame:
    """Per review and day on which it landed: two hashes of the values of its newest landing that day, and the
    number of rows.

    Landings with equal times are told apart as in :func:`landing_order`, but by hash where only their comments
    differ, so comments aren't shuffled.
    """
    # Hashing skips nulls, so the places of nulls are hashed too.
    values = [*CORRECTABLE_COLUMNS, F.concat(*[F.col(c).isNull().cast("string") for c in CORRECTABLE_COLUMNS])]
    state = F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))
    rows = reviews.select("review_id", F.to_date("loaded_at").alias("landed_on"), landing_order(with_comments=False).alias("order"),
                          state.alias("state"))
    return (rows.repartition("review_id").groupBy("review_id", "landed_on")
            .agg(F.max_by("state", F.struct("order", "state")).alias("state"), F.count("*").alias("landed_rows")))


def audit_landings(states: DataFrame, known: DataFrame) -> DataFrame:
    """Per day: landed rows, and how many reviews are new, changed since they landed before, or only sent again.

    ``states`` comes from :func:`landed_states`, ``known`` (one row per review) from the days before.
    """
    before = F.lag("state").over(Window.partitionBy("review_id").orderBy("landed_on"))
    rows = (states.unionByName(known.withColumn("landed_rows", F.lit(None).cast("bigint")))
            .withColumn("before", before).where("landed_rows IS NOT NULL"))
    return rows.groupBy("landed_on").agg(
        F.sum("landed_rows").alias("landed_rows"), F.count_if(F.col("before").isNull()).alias("new_reviews"),
        F.count_if(F.col("before") != F.col("state")).alias("changed_reviews"),
        F.count_if(F.col("before") == F.col("state")).alias("resent_reviews"))


def next_known(states: DataFrame, known: DataFrame) -> DataFrame:
    """What a later audit needs: the newest state of every review."""
    both = states.drop("landed_rows").unionByName(known)
    return both.groupBy("review_id").agg(F.max(F.struct("landed_on", "state")).alias("last")).select("review_id", "last.*")
