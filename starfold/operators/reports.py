"""Review reports: per comic, reviewer, author, month, weekday, nationality and rating.

All of them aggregate the latest reviews with built-in aggregates, which Spark combines
map-side before the shuffle; the hot comic and the bot reviewer therefore reach the
final aggregate as one partial row per task, not as a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.operators.calendar import year_month_long
from starfold.operators.reviews import reward_mismatch_kind

MONEY = "decimal(18,2)"


def _mean(col: str):
    """Mean of the non-NULL values as a double (exact sum over exact count)."""
    return F.sum(col).cast("double") / F.count(col)


def _rewarded_amount():
    return F.when(F.col("is_reward"), F.col("reward_amount"))


def review_duration_by_comic(latest: DataFrame) -> DataFrame:
    g = latest.groupBy("comic_num").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_duration_s").alias("timed"),
        F.sum("review_duration_s").cast(MONEY).alias("total_duration_s"),
    )
    return g.withColumn("avg_duration_s", F.col("total_duration_s").cast("double") / F.col("timed"))


def rating_summary(latest: DataFrame, key: str, *extra) -> DataFrame:
    """Reviews, rated reviews, mean, minimum and maximum rating per ``key``."""
    return latest.groupBy(key).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("reviewer_rate").alias("rated"),
        _mean("reviewer_rate").alias("avg_rating"),
        F.min("reviewer_rate").alias("min_rating"),
        F.max("reviewer_rate").alias("max_rating"),
        *extra,
    )


def rating_summary_by_comic(latest: DataFrame) -> DataFrame:
    return rating_summary(latest, "comic_num")


def rating_summary_by_author(latest: DataFrame) -> DataFrame:
    """Ratings the reviews of each author's comics received, with the number of reviews
    whose reward flag and amount disagree."""
    from starfold.operators.reviews import reward_mismatch_kind

    return rating_summary(latest, "author_id", F.count(reward_mismatch_kind()).alias("reward_mismatches"))


def top_rated(summary: DataFrame, current_titles: DataFrame, k: int = 10, min_rated: int = 20) -> DataFrame:
    """The ``k`` best-rated comics among those with at least ``min_rated`` ratings.

    Only ``k`` rows leave the top-k step, so the title lookup broadcasts a side whose size
    is bounded by ``k``.
    """
    order = [F.col("avg_rating").desc(), F.col("rated").desc(), F.col("comic_num").asc()]
    top = summary.where(F.col("rated") >= min_rated).select("comic_num", "avg_rating", "rated").orderBy(*order).limit(k)
    titles = current_titles.select(F.col("comic_id").alias("comic_num"), "title").join(
        F.broadcast(top.select("comic_num")), "comic_num", "left_semi")
    titled = top.join(titles, "comic_num", "left")
    return titled.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "comic_num", "avg_rating", "rated", "title")


def reviewer_activity(latest: DataFrame) -> DataFrame:
    return latest.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        _mean("reviewer_rate").alias("avg_rating"),
        F.count_if(F.col("is_reward")).alias("rewarded"),
        F.coalesce(F.sum(_rewarded_amount()), F.lit(0)).cast(MONEY).alias("reward_total"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )


def author_reward_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("is_reward")).alias("rewarded"),
        F.coalesce(F.sum(_rewarded_amount()), F.lit(0)).cast(MONEY).alias("reward_total"),
        F.count(reward_mismatch_kind()).alias("mismatches"),
    )


def monthly_volume(latest: DataFrame) -> DataFrame:
    g = latest.groupBy(F.year("review_date").alias("year"), F.month("review_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        _mean("reviewer_rate").alias("avg_rating"),
        F.coalesce(F.sum(_rewarded_amount()), F.lit(0)).cast(MONEY).alias("reward_total"),
    )
    first_day = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return g.select("year", "month", year_month_long(first_day).alias("label"), "reviews", "avg_rating",
                    "reward_total")


def weekday_pattern(latest: DataFrame) -> DataFrame:
    return latest.groupBy(F.date_format("review_date", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("reviews"),
        _mean("review_duration_s").alias("avg_duration_s"),
    )


def normalized_nationality(col):
    """Nationality with surrounding white space removed and lower-cased; NULL, blank or a
    missing person give ``unknown``. Other spellings stay apart."""
    trimmed = F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("unknown")).otherwise(trimmed)


def nationality_summary(latest: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Ratings per normalized reviewer nationality.

    Reviews are first reduced to one row per reviewer (partial aggregation absorbs the
    bot account's share), so the join with the people table is one row per reviewer and
    the distinct-reviewer count is a plain count of those rows.
    """
    per_reviewer = latest.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reviewer_rate").alias("s"), F.count("reviewer_rate").alias("c"))
    people = reviewers.select("reviewer_id", normalized_nationality(F.col("nationality")).alias("nat"))
    joined = per_reviewer.join(people, "reviewer_id", "left")
    nat = F.coalesce(F.col("nat"), F.lit("unknown")).alias("nationality")
    return joined.groupBy(nat).agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.sum("n").alias("reviews"),
        (F.sum("s").cast("double") / F.sum("c")).alias("avg_rating"),
    )


def reward_rate_by_rating(latest: DataFrame) -> DataFrame:
    return latest.groupBy("reviewer_rate").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("is_reward")).alias("rewarded"),
    ).withColumn("rate", F.col("rewarded").cast("double") / F.col("reviews"))


def reviews_by_version(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Reviews written while each comic version was current; versions without reviews
    count zero.

    Reviews are first reduced to counts per (comic, review day), which bounds what the
    hot comic sends to the range join by the number of distinct days.
    """
    daily = latest.groupBy("comic_num", "review_date").agg(F.count(F.lit(1)).alias("n"))
    at = F.col("review_date").cast("timestamp_ntz")
    h = history.select("comic_id", "valid_from", "valid_to", "title")
    cond = (F.col("comic_num") == F.col("comic_id")) & (at >= F.col("valid_from")) & (at < F.col("valid_to"))
    return h.join(daily, cond, "left").groupBy("comic_id", "valid_from", "title").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"))


def rating_by_version(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Mean rating per comic version over the reviews whose review day falls in the
    version's validity; reviews are pre-aggregated per (comic, day) before the range join."""
    daily = latest.groupBy("comic_num", "review_date").agg(
        F.count(F.lit(1)).alias("n"), F.count("reviewer_rate").alias("c"), F.sum("reviewer_rate").alias("s"))
    at = F.col("review_date").cast("timestamp_ntz")
    h = history.select("comic_id", "valid_from", "valid_to", "title")
    cond = (F.col("comic_num") == F.col("comic_id")) & (at >= F.col("valid_from")) & (at < F.col("valid_to"))
    return h.join(daily, cond, "left").groupBy("comic_id", "valid_from", "title").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rated"),
        (F.sum("s").cast("double") / F.sum("c")).alias("avg_rating"))
