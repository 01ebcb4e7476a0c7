"""Ratings freed from how harsh or lenient each reviewer is."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def adjusted_ratings(rated: DataFrame, work_dir: str, penalty: float = 10.0, tolerance: float = 1e-6) -> DataFrame:
    """Split ratings into an overall mean, a comic effect and a reviewer effect.

    The effects minimise the squared errors over all reviews (comic_num, reviewer_id,
    reviewer_rate) plus ``penalty`` times the squares of all effects, so that comics and
    reviewers with few reviews stay close to the mean. Returns one row per comic: ``rated``,
    ``avg_rating`` and ``adjusted_rating``, the mean plus the comic's effect, at most
    ``tolerance`` from its exact value.

    Reviewer effects follow from comic effects, which leaves one linear equation per comic.
    Conjugate gradients solve them: each round passes the comics' values on to their reviewers
    and back, through joins and sums over the pairs of comic and reviewer. Rounds are written
    below ``work_dir``; only a few sums over all comics reach Spark's driver.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    spark = rated.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = f"{work_dir}/{label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    pairs = stored(rated.where(F.col("reviewer_rate").isNotNull()).groupBy("comic_num", "reviewer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reviewer_rate").cast("double").alias("total")), "pairs")
    overall = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    surplus = F.sum("total") - F.sum("n") * F.lit(overall)
    reviewers = stored(pairs.groupBy("reviewer_id").agg(F.sum("n").alias("reviews"), surplus.alias("surplus")), "reviewers")
    busiest = reviewers.agg(F.max("reviews")).first()[0] or 0

    def through_reviewers(reviewer_values: DataFrame) -> DataFrame:
        """Per comic, the sum over its reviews of the reviewer's damped value."""
        damped = reviewer_values.select("reviewer_id", (F.col("value") / (F.col("reviews") + penalty)).alias("value"))
        return pairs.join(damped, "reviewer_id").groupBy("comic_num").agg(F.sum(F.col("n") * F.col("value")).alias("back"))

    comics = pairs.groupBy("comic_num").agg(F.sum("n").alias("rated"), F.sum("total").alias("total"),
                                            surplus.alias("surplus"))
    start = through_reviewers(reviewers.withColumnRenamed("surplus", "value"))
    scale, gap = F.col("rated") + penalty, F.col("surplus") - F.col("back")
    state = stored(comics.join(start, "comic_num").select(
        "comic_num", "rated", "total", F.lit(0.0).alias("effect"), gap.alias("gap"), (gap / scale).alias("step")), "effects")

    def over_comics(df: DataFrame, *sums: Column) -> list[float]:
        return [x or 0.0 for x in df.agg(*[F.sum(s) for s in sums]).first()]

    # The smallest eigenvalue of the scaled equations is at least penalty / (busiest + penalty),
    # which turns the remaining gap into a bound on the error of every effect.
    enough = tolerance * math.sqrt(penalty) * penalty / (busiest + penalty)
    [left] = over_comics(state, F.col("gap") ** 2 / scale)
    while math.sqrt(left) > enough:
        values = pairs.join(state.select("comic_num", "step"), "comic_num").groupBy("reviewer_id").agg(
            F.sum(F.col("n") * F.col("step")).alias("value"), F.sum("n").alias("reviews"))
        moved = stored(state.join(through_reviewers(values), "comic_num").withColumn(
            "change", scale * F.col("step") - F.col("back")).drop("back"), "effects")
        before, along, cross, square = over_comics(
            moved, F.col("gap") ** 2 / scale, F.col("step") * F.col("change"), F.col("gap") * F.col("change") / scale,
            F.col("change") ** 2 / scale)
        length = before / along
        left = max(0.0, before - 2 * length * cross + length ** 2 * square)
        gap = F.col("gap") - F.lit(length) * F.col("change")
        state = moved.select("comic_num", "rated", "total", (F.col("effect") + F.lit(length) * F.col("step")).alias("effect"),
                             gap.alias("gap"), (gap / scale + F.lit(left / before) * F.col("step")).alias("step"))
    return state.select("comic_num", "rated", (F.col("total") / F.col("rated")).alias("avg_rating"),
                        (F.lit(overall) + F.col("effect")).alias("adjusted_rating"))
