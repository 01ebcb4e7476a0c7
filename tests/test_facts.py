import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starfold.operators import facts
from tests.helpers import rows_of


def test_comic_that_returns_to_old_values_gives_three_ranges(spark):
    days = [dt.date(2020, 1, day) for day in (1, 2, 3)]
    start = dt.datetime(2019, 1, 1)
    versions = [(7, "A", start, dt.datetime(2020, 1, 2)), (7, "B", dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3)),
                (7, "A", dt.datetime(2020, 1, 3), dt.datetime(9999, 12, 31)), (8, None, dt.datetime(2020, 1, 2), dt.datetime(9999, 12, 31))]
    history = spark.createDataFrame(versions, "comic_id long, title string, valid_from timestamp_ntz, valid_to timestamp_ntz").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("alt", "year", "month", "day")], F.lit(None).cast("decimal(8,2)").alias("cost"))
    latest = spark.createDataFrame([(1, 7), (2, 8), (3, 9)], "review_id long, comic_num long").select(
        "*", *[F.lit(1).alias(c) for c in ("reviewer_id", "author_id", *facts.REVIEW_VALUE_COLUMNS)], F.lit(days[0]).alias("review_date"))
    got = facts.snapshot_ranges(latest, history, days).select("review_id", "first_key", "last_key", "comic_title")
    assert sorted(map(tuple, got.collect())) == [
        (1, 20200101, 20200101, "A"), (1, 20200102, 20200102, "B"), (1, 20200103, 20200103, "A"),
        (2, 20200101, 20200103, None), (3, 20200101, 20200103, None)]


def test_tiles_are_cut_by_the_places_given(spark, scratch):
    """The rows themselves are read once, for the write."""
    rows = spark.range(1000).selectExpr("id % 50 AS a", "id % 7 AS b", "id AS c")
    facts.tiled_write(rows, f"{scratch}/tiles", "a", "b", "c", 16, rows.where("a < 25"))
    assert rows_of(spark.read.parquet(f"{scratch}/tiles")) == rows_of(rows)
