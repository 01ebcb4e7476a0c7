"""The date dimension: one row per calendar day with its key and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.columns import date_key


def month_long(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def month_short(d: Column) -> Column:
    return F.date_format(d, "MMM")


def year_month_long(d: Column) -> Column:
    """Label of a date's month such as ``2021 January``."""
    return F.date_format(d, "yyyy MMMM")


def year_month_short(d: Column) -> Column:
    return F.date_format(d, "yyyy MMM")


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated on the executors."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, max(days, 0)).select(d.alias("date")).select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        month_long(F.col("date")).alias("month_long"),
        month_short(F.col("date")).alias("month_short"),
        year_month_long(F.col("date")).alias("year_month_long"),
        year_month_short(F.col("date")).alias("year_month_short"),
        weekday_name(F.col("date")).alias("weekday"),
    )
