import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starfold.functions import date_from_parts, date_key, date_key_from_parts, keyed_url, row_checksum, text_cost


def test_text_cost(spark):
    df = spark.createDataFrame([("red widget",), ("A-1 b!",), ("  ",), (None,), ("",), ("Café ☕",), ("a\tb",)],
                               "t string")
    got = [r[0] for r in df.select(text_cost("t")).collect()]
    assert got == [Decimal("45.00"), Decimal("25.00"), Decimal("0.00"), None, Decimal("0.00"), Decimal("25.00"),
                   Decimal("15.00")]


def test_date_key_from_parts(spark):
    rows = [("2021", "1", "11"), ("2021", "11", "1"), ("2021", "01", "09"), ("2021", "2", "30"), ("2021", "13", "1"),
            ("2024", "2", "29"), (" 2021", "1", "1"), ("0", "1", "1"), (None, "1", "1"), ("+2021", "1", "1"),
            ("02021", "1", "1")]
    df = spark.createDataFrame(rows, "y string, m string, d string")
    got = [(r[0], r[1]) for r in df.select(date_key_from_parts("y", "m", "d"), date_from_parts("y", "m", "d")).collect()]
    assert [g[0] for g in got] == [20210111, 20211101, 20210109, None, None, 20240229, None, None, None, None, None]
    assert got[0][1] == dt.date(2021, 1, 11)


def test_date_key_of_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 30, 23, 59, 59),)], "t timestamp_ntz")
    assert df.select(date_key("t")).first()[0] == 20250730


def test_checksum_laws(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a|b", "c"), ("a", "b|c")], "x string, y string")
    sums = [r[0] for r in df.select(row_checksum(["x", "y"])).collect()]
    assert sums[0] == sums[1]
    assert sums[2] != sums[3]
    assert all(len(s) == 40 and s == s.lower() for s in sums)


def test_keyed_url(spark):
    df = spark.createDataFrame([("https://a/info/x.json", 7), ("https://a/info/b/info", 12), ("https://a/feed.json", 3)],
                               "e string, k long")
    got = [r[0] for r in df.select(keyed_url("e", "k")).collect()]
    assert got == ["https://a/7/info/x.json", "https://a/12/info/b/12/info", "https://a/feed.json"]
    assert df.select(F.lit(1)).count() == 3
