import datetime as dt
from decimal import Decimal
from starfold.sources.tables import SCHEMAS

T = [dt.datetime(2024, 1, d, 6, 0, 0, 500000) for d in range(1, 6)]


def state(ledger):
    return {r["object_id"]: r for r in ledger.where("rule_id = 'R'").collect()}


def test_newest_landing_spans_equal_one_reduction_per_run(spark, data_root):
    """The one-shuffle newest-landing spans give, for each run, what reducing the rows
    loaded at or before that run gives, including runs before any and after all landings."""
    from collections import Counter

    from pyspark.sql import functions as F

    from starfold.operators.reviews import latest_reviews, newest_as_of_run, newest_landing_spans
    from starfold.sources.tables import Tables

    reviews = Tables(spark, f"{data_root}/odd").comic_reviews
    lo, hi = reviews.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    mid = sorted(r[0] for r in reviews.select("loaded_at").distinct().collect())
    times = [lo - dt.timedelta(days=1), mid[len(mid) // 3], mid[len(mid) // 3], mid[2 * len(mid) // 3], hi,
             hi + dt.timedelta(days=1)]
    spans = newest_landing_spans(reviews, times).cache()
    for i, t in enumerate(times, start=1):
        want = latest_reviews(reviews.where(F.col("loaded_at") <= F.lit(t)), with_versions=False)
        got = newest_as_of_run(spans, i)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect())), i


def small_warehouse(spark, root):
    """Three reviews, one corrected between two full reloads, and a rule on missing amounts."""
    runs = [(1, dt.datetime(2024, 1, 1, 6), "1"), (2, dt.datetime(2024, 1, 2, 6), "0"), (3, dt.datetime(2024, 1, 3, 6), "1")]
    review = (1, 1, 1, dt.date(2023, 1, 1), Decimal(5), None, None, True)
    landed = [(7, *review, None, dt.datetime(2023, 1, 2)), (7, *review, Decimal(3), dt.datetime(2024, 1, 2)),
              (8, *review, None, dt.datetime(2023, 1, 2)), (9, *review, None, dt.datetime(2024, 1, 2))]
    rule = ("R1", "no amount", None, "SELECT CAST(review_id AS STRING) AS object_id, 'no amount' AS message FROM review_facts "
            "WHERE is_reward AND reward_amount IS NULL", "SELECT * FROM review_facts WHERE is_reward", "review", "Active", None, None, None, None)
    for name, rows in {"trigger_runs": runs, "comic_reviews": landed, "dq_rules": [rule], "comic_batches": []}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root
