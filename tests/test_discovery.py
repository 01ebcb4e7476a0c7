import random

import pytest
from starfold.plans import review_jobs


def test_reviews_in_buckets_are_not_shuffled(spark, sf0001):
    newest = review_jobs.review_bucket_upsert(spark, sf0001, buckets=8)
    assert newest.count() == review_jobs.latest(spark, sf0001).count()
    assert "Exchange" not in newest._jdf.queryExecution().executedPlan().toString()
