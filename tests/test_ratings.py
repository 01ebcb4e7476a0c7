"""Adjusted ratings against the same least-squares problem solved as one dense matrix."""

import numpy as np
import pytest

from starfold.operators.ratings import adjusted_ratings
from starfold.plans import review_jobs


def solve(rows, penalty):
    rows = [(c, r, float(y)) for c, r, y in rows if y is not None]
    comics, people = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = sum(r[2] for r in rows) / len(rows)
    a, b = penalty * np.eye(len(comics) + len(people)), np.zeros(len(comics) + len(people))
    at = {("c", c): i for i, c in enumerate(comics)} | {("p", p): len(comics) + i for i, p in enumerate(people)}
    for comic, person, rate in rows:
        i, j = at["c", comic], at["p", person]
        a[[i, j, i, j], [i, j, j, i]] += 1
        b[[i, j]] += rate - mean
    effects = np.linalg.solve(a, b)
    return {c: mean + effects[at["c", c]] for c in comics}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ratings_equal_dense_solution(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    got = {r.comic_num: r for r in review_jobs.reviewer_adjusted_ratings(spark, root).collect()}
    rows = review_jobs.latest(spark, root).select("comic_num", "reviewer_id", "reviewer_rate").collect()
    want = solve(rows, 10.0)
    assert got.keys() == want.keys()
    assert max(abs(got[c].adjusted_rating - want[c]) for c in want) < 1e-5
    for comic in list(want)[:50]:
        own = [float(r.reviewer_rate) for r in rows if r.comic_num == comic and r.reviewer_rate is not None]
        assert got[comic].rated == len(own) and got[comic].avg_rating == pytest.approx(sum(own) / len(own))


def test_harsh_reviewer_does_not_sink_a_comic(spark, scratch):
    """Comics 1 and 2 get the same ratings from fair reviewers; a harsh one rates only comic 2."""
    rows = [(c, p, 8.0) for c in (1, 2) for p in range(10, 30)] + [(c, 99, 1.0) for c in range(2, 40)]
    rows += [(c, p, 8.0) for c in range(3, 40) for p in range(10, 14)] + [(1, 10, None), (50, 10, None)]
    df = spark.createDataFrame(rows, "comic_num long, reviewer_id long, reviewer_rate double")
    got = {r.comic_num: r for r in adjusted_ratings(df, scratch, penalty=1.0).collect()}
    assert 50 not in got
    assert got[1].adjusted_rating - got[2].adjusted_rating < (got[1].avg_rating - got[2].avg_rating) / 2
    want = solve(rows, 1.0)
    assert max(abs(got[c].adjusted_rating - want[c]) for c in want) < 1e-5


def test_no_ratings(spark, scratch):
    empty = spark.createDataFrame([], "comic_num long, reviewer_id long, reviewer_rate decimal(4,2)")
    assert adjusted_ratings(empty, scratch).collect() == []
    with pytest.raises(ValueError):
        adjusted_ratings(empty, scratch, penalty=0)
