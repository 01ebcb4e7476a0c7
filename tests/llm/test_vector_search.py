import math
import random

from pyspark.sql import functions as F

from starfold.llm import vector_search
from starfold.llm.vector_search import nearest_vectors, whole_components


def brute_force(vectors, k):
    rows = []
    for query, own in vectors.items():
        if query % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors.items() if i != query)
            rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(rows)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    draw = random.Random(2)
    vectors = {i: [draw.randint(-9, 9) * draw.choice([1, 1, 20]) for _ in range(6)] for i in range(300)}
    vectors |= {i: [1, 2, 3, 4, 5, 6] for i in range(300, 340)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = nearest_vectors(df, df.where("vec_id % 5 = 0"), k=4)
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, 4)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]),
            (10, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", whole_components(F.col("embedding")).alias("vector"))
    assert df.where("vec_id = 0").first().vector == [128, -1]
    got = sorted(map(tuple, nearest_vectors(df, df.where("vec_id % 10 = 0"), k=5).collect()))
    assert got == [(0, 1, 1, 32512), (0, 2, 10, 32512), (10, 1, 1, 131072), (10, 2, 0, 32512)]
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [9, 0]), (1, [9, 0]), (1, [7, 0]), (2, [8, 0]), (3, [6, 0]), (4, [5, 0]),
            (5, [0, 3]), (5, [2, 0]), (5, [1, 1, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, nearest_vectors(df, df.where("vec_id % 5 = 0"), k=3).collect()))
    assert got == [(0, 1, 1, 9), (0, 2, 2, 8), (0, 3, 3, 6), (5, 1, 1, 18), (5, 2, 2, 16), (5, 3, 3, 12)]
