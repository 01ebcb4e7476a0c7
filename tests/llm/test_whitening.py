import numpy as np
import pytest

from starfold.llm.whitening import fit_whitening, whiten_vectors


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], 0, 0) for i, v in rows],
                                 "vec_id long, vector array<long>, component int, id int")


def direct(distinct, count):
    """Components from the eigenvectors of the whole covariance."""
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    return centred.mean(axis=0), values[::-1][:count], axes[:, ::-1][:, :count], values.sum()


@pytest.mark.parametrize("dependent", [False, True])
def test_equals_eigenvectors(spark, dependent):
    """Also for columns that depend on each other, far from zero and with repeated rows."""
    draw = np.random.default_rng(5)
    numbers = np.floor(draw.normal(size=(300, 6)) * [900, 300, 100, 30, 9, 3]).astype(np.int64) + 1_000_000
    if dependent:
        numbers[:, 4], numbers[:, 5] = numbers[:, 0] + numbers[:, 1], 7
    numbers[200:] = numbers[3]
    distinct = np.unique(numbers, axis=0)
    vectors = table(spark, list(enumerate(numbers)) + [(None, numbers[0]), (900, None), (901, [1, 2])])
    fit = fit_whitening(vectors, components=5)
    rank = 4 if dependent else 5
    _, values, axes, total = direct(distinct.astype(float), rank)
    assert fit.rows == len(distinct) and len(fit.explained) == rank and fit.identity_error < 1e-10
    assert np.allclose(fit.explained, values / total, rtol=1e-9)

    rows = whiten_vectors(vectors, fit).orderBy("vec_id", "component").toPandas()
    assert len(rows) == 301 * rank
    got = rows["whitened"].to_numpy()[rank:].reshape(300, rank)
    expected = (numbers - distinct.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-7)
    away = len(distinct) * numbers - distinct.sum(axis=0)
    assert rows["deviation"][rank::rank].astype(int).tolist() == (away ** 2).sum(axis=1).tolist()


def test_sums_beyond_64_bits_are_exact(spark):
    vectors = table(spark, [(1, [0, 0]), (2, [2 ** 33, 1]), (3, [5, 2 ** 34])])
    rows = whiten_vectors(vectors, fit_whitening(vectors)).where("component = 1").orderBy("vec_id").collect()
    sums = [2 ** 33 + 5, 2 ** 34 + 1]
    assert int(rows[0].deviation) == sums[0] ** 2 + sums[1] ** 2


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [3, 4]), (2, [3, 4])]])
def test_nothing_varies(spark, rows):
    vectors = table(spark, rows)
    assert whiten_vectors(vectors, fit_whitening(vectors)).count() == 0
