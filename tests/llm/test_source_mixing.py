import pytest

from starfold.llm.source_mixing import cyclic_weights, fill_targets, mix_sources, repeat_documents


def water_fill(sizes, weights, budget, epochs):
    """Targets by bisection on the water level."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(epochs * s, w * level) for s, w in zip(sizes, weights))
        low, high = (level, high) if total < budget else (low, level)
    return [min(epochs * s, w * low) for s, w in zip(sizes, weights)]


@pytest.mark.parametrize("budget", [10.0, 900.0, 1500.0, 2220.0])
def test_targets_equal_bisection(spark, budget):
    sizes, weights = [1000, 100, 10, 0], [1.0, 5.0, 2.0, 1.0]
    sources = spark.createDataFrame(list(zip("abcd", sizes, weights)), "source string, source_size long, weight double")
    got = [r.target for r in fill_targets(sources, budget, 2.0).orderBy("source").collect()]
    assert got == pytest.approx(water_fill(sizes, weights, budget, 2.0), abs=1e-6)


def test_mix_meets_targets_and_reruns_agree(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = [mix_sources(docs, cyclic_weights(docs, [3, 1, 2]), 1.5) for _ in range(2)]
    rows = mixed[0].collect()
    assert sorted(rows) == sorted(mixed[1].collect())
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
    largest = max(r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_odd_rows(odd_documents):
    weights = cyclic_weights(odd_documents, [1.0, 2.0])
    assert [(r.source, r.weight) for r in weights.orderBy(weights.source.asc_nulls_last()).collect()] == [
        ("a", 1.0), ("b", 2.0), ("c", 1.0), ("é", 2.0), (None, 1.0)]
    mixed = mix_sources(odd_documents, weights, 1.0)
    assert mixed.count() == odd_documents.count()
    repeated = repeat_documents(odd_documents, mixed)
    assert repeated.columns == odd_documents.columns
    times = {r.doc_id: r.repeats for r in mixed.collect()}
    rows = [r.doc_id for r in repeated.collect()]
    assert all(rows.count(doc) == n * (2 if doc == 12 else 1) for doc, n in times.items())


def test_empty_table(odd_documents):
    none = odd_documents.limit(0)
    assert mix_sources(none, cyclic_weights(none, [1.0]), 1.5).count() == 0
