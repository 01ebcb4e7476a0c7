import random

import numpy as np
import pytest

from starfold.llm.queries import repetition_digests
from starfold.llm.word_runs import find_word_runs, periodic_runs


def brute_force(words, min_words, min_periods):
    """Runs from every lag and every place."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            run = words[start:stop + period]
            primitive = not any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(min_words, min_periods * period) and stop > start and primitive:
                found.append((start, len(run), period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(24, 3), (5, 3), (10, 4)])
def test_equals_brute_force(limits):
    draw, total = random.Random(4), 0
    for _ in range(400):
        words = []
        while len(words) < draw.choice([30, 90, 200]):
            loop = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.choice([1, 2, 5, 8, 9, 17, 33]))]
            words += (loop * draw.randint(1, 14))[:draw.randint(1, 150)]
        expected = brute_force(words, *limits)
        assert periodic_runs(np.array(words), *limits) == expected
        total += len(expected)
    assert total > 300


def test_long_texts_take_little_time():
    """One word, and a long loop, a million words each."""
    assert periodic_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    assert periodic_runs(np.arange(1_000_000) % 100_003) == [(0, 1_000_000, 100_003)]


def test_collapses_runs(spark):
    text = "start " + "a  b\tc " * 10 + "x " * 30 + "end"
    docs = spark.createDataFrame([(1, text, 0, 0), (1, text, 0, 0), (None, "a b", 0, 0), (2, None, 0, 0), (3, " \n", 0, 0)],
                                 "doc_id long, text string, id long, runs int")
    rows = sorted(map(tuple, find_word_runs(docs).collect()), key=str)
    runs = [(1, 30, 3), (31, 30, 1)]
    assert rows == sorted([(1, 62, runs, (31, 30, 1), "start a b c x end")] * 2
                          + [(None, 2, [], None, "a b"), (2, 0, [], None, ""), (3, 0, [], None, "")], key=str)
    assert find_word_runs(docs.limit(0)).count() == 0


def test_digests_of_odd_documents(spark, odd_documents):
    rows = repetition_digests(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert {r.doc_id for r in rows if r.collapsed_sha256 == nothing} == {4, 5, 6}
    assert all(r.runs_sha256 == nothing and r.start is None for r in rows if r.n_runs == 0)
