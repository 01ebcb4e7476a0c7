"""Periodic runs of words inside a text, found by seeds on diagonals and collapsed to one period."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start:long,length:long,period:long>"
ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

# Results leave a worker after so many rows or bytes of text.
SLICE_ROWS = 500
SLICE_BYTES = 8 << 20


def longer_grams(codes: np.ndarray, step: int) -> np.ndarray:
    """Codes of grams that are ``step`` words longer: equal numbers stand for equal grams.

    ``step`` is at most the length of the grams that ``codes`` stand for.
    """
    pairs = codes[:-step] * (codes.max(initial=0) + 1) + codes[step:]
    return np.unique(pairs, return_inverse=True)[1]


def equal_stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The places around ``at`` at which a word equals the one ``lag`` places on."""
    low, high, last = at, at, len(words) - lag
    step = 64
    while low > 0:
        start = max(0, low - step)
        differ = np.flatnonzero(words[start:low] != words[start + lag:low + lag])
        if len(differ):
            low = start + int(differ[-1]) + 1
            break
        low, step = start, step * 2
    step = 64
    while high < last:
        stop = min(last, high + step)
        differ = np.flatnonzero(words[high:stop] != words[high + lag:stop + lag])
        if len(differ):
            high += int(differ[0])
            break
        high, step = stop, step * 2
    return low, high


def periodic_runs(words: np.ndarray, min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """All (start, length, period) of maximal stretches that repeat with their smallest period.

    ``words`` holds a number per word. A run has at least ``min_words`` words and ``min_periods``
    (3 or more) periods.

    A run of period q is a stretch on the diagonal of lag q in which words equal those q places on. It is
    at least k words long, for a k that the two limits guarantee, so the run holds a k-gram that
    comes again q places on. While k is at least q, no equal k-gram lies between the two. Each
    occurrence is therefore only paired with the next one, and longer periods use grams of twice
    the length. A table of how far each lag is covered keeps a run from being extended again.
    Time is about n log n, also for a text that repeats one word.
    """
    size, have, codes = min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1)), 1, words
    runs, covered, shortest = [], {}, 0
    while shortest * min_periods < len(words):
        while have < size:
            step = min(have, size - have)
            if len(codes) <= step:
                return sorted(runs)
            codes, have = longer_grams(codes, step), have + step
            if codes.max() == len(codes) - 1:  # no gram comes twice
                return sorted(runs)
        order = np.argsort(codes, kind="stable")
        again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
        lags = np.zeros(len(codes) + 1, np.int64)
        lags[order[again]] = order[again + 1] - order[again]
        fits = (lags > shortest) & (lags <= size) & (lags != np.roll(lags, 1))
        for at in np.flatnonzero(fits).tolist():
            lag = int(lags[at])
            if at < covered.get(lag, 0):
                continue
            low, covered[lag] = equal_stretch(words, at, lag)
            length = covered[lag] - low + lag
            if length >= max(min_words, min_periods * lag):
                runs.append((low, length, lag))
        shortest, size = size, size * 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with each run cut to its first period, words joined by one space."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def find_word_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Find stretches of words that repeat periodically, as generated or scraped text often does.

    Returns one row per input row: the id, ``n_words``, ``runs`` (array of start, length, period in
    words, by start, then period), ``strongest`` (the run with the most periods, then the first,
    then the shortest period; null without runs) and ``collapsed`` (the text with each run cut to
    its first period, words joined by one space).

    Words are separated by ASCII white space. Null and empty texts have no words and an empty
    ``collapsed``. Repeated rows are judged each, null ids stay, other columns are ignored. Memory
    in a task is a small multiple of its longest text.
    """
    def strength(run: tuple[int, int, int]) -> tuple:
        return -Fraction(run[1], run[2]), run[0], run[2]

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        ids, counts, runs, strongest, texts = zip(*rows)
        return pa.record_batch({
            "id": pa.concat_arrays(ids), "n_words": pa.array(counts, pa.int64()),
            "runs": pa.array(runs, pa.list_(ARROW_RUN)), "strongest": pa.array(strongest, ARROW_RUN),
            "collapsed": pa.array(texts, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
                found = periodic_runs(codes, min_words, min_periods) if len(words) >= min_words else []
                rows.append((batch.column("id").slice(i, 1), len(words), found, min(found, key=strength, default=None),
                             without_repeats(words, found)))
                held += len(rows[-1][-1])
                if len(rows) >= SLICE_ROWS or held >= SLICE_BYTES:
                    yield judged(rows)
                    rows, held = [], 0
        if rows:
            yield judged(rows)

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = (f"id {given.schema['id'].dataType.simpleString()}, n_words long, runs array<{RUN}>, strongest {RUN}, "
              "collapsed binary")
    return given.mapInArrow(run, schema).select(F.col("id").alias(id_col), "n_words", "runs", "strongest",
                                                F.col("collapsed").cast("string").alias("collapsed"))
