from collections import defaultdict

import numpy as np
import pytest

from starfold.llm import near_copies
from starfold.llm.components import connected_components
from starfold.llm.near_copies import near_copy_groups
from starfold.llm.signatures import Signer, choose_bands

from .conftest import invented_text


def brute_force(rows, threshold=0.8):
    """Classes and link counts from all pairs."""
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(list)
    for doc, grams in sets.items():
        for gram in grams:
            holders[gram].append(doc)
    root, links = {doc: doc for doc in sets}, dict.fromkeys(sets, 0)

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for doc, grams in sets.items():
        for other in {o for gram in grams for o in holders[gram]} - {doc}:
            shared = len(grams & sets[other])
            if shared >= threshold * (len(grams) + len(sets[other]) - shared):
                links[doc] += 1
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return sorted((doc, find(doc), links[doc]) for doc in sets)


def test_equals_brute_force(spark, sf001, odd_documents):
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_documents):
        got = sorted(map(tuple, near_copy_groups(docs).collect()))
        assert got == brute_force((r.doc_id, r.text) for r in docs.collect())


def test_large_group_in_blocks(spark, monkeypatch):
    """A family of near copies that takes several blocks keeps every link."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 15)
    base = invented_text(5, 120).split()
    rows = [(i, " ".join([*base[:i], f"changed{i}", *base[i + 1:]])) for i in range(60)]
    rows += [(100 + i, invented_text(100 + i, 50)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copy_groups(docs).collect())) == brute_force(rows)


def test_common_template_is_not_compared(spark, monkeypatch):
    """Of pages that share half their words, only the near copies among them reach the comparison of texts."""
    template, groups = invented_text(8, 60), []
    rows = [(i, f"{template} {invented_text(1000 + i, 40)}") for i in range(400)]
    rows += [(1000 + i, f"{rows[i][1]} more") for i in range(3)]
    verify = near_copies.verify_groups
    monkeypatch.setattr(near_copies, "verify_groups", lambda texts, sets, found, *rest: (
        groups.append(found.count()), verify(texts, sets, found, *rest))[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copy_groups(docs).collect())) == brute_force(rows)
    assert groups == [6]


def test_bands_reach_recall():
    """Share of set pairs at the threshold that meet in a band."""
    draw, bands = np.random.default_rng(3), choose_bands(0.8, 0.99)
    signer, met = Signer(bands, 8), 0
    for _ in range(300):
        grams = draw.integers(0, 1 << 63, 100, np.uint64)
        keys = [signer.band_keys(signer.minima(part)) for part in (grams[:90], grams[10:])]
        met += bool((keys[0] == keys[1]).any())
    assert met >= 290


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(40)], [(5, 5), (9, 3), (3, 7), (20, 21)]])
def test_components(spark, links):
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    if len(links) == 40:
        assert got == dict.fromkeys(range(41), 0)
    else:
        assert got == {3: 3, 7: 3, 9: 3, 20: 20, 21: 20}


def test_empty_table(odd_documents):
    assert near_copy_groups(odd_documents.limit(0)).count() == 0
