import string
from collections import defaultdict

import numpy as np
import pytest

from starfold.llm import packed_minhash, signatures
from starfold.llm.packed_minhash import near_duplicate_components
from starfold.llm.signatures import Signer, differing, estimated_similarity, unpacked

from .conftest import invented_text

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows):
    """Components from all pairs that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for doc, text in rows:
        words = (text or "").translate(LOWER).encode().split()
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    for doc, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(doc)
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for doc, shingles in sets.items():
        for other in {o for shingle in shingles for o in holders[shingle]} - {doc}:
            shared = len(shingles & sets[other])
            if 100 * shared >= 80 * (len(shingles) + len(sets[other]) - shared):
                low, high = sorted((find(doc), find(other)))
                root[high] = low
    return sorted((doc, len(sets[doc]), find(doc), find(doc) == doc) for doc in sets)


def test_equals_brute_force(spark, sf001, odd_documents):
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_documents):
        assert sorted(map(tuple, near_duplicate_components(docs).collect())) == brute_force((r.doc_id, r.text) for r in docs.collect())


def test_groups_in_several_blocks(spark, monkeypatch):
    """A page with many edited copies, which are linked through it alone, and a chain of edits."""
    monkeypatch.setattr(signatures, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(packed_minhash, "BLOCK_TEXTS", 6)
    page, chain = invented_text(5, 120).split(), invented_text(6, 200).split()
    rows = [(1000, " ".join(page))]
    for i in range(40):
        words = list(page)
        words[3 * i % 117], words[(3 * i + 50) % 117] = f"changed{i}", f"edited{i}"
        rows.append((i + 1, " ".join(words).upper() if i % 2 else " ".join(words)))
    for i in range(20):
        chain[9 * i + 3] = f"step{i}"
        rows.append((100 + i, " ".join(chain)))
    rows += [(200 + i, invented_text(100 + i, 50)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_components(docs).collect())) == brute_force(rows)


def test_common_template_forms_no_group(spark):
    """Pages that share half their words are sorted out by their signatures."""
    template = invented_text(8, 60)
    docs = spark.createDataFrame([(i, f"{template} {invented_text(1000 + i, 40)}") for i in range(300)], "doc_id long, text string")
    sketches = signatures.sketch(docs.toDF("id", "text"), 4, 38, 8)
    assert signatures.similar_signatures(sketches, signatures.most_differences(0.8, 304)).count() == 0


@pytest.mark.parametrize("shared", [0, 50, 80, 95])
def test_estimates_similarity(shared):
    draw, signer, found = np.random.default_rng(9), Signer(38, 8), []
    for _ in range(100):
        hashes = draw.integers(0, 1 << 63, 200 - shared, np.uint64)
        pair = unpacked([signer.packed(signer.minima(part)) for part in (hashes[:100], hashes[-100:])])
        found.append(float(estimated_similarity(differing(pair[0], pair[1]), signer.hashes)))
    assert abs(np.mean(found) - shared / (200 - shared)) < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (5, "a b c d e"), (5, "a b c d e"), (7, "A B c D e"), (8, "x y"), (9, "x y"),
                                  (10, None), (11, "")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_components(docs).collect())) == [
        (5, 2, 5, True), (7, 2, 5, False), (8, 1, 8, True), (9, 1, 8, False), (10, 0, 10, True), (11, 0, 11, True)]
    assert near_duplicate_components(docs.limit(0)).count() == 0
