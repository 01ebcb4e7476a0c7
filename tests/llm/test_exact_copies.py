import hashlib
import re
from collections import defaultdict

from starfold.llm.exact_copies import mark_exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(body.encode()).hexdigest()].append((-len(text or ""), doc))
    return sorted((doc, min(members)[1], len(members), doc == min(members)[1], digest)
                  for digest, members in groups.items() for _, doc in members)


def test_equals_brute_force(spark, sf0001, odd_documents):
    for docs in (spark.read.parquet(f"{sf0001}/documents.parquet"), odd_documents):
        got = mark_exact_copies(docs, hash_every_row=True).collect()
        assert sorted(map(tuple, got)) == expected((r.doc_id, r.text) for r in docs.collect())


def test_equal_prefixes_and_lengths_do_not_suffice(spark):
    start = "x" * 300
    docs = spark.createDataFrame([(1, start + "a"), (2, start + "b"), (3, start + " a"), (4, "short")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in mark_exact_copies(docs).collect()}
    assert [got[i].keep_id for i in (1, 2, 3, 4)] == [3, 2, 3, 4]
    assert got[4].text_sha256 is None


def test_empty_table(odd_documents):
    assert mark_exact_copies(odd_documents.limit(0)).count() == 0
