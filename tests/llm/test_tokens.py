import os
import random

import numpy as np
import pytest

from starfold.llm.queries import rank_file
from starfold.llm.token_packing import best_fit_decreasing, pack_tokens
from starfold.llm.token_recount import CountTree, PreTokenCounter, apply_edit, count_trees, recount_edited
from starfold.llm.tokens import encode_documents, encode_text, encoding_of, pieces, share_ranks, token_bytes

from .conftest import invented_text


@pytest.fixture(scope="module")
def encoding():
    with open(rank_file(), "rb") as lines:
        return encoding_of(lines.read())


# Made-up fragments with white space, contractions and symbols that split differently in context.
FRAGMENTS = ["a", "word", " ", "  ", "\n", "\n\n ", "\t", "'s", "'", "12", "!?", "é", "漢字", "🙂", " ", "\u0085", "\x1c", ".", " x"]


def random_text(draw, parts):
    return "".join(draw.choice(FRAGMENTS) for _ in range(parts))


def test_pieces_leave_ids_unchanged(encoding):
    draw = random.Random(4)
    for _ in range(300):
        text = random_text(draw, 200)
        ids = [i for piece in pieces(text, 7) for i in encoding.encode_ordinary(piece)]
        assert "".join(pieces(text, 7)) == text
        assert ids == encoding.encode_ordinary(text)


def test_round_trip(spark, odd_documents, encoding):
    ranks = share_ranks(spark, rank_file())
    encoded = encode_documents(odd_documents, ranks)
    rows = encoded.withColumn("back", token_bytes(ranks, encoded.token_ids)).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert bytes(r.back).decode() == texts[r.doc_id]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == encoding.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(r.token_ids) // 4
    assert encode_documents(odd_documents.limit(0), ranks).count() == 0


def test_best_fit_matches_plain_search():
    draw = random.Random(8)
    for _ in range(50):
        lengths = np.array([draw.randint(1, 30) for _ in range(40)])
        rows, free = [], []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [f for f in free if f >= lengths[i]]
            if fits:
                free[free.index(min(fits))] -= lengths[i]
            else:
                free.append(30 - lengths[i])
        rows = best_fit_decreasing(lengths, 30)
        assert sorted(30 - lengths[row].sum() for row in rows) == sorted(free)
        assert sorted(i for row in rows for i in row) == list(range(40))


def test_packed_rows_restore_documents(spark, odd_documents):
    docs = odd_documents.dropDuplicates(["doc_id"])
    encoded = encode_documents(docs, share_ranks(spark, rank_file()))
    restored = {}
    for r in pack_tokens(encoded, length=64, pad_id=7, group_tokens=1000).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == 64 and (ids[r.cu_seqlens[-1]:] == 7).all()
        assert r.position_resets == [x for x in r.cu_seqlens if x < 64]
        for doc, offset, start, stop in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            restored.setdefault(doc, {})[offset] = ids[start:stop].tobytes()
    expected = {r.doc_id: bytes(r.token_ids) for r in encoded.collect() if r.n_tokens}
    assert {doc: b"".join(parts[k] for k in sorted(parts)) for doc, parts in restored.items()} == expected


def test_documents_without_id_are_packed(spark):
    rows = [(None, b"\1\0\0\0"), ((1 << 60) + 1, b"\2\0\0\0\3\0\0\0"), (None, None)]
    packed = pack_tokens(spark.createDataFrame(rows, "doc_id long, token_ids binary").coalesce(1), length=8).collect()
    assert [(r.doc_ids, r.cu_seqlens) for r in packed] == [([(1 << 60) + 1, None], [0, 2, 3])]


def test_edits_keep_counts_exact(encoding):
    draw, counter = random.Random(6), PreTokenCounter(encoding)
    for _ in range(200):
        text = random_text(draw, draw.choice([0, 1, 5, 80]))
        tree = CountTree(counter.leaves(text))
        for _ in range(8):
            start = draw.randint(0, len(text) + 2)
            stop, insert = start + draw.choice([0, 1, 9, 500]), random_text(draw, draw.choice([0, 1, 4]))
            wanted = text[:start] + insert + text[max(start, stop):]
            text, _ = apply_edit(tree, counter, text, start, stop, insert)
            assert text == wanted
            assert tree.tokens == len(encoding.encode_ordinary(text))
            tree = CountTree(tree.leaves())


def test_small_edit_encodes_little(encoding):
    counter, text = PreTokenCounter(encoding), invented_text(3, 5000)
    _, encoded = apply_edit(CountTree(counter.leaves(text)), counter, text, 9000, 9003, "new")
    assert encoded < 40


def test_recount_of_odd_rows(spark, odd_documents, encoding):
    ranks = share_ranks(spark, rank_file())
    docs = odd_documents.selectExpr(
        "*", "IF(doc_id = 1, NULL, array(named_struct('start', 3, 'stop', 5, 'insert', 'xyz'), NULL)) AS edits")
    rows = recount_edited(docs.withColumn("tree", count_trees(ranks, docs.text)), ranks).collect()
    counts = recount_edited(docs, ranks, tree_col=None, with_texts=False).collect()
    assert sorted(map(tuple, counts)) == sorted(tuple(r)[:4] for r in rows)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        before = texts[r.doc_id]
        assert r.text == (before if r.doc_id == 1 else before[:3] + "xyz" + before[5:])
        assert (r.tokens_before, r.tokens_after) == tuple(len(encode_text(encoding, t)) for t in (before, r.text))


def test_rank_file_follows_environment():
    assert rank_file().startswith(os.environ["TOKENIZER_DIR"])
