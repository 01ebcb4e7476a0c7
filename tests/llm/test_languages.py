import numpy as np
from pyspark.sql import functions as F

from starfold.llm import languages
from starfold.llm.languages import codewords, fit_languages, identify_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    judged = identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in judged)


def test_odd_rows(odd_documents):
    got = {r.doc_id: r for r in identify_languages(odd_documents, fit_languages(odd_documents)).collect()}
    assert len(got) == 13
    assert all(got[i].lang_pred == "und" and got[i].ambiguous for i in (4, 5, 6, 11))
    assert got[7].lang_pred in ("en", "fr")


def test_one_and_no_language(odd_documents):
    one = fit_languages(odd_documents.where("lang = 'en'"))
    assert {r.lang_pred for r in identify_languages(odd_documents, one).collect()} == {"en", "und"}
    none = odd_documents.limit(0)
    assert {r.lang_pred for r in identify_languages(odd_documents, fit_languages(none)).collect()} == {"und"}
    assert identify_languages(none, one).count() == 0


def test_codewords_differ():
    for classes in (2, 4, 6, 9, 30):
        code = codewords(classes).astype(int)
        differing = (code.shape[1] - code @ code.T) // 2
        assert (differing + np.eye(classes, dtype=int) * 99).min() >= (1 if classes == 2 else 2)
        assert (abs(code.sum(axis=0)) < classes).all()


def test_long_text_in_slices(spark, sf001, monkeypatch):
    """A text summed in many slices has the losses of one summed at once."""
    model = fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    text = "the words of a long text, und noch einige mehr " * 200
    whole = model.losses(text)
    monkeypatch.setattr(languages, "SLICE", 100)
    np.testing.assert_allclose(model.losses(text), whole, rtol=1e-4)
    assert len(model.losses("")) == len(whole)
