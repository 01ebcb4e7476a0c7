from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import invented_text


def test_stages_keep_columns_and_clean_documents(spark, odd_documents):
    docs, left = odd_documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, None)
        assert docs.schema == odd_documents.schema
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left[0] == [1, 2, 3, 7, 8, 9, 10, 12, 12, 13]
    assert left[1] == [2, 7, 8, 9, 10, 12, 13]
    assert left[2] == [2, 7, 8, 12, 13]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, None)
    assert encoded.count() == len(left[3])


def test_documents_that_share_or_lack_an_id_stay(spark):
    """Made-up documents; the text of the last three is there already, word for word or nearly."""
    texts = [invented_text(seed, 100) for seed in range(20, 26)]
    rows = [*zip([1, 2, 2, None, None, 3], texts), (2, texts[0]), (None, texts[3]), (None, texts[5] + " changed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, None)
    assert sorted((r.text, r.doc_id) for r in docs.collect()) == sorted(zip(texts, [1, 2, 2, None, None, 3]))


def test_documents_without_language_labels_stay(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, None)
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [1, 2, 3, 7, 8, 9, 10, 12, 12, 13]


def test_texts_between_two_languages_are_dropped(spark):
    """Made-up texts of two invented languages, and one with as much of both."""
    one, two = "kalo mita suro ", "bewy fhox gqud "
    docs = spark.createDataFrame([(1, one * 9, "a"), (2, two * 9, "b"), (3, (one + two) * 3, None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, None).collect()) == [1, 2]


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "n_tokens", "token_ids"]
