"""Corpus queries over a folder of tables, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import (exact_copies, languages, main_text, near_copies, packed_minhash, payloads, revisions, source_mixing,
                          token_packing, tokens, vector_search, whitening, word_runs)

MIX_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Embeddings are whitened as whole numbers above zero.
WHITENING_OFFSET = 1_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix of 1.5 times the corpus, no source more than twice."""
    docs = documents(spark, tables_dir)
    return source_mixing.mix_sources(docs, source_mixing.cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE,
                                     max_epochs=2.0).drop("source")


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids, ready for training."""
    encoded = tokens.encode_documents(documents(spark, tables_dir), tokens.share_ranks(spark, rank_file()))
    return token_packing.pack_tokens(encoded, length=2048)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by exact integer inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long"), vector_search.whole_components(F.col("embedding")).alias("vector"))
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    ranks = tokens.share_ranks(spark, rank_file())
    encoded = tokens.encode_documents(documents(spark, tables_dir), ranks)
    decoded = encoded.withColumn("decoded", tokens.token_bytes(ranks, F.col("token_ids")))
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    weights = main_text.fit_text_classifier(pages)
    return main_text.extract_main_text(pages, weights, keep=["url"]).select("page_id", "url", "text", "n_chars")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copies.mark_exact_copies(documents(spark, tables_dir), hash_every_row=True)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit_languages(docs.where(~held_out))
    return (languages.identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_copies.near_copy_groups(documents(spark, tables_dir))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: their number, the strongest, and digests of all runs
    and of the text without the repeats."""
    found = word_runs.find_word_runs(docs)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, in steps of a 64th."""
    steps = F.transform(vector_search.whole_components(F.col("embedding"), 64), lambda x: x + WHITENING_OFFSET)
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", steps.alias("vector"))
    fit = whitening.fit_whitening(vectors, components=16)
    return whitening.whiten_vectors(vectors, fit).select(
        "vec_id", "component", F.lit(fit.rows).cast("long").alias("n"), F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", "explained", F.lit(fit.identity_error).cast("double").alias("identity_error"))


def packed_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by word 4-grams that ignore the case of A to Z."""
    return packed_minhash.near_duplicate_components(documents(spark, tables_dir))


def response_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded body of every stored web response, or why there is none."""
    return payloads.restore_bodies(spark.read.parquet(f"{tables_dir}/response_records.parquet"))


def revision_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full text of every document revision."""
    return revisions.rebuild_texts(spark.read.parquet(f"{tables_dir}/document_revisions.parquet"))
