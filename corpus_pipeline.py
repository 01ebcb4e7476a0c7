"""From raw documents to training tokens: five stages, each written and read again.

``run(spark, tables_dir)`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import exact_copies, languages, near_copies, queries, source_mixing, tokens
from starfold.llm.storage import keep_ids, key_filter, stored, with_maybe


# A second language nearer than this makes a text's language unclear. Of texts in one language 1 in
# 1,000 or fewer score below it, of texts half in one and half in another a few in 100.
CLEAR_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or two languages about equally near.

    Where no document has a language to learn from, all with letters stay.
    """
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(languages.LETTER))
    verdict = F.struct(F.struct("*").alias("row"), languages.language_of(model, F.col("text")).alias("found"))
    return (docs.select(verdict.alias("judged"))
            .where((F.col("judged.found.lang") != languages.UNDETERMINED) & (F.col("judged.found.score") >= CLEAR_SCORE))
            .select("judged.row.*"))


def with_keys(docs: DataFrame) -> DataFrame:
    """Rows (key, text, row), in which each key stands for one text.

    The key is the id, except where rows may share the id or have none: there it is drawn from id
    and text, and above any usual id, so that documents with an id of their own come first.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    unclear = stored(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL"), "unclear-ids")
    key = F.col("doc_id")
    if not unclear.isEmpty():
        rows = with_maybe(rows, stored(key_filter(unclear, "doc_id"), "unclear-filter"), "unclear", "doc_id")
        drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
        key = F.when(F.col("unclear"), drawn).otherwise(key)
    return rows.select(key.alias("key"), "text", "row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal text; different texts under one id all stay."""
    rows = with_keys(docs)
    kept = stored(exact_copies.mark_exact_copies(rows, "key").where("kept").groupBy("key").count(), "kept")
    single = keep_ids(rows.select("key", "row"), kept.select("key"), "key")
    return (single if kept.where("count > 1").isEmpty() else single.dropDuplicates(["key"])).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate class."""
    rows = with_keys(docs)
    classes = near_copies.near_copy_groups(rows, id_col="key")
    return keep_ids(rows.select("key", "row"), classes.where("key = class_id").select("key"), "key").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their weights."""
    rows = with_keys(docs)
    weights = source_mixing.cyclic_weights(docs, queries.MIX_WEIGHTS)
    mixed = source_mixing.mix_sources(rows.select("key", "text", "row.source"), weights, queries.MIX_SHARE, id_col="key")
    return source_mixing.repeat_documents(rows.select("key", "row"), mixed, "key").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return tokens.encode_documents(docs, tokens.share_ranks(spark, queries.rank_file()))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids (doc_id, n_tokens, token_ids) of the cleaned and mixed documents."""
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
