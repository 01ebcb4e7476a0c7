"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.storage import key_filter, stored, with_maybe

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 200,
                      hash_every_row: bool = False) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns one row per input row: the id, ``keep_id`` (the copy with the most characters,
    then the smallest id), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are first compared by length without white space, those sharing a length by the
    hash of a prefix, and only those sharing both are hashed in full. Single texts therefore
    have no ``text_sha256`` unless ``hash_every_row`` asks for it. Texts never shuffle; groups
    are counted with map-side sums, and the rows of a very large group are joined to their
    one-row summary, a join that adaptive execution can split.

    A null text counts as empty, and empty texts are copies of each other. Rows repeated under
    one id are counted each and share its verdict. Other columns are ignored.
    """
    squeezed = docs.select(
        F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
        F.regexp_replace(F.coalesce(text_col, F.lit("")), WHITE_SPACE, "").alias("body"))
    outlined = squeezed.withColumns({"body_length": F.length("body"),
                                     "prefix_hash": F.xxhash64(F.left("body", F.lit(prefix_chars)))})

    outlines = stored(outlined.select("body_length", "prefix_hash"), "outlines")
    shared_lengths = stored(key_filter(outlines.groupBy("body_length").count().where("count > 1"), "body_length"), "shared-lengths")
    shared_prefixes = (with_maybe(outlines, shared_lengths, "shared", "body_length").where("shared")
                       .groupBy("body_length", "prefix_hash").count().where("count > 1"))

    suspects = stored(key_filter(shared_prefixes, "body_length", "prefix_hash"), "suspects")
    checked = with_maybe(outlined, suspects, "suspect", "body_length", "prefix_hash")
    full_hash = F.sha2("body", 256)
    hashed = stored(checked.select(
        "id", "n_chars", "suspect",
        (full_hash if hash_every_row else F.when(F.col("suspect"), full_hash)).alias("text_sha256")), "hashed")

    groups = (hashed.where("suspect").groupBy("text_sha256")
              .agg(F.min(F.struct(-F.col("n_chars"), "id")).alias("best"), F.count("*").alias("group_size"))
              .select("text_sha256", F.col("best.id").alias("keep_id"), "group_size"))
    grouped = hashed.where("suspect").join(groups, "text_sha256")
    single = hashed.where("NOT suspect").withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    return grouped.unionByName(single).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
