"""Full texts of document revisions that were stored as edits of the revision before."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.storage import stored


def apply_edits(text: str, edits: list[dict] | None) -> str | None:
    """Apply edits (start, removed, inserted) in order; None if there is no list or one reaches beyond the text."""
    if edits is None:
        return None
    for edit in edits:
        start, stop = edit["start"], edit["start"] + edit["removed"]
        if stop > len(text):
            return None
        text = text[:start] + edit["inserted"] + text[stop:]
    return text


def with_origins(revisions: DataFrame) -> DataFrame:
    """Rows (revision_id, origin, depth): the nearest full text that a revision goes back to, in ``depth`` steps.

    Each round doubles how far back every revision has looked, so a chain of n takes log n rounds. Revisions that
    lead to no full text, in a circle or to a missing one, have no row.
    """
    full = revisions.where("text IS NOT NULL").select(
        "revision_id", F.col("revision_id").alias("origin"), F.lit(0).alias("depth"), F.lit(True).alias("found"))
    parents = revisions.select(F.col("revision_id").alias("origin"), F.col("doc_id").alias("parent_doc"),
                               F.col("text").isNotNull().alias("found"))
    steps = (revisions.where("text IS NULL").select("revision_id", "doc_id", F.col("parent_id").alias("origin"))
             .join(parents, "origin").where("doc_id = parent_doc").select("revision_id", "origin", F.lit(1).alias("depth"), "found"))
    steps = stored(steps, "revision-steps")
    for _ in range(math.ceil(math.log2(steps.count() + 1)) + 1):
        if steps.where("NOT found").isEmpty():
            break
        further = steps.toDF("origin", "next", "more", "next_found")
        moved = (steps.where("NOT found").join(further, "origin").withColumn("depth", F.col("depth") + F.col("more"))
                 .select("revision_id", "next", "depth", "next_found").toDF(*steps.columns))
        steps = stored(steps.where("found").unionByName(moved), "revision-steps")
    return full.unionByName(steps.where("found")).drop("found")


def rebuild_texts(revisions: DataFrame) -> DataFrame:
    """The full text of every revision.

    ``revisions`` has revision_id (unique), doc_id, parent_id, text and edits, an array of start, removed and inserted in
    characters. A stored text counts as it is; otherwise the edits change the text of the parent. Returns revision_id,
    doc_id, ``full_text`` and ``problem``: ``no_parent`` where the parent is missing, of another document or without a
    full text, ``bad_edit`` where an edit is incomplete or reaches beyond the text, else null.

    Revisions are dealt out by the full text they go back to and read in order of their distance, so a task
    holds the texts of two generations at a time.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, before, now = (None, None), {}, {}
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if (row.origin, row.depth) != place:
                    before, now = now if row.origin == place[0] else {}, {}
                    place = (row.origin, row.depth)
                text, problem = row.text, None
                if row.depth:
                    parent = before.get(row.parent_id)
                    text = None if parent is None else apply_edits(parent, None if row.edits is None else list(row.edits))
                    problem = "no_parent" if parent is None else "bad_edit" if text is None else None
                now[row.revision_id] = text
                rows.append((row.revision_id, row.doc_id, text, problem))
            yield pd.DataFrame(rows, columns=["revision_id", "doc_id", "full_text", "problem"])

    whole = F.forall("edits", lambda e: F.coalesce(
        (e["start"] >= 0) & (e["removed"] >= 0) & e["inserted"].isNotNull(), F.lit(False)))
    origins = stored(with_origins(revisions), "revision-origins")
    ordered = (revisions.join(origins, "revision_id")
               .select("revision_id", "doc_id", F.coalesce("parent_id", F.lit(-1)).alias("parent_id"), "origin", "depth", "text",
                       F.when(whole, F.col("edits")).alias("edits"))
               .repartition("origin").sortWithinPartitions("origin", "depth"))
    lost = revisions.join(origins, "revision_id", "left_anti").select(
        "revision_id", "doc_id", F.lit(None).cast("string").alias("full_text"), F.lit("no_parent").alias("problem"))
    return ordered.mapInPandas(follow, "revision_id long, doc_id long, full_text string, problem string").unionByName(lost)
