"""Near-duplicate join: n-gram Jaccard similarity with MinHash banding and full verification."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.components import connected_components
from starfold.llm.signatures import choose_bands, gram_hashes, most_differences, similar_signatures, sketch
from starfold.llm.storage import key_filter, stored, with_maybe

# Texts of one group of candidates are compared in blocks of at most this many texts or
# n-grams; larger groups take several tasks.
BLOCK_TEXTS = 1000
BLOCK_GRAMS = 1 << 20


def near_copy_groups(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, rows: int = 8,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: the id, ``class_id`` (smallest id among all documents linked
    to it directly or through others) and ``n_links`` (other documents similar enough to it).

    1. Documents with equal n-gram sets form one text; only one of them is compared further.
    2. Texts meet in shuffles on their band keys. Only those of a bucket whose minima agree often
       enough are linked, by one link each; linked texts form groups of candidates. Pages that
       merely share a site's template therefore form none.
    3. In each group all texts are compared on their full n-gram sets. Large groups are cut into
       blocks, and each pair of blocks is a task of its own. Counts and groups leave a task, not
       pairs.

    Work in step 3 grows with the square of the number of different texts in a group, as does the
    number of links that it counts. Documents
    without words are linked to nothing. Rows repeated under one id count as one document, with
    one row in the result. ``id_col`` holds integers; rows with a null id are left out.
    """
    bands = choose_bands(threshold, recall, rows)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                         F.col(text_col).alias("text"))
    sketches = stored(sketch(texts, n, bands, rows), "sketches")
    members = sketches.where("n_shingles > 0").groupBy("set_a", "set_b", "id").agg(F.max("n_shingles").alias("n_grams"))
    sets = stored(members.groupBy("set_a", "set_b").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"),
                                                        F.max("n_grams").alias("n_grams")), "sets")

    firsts = sets.select(F.col("text_id").alias("id"), "set_a", "set_b")
    distinct = stored(sketches.join(firsts, ["id", "set_a", "set_b"], "left_semi").select("id", "bands", "signature")
                      .dropDuplicates(["id"]), "distinct-sketches")
    candidates = connected_components(similar_signatures(distinct, most_differences(threshold, bands * rows)))

    verified = stored(verify_groups(texts, sets, candidates, n, threshold), "verified")
    classes = connected_components(verified.select(F.col("text_id").alias("a"), F.col("leader").alias("b")))
    links = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    resolved = (sets.join(links, "text_id", "left").join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
                .select("set_a", "set_b", F.coalesce("root", "text_id").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    wordless = (sketches.where("n_shingles = 0").select("id").distinct()
                .select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
    return (members.join(resolved, ["set_a", "set_b"]).select("id", "class_id", "n_links").unionByName(wordless)
            .withColumnRenamed("id", id_col))


def verify_groups(texts: DataFrame, sets: DataFrame, candidates: DataFrame, n: int, threshold: float) -> DataFrame:
    """Compare all texts of each candidate group on their full n-gram sets.

    Returns rows (text_id, leader, links): documents linked to the text, and the smallest text
    reached from it, as far as one pair of blocks shows.
    """
    grouped = stored(candidates.join(sets.select(F.col("text_id").alias("id"), "copies", "n_grams"), "id"), "grouped")
    sizes = (grouped.groupBy("root").agg(F.count("*").alias("texts"), F.sum("n_grams").alias("grams"))
             .select("root", F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("grams") / BLOCK_GRAMS))
                     .cast("int").alias("blocks")))
    placed = grouped.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    wanted = stored(key_filter(grouped, "id"), "wanted")
    bodies = with_maybe(texts, wanted, "wanted", "id").where("wanted").select("id", "text")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (bodies.join(placed, "id").select("id", "text", "copies", "root", "block", other.alias("other"))
             .select("id", "text", "copies", "root", "block", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id", ignore_index=True)
        grams = [gram_hashes(text, n) for text in rows.pop("text")]
        links, leaders = link_sets(grams, rows["copies"].to_numpy(), threshold,
                                   None if key[1] == key[2] else rows["block"].to_numpy())
        return pd.DataFrame({"text_id": rows["id"], "leader": rows["id"].to_numpy()[leaders], "links": links})

    # A stated number of partitions keeps adaptive execution from merging these small but slow groups.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cells.repartition(tasks, "root", "first", "second").groupBy("root", "first", "second")
            .applyInPandas(compare, "text_id long, leader long, links long"))


def link_sets(grams: list[np.ndarray], copies: np.ndarray, threshold: float,
              blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Count each set's links, weighing the other side by ``copies``, and name the first set
    reached from it.

    With ``blocks``, only sets of different blocks are compared. Shared n-grams are counted
    through an index from n-gram to sets, so sets that share nothing cost nothing.
    """
    sizes = np.array([len(g) for g in grams])
    owners = np.repeat(np.arange(len(grams)), sizes)
    _, codes, spread = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    holders, ends = owners[order], np.cumsum(spread)
    starts, at = ends - spread, np.cumsum(sizes) - sizes
    links, leaders = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for i, size in enumerate(sizes):
        own = codes[at[i]:at[i] + size]
        own = own[spread[own] > 1]
        if not len(own):
            continue
        shared = np.bincount(np.concatenate([holders[s:e] for s, e in zip(starts[own], ends[own])]),
                             minlength=len(grams))
        near = shared >= threshold * (size + sizes - shared) - 1e-9
        near[i] = False
        if blocks is not None:
            near &= blocks != blocks[i]
        links[i] = copies[near].sum()
        roots = np.unique(np.append(leaders[near], leaders[i]))
        if len(roots) > 1:
            leaders[np.isin(leaders, roots)] = roots[0]
    return links, leaders
