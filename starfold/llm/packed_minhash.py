"""Near-duplicate components: b-bit MinHash signatures sort out candidates, full sets decide."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.components import connected_components
from starfold.llm.signatures import (Groups, block_of, block_pairs, choose_bands, differing, gram_hashes, most_differences, set_key,
                                     similar_signatures, sketch, unpacked)
from starfold.llm.storage import key_filter, stored, with_maybe

# A task compares at most two blocks of so many texts or shingles.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1 << 20


def link_sets(sets: list[np.ndarray], signatures: np.ndarray, known: np.ndarray, threshold: float, most: int) -> np.ndarray:
    """Group sets linked by a Jaccard similarity of ``threshold`` or more.

    ``known`` has equal numbers for sets that are linked already. A set is only looked at while its
    signature is close to that of one in another group; shared shingles are then counted through an index
    from shingle to sets.
    """
    groups = Groups(len(sets))
    _, heads, places = np.unique(known, return_index=True, return_inverse=True)
    groups.merge(heads[places], np.arange(len(sets)))
    sizes = np.array([len(s) for s in sets])
    _, codes, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    ends, at = np.cumsum(spread), np.cumsum(sizes) - sizes
    for i in range(len(sets)):
        later = np.flatnonzero(groups.root != groups.root[i])
        later = later[later > i]
        later = later[differing(signatures[later], signatures[i]) <= most]
        if len(later):
            own = codes[at[i]:at[i] + sizes[i]]
            shared = np.bincount(np.concatenate([holders[e - n:e] for e, n in zip(ends[own], spread[own])]),
                                 minlength=len(sets))[later]
            near = later[shared >= threshold * (sizes[i] + sizes[later] - shared) - 1e-9]
            groups.merge(np.full(len(near), i), near)
    return groups.root


def near_duplicate_components(docs: DataFrame, n: int = 4, threshold: float = 0.8, recall: float = 0.999, rows: int = 8,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connect documents whose sets of word ``n``-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: the id, ``n_shingles`` (size of its set), ``component_id`` (smallest id that
    can be reached through links, its own included) and ``kept`` (true for that smallest id).

    1. Documents with equal sets are one text from here on.
    2. Texts that share a band of minima are candidates. Their b-bit signatures are compared within
       the bucket; only chains of signatures that look similar enough go on as a group.
    3. Texts of a group are compared on their full sets, except pairs that are connected already.

    Tasks hand over a link per text, never all pairs. Buckets and groups too large for a task are
    cut into blocks. A large group is first linked inside its blocks, then between one text per
    component; whole blocks meet only if the group is still in parts.

    Words are separated by ASCII white space and A to Z count as a to z. Fewer than ``n`` words are
    one shingle; null texts and those without words have none and stay alone. ``id_col`` holds integers; rows with a null
    id are left out. Rows under one id are one document, with the largest of their sets.
    """
    bands = choose_bands(threshold, recall, rows)
    most = most_differences(threshold, bands * rows)
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), lower.alias("text"))
    sketches = stored(sketch(texts, n, bands, rows), "signatures")

    chosen = sketches.groupBy("id").agg(F.max(F.struct("n_shingles", "set_a", "set_b")).alias("chosen"))
    members = stored(chosen.select("id", "chosen.*"), "members")
    sets = stored(members.where("n_shingles > 0").groupBy("set_a", "set_b")
                  .agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles")), "sets")
    distinct = stored(sketches.join(sets.select("id", "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi")
                      .dropDuplicates(["id"]), "distinct-signatures")

    groups = connected_components(similar_signatures(distinct, most))
    links = confirmed_links(texts, groups.join(distinct.drop("bands"), "id"), n, threshold, most)
    components = connected_components(links)
    resolved = stored(sets.join(components, "id", "left")
                      .select("set_a", "set_b", F.coalesce("root", "id").alias("component_id")), "resolved")
    found = members.join(resolved, ["set_a", "set_b"], "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def confirmed_links(texts: DataFrame, grouped: DataFrame, n: int, threshold: float, most: int) -> DataFrame:
    """Links (a, b) that connect all texts of a group that are similar enough by their full sets.

    ``grouped`` has id, root (its group), set key, number of shingles and signature.
    """
    sizes = (grouped.groupBy("root").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
             .select("root", F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")))
    candidates = stored(grouped.join(sizes, "root"), "candidates")
    wanted = stored(key_filter(candidates, "id"), "wanted")
    bodies = stored(with_maybe(texts, wanted, "wanted", "id").where("wanted").select("id", "text").join(candidates, "id"),
                    "candidate-texts")
    compare = comparison(n, threshold, most)

    inside = bodies.withColumns({"cell": F.xxhash64("root", block_of("id", F.col("blocks"))), "known": F.col("id")})
    links = stored(compare(inside), "links-in-blocks")
    large = bodies.where("blocks > 1")
    if large.isEmpty():
        return links

    parts = connected_components(links).withColumnRenamed("root", "known")
    large = with_parts(large, parts)
    heads = large.where("id = known")
    per_cell = heads.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("cells"))
    between = heads.join(per_cell, "root").withColumn("cell", F.xxhash64("root", block_of("id", F.col("cells"))))
    links = stored(links.union(compare(between)), "links-of-parts")

    parts = connected_components(links).withColumnRenamed("root", "known")
    large = with_parts(large.drop("known"), parts)
    split = large.groupBy("root").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low < high")
    return links.union(compare(block_pairs(large.join(split.select("root"), "root", "left_semi"), "root")))


def with_parts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``known``: the component that links found so far put a text in."""
    return rows.join(parts, "id", "left").withColumn("known", F.coalesce("known", "id"))


def comparison(n: int, threshold: float, most: int) -> Callable[[DataFrame], DataFrame]:
    """A function from rows with a ``cell`` to the links found in each cell."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [gram_hashes(text, n) for text in rows.pop("text")]
        own = np.array([set_key(s) for s in sets], np.uint64).view(np.int64) == rows[["set_a", "set_b"]].to_numpy()
        rows = rows[own.all(axis=1)].drop_duplicates("id")
        ids = rows["id"].to_numpy()
        root = link_sets([sets[i] for i in rows.index], unpacked(rows["signature"].tolist()), rows["known"].to_numpy(),
                         threshold, most)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    def run(cells: DataFrame) -> DataFrame:
        # A stated number of partitions keeps adaptive execution from merging these small but slow groups.
        tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (cells.select("cell", "id", "known", "text", "set_a", "set_b", "signature").repartition(tasks, "cell")
                .groupBy("cell").applyInPandas(compare, "a long, b long"))

    return run
