"""Mixing sources to target weights by capped water-filling, with seeded repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.storage import stored

# The seeded order of a source's documents is cut into this many ranges, so that only one
# range of each source has to be ordered document by document.
DRAW_RANGE_BITS = 12


def word_count(text_col: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` by ``weight``, held at
    ``max_epochs * source_size``.

    What a held source cannot use goes to the others in proportion to their weights, until no
    source is above its limit. Each pass is one aggregate over ``sources``; a pass that holds no
    further source ends it. A null or negative weight counts as 0. If the budget exceeds what
    all sources may give, each weighted source gives its limit.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0)).cast("double"), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, held = 0.0, -1
    while True:
        above = limit <= weight * F.lit(level)
        now = sources.agg(F.count_if(above).alias("held"),
                          F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)).alias("used"),
                          F.coalesce(F.sum(F.when(~above, weight)), F.lit(0.0)).alias("open_weight")).first()
        if now.held == held or now.open_weight == 0:
            break
        held, level = now.held, max(0.0, budget - now.used) / now.open_weight
    if now.open_weight == 0:
        return sources.withColumn("target", F.when(weight > 0, limit).otherwise(0.0))
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """Decide how often the mix repeats each document.

    ``weights`` has one row (source, weight) per source, a null source included; sources it
    lacks get nothing. The mix holds ``budget_share`` times the size of all documents, measured
    by ``size`` (words by default). Returns one row per document: id, source, size,
    source_size, target (its source's), ``repeats`` and ``taken`` (size times repeats).

    A source with a target of 1.4 times its size repeats every document once, and those first
    in an order drawn from ``seed`` and the id a second time, up to the document with which the
    target is met most closely. Reruns draw the same. Documents are whole or absent. Rows that
    share an id are drawn together. An empty table gives an empty result.
    """
    size = word_count() if size is None else size
    shift = 63 - DRAW_RANGE_BITS
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1).alias("draw")), "sized")
    ranged = sized.withColumn("draw_range", F.shiftright("draw", shift))
    ranges = stored(ranged.groupBy("source", "draw_range").agg(F.sum("size").alias("range_size")), "draw-ranges")

    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")).alias("s")
    sources = stored(sources.join(weights.select(F.col("source").alias("weighted"), "weight"),
                                  F.col("s.source").eqNullSafe(F.col("weighted")), "left").drop("weighted"), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    plan = (fill_targets(sources, budget_share * total, max_epochs)
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0))
            .withColumn("rest", F.least("source_size", F.col("target") - F.col("whole") * F.col("source_size"))))

    running = Window.partitionBy("source").orderBy("draw_range")
    at_cut = (ranges.withColumn("before", F.sum("range_size").over(running) - F.col("range_size")).alias("r")
              .join(plan.select(F.col("source").alias("planned"), "rest"),
                    F.col("r.source").eqNullSafe(F.col("planned")))
              .where("before < rest AND before + range_size >= rest")
              .select(F.col("source").alias("cut_source"), F.col("draw_range").alias("cut_range"), "before", "rest"))
    in_order = Window.partitionBy("cut_source").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranged.join(at_cut, F.col("source").eqNullSafe(F.col("cut_source"))
                        & (F.col("draw_range") == F.col("cut_range")))
            .withColumn("middle", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
                        + F.col("size") / 2)
            .groupBy("cut_source")
            .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw") + 1)),
                            F.shiftleft(F.min("cut_range"), shift)).alias("draw_below")))
    plan = stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                  .select(F.col("source").alias("planned"), "source_size", "target", "whole",
                          F.coalesce("draw_below", F.lit(0)).alias("draw_below")), "mix-plan")

    repeats = F.col("whole") + F.when(F.col("draw") < F.col("draw_below"), 1).otherwise(0)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("planned")))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                    repeats.alias("repeats"), (F.col("size") * repeats).alias("taken")))


def cyclic_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """Give the sources, in code-point order with null last, the listed weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return docs.select(F.col(source_col).alias("source")).distinct().withColumn("weight", in_turn)


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus itself: each document as many times as ``mixed`` repeats it."""
    chosen = mixed.where("repeats > 0").groupBy(F.col(id_col).alias("chosen_id")).agg(F.max("repeats").alias("repeats"))
    rows = docs.select(F.col(id_col).alias("row_id"), F.struct("*").alias("row"))
    return (rows.join(chosen.hint("shuffle_hash"), F.col("row_id").eqNullSafe(F.col("chosen_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
            .select("row.*"))
