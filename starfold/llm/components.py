"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, root) for every id in ``links`` (columns a, b): root is the smallest id that
    can be reached.

    Alternates two steps until nothing changes: each id hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. The number of links never grows and the rounds
    rise with the logarithm of the longest chain. Ids with very many links are safe: minima are
    pre-aggregated, and the join back to the links can be split.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                 .distinct(), "links")
    state = _fingerprint(now)
    while True:
        both = now.union(now.select("root", "id"))
        low = both.groupBy("id").agg(F.min("root").alias("low")).withColumn("low", F.least("id", "low"))
        upward = (both.join(low, "id").where("root > id").select(F.col("root").alias("id"), F.col("low").alias("root"))
                  .distinct())
        lowest = upward.groupBy("id").agg(F.min("root").alias("low"))
        downward = (upward.join(lowest, "id")
                    .select(F.explode(F.array(F.struct("id", F.col("low").alias("root")),
                                              F.struct(F.col("root").alias("id"), F.col("low").alias("root"))))
                            .alias("link"))
                    .select("link.*").where("id <> root").distinct())
        now = stored(downward, "links")
        before, state = state, _fingerprint(now)
        if state == before:
            return now.union(now.select("root", "root").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(id, root))")).first())
