"""Durable intermediate tables, a fixed-size membership filter, and small batches for Python."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.session import new_work_path

# Bits of one bitmap made by Spark's bitmap_construct_agg.
BITMAP_BITS = 8 * 4096


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then read finished files: a lost executor costs its running tasks, not the
    steps before.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, *columns: str, slots: int = 1 << 22) -> DataFrame:
    """Hash keys into a bitmap of ``slots`` bits, as rows (slot_group, slot_bits).

    The table has at most ``slots`` / 32,768 rows of 4 kB (512 kB by default) whatever the
    number of keys, so it may be broadcast.
    """
    slot = _slot(slots, *columns)
    return (keys.select(slot.alias("slot"))
            .groupBy(F.floor(F.col("slot") / BITMAP_BITS).alias("slot_group"))
            .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("slot_bits")))


def with_maybe(df: DataFrame, keys_filter: DataFrame, name: str, *columns: str, slots: int = 1 << 22) -> DataFrame:
    """Add boolean ``name``: false where the row's key is certainly not in the filter.

    True may be wrong when keys share a slot; callers follow up with an exact step.
    """
    place = _slot(slots, *columns) % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("slot_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = (df.withColumn("slot_group", F.floor(_slot(slots, *columns) / BITMAP_BITS))
              .join(F.broadcast(keys_filter), "slot_group", "left"))
    hit = F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1
    return marked.withColumn(name, F.coalesce(hit, F.lit(False))).drop("slot_group", "slot_bits")


def _slot(slots: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(slots))


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in the one-column table ``ids``, with their own columns only."""
    wanted = ids.toDF("wanted_id").hint("shuffle_hash")
    rows = docs.select(F.col(id_col).alias("row_id"), F.struct("*").alias("row"))
    return rows.join(wanted, F.col("row_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("row.*")


def in_slices(batches: Iterator, rows: int = 500) -> Iterator:
    """Cut the pandas batches that Spark hands to a function into smaller ones, so that results
    of long texts leave the worker before a whole batch is done."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]
