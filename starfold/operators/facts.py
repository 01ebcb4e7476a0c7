"""Snapshot facts over the star schema: every review joined to the comic version valid
at a snapshot day, plus point-in-time lookups, enrichment and referential checks.

Keys of a fact row always come from the review, so a review of an unknown comic stays
with NULL comic attributes instead of failing the load. The comic side of every join is
the history, which is far smaller than the reviews; adaptive execution turns the join
into a broadcast when the history side measures small at runtime and otherwise splits
the hot comic's partition (skew join) instead of leaving it to one task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.columns import date_from_parts, date_key
from starfold.operators.history import as_of
from starfold.session import new_work_path

FACT_COLUMNS = [
    "snapshot_key", "review_id", "comic_id", "reviewer_id", "review_date_key", "author_id",
    "comic_title", "comic_alt", "comic_cost", "comic_created_on", "reviewer_rate",
    "review_comments", "review_duration_s", "is_reward", "reward_amount",
]
FACT_SCHEMA = (
    "snapshot_key int, review_id bigint, comic_id bigint, reviewer_id bigint, review_date_key int, "
    "author_id bigint, comic_title string, comic_alt string, comic_cost decimal(8,2), "
    "comic_created_on date, reviewer_rate decimal(4,2), review_comments string, "
    "review_duration_s decimal(8,2), is_reward boolean, reward_amount decimal(8,2)"
)
REVIEW_VALUE_COLUMNS = ["reviewer_rate", "review_comments", "review_duration_s", "is_reward", "reward_amount"]


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def snapshot_key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _comic_attributes(versions: DataFrame) -> DataFrame:
    return versions.select(
        F.col("comic_id").alias("_comic_id"),
        F.col("title").alias("comic_title"),
        F.col("alt").alias("comic_alt"),
        F.col("cost").alias("comic_cost"),
        date_from_parts("year", "month", "day").alias("comic_created_on"),
    )


def snapshot_facts(latest: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """One fact row per review for snapshot ``day``: the review's keys and values with the
    comic version valid at the day's start. Reviews dated after the day are included."""
    versions = _comic_attributes(as_of(history, day_start(day)))
    joined = latest.join(versions, F.col("comic_num") == F.col("_comic_id"), "left")
    return joined.select(
        F.lit(snapshot_key_of(day)).cast("int").alias("snapshot_key"),
        "review_id",
        F.col("comic_num").alias("comic_id"),
        "reviewer_id",
        date_key("review_date").alias("review_date_key"),
        "author_id",
        "comic_title", "comic_alt", "comic_cost", "comic_created_on",
        *REVIEW_VALUE_COLUMNS,
    )


def create_fact_table(spark: SparkSession, table: str) -> None:
    """Create the fact table ``table`` in Spark's catalog, one partition per snapshot day, unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({FACT_SCHEMA}) USING parquet PARTITIONED BY (snapshot_key) "
              f"LOCATION '{new_work_path(spark, 'fact-table')}'")


def point_days(spark: SparkSession, table: str, folders: dict[int, str]) -> None:
    """Let the partitions of the given days hold exactly the files in ``folders``.

    The rows are written before, so readers see the old load of a day or the new one, never both and
    never a part. Other days keep their files.
    """
    create_fact_table(spark, table)
    for key, folder in folders.items():
        day = f"PARTITION (snapshot_key = {key})"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {day} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} {day} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def snapshot_replace(spark: SparkSession, facts: DataFrame, table: str, day: dt.date) -> None:
    """Replace exactly one day of the fact table (``snapshot_key = day``); no rows clear the day."""
    key, folder = snapshot_key_of(day), new_work_path(spark, "fact-day")
    facts.where(F.col("snapshot_key") == key).drop("snapshot_key").write.parquet(folder)
    point_days(spark, table, {key: folder})


def read_days(spark: SparkSession, table: str, days: list[dt.date]) -> DataFrame:
    """The fact rows of some days; only their partitions are read."""
    keys = [snapshot_key_of(day) for day in days]
    return spark.table(table).where(F.col("snapshot_key").isin(keys)).select(*FACT_COLUMNS)


def write_days(spark: SparkSession, facts: DataFrame, table: str, days: list[dt.date]) -> None:
    """Replace the given days of the fact table in one write; a day without rows is cleared."""
    folder = new_work_path(spark, "fact-days")
    facts.write.partitionBy("snapshot_key").parquet(folder)
    point_days(spark, table, {key: f"{folder}/snapshot_key={key}" for key in map(snapshot_key_of, days)})


def clustered_write(df: DataFrame, path: str, key: str, partitions: int | None = None,
                    max_records_per_file: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``key``: each file holds a sorted,
    disjoint key range, so a lookup of one key opens at most one file (Parquet footers'
    min/max statistics let the reader skip the others). Without ``partitions``, adaptive
    execution sizes the files."""
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    out = ranged.sortWithinPartitions(key).write
    if max_records_per_file:
        out = out.option("maxRecordsPerFile", max_records_per_file)
    out.parquet(path)


def tiled_write(df: DataFrame, path: str, first: str, second: str, tie: str, files: int = 64,
                places: DataFrame | None = None) -> None:
    """Write ``df`` as about ``files`` files of equal size that lookups by ``first`` or by ``second`` share alike.

    The rows are cut into strips along ``first`` and each strip into files along ``second``, so that a value of
    either column lies in about the square root of the files. ``tie``, a key of the rows, splits values that fill a
    strip or file by themselves. The strips' bounds come from the three key columns alone, on request those of ``places``, rows
    spread like those of ``df`` that are cheaper to read.
    """
    at = F.struct(first, second, tie)
    strips = max(1, math.isqrt(files))
    places = (df if places is None else places).select(at.alias("at"))
    starts = places.repartitionByRange(strips, "at").groupBy(F.spark_partition_id()).agg(F.min("at").alias("start")).collect()
    kind = places.schema["at"].dataType
    strip = sum([(at >= F.struct(*map(F.lit, row.start)).cast(kind)).cast("int") for row in starts], F.lit(0))
    keys = [second, first, tie]
    (df.withColumn("_strip", strip).repartitionByRange(files, "_strip", *keys).sortWithinPartitions("_strip", *keys)
     .drop("_strip").write.parquet(path))


def snapshot_ranges(latest: DataFrame, history: DataFrame, days: list[dt.date]) -> DataFrame:
    """Facts of many snapshot days, each stored once per stretch of successive days on which it stays the same.

    A review's own values are those of its newest landing on every day, so only comic attributes change.
    The stretches are found per comic, before the reviews join them.
    """
    starts = sorted({day_start(day) for day in days})
    all_days = F.array(*[F.lit(start).cast("timestamp_ntz") for start in starts])
    spans = history.select("comic_id", F.explode(F.filter(
        all_days, lambda day: (day >= F.col("valid_from")) & (day < F.col("valid_to")))).alias("day"), F.struct(
            F.col("title").alias("comic_title"), F.col("alt").alias("comic_alt"), F.col("cost").alias("comic_cost"),
            date_from_parts("year", "month", "day").alias("comic_created_on")).alias("comic"))
    grid = history.select("comic_id").distinct().select("comic_id", F.posexplode(all_days).alias("number", "day"))
    names = ["comic_title", "comic_alt", "comic_cost", "comic_created_on"]
    by_day = grid.join(spans, ["comic_id", "day"], "left").withColumn("comic", F.struct(*[f"comic.{name}" for name in names]))

    in_order = Window.partitionBy("comic_id").orderBy("number")
    changed = ~F.col("comic").eqNullSafe(F.lag("comic").over(in_order)) | (F.col("number") == 0)
    stretches = (by_day.withColumn("stretch", F.sum(changed.cast("int")).over(in_order)).groupBy("comic_id", "stretch")
                 .agg(date_key(F.min("day")).alias("first_key"), date_key(F.max("day")).alias("last_key"),
                      F.first("comic").alias("comic")))
    whole = [date_key(F.lit(start).cast("timestamp_ntz")) for start in (starts[0], starts[-1])]
    return latest.join(stretches, F.col("comic_num") == F.col("comic_id"), "left").select(
        "review_id", F.coalesce("first_key", whole[0]).alias("first_key"), F.coalesce("last_key", whole[1]).alias("last_key"),
        F.col("comic_num").alias("comic_id"), "reviewer_id", date_key("review_date").alias("review_date_key"), "author_id",
        *[f"comic.{name}" for name in names], *REVIEW_VALUE_COLUMNS)


def day_of_ranges(ranges: DataFrame, day: dt.date) -> DataFrame:
    """The fact rows of one of the days that :func:`snapshot_ranges` covers."""
    key = F.lit(snapshot_key_of(day))
    return (ranges.where(key.between(F.col("first_key"), F.col("last_key"))).withColumn("snapshot_key", key)
            .select(*FACT_COLUMNS))


def versions_at(rows: DataFrame, history: DataFrame, at_column: str = "loaded_at", slices: int = 64) -> DataFrame:
    """Attach ``version_from``, the start of the comic version valid at each row's own time, in one sorted pass.

    Time is cut into ``slices`` of about as many rows. Each comic enters a slice with the version carried over from
    before it, and within the slice its versions and rows are sorted together, so the rows of a hot comic
    are spread over as many tasks as there are slices. Rows without a valid version get a null.
    """
    micros = F.unix_micros(F.col(at_column).cast("timestamp"))
    cuts = rows.agg(F.percentile_approx(micros, [i / slices for i in range(1, slices)])).first()[0] or []
    bounds = F.array(*[F.lit(cut) for cut in sorted(set(cuts))]).cast("array<bigint>")

    def slice_of(at: Column) -> Column:
        return F.size(F.filter(bounds, lambda bound: bound <= at))

    since, until = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("valid_from", "valid_to"))
    spanned = F.sequence(slice_of(since), slice_of(until - 1))
    versions = history.select(F.col("comic_id").alias("comic_num"), F.explode(spanned).alias("slice"), since.alias("at"),
                              F.struct("valid_from", "valid_to").alias("version"))
    events = rows.select("comic_num", slice_of(micros).alias("slice"), micros.alias("at"), F.struct("*").alias("row"))
    together = versions.unionByName(events, allowMissingColumns=True)
    # A version counts for rows of its own first moment.
    so_far = Window.partitionBy("comic_num", "slice").orderBy("at", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = together.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("row IS NOT NULL")
    return found.select("row.*", F.when(F.col("version.valid_to") > F.col(f"row.{at_column}"), F.col("version.valid_from"))
                        .alias("version_from"))


def point_in_time_lookup(latest: DataFrame, history: DataFrame, at_column: str = "loaded_at") -> DataFrame:
    """Attach to each review the comic version valid at the review's own ``at_column``
    instant (an as-of join: equality on the comic, a range test on validity)."""
    h = history.select(
        F.col("comic_id").alias("_cid"), F.col("valid_from").alias("version_from"),
        F.col("valid_to").alias("_vto"), F.col("title").alias("comic_title"),
        F.col("cost").alias("comic_cost"))
    cond = ((F.col("comic_num") == F.col("_cid")) & (F.col("version_from") <= F.col(at_column))
            & (F.col("_vto") > F.col(at_column)))
    return latest.join(h, cond, "left")


def enrich_people(latest: DataFrame, reviewers: DataFrame, authors: DataFrame) -> DataFrame:
    """Reviews with their reviewer's and author's name and nationality, copied as stored;
    NULL where no person matches. Ids are unique on the people side, so no review is
    duplicated or dropped."""
    r = reviewers.select("reviewer_id", "reviewer_name",
                         F.col("nationality").alias("reviewer_nationality"))
    a = authors.select("author_id", "author_name", F.col("nationality").alias("author_nationality"))
    return (latest.select("review_id", "reviewer_id", "author_id")
            .join(r, "reviewer_id", "left").join(a, "author_id", "left")
            .select("review_id", "reviewer_id", "author_id", "reviewer_name", "reviewer_nationality",
                    "author_name", "author_nationality"))


def orphan_references(latest: DataFrame, comics: DataFrame, reviewers: DataFrame,
                      authors: DataFrame) -> DataFrame:
    """One row per (review, missing kind) for comic, reviewer or author ids that point
    nowhere."""
    r = latest.select("review_id", "comic_num", "reviewer_id", "author_id")

    def missing(col: str, known: DataFrame, kind: str) -> DataFrame:
        return r.join(known.select(F.col(known.columns[0]).alias(col)).distinct(), col, "left_anti").select(
            "review_id", F.lit(kind).alias("missing"), F.col(col).alias("missing_id"))

    return (missing("comic_num", comics.select("num"), "comic")
            .unionByName(missing("reviewer_id", reviewers.select("reviewer_id"), "reviewer"))
            .unionByName(missing("author_id", authors.select("author_id"), "author")))


def snapshot_day_diff(latest: DataFrame, history: DataFrame, day1: dt.date, day2: dt.date) -> DataFrame:
    """Reviews whose comic attributes differ between two snapshot days.

    Review values are the same on both days, so only the comic side can differ: the
    comparison runs on the (small) per-comic versions first and only reviews of comics that
    changed are joined.
    """
    v1 = _comic_attributes(as_of(history, day_start(day1)))
    v2 = _comic_attributes(as_of(history, day_start(day2)))
    cols = ["comic_title", "comic_alt", "comic_cost", "comic_created_on"]
    both = v1.select("_comic_id", *[F.col(c).alias(f"{c}_1") for c in cols]).join(
        v2.select("_comic_id", *[F.col(c).alias(f"{c}_2") for c in cols]), "_comic_id", "full_outer")
    flags = [F.when(~F.col(f"{c}_1").eqNullSafe(F.col(f"{c}_2")), F.lit(c)) for c in cols]
    changed = both.select("*", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed")).where(
        F.size("changed") > 0)
    return latest.select("review_id", "comic_num").join(
        changed, F.col("comic_num") == F.col("_comic_id"), "inner").select(
        "review_id", F.col("comic_num").alias("comic_id"),
        F.col("comic_title_1").alias("title_1"), F.col("comic_title_2").alias("title_2"),
        F.col("comic_cost_1").alias("cost_1"), F.col("comic_cost_2").alias("cost_2"), "changed")
