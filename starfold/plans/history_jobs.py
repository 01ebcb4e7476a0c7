"""Jobs over staged comic batches: column derivations and the type 2 comic history.

Each ``*_SQL`` constant states the same result as plain SQL over the landed tables; the
tests run it in DuckDB against the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.columns import (
    STAGED_COLUMNS,
    TRACKED_COLUMNS,
    date_from_parts,
    date_key,
    date_key_from_parts,
    row_checksum,
    second_floor,
    text_cost,
)
from starfold.operators import history as hist
from starfold.plans.history_sql import HISTORY_CTE, SQL_CHECKSUM, SQL_COST, history_cte, sql_date_key
from starfold.session import new_work_path
from starfold.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2021, 1, 1)


def comic_history(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 history of all staged batches (lazy)."""
    return hist.build_history(Tables(spark, root).comic_batches)


def comic_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (year, month, day) triple as a real date and a yyyyMMdd key."""
    parts = Tables(spark, root).comic_batches.select("year", "month", "day").distinct()
    return parts.select("year", "month", "day", date_from_parts("year", "month", "day").alias("comic_date"),
                        date_key_from_parts("year", "month", "day").alias("date_key"))


COMIC_DATE_KEYS_SQL = """WITH p AS (SELECT DISTINCT year, month, day FROM comic_batches),
v AS (SELECT *, regexp_full_match(year, '[0-9]{1,4}') AND regexp_full_match(month, '[0-9]{1,4}')
             AND regexp_full_match(day, '[0-9]{1,4}') AS digits FROM p),
n AS (SELECT *, CASE WHEN digits THEN CAST(year AS INTEGER) END AS y,
                CASE WHEN digits THEN CAST(month AS INTEGER) END AS m,
                CASE WHEN digits THEN CAST(day AS INTEGER) END AS d FROM v),
ok AS (SELECT *, coalesce(y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
              AND d <= day(last_day(make_date(greatest(y, 1), CASE WHEN m BETWEEN 1 AND 12 THEN m ELSE 1 END, 1))), false) AS valid
       FROM n)
SELECT year, month, day, CASE WHEN valid THEN make_date(y, m, d) END AS comic_date,
       CASE WHEN valid THEN CAST(y * 10000 + m * 100 + d AS INTEGER) END AS date_key
FROM ok"""


def comic_title_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct title priced at five per non-space character."""
    titles = Tables(spark, root).comic_batches.select("title").distinct()
    return titles.select("title", text_cost("title").alias("cost"))


COMIC_TITLE_COST_SQL = """SELECT title, CAST(length(replace(title, ' ', '')) * 5 AS DECIMAL(8,2)) AS cost
FROM (SELECT DISTINCT title FROM comic_batches)"""


def comic_row_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Change checksum of staged rows, counted per (num, checksum)."""
    b = Tables(spark, root).comic_batches
    return b.groupBy("num", row_checksum().alias("checksum")).agg(F.count(F.lit(1)).alias("rows"))


_CHECKSUM_SQL_TEXT = " || '|' || ".join(
    f"CAST(length(coalesce({c}, '')) AS VARCHAR) || ':' || coalesce({c}, '')"
    for c in ("month", "link", "year", "news", "safe_title", "transcript", "alt", "img", "title", "day",
              "extra_parts"))
COMIC_ROW_CHECKSUM_SQL = f"""SELECT num, sha1({_CHECKSUM_SQL_TEXT}) AS checksum, count(*) AS rows
FROM comic_batches GROUP BY 1, 2"""


def run_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each scheduled run's date key, whole-second run time and resolved full-load flag."""
    runs = Tables(spark, root).trigger_runs
    return runs.select(
        "run_id", date_key("triggered_at").alias("date_key"), second_floor("triggered_at").alias("run_at"),
        F.coalesce(F.col("fullload_param") == F.lit("1"), F.lit(False)).alias("full"))


RUN_DATE_KEYS_SQL = """SELECT run_id, CAST(strftime(triggered_at, '%Y%m%d') AS INTEGER) AS date_key,
       date_trunc('second', triggered_at) AS run_at, coalesce(fullload_param = '1', false) AS full
FROM trigger_runs"""


def comic_dimension_project(spark: SparkSession, root: str) -> DataFrame:
    """Staged comic rows projected into dimension rows (one per staged row)."""
    return hist.dimension_project(Tables(spark, root).comic_batches)


def comic_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Fold every staged batch into type 2 history, write it to a fresh location (never
    the one it reads) together with the skipped conflicting rows, and read it back."""
    staged = Tables(spark, root).comic_batches
    path = new_work_path(spark, "comic-history")
    hist.build_history(staged).write.parquet(f"{path}/history")
    hist.batch_conflicts(staged).write.parquet(f"{path}/rejects")
    return spark.read.parquet(f"{path}/history")


def comic_history_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Staged comics the history fold skips because a batch holds conflicting rows."""
    return hist.batch_conflicts(Tables(spark, root).comic_batches)


_STAGED_LIST = ", ".join(STAGED_COLUMNS)
COMIC_HISTORY_REJECTS_SQL = f"""WITH b AS (SELECT *, date_trunc('second', loaded_at) AS batch_at FROM comic_batches)
SELECT batch_at, num, count(*) AS rows, count(DISTINCT ({_STAGED_LIST})) AS variants,
       'conflicting_duplicate' AS reason
FROM b GROUP BY batch_at, num HAVING count(DISTINCT ({_STAGED_LIST})) >= 2"""


def history_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each comic's version valid at ``at``."""
    return hist.as_of(comic_history(spark, root), at)


def history_current(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every comic."""
    return hist.current(comic_history(spark, root))


def history_change_detect(spark: SparkSession, root: str, batch_at: dt.datetime | None = None) -> DataFrame:
    """Rows of one batch (default: the latest) that are new or changed."""
    return hist.change_detect(Tables(spark, root).comic_batches, batch_at)


_BATCH_AT = "date_trunc('second', loaded_at)"
HISTORY_CHANGE_DETECT_SQL = f"""WITH t AS (SELECT max({_BATCH_AT}) AS t FROM comic_batches),
earlier AS (SELECT * FROM comic_batches WHERE {_BATCH_AT} < (SELECT t FROM t)),
{history_cte("earlier")},
this AS (SELECT num AS comic_id, {SQL_CHECKSUM} AS checksum, min(title) AS title FROM comic_batches
         WHERE {_BATCH_AT} = (SELECT t FROM t) GROUP BY 1, 2),
v AS (SELECT comic_id, checksum AS h FROM history
      WHERE valid_from <= (SELECT t FROM t) AND valid_to > (SELECT t FROM t))
SELECT this.comic_id, this.checksum, CASE WHEN v.h IS NULL THEN 'new' ELSE 'changed' END AS change, this.title
FROM this LEFT JOIN v ON this.comic_id = v.comic_id
WHERE v.h IS NULL OR v.h <> this.checksum"""


def history_version_stats(spark: SparkSession, root: str) -> DataFrame:
    """Versions, first and latest start, first and last load per comic."""
    return hist.version_stats(comic_history(spark, root))


def history_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Broken validity chains in the comic history (empty on a correct history)."""
    return hist.integrity_audit(comic_history(spark, root))


def comic_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Tracked columns that changed from each version's predecessor."""
    return hist.change_log(comic_history(spark, root))


_CHANGED_FLAGS = ", ".join(
    f"CASE WHEN coalesce(p.{c}, '') <> coalesce(h.{c}, '') THEN '{c}' END" for c in TRACKED_COLUMNS)
COMIC_CHANGE_LOG_SQL = f"""WITH {HISTORY_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY comic_id ORDER BY valid_from) AS n FROM history)
SELECT h.comic_id, h.valid_from, list_filter([{_CHANGED_FLAGS}], lambda x: x IS NOT NULL) AS changed_columns,
       p.title AS previous_title, h.title
FROM o h JOIN o p ON h.comic_id = p.comic_id AND p.n = h.n - 1"""


def comic_version_churn_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The comics whose content changed most often."""
    return hist.churn_top(comic_history(spark, root), k)


def low_cost_comics(spark: SparkSession, root: str) -> DataFrame:
    """Current comics whose title-based cost is below five."""
    cur = hist.current(comic_history(spark, root))
    return cur.where(F.col("cost") < F.lit("5.00").cast("decimal(8,2)")).select("comic_id", "title", "cost")


def staging_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Comic numbers a staged batch (rows sharing ``loaded_at``) holds more than once."""
    b = Tables(spark, root).comic_batches.repartition("num")
    per_row = b.groupBy(*STAGED_COLUMNS, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("loaded_at", "num").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("rows") >= 2))


STAGING_DUPLICATE_KEYS_SQL = f"""SELECT loaded_at, num, count(*) AS rows, count(DISTINCT ({_STAGED_LIST})) AS variants
FROM comic_batches GROUP BY loaded_at, num HAVING count(*) >= 2"""


COMIC_HISTORY_BUILD_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"
HISTORY_AS_OF_SQL = (f"WITH {HISTORY_CTE} SELECT * FROM history WHERE valid_from <= TIMESTAMP '2021-01-01' "
                     "AND valid_to > TIMESTAMP '2021-01-01'")
HISTORY_CURRENT_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history WHERE valid_to = TIMESTAMP '9999-12-31'"
HISTORY_VERSION_STATS_SQL = f"""WITH {HISTORY_CTE}
SELECT comic_id, count(*) AS versions, min(valid_from) AS first_start, max(valid_from) AS latest_start,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM history GROUP BY comic_id"""
HISTORY_INTEGRITY_AUDIT_SQL = f"""WITH {HISTORY_CTE},
o AS (SELECT comic_id, valid_from, valid_to,
             lead(valid_from) OVER (PARTITION BY comic_id ORDER BY valid_from) AS next_from FROM history),
per AS (SELECT comic_id,
               count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31') AS open_count,
               count(*) FILTER (WHERE valid_to < next_from) AS gap,
               count(*) FILTER (WHERE valid_to > next_from) AS overlap,
               CASE WHEN min(valid_from) <> TIMESTAMP '1900-01-01' THEN 1 ELSE 0 END AS bad_start,
               count(*) FILTER (WHERE valid_from >= valid_to) AS empty
        FROM o GROUP BY comic_id)
SELECT comic_id, 'open_count' AS problem, open_count AS detail FROM per WHERE open_count <> 1
UNION ALL SELECT comic_id, 'gap', gap FROM per WHERE gap > 0
UNION ALL SELECT comic_id, 'overlap', overlap FROM per WHERE overlap > 0
UNION ALL SELECT comic_id, 'bad_start', bad_start FROM per WHERE bad_start > 0
UNION ALL SELECT comic_id, 'empty', empty FROM per WHERE empty > 0"""
COMIC_VERSION_CHURN_TOP_SQL = f"""WITH {HISTORY_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, comic_id) AS INTEGER) AS rank, comic_id,
       count(*) AS versions
FROM history GROUP BY comic_id ORDER BY rank LIMIT 20"""
LOW_COST_COMICS_SQL = f"""WITH {HISTORY_CTE}
SELECT comic_id, title, cost FROM history WHERE valid_to = TIMESTAMP '9999-12-31' AND cost < 5"""
COMIC_DIMENSION_PROJECT_SQL = f"""SELECT num AS comic_id, {sql_date_key()} AS date_key, {SQL_COST} AS cost,
       {SQL_CHECKSUM} AS checksum, year, month, day, title, safe_title, img, alt, link, news, transcript,
       extra_parts, loaded_at
FROM comic_batches"""
