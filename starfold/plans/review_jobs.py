"""Jobs over landed reviews: the newest version of each review and the review reports.

Each ``*_SQL`` constant states the same result as plain SQL over the landed tables
(registered as views under their own names); the tests run it in DuckDB against the job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import ratings, reports, reviews
from starfold.operators.facts import clustered_write
from starfold.operators.history import current
from starfold.plans.history_jobs import comic_history
from starfold.plans.history_sql import HISTORY_CTE
from starfold.session import new_work_path
from starfold.sources.tables import REVIEW_COLUMNS, Tables

# Landing order of one review's rows: loaded_at, then the values, NULL lowest.
NEWEST_LANDING_FIRST = ", ".join(
    ["loaded_at DESC"] + [f"{c} DESC NULLS LAST" for c in reviews.TIE_COLUMNS])
OLDEST_LANDING_FIRST = ", ".join(
    ["loaded_at"] + [f"{c} NULLS FIRST" for c in reviews.TIE_COLUMNS])

# Newest distinct landing of every review, with its number of distinct rows.
LATEST_REVIEWS_CTE = f"""
landed AS (SELECT DISTINCT * FROM comic_reviews),
latest AS (
  SELECT * EXCLUDE (rn, versions) , versions FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {NEWEST_LANDING_FIRST}) AS rn,
           count(*) OVER (PARTITION BY review_id) AS versions
    FROM landed) WHERE rn = 1)
"""


def latest(spark: SparkSession, root: str, with_comments: bool = False) -> DataFrame:
    """The latest reviews: one row per review id, its newest landing."""
    return reviews.latest_reviews(Tables(spark, root).comic_reviews, with_versions=False, with_comments=with_comments)


def review_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Reduce landed reviews to the newest version of each review and write the result,
    range-clustered by review id, as the deduplicated review table; returns it read back."""
    path = new_work_path(spark, "latest-reviews")
    clustered_write(reviews.latest_reviews(Tables(spark, root).comic_reviews), path, "review_id")
    return spark.read.parquet(path)


REVIEW_LATEST_VERSIONS_SQL = f"WITH {LATEST_REVIEWS_CTE} SELECT * FROM latest"


def comic_review_duration(spark: SparkSession, root: str) -> DataFrame:
    """Review count, timed reviews, total and mean duration per comic."""
    return reports.review_duration_by_comic(latest(spark, root))


COMIC_REVIEW_DURATION_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT comic_num, count(*) AS reviews, count(review_duration_s) AS timed,
       CAST(sum(review_duration_s) AS DECIMAL(18,2)) AS total_duration_s,
       CAST(sum(review_duration_s) AS DOUBLE) / count(review_duration_s) AS avg_duration_s
FROM latest GROUP BY comic_num"""


def comic_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ratings each comic received: count, rated, mean, minimum and maximum."""
    return reports.rating_summary_by_comic(latest(spark, root))


COMIC_RATING_SUMMARY_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT comic_num, count(*) AS reviews, count(reviewer_rate) AS rated,
       CAST(sum(reviewer_rate) AS DOUBLE) / count(reviewer_rate) AS avg_rating,
       min(reviewer_rate) AS min_rating, max(reviewer_rate) AS max_rating
FROM latest GROUP BY comic_num"""


def author_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ratings received per author, with inconsistent reward records."""
    return reports.rating_summary_by_author(latest(spark, root))


AUTHOR_RATING_SUMMARY_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT author_id, count(*) AS reviews, count(reviewer_rate) AS rated,
       CAST(sum(reviewer_rate) AS DOUBLE) / count(reviewer_rate) AS avg_rating,
       min(reviewer_rate) AS min_rating, max(reviewer_rate) AS max_rating,
       count(*) FILTER (WHERE (is_reward AND reward_amount IS NULL)
                         OR (NOT is_reward AND reward_amount IS NOT NULL)) AS reward_mismatches
FROM latest GROUP BY author_id"""


def top_rated_comics(spark: SparkSession, root: str, k: int = 10, min_rated: int = 20) -> DataFrame:
    """The best-rated comics with enough ratings, with their current titles."""
    summary = reports.rating_summary_by_comic(latest(spark, root))
    return reports.top_rated(summary, current(comic_history(spark, root)), k, min_rated)


TOP_RATED_COMICS_SQL = f"""WITH {LATEST_REVIEWS_CTE}, {HISTORY_CTE},
s AS (SELECT comic_num, CAST(sum(reviewer_rate) AS DOUBLE) / count(reviewer_rate) AS avg_rating,
             count(reviewer_rate) AS rated
      FROM latest GROUP BY comic_num HAVING count(reviewer_rate) >= 20),
r AS (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, rated DESC, comic_num) AS INTEGER) AS rank, *
      FROM s)
SELECT r.rank, r.comic_num, r.avg_rating, r.rated, h.title
FROM r LEFT JOIN history h ON h.comic_id = r.comic_num AND h.valid_to = TIMESTAMP '9999-12-31'
WHERE r.rank <= 10"""


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, mean rating, rewards and active period per reviewer."""
    return reports.reviewer_activity(latest(spark, root))


REVIEWER_ACTIVITY_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT reviewer_id, count(*) AS reviews,
       CAST(sum(reviewer_rate) AS DOUBLE) / count(reviewer_rate) AS avg_rating,
       count(*) FILTER (WHERE is_reward) AS rewarded,
       CAST(coalesce(sum(reward_amount) FILTER (WHERE is_reward), 0) AS DECIMAL(18,2)) AS reward_total,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM latest GROUP BY reviewer_id"""


def author_reward_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rewards paid on each author's reviews and inconsistent reward records."""
    return reports.author_reward_totals(latest(spark, root))


AUTHOR_REWARD_TOTALS_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT author_id, count(*) AS reviews, count(*) FILTER (WHERE is_reward) AS rewarded,
       CAST(coalesce(sum(reward_amount) FILTER (WHERE is_reward), 0) AS DECIMAL(18,2)) AS reward_total,
       count(*) FILTER (WHERE (is_reward AND reward_amount IS NULL)
                         OR (NOT is_reward AND reward_amount IS NOT NULL)) AS mismatches
FROM latest GROUP BY author_id"""


def monthly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, mean rating and rewards per calendar month of review."""
    return reports.monthly_volume(latest(spark, root))


MONTHLY_REVIEW_VOLUME_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month,
       strftime(min(review_date), '%Y %B') AS label, count(*) AS reviews,
       CAST(sum(reviewer_rate) AS DOUBLE) / count(reviewer_rate) AS avg_rating,
       CAST(coalesce(sum(reward_amount) FILTER (WHERE is_reward), 0) AS DECIMAL(18,2)) AS reward_total
FROM latest GROUP BY 1, 2"""


def weekday_review_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and mean duration per weekday of review."""
    return reports.weekday_pattern(latest(spark, root))


WEEKDAY_REVIEW_PATTERN_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT dayname(review_date) AS weekday, count(*) AS reviews,
       CAST(sum(review_duration_s) AS DOUBLE) / count(review_duration_s) AS avg_duration_s
FROM latest GROUP BY 1"""


def nationality_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ratings across normalized reviewer nationalities."""
    t = Tables(spark, root)
    return reports.nationality_summary(latest(spark, root), t.reviewers)


def review_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late reviews first land after they were written, per review year."""
    return reviews.lateness_profile(Tables(spark, root).comic_reviews)


REVIEW_LATENESS_PROFILE_SQL = f"""WITH first AS (
  SELECT review_id, loaded_at AS first_loaded, review_date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {OLDEST_LANDING_FIRST}) AS rn
    FROM comic_reviews) WHERE rn = 1),
lag AS (SELECT review_date, CAST(CAST(first_loaded AS DATE) - review_date AS INTEGER) AS lag FROM first)
SELECT CAST(year(review_date) AS INTEGER) AS review_year,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 2 THEN '0-2' WHEN lag <= 30 THEN '3-30'
            WHEN lag <= 365 THEN '31-365' ELSE 'over_365' END AS bucket,
       count(*) AS reviews, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lag GROUP BY 1, 2"""


def reviews_by_comic_version(spark: SparkSession, root: str) -> DataFrame:
    """Reviews written while each comic version was current."""
    return reports.reviews_by_version(latest(spark, root), comic_history(spark, root))


_VERSION_REVIEWS_CTE = f"""{LATEST_REVIEWS_CTE}, {HISTORY_CTE},
vr AS (SELECT h.comic_id, h.valid_from, h.title, l.review_id, l.reviewer_rate
       FROM history h LEFT JOIN latest l
         ON l.comic_num = h.comic_id AND CAST(l.review_date AS TIMESTAMP) >= h.valid_from
        AND CAST(l.review_date AS TIMESTAMP) < h.valid_to)"""
REVIEWS_BY_COMIC_VERSION_SQL = f"""WITH {_VERSION_REVIEWS_CTE}
SELECT comic_id, valid_from, title, count(review_id) AS reviews FROM vr GROUP BY 1, 2, 3"""


def reward_rate_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """How often reviews are rewarded at each rating value."""
    return reports.reward_rate_by_rating(latest(spark, root))


REWARD_RATE_BY_RATING_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT reviewer_rate, count(*) AS reviews, count(*) FILTER (WHERE is_reward) AS rewarded,
       CAST(count(*) FILTER (WHERE is_reward) AS DOUBLE) / count(*) AS rate
FROM latest GROUP BY reviewer_rate"""


def review_correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that landed in several distinct versions and the fields corrections changed."""
    return reviews.correction_report(Tables(spark, root).comic_reviews)


_CORRECTED = [c for c in REVIEW_COLUMNS if c not in ("review_id", "loaded_at")]
_CORRECTION_FLAGS = ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _CORRECTED)
REVIEW_CORRECTION_REPORT_SQL = f"""WITH landed AS (SELECT DISTINCT * FROM comic_reviews),
o AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {OLDEST_LANDING_FIRST}) AS up,
             row_number() OVER (PARTITION BY review_id ORDER BY {NEWEST_LANDING_FIRST}) AS down,
             count(*) OVER (PARTITION BY review_id) AS versions FROM landed)
SELECT f.review_id, f.versions, f.loaded_at AS first_loaded, l.loaded_at AS last_loaded,
       list_filter([{_CORRECTION_FLAGS}], lambda x: x IS NOT NULL) AS changed
FROM o f JOIN o l ON f.review_id = l.review_id AND f.up = 1 AND l.down = 1
WHERE f.versions >= 2"""


def reward_mismatch_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose reward flag disagrees with the reward amount."""
    return reviews.reward_mismatches(latest(spark, root))


REWARD_MISMATCH_REVIEWS_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT review_id, comic_num, is_reward, reward_amount,
       CASE WHEN is_reward AND reward_amount IS NULL THEN 'flag_without_amount'
            ELSE 'amount_without_flag' END AS kind
FROM latest
WHERE (is_reward AND reward_amount IS NULL) OR (NOT is_reward AND reward_amount IS NOT NULL)"""


def rating_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Reviews rated outside the intended 1 to 10 range."""
    return reviews.ratings_out_of_range(latest(spark, root))


RATING_OUT_OF_RANGE_SQL = f"""WITH {LATEST_REVIEWS_CTE}
SELECT review_id, reviewer_rate FROM latest WHERE reviewer_rate < 1 OR reviewer_rate > 10"""




def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension over the span of review dates: one row per day with its
    yyyyMMdd key and month and weekday labels. The span comes from one aggregate; the
    days are generated on the executors."""
    from starfold.operators.calendar import date_dimension

    bounds = Tables(spark, root).comic_reviews.agg(F.min("review_date"), F.max("review_date")).first()
    if bounds[0] is None:
        return date_dimension(spark, dt.date(1970, 1, 2), dt.date(1970, 1, 1))
    return date_dimension(spark, bounds[0], bounds[1])


CALENDAR_DIMENSION_SQL = """WITH b AS (SELECT min(review_date) AS lo, max(review_date) AS hi FROM comic_reviews),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, strftime(date, '%B') AS month_long,
       strftime(date, '%b') AS month_short, strftime(date, '%Y %B') AS year_month_long,
       strftime(date, '%Y %b') AS year_month_short, dayname(date) AS weekday
FROM d"""


def comic_rating_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of each comic version over the reviews written while it was current,
    to compare reader ratings before and after content edits."""
    return reports.rating_by_version(latest(spark, root), comic_history(spark, root))


COMIC_RATING_BY_VERSION_SQL = f"""WITH {_VERSION_REVIEWS_CTE}
SELECT comic_id, valid_from, title, count(review_id) AS reviews, count(reviewer_rate) AS rated,
       CAST(sum(reviewer_rate) AS DOUBLE) / count(reviewer_rate) AS avg_rating
FROM vr GROUP BY 1, 2, 3"""


NATIONALITY_RATING_SUMMARY_SQL = f"""WITH {LATEST_REVIEWS_CTE},
p AS (SELECT reviewer_id, CASE WHEN nationality IS NULL OR trim(nationality) = '' THEN 'unknown'
                               ELSE lower(trim(nationality)) END AS nat FROM reviewers)
SELECT coalesce(p.nat, 'unknown') AS nationality, count(DISTINCT l.reviewer_id) AS reviewers, count(*) AS reviews,
       CAST(sum(l.reviewer_rate) AS DOUBLE) / count(l.reviewer_rate) AS avg_rating
FROM latest l LEFT JOIN p ON l.reviewer_id = p.reviewer_id GROUP BY 1"""


def reward_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each review month's reward total changed after it was first reported."""
    return reviews.reward_restatement(Tables(spark, root).comic_reviews)


REWARD_RESTATEMENT_SQL = f"""WITH months AS (SELECT DISTINCT date_trunc('month', review_date) AS m FROM comic_reviews),
grid AS (SELECT m, unnest(range(m, (SELECT date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH FROM comic_reviews),
                                INTERVAL 1 MONTH)) AS a FROM months),
landed AS (SELECT DISTINCT * FROM comic_reviews),
spans AS (SELECT *, lead(loaded_at) OVER (PARTITION BY review_id ORDER BY {OLDEST_LANDING_FIRST}) AS replaced FROM landed),
known AS (
  SELECT g.m, g.a, count(s.review_id) AS reviews,
         coalesce(sum(s.reward_amount) FILTER (WHERE s.is_reward), 0) AS total
  FROM grid g LEFT JOIN spans s ON date_trunc('month', s.review_date) = g.m AND s.loaded_at < g.a + INTERVAL 1 MONTH
    AND (s.replaced IS NULL OR s.replaced >= g.a + INTERVAL 1 MONTH)
  GROUP BY g.m, g.a)
SELECT CAST(m AS DATE) AS review_month, CAST(a AS DATE) AS as_of_month, reviews, CAST(total AS DECIMAL(18,2)) AS reward_total,
       CAST(total - lag(total) OVER (PARTITION BY m ORDER BY a) AS DECIMAL(18,2)) AS change
FROM known"""


def reviewer_adjusted_ratings(spark: SparkSession, root: str, penalty: float = 10.0) -> DataFrame:
    """Each comic's mean rating, plain and freed from how harsh or lenient its reviewers are."""
    return ratings.adjusted_ratings(latest(spark, root), new_work_path(spark, "adjusted-ratings"), penalty)


def review_landing_audit(spark: SparkSession, root: str, known: DataFrame | None = None, after: dt.date | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Per day: how many reviews landed for the first time, landed with corrections, or were only sent again.

    What later days need, a narrow row per review, is written to ``<out_dir>/known``. Passing it on as ``known`` audits
    the days later than ``after`` without reading the landings before them.
    """
    landed, out = Tables(spark, root).comic_reviews, out_dir or new_work_path(spark, "landing-audit")
    if after is not None:
        landed = landed.where(F.col("loaded_at") >= F.lit(after + dt.timedelta(days=1)).cast("timestamp_ntz"))
    before = known if known is not None else spark.createDataFrame([], reviews.KNOWN_REVIEW_SCHEMA)
    rows = reviews.landed_states(landed)
    rows.write.parquet(f"{out}/landed")
    states = spark.read.schema(rows.schema).parquet(f"{out}/landed")
    reviews.next_known(states, before).write.parquet(f"{out}/known")
    return reviews.audit_landings(states, before)


_VALUES_OF_LANDING = ", ".join(reviews.CORRECTABLE_COLUMNS)
REVIEW_LANDING_AUDIT_SQL = f"""WITH days AS (
  SELECT review_id, CAST(loaded_at AS DATE) AS landed_on, count(*) AS n,
         first(ROW({_VALUES_OF_LANDING}) ORDER BY {NEWEST_LANDING_FIRST}) AS state
  FROM comic_reviews GROUP BY ALL),
steps AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS nth
          FROM days WINDOW w AS (PARTITION BY review_id ORDER BY landed_on))
SELECT landed_on, CAST(sum(n) AS BIGINT) AS landed_rows, count(*) FILTER (WHERE nth = 1) AS new_reviews,
       count(*) FILTER (WHERE nth > 1 AND before IS DISTINCT FROM state) AS changed_reviews,
       count(*) FILTER (WHERE nth > 1 AND before IS NOT DISTINCT FROM state) AS resent_reviews
FROM steps GROUP BY landed_on"""


def review_bucket_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1), buckets: int = 64,
                         table: str | None = None) -> DataFrame:
    """Land reviews in a table kept in buckets, first those before ``cutoff``, then the rest, and return the newest
    version of each without a shuffle."""
    table, path = table or f"landed_reviews_{uuid.uuid4().hex}", new_work_path(spark, "landed-reviews")
    landed, cut = Tables(spark, root).comic_reviews, F.lit(cutoff).cast("timestamp_ntz")
    reviews.append_to_buckets(landed.where(F.col("loaded_at") < cut), table, path, buckets)
    reviews.append_to_buckets(landed.where(F.col("loaded_at") >= cut), table, path, buckets)
    return reviews.newest_in_buckets(spark.table(table))


REVIEW_BUCKET_UPSERT_SQL = f"WITH {LATEST_REVIEWS_CTE} SELECT * EXCLUDE (versions) FROM latest"
