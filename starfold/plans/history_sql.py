"""The comic history stated as plain SQL over ``comic_batches``, for tests of the jobs
that read it. It uses DuckDB syntax."""

from starfold.functions.columns import STAGED_COLUMNS, TRACKED_COLUMNS


def _valid_date(y: str, m: str, d: str) -> str:
    digits = " AND ".join(f"regexp_full_match({p}, '[0-9]{{1,4}}')" for p in (y, m, d))
    yi, mi, di = (f"CAST({p} AS INTEGER)" for p in (y, m, d))
    return (f"coalesce(({digits}) AND {yi} >= 1 AND {mi} BETWEEN 1 AND 12 AND {di} >= 1 AND "
            f"{di} <= day(last_day(make_date(CASE WHEN {digits} AND {yi} >= 1 THEN {yi} ELSE 1 END, "
            f"CASE WHEN {digits} AND {mi} BETWEEN 1 AND 12 THEN {mi} ELSE 1 END, 1))), false)")


def sql_date(y: str = "year", m: str = "month", d: str = "day") -> str:
    """SQL for the comic date of string parts, NULL when invalid."""
    return (f"CASE WHEN {_valid_date(y, m, d)} THEN make_date(CAST({y} AS INTEGER), CAST({m} AS INTEGER), "
            f"CAST({d} AS INTEGER)) END")


def sql_date_key(y: str = "year", m: str = "month", d: str = "day") -> str:
    return (f"CASE WHEN {_valid_date(y, m, d)} THEN CAST(CAST({y} AS INTEGER) * 10000 + CAST({m} AS INTEGER) * 100 "
            f"+ CAST({d} AS INTEGER) AS INTEGER) END")


SQL_CHECKSUM = "sha1(" + " || '|' || ".join(
    f"CAST(length(coalesce({c}, '')) AS VARCHAR) || ':' || coalesce({c}, '')" for c in TRACKED_COLUMNS) + ")"
SQL_COST = "CAST(length(replace(title, ' ', '')) * 5 AS DECIMAL(8,2))"

_STAGED = ", ".join(STAGED_COLUMNS)
_TEXT = "year, month, day, title, safe_title, img, alt, link, news, transcript, extra_parts"


# CTEs ending in ``history``: every batch of ``source`` folded in time order, comparing
# each accepted row with the comic's previous accepted row.
def history_cte(source: str = "comic_batches") -> str:
    return f"""
hb AS (SELECT DISTINCT {_STAGED}, date_trunc('second', loaded_at) AS batch_at FROM {source}),
hk AS (SELECT batch_at, num FROM hb GROUP BY batch_at, num HAVING count(*) = 1),
hp AS (SELECT hb.num AS comic_id, {sql_date_key()} AS date_key, {SQL_COST} AS cost,
              {SQL_CHECKSUM} AS checksum, {_TEXT}, hb.batch_at
       FROM hb JOIN hk ON hb.batch_at = hk.batch_at AND hb.num = hk.num),
hc AS (SELECT *, lag(checksum) OVER (PARTITION BY comic_id ORDER BY batch_at) AS prev FROM hp),
hv AS (SELECT * FROM hc WHERE prev IS NULL OR prev <> checksum),
history AS (
  SELECT comic_id, date_key, cost, checksum, {_TEXT},
         CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1900-01-01' ELSE batch_at END AS valid_from,
         coalesce(lead(batch_at) OVER w, TIMESTAMP '9999-12-31') AS valid_to,
         batch_at AS loaded_at
  FROM hv WINDOW w AS (PARTITION BY comic_id ORDER BY batch_at))
"""


HISTORY_CTE = history_cte()
