import decimal
import math
from collections import Counter

import duckdb

LANDED_TABLES = ["entity_control", "trigger_runs", "api_responses", "comic_batches", "comic_reviews", "reviewers",
                 "authors", "dq_rules"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(root, sql):
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
