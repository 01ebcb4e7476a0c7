"""Explicit schemas of the landed warehouse tables and a reader that applies them.

Reading with a declared schema keeps every job's types stable whatever the files
contain, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "entity_control": (
        "entity_id bigint, entity_name string, watermark bigint, last_attempt_at timestamp_ntz, "
        "endpoint string, full_load int"
    ),
    "trigger_runs": "run_id bigint, triggered_at timestamp_ntz, fullload_param string",
    "api_responses": (
        "response_id bigint, entity_id bigint, key bigint, url string, status int, body string, "
        "error string, fetched_at timestamp_ntz"
    ),
    "comic_batches": (
        "num bigint, year string, month string, day string, title string, safe_title string, "
        "img string, alt string, link string, news string, transcript string, extra_parts string, "
        "loaded_at timestamp_ntz"
    ),
    "comic_reviews": (
        "review_id bigint, reviewer_id bigint, author_id bigint, comic_num bigint, review_date date, "
        "reviewer_rate decimal(4,2), review_comments string, review_duration_s decimal(8,2), "
        "is_reward boolean, reward_amount decimal(8,2), loaded_at timestamp_ntz"
    ),
    "reviewers": (
        "reviewer_id bigint, reviewer_name string, nationality string, gender string, "
        "birthday date, account_created_at date"
    ),
    "authors": (
        "author_id bigint, author_name string, nationality string, gender string, "
        "birthday date, account_created_at date"
    ),
    "dq_rules": (
        "rule_id string, name string, description string, violation_sql string, "
        "population_sql string, dimension string, status string, created_on date, "
        "created_by string, modified_on date, modified_by string"
    ),
}

REVIEW_COLUMNS = [
    "review_id", "reviewer_id", "author_id", "comic_num", "review_date", "reviewer_rate",
    "review_comments", "review_duration_s", "is_reward", "reward_amount", "loaded_at",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (``<root>/<name>.parquet``) with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Lazy accessors for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
