"""Incremental ingestion of keyed JSON records from landed API responses.

A control table holds, per source entity, its endpoint, stored load mode and key
watermark (the highest key already loaded). A load:

1. resolves the run's mode (only the exact string ``"1"`` means full),
2. plans each entity's inclusive key range from the mode, its watermark and the newest
   key the source served,
3. picks for every planned key the landed response to use (or the failure explaining
   why none is usable),
4. parses the JSON bodies against an explicit staging schema, checks the staging
   contract and drops keys the staging table could not hold uniquely,
5. quarantines every planned key it does not stage, with a reason, and
6. advances the control table: every entity is stamped with the attempt time and its
   watermark moves up to just below the first transient fetch failure (never down).

Every step is a DataFrame transform; the optional ``by`` columns let one call process
several runs at once (the run replay uses ``by=["run_id"]``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.columns import STAGED_COLUMNS, keyed_url, truncate_seconds

# Declared staging contract: required columns and maximum lengths in code points.
NOT_NULL_COLUMNS = ["num", "year", "month", "day", "title", "safe_title", "img"]
LENGTH_LIMITS = {
    "year": 5, "month": 5, "day": 5, "title": 500, "safe_title": 500, "img": 500, "alt": 500,
    "link": 1000, "news": 2500, "extra_parts": 2500,
}
TEXT_FIELDS = [c for c in STAGED_COLUMNS if c != "num"]
# Every staging field read as text: strings unescaped, other JSON values as their JSON text.
_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in STAGED_COLUMNS)

# Width of the key blocks that planned ranges are cut into.
KEY_BLOCK = 100_000


def control_scan(control: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """All control rows, or those of ``ids``; an id without a control row is an error."""
    if ids is None:
        return control
    rows = control.where(F.col("entity_id").isin(list(ids)))
    found = {r[0] for r in rows.select("entity_id").collect()}
    missing = sorted(set(ids) - found)
    if missing:
        raise ValueError(f"unknown entity ids: {missing}")
    return rows


def resolve_full(mode: str | None) -> int:
    """1 when the run's mode parameter is exactly ``"1"``, else 0 (NULL included)."""
    return 1 if mode == "1" else 0


def load_mode_resolve(control: DataFrame, mode: str | None = "0") -> DataFrame:
    """Control rows with ``full_load`` overwritten by the run's resolved mode."""
    return control.withColumn("full_load", F.lit(resolve_full(mode)).cast("int"))


def source_high_marks(responses: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per entity: newest key served with status 200, all responses and 200 responses."""
    ok = F.col("status") == 200
    return responses.groupBy("entity_id", *by).agg(
        F.max(F.when(ok, F.col("key"))).alias("high_mark"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok_responses"),
    )


def range_bounds(full: Column, watermark: Column, high: Column) -> tuple[Column, Column]:
    """``(lo, hi)`` of a planned range; ``lo`` is NULL when nothing is planned."""
    lo = (F.when(high.isNull(), F.lit(None).cast("bigint"))
          .when((full == 1) | watermark.isNull(), F.lit(1).cast("bigint"))
          .when(watermark < high, watermark + 1))
    return lo, high


def load_range_plan(control: DataFrame, high_marks: DataFrame, mode: str | None = "0") -> DataFrame:
    """One row per entity that gets a range: ``lo``, ``hi``, ``keys`` and the resolved mode."""
    full = resolve_full(mode)
    j = control.select("entity_id", "watermark").join(
        high_marks.select("entity_id", "high_mark"), "entity_id", "left")
    lo, hi = range_bounds(F.lit(full), F.col("watermark"), F.col("high_mark"))
    return (j.select("entity_id", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi")))
            .select("entity_id", "lo", "hi", (F.col("hi") - F.col("lo") + 1).alias("keys"),
                    F.lit(full).cast("int").alias("full_load")))


def expand_keys(plan: DataFrame, by: tuple[str, ...] = (), block: int = KEY_BLOCK) -> DataFrame:
    """One row per planned key. Ranges are first cut into blocks that are spread over the
    cluster, so one entity's huge range is not generated by one task."""
    starts = plan.select("entity_id", *by, "lo", "hi",
                         F.explode(F.sequence("lo", "hi", F.lit(block).cast("bigint"))).alias("_b"))
    spread = starts.repartition("entity_id", *by, "_b")
    return spread.select("entity_id", *by, F.explode(
        F.sequence("_b", F.least(F.col("_b") + (block - 1), F.col("hi")))).alias("key"))


def planned_fetch_urls(plan: DataFrame, control: DataFrame) -> DataFrame:
    """One fetch URL per planned key: the endpoint with every ``/info`` keyed."""
    return expand_keys(plan).join(control.select("entity_id", "endpoint"), "entity_id").select(
        "entity_id", "key", keyed_url("endpoint", "key").alias("url"))


def planned_candidates(responses: DataFrame, plan: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Responses whose (entity, key) lies in a planned range, tagged with the plan's ``by``
    columns. Ranges are cut into key blocks and joined on (entity, block), so a plan of any
    size is an equality join, which adaptive execution broadcasts or splits as it measures."""
    first, last = F.floor(F.col("lo") / KEY_BLOCK), F.floor(F.col("hi") / KEY_BLOCK)
    p = plan.select("entity_id", *by, "lo", "hi", F.explode(F.sequence(first, last)).alias("_blk")).alias("p")
    r = responses.withColumn("_blk", F.floor(F.col("key") / KEY_BLOCK)).alias("r")
    j = r.join(p, (F.col("r.entity_id") == F.col("p.entity_id")) & (F.col("r._blk") == F.col("p._blk"))
               & F.col("r.key").between(F.col("p.lo"), F.col("p.hi")))
    return j.select(*[F.col(f"r.{c}") for c in responses.columns], *[F.col(f"p.{c}") for c in by])


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object.

    ``json_object_keys`` stops after the object; as the only item of an array, text behind it
    fails to parse or counts as another item.
    """
    items = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.json_object_keys(body).isNotNull() & (items == 1)


def choose_responses(candidates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per planned (entity, key): the latest usable response (status 200 with a JSON object
    body), else the latest response, with the outcome. Latest means greatest
    ``fetched_at``, then ``response_id``. One partial aggregate; no group is collected."""
    usable = (F.col("status") == 200) & is_json_object(F.col("body"))
    c = candidates.withColumn("_usable", F.coalesce(usable, F.lit(False)))
    order = F.struct("_usable", "fetched_at", "response_id")
    pick = F.struct("response_id", "fetched_at", "status", "body", "error", "_usable")
    g = c.groupBy("entity_id", "key", *by).agg(F.max_by(pick, order).alias("c"))
    outcome = (F.when(F.col("c._usable"), "ok").when(F.col("c.status") == 404, "not_found")
               .when(F.col("c.status") == 200, "parse_error").otherwise("fetch_error"))
    return g.select("entity_id", "key", *by, "c.response_id", "c.fetched_at", "c.status", "c.body", "c.error",
                    outcome.alias("outcome"))


def _as_written(body: Column, field: str, value: Column) -> Column:
    """A number as the body writes it, such as 1.50, which Spark's parser turns into 1.5; other values unchanged."""
    written = F.regexp_extract(body, rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    # The parser leaves whole numbers as they are, so most bodies need no search.
    shortened = value.rlike(r"^-?[0-9]+(\.[0-9]+(E-?[0-9]+)?|E-?[0-9]+)$") & (written != value)
    return F.when(shortened & (written.try_cast("double") == value.try_cast("double")), written).otherwise(value)


def parse_payload_columns(body: Column) -> dict[str, Column]:
    """The twelve staging columns of a JSON body by exact field name, plus the raw text of
    ``num`` (to tell a missing num from one of the wrong type) and the unknown fields.

    ``num`` is kept only when it is a JSON integer fitting 64 bits; a quoted or fractional
    number gives NULL. Objects and arrays are kept as their JSON text.
    """
    # With options stated, Spark keeps one parse for all fields instead of one for each.
    text = F.from_json(body, _TEXT_SCHEMA, {"mode": "PERMISSIVE"})
    integer = F.from_json(body, "num bigint", {"mode": "PERMISSIVE"})
    known = F.array(*[F.lit(c) for c in STAGED_COLUMNS])
    cols = {"num": integer.getField("num")}
    for c in TEXT_FIELDS:
        cols[c] = _as_written(body, c, text.getField(c))
    # A null num is there, though it is no integer.
    cols["_num_text"] = F.coalesce(text.getField("num"), F.when(F.array_contains(F.json_object_keys(body), "num"), "null"))
    cols["unknown_fields"] = F.array_sort(F.array_except(F.json_object_keys(body), known))
    return cols


def payload_parse(responses: DataFrame) -> DataFrame:
    """Every response whose body is a JSON object, as the twelve staging columns."""
    cols = parse_payload_columns(F.col("body"))
    return responses.where(is_json_object(F.col("body"))).select(
        "response_id", "entity_id", "key", *[cols[c].alias(c) for c in STAGED_COLUMNS],
        cols["unknown_fields"].alias("unknown_fields"))


def _same_num() -> list[Column]:
    """Grouping by num; keys without one (failed fetches) are spread by key instead of sharing a group."""
    return [F.col("num"), F.when(F.col("num").isNull(), F.col("key"))]


def contract_violations(parsed: DataFrame, num_text: str = "_num_text") -> Column:
    """Array of ``(column_name, rule)`` staging-contract violations of a parsed row."""
    checks = []
    for c in NOT_NULL_COLUMNS:
        if c == "num":
            wrong_type = F.col(num_text).isNotNull() & F.col("num").isNull()
            checks.append(F.when(wrong_type, F.struct(F.lit("num").alias("column_name"), F.lit("type").alias("rule"))))
            checks.append(F.when(F.col(num_text).isNull(),
                                 F.struct(F.lit("num").alias("column_name"), F.lit("not_null").alias("rule"))))
        else:
            checks.append(F.when(F.col(c).isNull(),
                                 F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
    for c, limit in LENGTH_LIMITS.items():
        checks.append(F.when(F.char_length(c) > limit,
                             F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"))))
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def staging_contract_check(responses: DataFrame) -> DataFrame:
    """One row per (response, column, rule) violated by a parsed body."""
    cols = parse_payload_columns(F.col("body"))
    parsed = responses.where(is_json_object(F.col("body"))).select(
        "response_id", *[cols[c].alias(c) for c in STAGED_COLUMNS], cols["_num_text"].alias("_num_text"))
    return parsed.select("response_id", F.explode(contract_violations(parsed)).alias("v")).select(
        "response_id", "v.column_name", "v.rule")


def classify_chosen(chosen: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Parse the usable chosen responses and give every planned key a ``reason`` it is not
    staged (NULL for staged rows): its fetch outcome, ``contract`` or ``duplicate_key``
    (a num shared by two or more otherwise stageable rows of one entity)."""
    ok = F.col("outcome") == "ok"
    cols = parse_payload_columns(F.when(ok, F.col("body")))
    parsed = chosen.select("entity_id", "key", *by, "response_id", "status", "error", "outcome",
                           *[cols[c].alias(c) for c in STAGED_COLUMNS], cols["_num_text"].alias("_num_text"))
    checked = parsed.withColumn("_violations", contract_violations(parsed))
    clean = ok & (F.size("_violations") == 0)
    w = Window.partitionBy("entity_id", *_same_num(), *by)
    with_dups = checked.withColumn("_clean", clean).withColumn(
        "_dups", F.count(F.when(F.col("_clean"), F.lit(1))).over(w))
    reason = (F.when(~ok, F.col("outcome")).when(~F.col("_clean"), F.lit("contract"))
              .when(F.col("_dups") > 1, F.lit("duplicate_key")))
    return with_dups.withColumn("reason", reason).drop("_violations", "_clean", "_dups", "_num_text")


def parsed_flags(responses: DataFrame) -> DataFrame:
    """Per response: the parsed ``num`` and whether the body passes the staging contract
    (``clean``), computed only for usable responses (``usable`` column required)."""
    cols = parse_payload_columns(F.when(F.col("usable"), F.col("body")))
    parsed = responses.select("*", *[cols[c].alias(c) for c in STAGED_COLUMNS if c != "num"],
                              cols["num"].alias("num"), cols["_num_text"].alias("_num_text"))
    clean = F.col("usable") & (F.size(contract_violations(parsed)) == 0)
    return parsed.select("entity_id", "key", "response_id", "fetched_at", "status", "error", "usable",
                         *[c for c in responses.columns if c in ("bucket",)], "num", clean.alias("clean"))


def classify_flags(chosen: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``reason`` for chosen responses already reduced to ``usable``, ``num`` and ``clean``:
    the fetch outcome, ``contract``, ``duplicate_key`` or NULL when staged."""
    outcome = (F.when(F.col("usable"), "ok").when(F.col("status") == 404, "not_found")
               .when(F.col("status") == 200, "parse_error").otherwise("fetch_error"))
    w = Window.partitionBy("entity_id", *_same_num(), *by)
    dups = F.count(F.when(F.col("clean"), F.lit(1))).over(w)
    reason = (F.when(~F.col("usable"), outcome).when(~F.col("clean"), F.lit("contract"))
              .when(dups > 1, F.lit("duplicate_key")))
    return chosen.withColumn("reason", reason)


def staged_rows(classified: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("entity_id", *by, *STAGED_COLUMNS)


def reject_rows(classified: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "entity_id", "key", *by, "reason", "status", "error")


def control_advance(control: DataFrame, plan: DataFrame, chosen: DataFrame, mode: str | None,
                    at: dt.datetime) -> DataFrame:
    """The next control table: every entity stamped with the attempt time; watermarks move
    to just below the first transient fetch failure of the planned range (or to its end)
    and are never lowered. Not-found, parse, contract and duplicate rejects do not hold
    the watermark back."""
    first_failure = chosen.where(F.col("outcome") == "fetch_error").groupBy("entity_id").agg(
        F.min("key").alias("_e"))
    cand = plan.join(first_failure, "entity_id", "left").select(
        "entity_id", F.when(F.col("_e").isNotNull(), F.col("_e") - 1).otherwise(F.col("hi")).alias("_cand"))
    j = control.join(cand, "entity_id", "left")
    wm = F.when(F.col("_cand").isNull(), F.col("watermark")).otherwise(F.greatest("watermark", "_cand"))
    return j.select(
        "entity_id", "entity_name", wm.cast("bigint").alias("watermark"),
        F.lit(truncate_seconds(at)).cast("timestamp_ntz").alias("last_attempt_at"),
        "endpoint", F.lit(resolve_full(mode)).cast("int").alias("full_load"))


def missing_keys(responses: DataFrame) -> DataFrame:
    """Keys up to each entity's high mark the source never served with status 200, with the
    number of fetches and the status of the latest one."""
    marks = source_high_marks(responses).where(F.col("high_mark") >= 1).select(
        "entity_id", F.lit(1).cast("bigint").alias("lo"), F.col("high_mark").alias("hi"))
    keys = expand_keys(marks)
    per_key = responses.groupBy("entity_id", "key").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("status") == 200).alias("_ok"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    j = keys.join(per_key, ["entity_id", "key"], "left")
    return j.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "entity_id", "key", F.coalesce(F.col("fetched"), F.lit(0)).cast("bigint").alias("fetched"), "last_status")


def field_profile(responses: DataFrame) -> DataFrame:
    """One row per entity and top-level field of its JSON object bodies.

    Types are those of JSON, with ``integer`` for numbers written without fraction or exponent.
    Variants keep such numbers as whole numbers, or as decimals without scale beyond 64 bits.
    """
    bodies = responses.where(is_json_object(F.col("body"))).select(
        "entity_id", F.try_parse_json("body").alias("body"))
    totals = bodies.groupBy("entity_id").agg(F.count(F.lit(1)).alias("bodies"))
    fields = bodies.lateralJoin(bodies.sparkSession.tvf.variant_explode(F.col("body").outer()))
    kind, text = F.schema_of_variant("value"), F.try_variant_get("value", "$", "string")
    huge = kind.rlike(r"^DECIMAL\(\d+,0\)$") & (F.abs(text.try_cast("decimal(38,0)")) >= F.lit(str(2 ** 63)).cast("decimal(38,0)"))
    json_type = (F.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
                 .when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
                 .when((kind == "BIGINT") | huge, "integer").when(kind != "VOID", "number"))
    seen = fields.select("entity_id", F.col("key").alias("field"), json_type.alias("type"),
                         F.when(kind == "STRING", F.char_length(text)).alias("chars"))
    profile = seen.groupBy("entity_id", "field").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(F.col("type").isNull()).alias("nulls"),
        F.array_sort(F.collect_set("type")).alias("types"), F.max("chars").alias("max_length"))
    missing = F.col("bodies") - F.col("present")
    return profile.join(totals, "entity_id").select(
        "entity_id", "field", "present", missing.alias("missing"), "nulls", "types", "max_length",
        (missing + F.col("nulls") > 0).alias("nullable"))


def next_contract(control: DataFrame, profile: DataFrame) -> DataFrame:
    """Each entity's next staging table: the declared columns, widened and extended by the fields it serves.

    ``profile`` comes from :func:`field_profile`. Columns keep their types and NOT NULL marks, limits only grow and
    new fields are nullable, so rows that fit the old table fit the next one.
    """
    declared = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit("bigint" if c == "num" else "string").alias("type"),
        F.lit(c not in NOT_NULL_COLUMNS).alias("nullable"), F.lit(LENGTH_LIMITS.get(c)).cast("int").alias("max_length"))
        for c in STAGED_COLUMNS])
    base = control.select("entity_id", F.explode(declared).alias("c")).select("entity_id", "c.*")
    seen = profile.join(control.select("entity_id"), "entity_id", "left_semi").select(
        "entity_id", F.col("field").alias("column_name"), "types", F.col("max_length").alias("longest"))

    def only(*types: str) -> Column:
        return (F.size("types") > 0) & (F.size(F.array_except("types", F.array(*map(F.lit, types)))) == 0)

    served = (F.when(only("integer"), "bigint").when(only("boolean"), "boolean").when(only("integer", "number"), "double")
              .otherwise("string"))
    added = F.col("type").isNull()
    widened = F.col("longest") > F.col("max_length")
    return base.join(seen, ["entity_id", "column_name"], "full_outer").select(
        "entity_id", "column_name", F.coalesce("type", served).alias("type"), F.coalesce("nullable", F.lit(True)).alias("nullable"),
        F.when(added, F.when(only("string"), F.col("longest"))).when(widened, F.col("longest")).otherwise(F.col("max_length"))
        .cast("int").alias("max_length"),
        F.when(added, "added").when(widened, "widened").otherwise("same").alias("change"))
