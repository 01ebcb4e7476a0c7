import datetime as dt

from starfold.operators import ingest
from starfold.sources.tables import SCHEMAS

AT = dt.datetime(2024, 1, 1, 6, 0, 0, 123456)
BODY = '{{"num": {k}, "year": "2020", "month": "1", "day": "2", "title": "t{k}", "safe_title": "t{k}", "img": "i{k}"}}'


def control(spark, watermark):
    return spark.createDataFrame([(1, "e", watermark, None, "https://x/info", 0)], SCHEMAS["entity_control"])


def responses(spark, outcomes):
    rows = []
    for i, (k, status) in enumerate(outcomes):
        body = BODY.format(k=k) if status == 200 else None
        rows.append((i + 1, 1, k, f"u{k}", status, body, None if status == 200 else "err", dt.datetime(2023, 1, 1, 0, 0, i)))
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def run(spark, mode, watermark, outcomes):
    ctl = control(spark, watermark)
    resp = responses(spark, outcomes)
    plan = ingest.load_range_plan(ctl, ingest.source_high_marks(resp), mode)
    chosen = ingest.choose_responses(ingest.planned_candidates(resp, plan))
    keys = sorted(r["key"] for r in chosen.collect())
    p = plan.collect()
    nxt = ingest.control_advance(ctl, plan, chosen, mode, AT).first()
    return (p[0]["lo"], p[0]["hi"]) if p else None, keys, nxt["watermark"], nxt["last_attempt_at"]


def test_range_planning_and_watermarks(spark):
    ok5 = [(k, 200) for k in range(1, 6)]
    assert run(spark, "1", 3, ok5)[0::2] == ((1, 5), 5)
    assert run(spark, "0", None, ok5)[0::2] == ((1, 5), 5)
    assert run(spark, "0", 3, ok5)[0:3] == ((4, 5), [4, 5], 5)
    assert run(spark, "x", 3, ok5)[0::2] == ((4, 5), 5)
    assert run(spark, "0", 5, ok5)[0::2] == (None, 5)
    assert run(spark, "0", 7, ok5)[0::2] == (None, 7)
    not_found = [(1, 200), (2, 200), (3, 200), (4, 404), (5, 200)]
    assert run(spark, "0", 2, not_found)[0::2] == ((3, 5), 5)
    timed_out = [(1, 200), (2, 200), (3, 200), (4, None), (5, 200)]
    plan, keys, wm, stamped = run(spark, "0", 2, timed_out)
    assert (plan, wm) == ((3, 5), 3)
    assert stamped == AT.replace(microsecond=0)


def test_mode_is_exactly_one(spark):
    for mode, full in [("1", 1), ("1 ", 0), ("FULL", 0), ("", 0), (None, 0), ("0", 0)]:
        assert ingest.load_mode_resolve(control(spark, 3), mode).first()["full_load"] == full


def test_payload_parse_cases(spark):
    bodies = [
        (1, '{"num": 1, "title": "a", "thumb": "x", "lang": "en"}'),
        (2, '{"num": "2", "title": "b", "extra_parts": {"k": [1, 2]}}'),
        (3, '<html><body>maintenance</body></html>'),
        (4, '{"num": 4, "title": "caf\\u00e9", "year": 2020}'),
        (5, '{"num": 5, "title": "trunc'),
    ]
    rows = [(rid, 1, rid, "u", 200, b, None, dt.datetime(2023, 1, 1)) for rid, b in bodies]
    parsed = {r["response_id"]: r for r in ingest.payload_parse(spark.createDataFrame(rows, SCHEMAS["api_responses"])).collect()}
    assert sorted(parsed) == [1, 2, 4]
    assert parsed[1]["num"] == 1 and parsed[1]["unknown_fields"] == ["lang", "thumb"] and parsed[1]["alt"] is None
    assert parsed[2]["num"] is None and parsed[2]["extra_parts"].replace(" ", "") == '{"k":[1,2]}'
    assert parsed[4]["title"] == "café" and parsed[4]["year"] == "2020"


def test_contract_check_cases(spark):
    long_title = "x" * 501
    bodies = [
        (1, '{"num": 1, "year": "2020", "month": "1", "day": "2", "safe_title": "s", "img": "i"}'),
        (2, '{"num": 2, "year": "2020", "month": "1", "day": "2", "title": "%s", "safe_title": "s", "img": "i"}' % long_title),
        (3, '{"num": "x", "year": "2020", "month": "1", "day": "2", "title": "t", "safe_title": "s", "img": "i"}'),
        (4, '{"num": 4, "year": "2020", "month": "1", "day": "2", "title": " ", "safe_title": "", "img": "i"}'),
    ]
    rows = [(rid, 1, rid, "u", 200, b, None, dt.datetime(2023, 1, 1)) for rid, b in bodies]
    got = sorted(tuple(r) for r in ingest.staging_contract_check(spark.createDataFrame(rows, SCHEMAS["api_responses"])).collect())
    assert got == [(1, "title", "not_null"), (2, "title", "length"), (3, "num", "type")]


def test_every_extracted_key_is_staged_or_rejected(spark, data_root, scratch):
    """The reject report and the staged rows split the extracted keys between them."""
    from pyspark.sql import functions as F

    from starfold.plans import ingest_jobs

    for tables in ("sf0.01", "odd"):
        root = f"{data_root}/{tables}"
        extract = ingest_jobs.multi_entity_extract(spark, root)
        rejects = ingest_jobs.fetch_reject_report(spark, root)
        staged = ingest_jobs.incremental_ingest(spark, root, out_dir=f"{scratch}/{tables}")

        def per_entity(df):
            return {r[0]: r[1] for r in df.groupBy("entity_id").count().collect()}

        e, r, s = per_entity(extract), per_entity(rejects), per_entity(staged)
        assert all(e[k] == r.get(k, 0) + s.get(k, 0) for k in e) and set(r) | set(s) <= set(e)
        joined = rejects.join(extract.select("entity_id", "key", "outcome", F.col("status").alias("s")),
                              ["entity_id", "key"], "left")
        assert joined.where(F.col("outcome").isNull()).count() == 0
        assert joined.where((F.col("outcome") != "ok") & (F.col("reason") != F.col("outcome"))).count() == 0
        assert joined.where((F.col("outcome") == "ok") & ~F.col("reason").isin("contract", "duplicate_key")).count() == 0
        assert joined.where(~F.col("status").eqNullSafe(F.col("s"))).count() == 0


def test_numbers_keep_their_text(spark):
    """Numbers outside quotes stay as written; a null num breaks the type rule."""
    bodies = ['{"num": 1, "title": 1.50, "alt": "1.5", "news": 2e3, "year": 2020, "extra_parts": {"x": 1.50}}', '{"num": null}', "{}"]
    rows = spark.createDataFrame([(i, 1, i, "u", 200, body, None, None) for i, body in enumerate(bodies)], SCHEMAS["api_responses"])
    first = ingest.payload_parse(rows).where("response_id = 0").first()
    assert (first.title, first.alt, first.news, first.year) == ("1.50", "1.5", "2e3", "2020")
    broken = {(r.response_id, r.rule) for r in ingest.staging_contract_check(rows).where("column_name = 'num'").collect()}
    assert broken == {(1, "type"), (2, "not_null")}
