import datetime as dt

from pyspark.sql import functions as F

from starfold.functions import FIRST_START, OPEN_END
from starfold.operators import history as h
from starfold.sources.tables import SCHEMAS

T1, T2, T3, T4 = (dt.datetime(2021, 1, d, 6, 0, 0) for d in (1, 2, 3, 4))


def batch(spark, rows, at):
    data = [(num, "2021", "1", "1", title, title, f"img{num}", None, None, "", None, None, at) for num, title in rows]
    return spark.createDataFrame(data, SCHEMAS["comic_batches"])


def versions(df, comic):
    return sorted((r["title"], r["valid_from"], r["valid_to"]) for r in df.where(F.col("comic_id") == comic).collect())


def fixed(spark, df):
    return spark.createDataFrame(df.collect(), h.HISTORY_SCHEMA)


def test_merge_golden_sequence(spark):
    hist = h.empty_history(spark)
    hist, rej = h.merge_batch(hist, batch(spark, [(1, "A"), (2, "X")], T1))
    hist = fixed(spark, hist)
    assert versions(hist, 1) == [("A", FIRST_START, OPEN_END)]
    assert versions(hist, 2) == [("X", FIRST_START, OPEN_END)]
    hist, rej = h.merge_batch(hist, batch(spark, [(1, "B")], T2))
    hist = fixed(spark, hist)
    assert versions(hist, 1) == [("A", FIRST_START, T2), ("B", T2, OPEN_END)]
    assert [r["title"] for r in h.as_of(hist, T2).where("comic_id = 1").collect()] == ["B"]
    same, rej = h.merge_batch(hist, batch(spark, [(1, "B")], T2))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, hist.collect())) and rej.count() == 0
    same, rej = h.merge_batch(hist, batch(spark, [(1, "C")], T2))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, hist.collect()))
    assert [r["reason"] for r in rej.collect()] == ["out_of_order"]
    hist, rej = h.merge_batch(hist, batch(spark, [(1, "A")], T3))
    hist = fixed(spark, hist)
    assert versions(hist, 1) == [("A", FIRST_START, T2), ("A", T3, OPEN_END), ("B", T2, T3)]
    same, rej = h.merge_batch(hist, batch(spark, [(1, "B")], T2))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, hist.collect())) and rej.count() == 0
    hist, rej = h.merge_batch(hist, batch(spark, [(3, "X")], T4))
    hist = fixed(spark, hist)
    assert versions(hist, 3) == [("X", FIRST_START, OPEN_END)]
    same, rej = h.merge_batch(hist, batch(spark, [], T4))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, hist.collect()))
    assert h.integrity_audit(hist).count() == 0


def test_build_equals_fold_and_conflicts_are_skipped(spark):
    rows = batch(spark, [(1, "A"), (2, "X")], T1).unionByName(batch(spark, [(1, "B"), (1, "B"), (2, "Y"), (2, "Z")], T2))
    rows = rows.unionByName(batch(spark, [(1, "A")], T3))
    built = h.build_history(rows)
    assert versions(built, 1) == [("A", FIRST_START, T2), ("A", T3, OPEN_END), ("B", T2, T3)]
    assert versions(built, 2) == [("X", FIRST_START, OPEN_END)]
    conflicts = h.batch_conflicts(rows).collect()
    assert [(r["num"], r["rows"], r["variants"]) for r in conflicts] == [(2, 2, 2)]
    folded = h.empty_history(spark)
    for t in (T1, T2, T3):
        folded, _ = h.merge_batches(fixed(spark, folded), rows.where(F.col("loaded_at") == F.lit(t)))
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, built.collect()))


def test_build_on_real_batches_is_consistent(spark, sf001):
    from starfold.sources.tables import Tables

    built = h.build_history(Tables(spark, sf001).comic_batches)
    assert h.integrity_audit(built).count() == 0
    per = built.groupBy("comic_id").agg(F.count_if(F.col("valid_to") == F.lit(OPEN_END)).alias("open"))
    assert per.where("open <> 1").count() == 0


def test_change_log_names_changed_columns(spark):
    rows = batch(spark, [(1, "A")], T1).unionByName(batch(spark, [(1, "B")], T2))
    log = h.change_log(h.build_history(rows)).collect()
    assert [(r["previous_title"], r["title"], r["changed_columns"]) for r in log] == [("A", "B", ["safe_title", "title"])]
