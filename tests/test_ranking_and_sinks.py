"""Distributed rank helpers against brute force, and idempotent day replacement."""

import random

import numpy as np
from pyspark.sql import functions as F

from quire.functions.ranking import count_at_or_below, exact_median, ordered_row_number
from quire.sources.sinks import replace_days


def _values(seed, n=400):
    rng = random.Random(seed)
    # A third of all rows share one hot value; the rest spread out, with ties.
    return [0.0 if i % 3 == 0 else float(rng.randint(-50, 200)) / 4 for i in range(n)]


def test_count_at_or_below_matches_brute_force(spark):
    vals = _values(1)
    df = spark.createDataFrame([(g, i, v) for g in ("a", "b") for i, v in enumerate(vals if g == "a" else vals[:37])],
                               "g string, id long, v double")
    got = {(r.g, r.id): (r._at_or_below, r._group_n) for r in count_at_or_below(df, ["g"], "v", buckets=8).collect()}
    for g, sub in (("a", vals), ("b", vals[:37])):
        for i, v in enumerate(sub):
            assert got[(g, i)] == (sum(1 for x in sub if x <= v), len(sub))


def test_exact_median(spark):
    for n in (1, 2, 7, 400):
        vals = _values(n, n)
        df = spark.createDataFrame([("k", v) for v in vals], "g string, v double")
        assert exact_median(df, ["g"], "v", buckets=4).collect()[0].median == float(np.median(vals))


def test_ordered_row_number_is_consecutive(spark):
    vals = _values(3)
    df = spark.createDataFrame([(f"s{i:04d}", v) for i, v in enumerate(vals)], "name string, v double")
    rows = ordered_row_number(df, [F.col("v").desc(), F.col("name").asc()], "rank", partitions=5).collect()
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(vals) + 1))
    expected = sorted(zip(vals, [f"s{i:04d}" for i in range(len(vals))]), key=lambda t: (-t[0], t[1]))
    assert [(r.v, r.name) for r in ranked] == expected


def test_replace_days_keeps_other_days_and_is_idempotent(spark, scratch):
    path = f"{scratch}/table"
    day1 = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d string, x long").withColumn("d", F.to_date("d"))
    replace_days(day1, path, "d")
    new = spark.createDataFrame([("2024-01-02", 20), ("2024-01-02", 21)], "d string, x long").withColumn("d", F.to_date("d"))
    replace_days(new, path, "d")
    replace_days(new, path, "d")
    replace_days(new.where("false"), path, "d")
    got = sorted((str(r.d), r.x) for r in spark.read.parquet(path).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 20), ("2024-01-02", 21)]


def test_ingest_writer_round_trips_usable_and_rejected_rows(spark, data_dir, scratch):
    from quire.plans.quality import ingest_daily_sales, run_ingest_daily_sales

    src = f"{data_dir}/odd"
    sales, quarantine = f"{scratch}/sales", f"{scratch}/quarantine"
    run_ingest_daily_sales(spark, src, sales, quarantine)
    run_ingest_daily_sales(spark, src, sales, quarantine)
    expected = ingest_daily_sales(spark, src)
    cols = [c for c in expected.columns if c != "reason"]
    stored = spark.read.parquet(sales).select(*cols)
    usable = expected.where(F.col("reason").isNull()).select(*cols)
    assert stored.count() == usable.count()
    assert stored.exceptAll(usable).count() == 0 and usable.exceptAll(stored).count() == 0
    rejected = spark.read.parquet(quarantine).select(*expected.columns)
    wanted = expected.where(F.col("reason").isNotNull())
    assert rejected.exceptAll(wanted).count() == 0 and wanted.exceptAll(rejected).count() == 0


def test_row_numbers_of_many_rows_have_no_gaps(spark):
    df = spark.range(50_000).select(F.xxhash64("id").alias("v"), "id")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows = ordered_row_number(df, [F.col("v"), F.col("id")], "n").toPandas().sort_values("n")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows["n"].tolist() == list(range(1, 50_001)) and rows["v"].is_monotonic_increasing
