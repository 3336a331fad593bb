"""Newest version per key and the upsert rules."""

from pyspark.sql import functions as F

from claimslake.operators.versioning import distinct_by_key, latest_per_key, upsert_latest


def test_upsert_table(spark):
    target = spark.createDataFrame(
        [("keep", 5, "t"), ("older", 1, "t"), ("same", 2, "t"), ("newer_target", 2, "t"),
         ("null_source", 2, "t"), ("null_target", None, "t"), ("null_both", None, "t")],
        "k string, v int, who string")
    source = spark.createDataFrame(
        [("new", None, "s"), ("older", 2, "s"), ("same", 2, "s"), ("newer_target", 1, "s"),
         ("null_source", None, "s"), ("null_target", 1, "s"), ("null_both", None, "s")],
        "k string, v int, who string")
    got = {r["k"]: r["who"] for r in upsert_latest(target, source, ["k"], "v").collect()}
    assert got == {"keep": "t", "new": "s", "older": "s", "same": "t", "newer_target": "t",
                   "null_source": "t", "null_target": "s", "null_both": "s"}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", None, "y")], "k string, v int, w string")
    source = spark.createDataFrame([("a", 2, "z"), ("b", None, "y"), ("c", 1, "q")], "k string, v int, w string")
    once = upsert_latest(target, source, ["k"], "v")
    twice = upsert_latest(once, source, ["k"], "v")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_latest_per_key_orders_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame([("a", None, "z"), ("a", 1, "y"), ("a", 1, "x"), ("b", None, "q"), ("b", None, "p")],
                               "k string, v int, c string")
    got = latest_per_key(df, ["k"], [F.col("v").desc_nulls_last(), F.col("c").asc_nulls_last()])
    assert sorted(map(tuple, got.collect())) == [("a", 1, "x"), ("b", None, "p")]


def test_latest_per_key_plan_limits_groups_before_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = latest_per_key(df, ["k"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_distinct_by_key(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3")], "k string, d string")
    assert distinct_by_key(df, ["k"]).count() == 2
