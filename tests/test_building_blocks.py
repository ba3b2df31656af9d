"""Smaller building blocks: lookups, partition tags, fills, flags, counters, time keys, text cleaning, sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickscope.functions import text, times
from clickscope.operators import relational as rel
from clickscope.sources.text import read_delimited, read_json


def test_lookup_and_partition_tags(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    got = [r["v"] for r in rel.lookup_values(df, "k", {1: "one", 2: "two"}, "v").collect()]
    assert got == ["one", "two", None]
    tagged = rel.tag_partitions(df.repartition(3))
    assert tagged.count() == 3 and tagged.where(F.col("partition_id").isNull()).count() == 0


def test_left_fill_and_flagged_anti_join(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    b = spark.createDataFrame([(1, 5, True), (2, 7, False)], "k int, n int, flag boolean")
    filled = {r["k"]: r["n"] for r in rel.join_left_fill(a, b.select("k", "n"), ["k"], {"n": 0}).collect()}
    assert filled == {1: 5, 2: 7, 3: 0}
    assert sorted(r["k"] for r in rel.join_anti_flagged(a, b, ["k"], "flag").collect()) == [2, 3]


def test_observed_counters_arrive_with_the_action(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "n int")
    observed, obs = rel.observed_counters(df, "c", {"big": F.count_if(F.col("n") > 4), "total": F.sum("n")})
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"big": 2, "total": 15}


def test_time_keys_and_comparisons(spark):
    df = spark.createDataFrame([("2024-03-01 7:05:09", "2024-03-01 7:04:00")], "a string, b string")
    a, b = times.parse_action_time("a"), times.parse_action_time("b")
    keys = times.time_buckets(a)
    r = df.select(times.seconds_between(a, b).alias("d"), *[c.alias(k) for k, c in keys.items()]).first()
    assert r["d"] == 69 and r["date_key"] == "20240301" and r["hour_key"] == "2024-03-01_07"
    assert r["minute_key"] == "202403010705" and r["date"] == dt.date(2024, 3, 1)
    bad = spark.createDataFrame([("2024-03-01T07:05:09Z",), ("1709276709000",), ("",)], "a string")
    assert [x[0] for x in bad.select(times.parse_action_time("a")).collect()] == [None, None, None]


def test_text_cleaning(spark):
    df = spark.createDataFrame([(",a,b,", "7"), ("", "123"), (None, None)], "s string, n string")
    got = [tuple(r) for r in df.select(text.is_blank("s"), text.trim_commas("s"), text.pad_two_digits("n")).collect()]
    assert got == [(False, "a,b", "07"), (True, "", "123"), (True, None, None)]


def test_delimited_and_json_files(spark, scratch):
    path = f"{scratch}/files"
    spark.createDataFrame([("1 ann 30",), ("2 bob x",)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/people")
    people = read_delimited(spark, f"{path}/people", "id int, name string, age int", sep=" ").orderBy("id").collect()
    assert [tuple(r) for r in people] == [(1, "ann", 30), (2, "bob", None)]
    spark.createDataFrame([('{"name": "ann", "age": 30}',), ('{"name": "bob"}',)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/json")
    j = read_json(spark, f"{path}/json")
    assert sorted(j.columns) == ["age", "name"] and j.count() == 2
