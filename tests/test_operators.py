"""Generic operators: rankings, lists, records, salting and skew-safe joins equal the plain ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickscope.functions import records
from clickscope.operators import relational as rel
from clickscope.operators import skew


def sorted_rows(rows):
    return sorted(rows, key=str)


def test_top_values_per_group_has_no_padding(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 9)], "k string, v int")
    got = {r["k"]: r["top_values"] for r in rel.top_values_per_group(df, "k", "v", 3).collect()}
    assert got == {"a": [4, 3, 2], "b": [9]}


def test_unsalt_keeps_underscores_in_keys(spark):
    df = spark.createDataFrame([("3_a_b",), ("a_b",)], "k string")
    assert [r[0] for r in df.select(records.unsalt_key("k")).collect()] == ["a_b", "a_b"]


def test_salt_then_unsalt_round_trip(spark):
    df = spark.createDataFrame([("x_1",), ("y",)], "k string")
    salted = df.select(records.salt_key("k", F.col("k"), 10).alias("s"))
    assert sorted(r[0] for r in salted.select(records.unsalt_key("s")).collect()) == ["x_1", "y"]


def test_kv_records(spark):
    df = spark.createDataFrame([("a=1|b=|c=3=4|a=9|d",)], "r string")
    r = df.select(records.unpack_kv_field("r", "a"), records.unpack_kv_field("r", "b"),
                  records.unpack_kv_field("r", "c"), records.update_kv_field("r", "a", "5"),
                  records.update_kv_field("r", "z", "5")).first()
    assert tuple(r) == ("1", None, None, "a=5|b=|c=3=4|a=9|d", "a=1|b=|c=3=4|a=9|d")


def test_compose_label_prints_null(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, name string")
    assert df.select(records.compose_label("id", "name")).first()[0] == "1:null"


def _facts(spark):
    rows = [(1, i) for i in range(300)] + [(2, 1), (3, 2), (None, 3), (1, 0)]
    return spark.createDataFrame(rows, "k bigint, v int")


def test_salted_and_hot_key_joins_equal_plain_join(spark):
    facts = _facts(spark)
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (4, "d")], "k bigint, name string")
    plain = sorted_rows(facts.join(dim, "k").collect())
    assert sorted_rows(skew.join_salted(facts, dim, "k", 7).select("k", "v", "name").collect()) == plain
    hot = skew.join_hot_keys(facts, dim, "k", n_hot=1, salts=5, fraction=1.0)
    assert sorted_rows(hot.select("k", "v", "name").collect()) == plain
    assert sorted_rows(skew.join_broadcast(facts, dim, "k").select("k", "v", "name").collect()) == plain


def test_salted_aggregation_equals_plain(spark):
    facts = _facts(spark)
    salted = skew.aggregate_salted(
        facts, ["k"], F.pmod(F.xxhash64("v"), F.lit(4)),
        partial={"n": F.count("*"), "d": F.count_distinct("v")},
        merge={"n": F.sum("n"), "d": F.sum("d")})
    plain = facts.groupBy("k").agg(F.count("*").alias("n"), F.count_distinct("v").alias("d"))
    assert sorted_rows(salted.collect()) == sorted_rows(plain.collect())


def test_cogroup_gives_one_row_per_key_with_empty_sides(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k bigint, v string")
    b = spark.createDataFrame([(2, True), (3, None)], "k bigint, w boolean")
    got = {r["k"]: (sorted(r["left_values"]), r["right_values"]) for r in rel.cogroup(a, b, "k", "v", "w").collect()}
    assert got == {1: (["x", "y"], []), 2: (["z"], [True]), 3: ([], [None])}


def test_optional_filters(spark):
    df = spark.createDataFrame([(5, "a", ["x"]), (None, "b", [])], "age int, p string, kw array<string>")
    assert df.where(rel.all_of([rel.optional_range(F.col("age"), 1, None)])).count() == 2
    assert df.where(rel.all_of([rel.optional_range(F.col("age"), 1, 9)])).count() == 1
    assert df.where(rel.all_of([rel.optional_any(F.col("kw"), ["x"], is_array=True)])).count() == 1
    assert df.where(rel.all_of([rel.optional_equal(F.col("p"), None)])).count() == 2


def test_a_replayed_batch_replaces_its_own_rows(spark, scratch):
    from clickscope.operators.sinks import read_batches, summed, write_batch
    ddl, path = "k string, n bigint", f"{scratch}/batches"
    assert read_batches(spark, path, ddl).count() == 0
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [], [("c", 5)], [("b", 1), ("a", 1)]]
    for i, rows in [*enumerate(batches), (1, batches[1])]:
        write_batch(spark.createDataFrame(rows, ddl), path, i)
    got = read_batches(spark, path, ddl)
    assert sorted(map(tuple, got.collect())) == sorted((*row, i) for i, rows in enumerate(batches) for row in rows)
    assert {r["k"]: r["n"] for r in summed(got, ["k"], "n").collect()} == {"a": 5, "b": 3, "c": 5}


def test_a_batch_that_is_empty_when_replayed_leaves_no_rows(spark, scratch):
    from clickscope.operators.sinks import read_batches, write_batch
    ddl, path = "k string, n bigint", f"{scratch}/emptied-batch"
    for i, rows in [(0, [("a", 1)]), (1, [("b", 2)]), (0, [])]:
        write_batch(spark.createDataFrame(rows, ddl), path, i)
    assert [tuple(r) for r in read_batches(spark, path, ddl).collect()] == [("b", 2, 1)]


def test_session_summary_does_not_depend_on_partitioning(spark):
    import random

    from clickscope.plans.sessions import summarize_sessions
    from .conftest import ACTION_DDL, action

    rng = random.Random(3)
    rows = [action(f"s{rng.randint(0, 9)}", f"2024-03-01 {rng.randint(0, 23)}:{rng.randint(0, 59):02d}:00",
                   user=rng.choice([1, 2, None]), kw=rng.choice(["a", "b", "", None]),
                   click_cat=rng.choice([1, 2, None])) for _ in range(200)]
    df = spark.createDataFrame(rows, ACTION_DDL)
    one = sorted_rows(summarize_sessions(df.coalesce(1)).collect())
    for n in (3, 17):
        assert sorted_rows(summarize_sessions(df.repartition(n)).collect()) == one
