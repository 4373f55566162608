"""Global positions without a single-partition window."""

import random

from pyspark.sql import functions as F

from panelcast.operators.ordering import global_positions


def test_positions_match_sorted_order(spark):
    rng = random.Random(1)
    names = ["b", "B", "a", "é", "A ", "ab", "Zed", "zed"] + [f"n{rng.random()}" for _ in range(300)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = global_positions(df, [F.col("name").asc()]).collect()
    by_pos = [r["name"] for r in sorted(got, key=lambda r: r["position"])]
    assert by_pos == sorted(names, key=lambda s: s.encode("utf-8"))
    assert sorted(r["position"] for r in got) == list(range(1, len(names) + 1))
    plan = global_positions(df, [F.col("name").asc()])._jdf.queryExecution().toString()
    assert "WindowExec" not in plan or "partitionSpec=[]" not in plan


def test_positions_within_hot_groups_match_windows(spark):
    from pyspark.sql import Window
    from panelcast.operators.ordering import positions_within
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", "c"]), rng.randint(1, 9), rng.random())
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, week int, v double").repartition(5)
    order = [F.col("week").asc(), F.col("v").asc()]
    want = df.select("*", F.row_number().over(Window.partitionBy("k").orderBy(*order))
                     .alias("position"))
    got = positions_within(df, "k", order, hot_threshold=50)
    assert sorted(got.collect()) == sorted(want.collect())
