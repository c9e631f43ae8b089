import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.functions.frames import latest_per_key, next_in_sequence, top_k_per_group


def test_next_in_sequence_equals_lead_across_buckets(spark):
    rnd = random.Random(5)
    # one key holds most rows, spread over many sequence ranges; made-up values for the test
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 30), lsn, lsn * 10) for lsn in rnd.sample(range(5000), 1200)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    got = next_in_sequence(df, "k", "seq", "v", "nxt", bucket_width=64)
    want = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("k").orderBy("seq")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_salted_top_k_equals_plain_top_k(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "a", "a", "b", "c"]), i, rnd.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, score long")
    order = [F.desc("score"), F.asc("id")]
    got = top_k_per_group(df, ["g"], 5, order, "id", salts=8)
    want = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
            .where("rank <= 5"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_latest_per_key_prefers_greatest_order_and_keeps_nulls_lowest(spark):
    rows = [(1, None, "x"), (1, 3, "y"), (1, 2, "z"), (2, None, "w")]
    df = spark.createDataFrame(rows, "k long, v long, s string")
    got = {r.k: r.s for r in latest_per_key(df, ["k"], ["v"]).collect()}
    assert got == {1: "y", 2: "w"}
