from pyspark.sql import functions as F

from martworks.operators.ranking import dense_ids, global_rank, quantile_score


def _ntile(n, k):
    q, r = divmod(n, k)
    out = []
    for tile in range(1, k + 1):
        out += [tile] * (q + 1 if tile <= r else q)
    return out


def test_quantile_score_equals_ntile_for_many_sizes(spark):
    for n in [1, 2, 4, 5, 7, 13, 60]:
        df = spark.range(n).select(F.col("id").alias("user_id"), (F.col("id") % 3).alias("m"))
        got = quantile_score(df, "m", "user_id", "s", 5).orderBy("m", "user_id").collect()
        assert [r.s for r in got] == _ntile(n, 5), n


def test_seven_users_give_sizes_2_2_1_1_1(spark):
    df = spark.range(7).select(F.col("id").alias("user_id"), F.lit(0).alias("m"))
    sizes = quantile_score(df, "m", "user_id", "s").groupBy("s").count().orderBy("s").collect()
    assert [r["count"] for r in sizes] == [2, 2, 1, 1, 1]


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(1000).select(F.col("id"), ((F.col("id") * 7919) % 101).alias("v"))
    ranked = global_rank(df, ["v", "id"], partitions=7).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 1001))
    keys = [(r.v, r.id) for r in ranked]
    assert keys == sorted(keys)


def test_dense_ids_with_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    rows = dense_ids(df, ["k"], "id", start=10).orderBy("k").collect()
    assert [(r.k, r.id) for r in rows] == [("a", 11), ("b", 12), ("c", 13)]


def test_ordered_lag_equals_window_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    from martworks.operators.ranking import ordered_lag

    df = spark.range(500).select((F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 17)).alias("k"),
                                 ((F.col("id") * 37) % 101).alias("t"), F.col("id"))
    got = {(r.id, r.previous_t) for r in ordered_lag(df, ["k"], ["t", "id"], ["t"]).collect()}
    want = {(r.id, r.p) for r in df.select("id", F.lag("t").over(Window.partitionBy("k").orderBy("t", "id")).alias("p")).collect()}
    assert got == want


def test_stacked_scores_equal_separate_scores(spark):
    from martworks.operators.ranking import quantile_scores

    df = spark.range(53).select(F.col("id").alias("u"), (F.col("id") % 4).alias("a"), ((F.col("id") * 13) % 7).cast("double").alias("b"))
    together = {r.u: (r.sa, r.sb) for r in quantile_scores(df, {"sa": "a", "sb": "b"}, "u").collect()}
    one = {r.u: r.sa for r in quantile_score(df, "a", "u", "sa").collect()}
    two = {r.u: r.sb for r in quantile_score(df, "b", "u", "sb").collect()}
    assert together == {u: (one[u], two[u]) for u in one}
