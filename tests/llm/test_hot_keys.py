"""Joins that spread hot keys give what a plain join gives."""

import pytest
from pyspark.sql import functions as F

from impressionist.llm.hot_keys import hot_keys, join_spread


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti", "left"])
def test_spread_join_equals_a_plain_join(spark, how):
    # A third of the rows has key 0; 3 rows of the other side have it too.
    rows = spark.range(6000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    other = spark.createDataFrame([(0, "a"), (0, "b"), (0, "b"), (1, "c"), (7000, "d")], "k long, w string")
    hot = hot_keys(rows.groupBy("k").agg(F.count("*").alias("n")), ["k"])
    assert [tuple(r) for r in hot.collect()] == [(0, 334)]
    plain = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert plain(join_spread(rows, other, ["k"], hot, how)) == plain(rows.join(other, "k", how))


def test_no_rows(spark):
    rows = spark.createDataFrame([], "k long, v long")
    hot = hot_keys(rows.groupBy("k").agg(F.count("*").alias("n")), ["k"])
    assert join_spread(rows, rows.select("k"), ["k"], hot, "inner").count() == 0
