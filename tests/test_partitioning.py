"""Placement of rows before a model fit."""

import re

from pyspark.sql import functions as F

from impressionist.operators import partitioning


def test_every_step_of_the_placement_has_partitions_for_all_rows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    rows = spark.range(300).select((F.col("id") % 290).alias("a"), F.lit(None).cast("double").alias("b"))
    placed = partitioning.placed_by_content(rows)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {"30"}
    assert sorted(r.a for r in placed.collect()) == sorted(r.a for r in rows.collect())


def test_many_rows_get_larger_partitions_up_to_a_fixed_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 5)
    monkeypatch.setattr(partitioning, "FEW_PARTITIONS", 10)
    monkeypatch.setattr(partitioning, "MOST_ROWS_PER_PARTITION", 20)
    placed = lambda n: partitioning.placed_by_content(spark.range(n))
    assert [placed(n).rdd.getNumPartitions() for n in (45, 100, 300)] == [9, 10, 15]
    assert sorted(r.id for r in placed(300).collect()) == list(range(300))


def test_copies_of_one_row_are_kept_and_spread(spark):
    rows = spark.range(5000).select(F.lit(1).alias("a"))
    placed = partitioning.placed_by_content(rows)
    sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and len(sizes) > 1
