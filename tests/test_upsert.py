"""The partition upsert replaces keys, keeps other rows, and rewrites only touched partitions."""

import glob
import os

from pyspark.sql import functions as F

from impressionist.sources import upsert
from impressionist.streaming import jobs as stream_jobs


def _table(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, part long")


def test_upsert_replaces_keys_and_keeps_the_rest(spark, scratch):
    path = f"{scratch}/t"
    upsert.upsert_partitions(spark, path, _table(spark, [(1, "a", 0), (2, "b", 0), (3, "c", 1)]), ["k"], "part")
    untouched = sorted(glob.glob(f"{path}/part=1/*.parquet"))
    upsert.upsert_partitions(spark, path, _table(spark, [(2, "B", 0), (4, "d", 0)]), ["k"], "part")
    rows = {r["k"]: (r["v"], r["part"]) for r in spark.read.parquet(path).collect()}
    assert rows == {1: ("a", 0), 2: ("B", 0), 3: ("c", 1), 4: ("d", 0)}
    assert sorted(glob.glob(f"{path}/part=1/*.parquet")) == untouched
    assert len(glob.glob(f"{path}/part=0/*.parquet")) == 1
    upsert.upsert_partitions(spark, path, _table(spark, [(2, "B", 0), (4, "d", 0)]), ["k"], "part")
    assert spark.read.parquet(path).count() == 4
    assert os.path.isdir(path)


def test_unreadable_table_is_an_error_and_keeps_its_rows(spark, scratch):
    import pytest

    path = f"{scratch}/t"
    upsert.upsert_partitions(spark, path, _table(spark, [(k, "a", 0) for k in range(50)]), ["k"], "part")
    before = sorted(glob.glob(f"{path}/part=0/*.parquet"))
    # A file made up for the test that no Parquet reader can open.
    with open(f"{path}/part=0/broken.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        upsert.upsert_partitions(spark, path, _table(spark, [(1, "b", 0)]), ["k"], "part")
    assert set(before) <= set(glob.glob(f"{path}/part=0/*.parquet"))


def test_one_row_per_key_within_a_batch(spark, scratch):
    path = f"{scratch}/t"
    for _ in range(2):
        upsert.upsert_partitions(spark, path, _table(spark, [(1, "a", 0), (1, "b", 0), (2, "c", 0)]), ["k"], "part")
        assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [(1, "b"), (2, "c")]


def test_scores_merged_twice_are_computed_once(spark, scratch, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    def score(k):
        scored.add(1)
        return k / 50

    rows = spark.range(50).select(
        F.col("id").alias("request_id"), F.lit(False).alias("label"), F.udf(score, "double")("id").alias("click_probability")
    )
    monkeypatch.setattr(stream_jobs.jobs, "thresholded_scores_default", lambda *_: rows)
    assert stream_jobs.upsert_request_scores(spark, scratch).count() == 50
    assert scored.value == 50
