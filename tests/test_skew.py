"""Jobs stay exact when one row is repeated to make up a third of the log (a hot group)."""

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from impressionist.plans import jobs
from tests.conftest import data_dir

TABLES = ["bid_requests", "raw_log_lines", "ad_exchanges", "media_sources", "interest_categories"]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """The odd tables, with one impression repeated until it is a third of the log."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    src = data_dir("odd")
    for t in TABLES:
        shutil.copyfile(f"{src}/{t}.parquet", f"{folder}/{t}.parquet")
    log = spark.read.parquet(f"{src}/impression_log.parquet")
    n = log.count()
    hot = log.where(F.col("publisher").isNotNull()).limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_k")).drop("_k")
    log.unionByName(copies).coalesce(1).write.parquet(f"{folder}/impression_log.parquet")
    return folder


def _bag(rows, cols):
    return Counter(tuple(str(r[c]) for c in cols) for r in rows)


def test_dedupe_counts_the_hot_row(spark, skewed):
    log = spark.read.parquet(f"{skewed}/impression_log.parquet")
    cols = log.columns
    expected = _bag(log.collect(), cols)
    got = jobs.dedupe_impressions(spark, skewed).collect()
    assert {tuple(str(r[c]) for c in cols): r["copies"] for r in got} == dict(expected)


def test_conflicts_and_publishers_under_skew(spark, skewed):
    log = spark.read.parquet(f"{skewed}/impression_log.parquet")
    rows = log.collect()
    per_pub = Counter(r["publisher"] for r in rows)
    got = {r["publisher"]: r["rows"] for r in jobs.click_rate_by_publisher(spark, skewed).collect()}
    assert got == dict(per_pub)
    users = {}
    for r in rows:
        if r["user"] is not None:
            users.setdefault(r["publisher"], set()).add(r["user"])
    for r in jobs.distinct_users_per_publisher_approx(spark, skewed).collect():
        exact = len(users.get(r["publisher"], ()))
        assert abs(r["users_estimate"] - exact) <= 0.1 * exact
    versions = {}
    for r in rows:
        versions.setdefault(r["impid"], set()).add(tuple(str(r[c]) for c in log.columns))
    conflicted = {k for k, v in versions.items() if len(v) > 1}
    assert {r["impid"] for r in jobs.conflicting_impids(spark, skewed).collect()} == conflicted


def test_shuffle_and_undersample_under_skew(spark, skewed):
    log = spark.read.parquet(f"{skewed}/impression_log.parquet")
    n = log.count()
    ranks = [r[0] for r in jobs.shuffle_rows(spark, skewed).select("shuffle_rank").collect()]
    assert sorted(ranks) == list(range(1, n + 1))
    out = jobs.undersample_classes(spark, skewed, keep_class="minority")
    counts = Counter(r[0] for r in out.select("label_code").collect())
    assert counts[0.0] == counts[1.0]
    assert not (_bag(out.drop("label_code").collect(), log.columns) - _bag(log.collect(), log.columns))
    assert os.path.isdir(skewed)
