"""Splits, shuffles, exact row numbering, balancing and weights: properties and brute force."""

from collections import Counter

from pyspark.sql import functions as F

from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.operators import ranking, sampling
from impressionist.plans import jobs
from tests.conftest import data_dir


def _log(spark, scale="odd"):
    return spark.read.parquet(f"{data_dir(scale)}/impression_log.parquet")


def test_global_row_number_matches_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    numbered, n = ranking.global_row_number(df, [F.col("k").desc(), F.col("id")], "pos", num_partitions=7)
    assert n == 5000
    got = [(r["k"], r["id"]) for r in numbered.orderBy("pos").collect()]
    assert got == sorted(((r["k"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r["pos"] for r in numbered.orderBy("pos").select("pos").collect()] == list(range(1, 5001))


def test_global_row_number_on_empty_input(spark):
    numbered, n = ranking.global_row_number(spark.range(0).toDF("k"), [F.col("k")], "pos")
    assert n == 0 and numbered.count() == 0


def test_split_is_by_key_and_stable_under_repartitioning(spark):
    log = _log(spark, "sf0.01")
    side = sampling.split_side("impid", 0.2, config.SEED)
    a = {r["impid"]: r["s"] for r in log.select("impid", side.alias("s")).collect()}
    b = {r["impid"]: r["s"] for r in log.repartition(13).select("impid", side.alias("s")).collect()}
    assert a == b
    per_id = log.select("impid", side.alias("s")).groupBy("impid").agg(F.countDistinct("s").alias("k"))
    assert per_id.where("k > 1").count() == 0
    test_share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.18 <= test_share <= 0.22
    train, test = sampling.holdout_split(log, 0.2, config.SEED)
    assert train.count() + test.count() == log.count()


def test_shuffle_is_a_repeatable_permutation(spark):
    log = _log(spark)
    n = log.count()
    first = sampling.shuffle_rows(log, 7)
    ranks = [r[0] for r in first.select("shuffle_rank").collect()]
    assert sorted(ranks) == list(range(1, n + 1))
    key = [c for c in log.columns]
    def by_row(df):
        out = Counter()
        for r in df.collect():
            out[(tuple(str(r[c]) for c in key), r["shuffle_rank"])] += 1
        return out
    again = sampling.shuffle_rows(log.repartition(5).orderBy(F.rand(3)), 7)
    assert by_row(first) == by_row(again)
    other = sampling.shuffle_rows(log, 8)
    assert by_row(first) != by_row(other)
    base = Counter(tuple(str(r[c]) for c in key) for r in log.collect())
    assert Counter(k for k, _ in by_row(first).elements()) == base


def test_class_balance_and_weights(spark):
    labelled = _log(spark).select("impid", enc.label_code("label").alias("label_code"))
    c0, c1 = sampling.class_counts(labelled)
    balance = {r["label_code"]: (r["rows"], r["share"]) for r in sampling.class_balance(labelled).collect()}
    assert balance[0.0][0] == c0 and balance[1.0][0] == c1
    assert abs(balance[0.0][1] + balance[1.0][1] - 1.0) < 1e-12
    inverse = sampling.class_weights(labelled, scheme="inverse")
    totals = {r["label_code"]: r["w"] for r in inverse.groupBy("label_code").agg(F.sum("class_weight").alias("w")).collect()}
    assert abs(totals[0.0] - totals[1.0]) < 1e-6
    share = sampling.class_weights(labelled, scheme="share")
    w = {r["label_code"]: r["class_weight"] for r in share.select("label_code", "class_weight").distinct().collect()}
    assert abs(w[0.0] - c0 / (c0 + c1)) < 1e-12 and abs(w[1.0] - c1 / (c0 + c1)) < 1e-12


def test_class_balance_with_one_class_has_two_rows(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "label_code double")
    rows = {r["label_code"]: r["rows"] for r in sampling.class_balance(df).collect()}
    assert rows == {0.0: 0, 1.0: 2}


def test_undersample_sizes_and_repeatability(spark):
    labelled = jobs._labelled(spark, data_dir("odd"))
    c0, c1 = sampling.class_counts(labelled)
    kept_default = sampling.undersample(labelled, keep_class=1.0)
    assert kept_default.count() == c0 + c1 if c0 <= c1 else 2 * c1
    minority = sampling.undersample(labelled, keep_class="minority", seed=5)
    small = min(c0, c1)
    counts = dict(Counter(r[0] for r in minority.select("label_code").collect()))
    assert counts == {0.0: small, 1.0: small}
    again = sampling.undersample(labelled.repartition(3), keep_class="minority", seed=5)
    cols = labelled.columns
    as_bag = lambda df: Counter(tuple(str(r[c]) for c in cols) for r in df.collect())
    assert as_bag(minority) == as_bag(again)
    assert not (as_bag(minority) - as_bag(labelled))


def test_limit_rows_is_a_sub_multiset(spark):
    log = _log(spark)
    out = jobs.limit_rows(spark, data_dir("odd"), 100)
    cols = log.columns
    bag = lambda df: Counter(tuple(str(r[c]) for c in cols) for r in df.collect())
    assert out.count() == min(100, log.count())
    assert not (bag(out) - bag(log))


def test_row_ids_are_unique_and_stable(spark):
    d = data_dir("odd")
    out = jobs.assign_row_id(spark, d)
    n = spark.read.parquet(f"{d}/impression_log.parquet").count()
    assert out.count() == n and out.select("row_id").distinct().count() == n
    first = sorted(r[0] for r in out.select("row_id").collect())
    assert first == sorted(r[0] for r in out.select("row_id").collect())
    assert min(first) >= 0


def test_first_n_by_hash_matches_a_full_sort(spark):
    rows = [(i % 37, f"v{i % 11}") for i in range(3000)] + [(5, "hot")] * 1000
    df = spark.createDataFrame(rows, "a int, b string")
    for n in (0, 1, 999, 2500, 4000, 5000):
        got = sampling.first_n_by_hash(df, n, seed=9)
        assert got.count() == min(n, len(rows))
    # the kept rows are the hash-smallest ones: compare with a full ordering by the same hash
    keyed = df.select("*", sampling.row_hash(df, 9).alias("h"))
    ordered = sorted(((r["h"], r["a"], r["b"]) for r in keyed.collect()))
    expected = Counter((a, b) for _, a, b in ordered[:2500])
    got = Counter((r["a"], r["b"]) for r in sampling.first_n_by_hash(df, 2500, seed=9).collect())
    assert got == expected


def test_row_numbering_reads_no_more_in_one_task_as_rows_increase(spark):
    numbered, n = ranking.global_row_number(spark.range(4_000_000), [F.col("id")], "pos")
    assert n == 4_000_000 and numbered.where("pos <> id + 1").isEmpty()
    sizes = numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert sizes < 400_000


def test_row_numbering_spreads_identical_rows(spark):
    df = spark.createDataFrame([(1, "same")] * 4000 + [(i, "x") for i in range(100)], "a int, b string")
    numbered, n = ranking.global_row_number(df, [F.col("a"), F.col("b")], "pos", num_partitions=8)
    assert n == 4100
    assert sorted(r["pos"] for r in numbered.collect()) == list(range(1, 4101))
    sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 4000


def test_bad_parameters_fail_clearly(spark):
    import pytest

    df = spark.createDataFrame([(0.0,), (1.0,)], "label_code double")
    with pytest.raises(ValueError, match="weighting scheme"):
        sampling.class_weights(df, scheme="balanced")
