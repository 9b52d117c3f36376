"""Backtest, calibration, intervals and refresh of the click models."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from impressionist import config
from impressionist.operators import bootstrap
from impressionist.plans import calibration, jobs, models
from tests.conftest import data_dir

SMALL = "sf0.001"


def test_backtest_windows_follow_each_other(spark):
    d = data_dir(SMALL)
    found = sorted(jobs.backtest_by_week(spark, d).collect())
    log = spark.read.parquet(f"{d}/impression_log.parquet").collect()
    start, end = config.DEFAULT_SPAN
    weeks = [(r.timestamp - start) // (7 * 86400) for r in log if r.timestamp is not None and start <= r.timestamp < end]
    assert [(r.train_rows, r.test_rows) for r in found] == [(sum(w < k for w in weeks), weeks.count(k)) for k in range(1, 5)]
    assert [str(r.week_start) for r in found] == ["2026-09-08", "2026-09-15", "2026-09-22", "2026-09-29"]


def test_history_forest_saves_model_and_report(spark):
    d = data_dir(SMALL)
    found = jobs.train_history_forest(spark, d)
    requests = spark.read.parquet(f"{d}/bid_requests.parquet")
    assert found.count() == requests.count() == found.where("click_probability BETWEEN 0 AND 1").count()
    assert models.load(jobs.forest_model_path(spark, d, "history_forest")).stages[-1].numFeatures == 38
    report = spark.read.parquet(jobs.path_for(spark, d, "reports", "history_forest")).first()
    assert report.train_rows + report.test_rows == spark.read.parquet(f"{d}/impression_log.parquet").count()


def pooled(points):
    """Least-squares non-decreasing values by pooling neighbours that fall."""
    blocks = []
    for y, n in points:
        blocks.append([y * n, n, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            a = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], a)]
    return [s / n for s, n, size in blocks for _ in range(size)]


def test_calibrated_rates(spark):
    d = data_dir(SMALL)
    model, codes = jobs.saved_forest(spark, d), jobs.codes(spark, d)
    log = spark.read.parquet(f"{d}/impression_log.parquet")
    holdout = log.where(jobs.sampling.split_side() == "test")
    fitted = calibration.fit_calibration(model, holdout, codes)
    inputs = jobs.features.model_inputs(holdout.where("label IS NOT NULL"), codes, keep=["label"])
    scored = models.score(model, inputs, keep=["label"])
    points = sorted(scored.groupBy("click_probability").agg(F.avg(F.col("label").cast("double")), F.count("*")).collect())
    rates = fitted.transform(scored).select("click_probability", "click_rate").distinct().orderBy("click_probability").collect()
    assert [r.click_rate for r in rates] == pytest.approx(pooled([p[1:] for p in points]))
    found = sorted((r.click_probability, r.click_rate) for r in jobs.calibrate_click_forest(spark, d).collect())
    assert all(0 <= a[1] <= b[1] <= 1 for a, b in zip(found, found[1:]))


def test_intervals_agree_with_plain_resampling(spark):
    rng, numbers = random.Random(3), np.random.default_rng(3)
    # Made-up scores; each key has one to three rows that are drawn together.
    rows = [(f"k{k}", c, rng.gauss(-c, 1.0), rng.gauss(-c / 2, 1.0)) for k in range(600) for c in [float(rng.random() < 0.7)] for _ in range(rng.randint(1, 3))]
    scored = spark.createDataFrame(rows, "impid string, label_code double, a double, b double")
    found = {name: x for name, *x in bootstrap.auc_intervals(scored, ("a", "b"))}
    keys = np.array([int(r[0][1:]) for r in rows])
    click = np.array([r[1] == 0 for r in rows])

    def area(score, times):
        order = np.argsort(score)
        p, n = (times * click)[order], (times * ~click)[order]
        return (p * (np.cumsum(n) - n)).sum() / p.sum() / n.sum()

    a, b, one = np.array([r[2] for r in rows]), np.array([r[3] for r in rows]), np.ones(len(rows))
    draws = [np.bincount(numbers.integers(0, 600, 600), minlength=600)[keys] for _ in range(3000)]
    for name, f in {"a": lambda t: area(a, t), "b": lambda t: area(b, t), "difference": lambda t: area(a, t) - area(b, t)}.items():
        low, high = np.quantile([f(t) for t in draws], [0.025, 0.975])
        assert found[name][0] == pytest.approx(f(one))
        assert abs(found[name][1] - low) < 0.15 * (high - low) and abs(found[name][2] - high) < 0.15 * (high - low)
    level = bootstrap.auc_intervals(scored.withColumn("b", F.lit(0.3)), ("a", "b"), resamples=20)
    assert level[1] == ("b", 0.5, 0.5, 0.5)
    assert bootstrap.auc_intervals(scored.where("label_code = 0"), ("a", "b"))[2] == ("difference", None, None, None)


def test_refresh_keeps_the_better_model(spark):
    d = data_dir("sf0.01")
    found = {r.model: r for r in jobs.refresh_click_forest(spark, d).collect()}
    current, candidate = found["current"], found["candidate"]
    outcomes = spark.read.parquet(f"{d}/request_outcomes.parquet").where("clicked IS NOT NULL")
    known = outcomes.select("request_id").distinct().join(spark.read.parquet(f"{d}/bid_requests.parquet"), "request_id").count()
    assert candidate.train_rows - current.train_rows + current.test_rows == known
    assert current.kept != candidate.kept and candidate.kept == (candidate.click_auc >= current.click_auc)
    models.load(jobs.forest_model_path(spark, d, "refreshed_forest"))
