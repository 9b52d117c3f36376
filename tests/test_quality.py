"""Held-out quality of the fitted models at sf0.01: ranking power, not accuracy.

Accuracy is not a useful check here: always answering "no click" scores about 96%.
"""

from impressionist.plans import jobs
from tests.conftest import data_dir

SCALE = "sf0.01"


def test_forest_quality(spark):
    d = data_dir(SCALE)
    report = jobs.train_click_forest(spark, d).first()
    assert report["click_auc"] >= 0.65
    deciles = sorted(jobs.click_probability_deciles(spark, d).collect(), key=lambda r: r["decile"])
    holdout_rate = sum(r["clicks"] for r in deciles) / sum(r["rows"] for r in deciles)
    assert deciles[0]["click_rate"] >= 1.5 * holdout_rate
    means = [r["mean_probability"] for r in deciles]
    assert all(a >= b for a, b in zip(means, means[1:]))


def test_balanced_forest_quality(spark):
    # At sf0.01 the hold-out has some 120 clicks, and the area varies by 0.03 either way.
    report = jobs.balanced_forest_training(spark, data_dir("sf0.1")).first()
    assert report["train_clicks"] == report["train_no_clicks"]
    assert report["click_auc"] >= 0.65


def test_inverse_weighted_logistic_quality(spark):
    report = jobs.train_weighted_logistic(spark, data_dir(SCALE), scheme="inverse").first()
    assert report["click_auc"] >= 0.6
    assert report["test_clicks"] + report["test_no_clicks"] == report["test_rows"]


def test_logistic_report_is_consistent(spark):
    report = jobs.train_click_logistic(spark, data_dir(SCALE)).first()
    assert report["n00"] + report["n01"] == report["test_clicks"]
    assert report["n10"] + report["n11"] == report["test_no_clicks"]
    assert 0.0 <= report["click_auc"] <= 1.0
    assert 0.0 <= report["accuracy"] <= 1.0
