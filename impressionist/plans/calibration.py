"""Turns the click forest's probabilities into click rates that can be taken at face value."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressionist.operators.features import Codes, model_inputs
from impressionist.plans import models


def fit_calibration(model: PipelineModel, holdout: DataFrame, codes: Codes) -> IsotonicRegressionModel:
    """The non-decreasing function of click probability that fits the clicks of held-out rows best.

    Rows without a label don't count. Equal probabilities are first added up, so the fit works on
    one row for each.
    """
    labelled = holdout.where("label IS NOT NULL")
    scored = models.score(model, model_inputs(labelled, codes, keep=["label"]), keep=["label"])
    points = scored.groupBy("click_probability").agg(
        F.avg(F.col("label").cast("double")).alias("clicked"), F.count("*").cast("double").alias("rows")
    )
    fit = IsotonicRegression(featuresCol="click_probability", labelCol="clicked", weightCol="rows", predictionCol="click_rate")
    return fit.fit(points)


def click_rates(scored: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """request_id, click_probability and the click_rate it stands for, from 0 to 1."""
    return calibration.transform(scored).select("request_id", "click_probability", "click_rate")
