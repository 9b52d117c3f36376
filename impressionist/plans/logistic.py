"""Elastic-net logistic regression on frequency-indexed category codes.

The original regression step needed index columns that nothing produced; here the indexer is
a stage of the saved pipeline (fitted on the training side, unseen codes kept as an extra
index), so training runs from raw rows and the saved model scores new traffic. The report
counts the hold-out against the actual class code, not the frequency-indexed label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist import config
from impressionist.operators import evaluation, sampling
from impressionist.operators.features import Codes, model_inputs
from impressionist.plans import models


@dataclass
class TrainedLogistic:
    model: PipelineModel
    train_rows: int
    test_rows: int
    test_scored: DataFrame


def train_logistic(
    impressions: DataFrame,
    codes: Codes,
    fraction: float = config.LOGISTIC_HOLDOUT,
    seed: int = config.SEED,
    params: dict | None = None,
    weighting: str | None = None,
) -> TrainedLogistic:
    """Fit on the training side (optionally class-weighted) and score the hold-out.

    ``weighting`` is ``None``, ``"share"`` (the original weighting) or ``"inverse"``; weights
    are computed over the training side only.
    """
    inputs = model_inputs(impressions, codes, keep=["impid"])
    train, test = sampling.holdout_split(inputs, fraction, seed, key="impid")
    weight_col = None
    if weighting:
        train = sampling.class_weights(train, "label_code", scheme=weighting, out="class_weight")
        weight_col = "class_weight"
    model = models.fit(models.logistic_pipeline(params=params, weight_col=weight_col), train)
    scored = models.score(model, test, keep=["label_code"]).persist()
    return TrainedLogistic(model, train.count(), scored.count(), scored)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("n00", T.LongType()),
        T.StructField("n01", T.LongType()),
        T.StructField("n10", T.LongType()),
        T.StructField("n11", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("test_clicks", T.LongType()),
        T.StructField("test_no_clicks", T.LongType()),
        T.StructField("click_auc", T.DoubleType()),
    ]
)


def training_report(spark: SparkSession, trained: TrainedLogistic) -> DataFrame:
    """One row: split sizes, hold-out counts, accuracy as a fraction, class sizes and ROC area."""
    m = models.holdout_report(trained.test_scored, percent=False).first().asDict()
    values = dict(
        m,
        train_rows=trained.train_rows,
        test_rows=trained.test_rows,
        test_clicks=m["n00"] + m["n01"],
        test_no_clicks=m["n10"] + m["n11"],
        click_auc=evaluation.click_auc(trained.test_scored, "label_code", "click_probability"),
    )
    return spark.createDataFrame([tuple(values[f.name] for f in REPORT_SCHEMA.fields)], REPORT_SCHEMA)


def score_requests(requests: DataFrame, codes: Codes, model: PipelineModel) -> DataFrame:
    """request_id, click_probability and label (true when class 0.0 is predicted)."""
    inputs = model_inputs(requests, codes, keep=["request_id"])
    scored = models.score(model, inputs, keep=["request_id"])
    return scored.select(
        "request_id",
        F.col("click_probability"),
        models.report_label("prediction").alias("label"),
    )
