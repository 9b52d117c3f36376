"""Retrain the click forest with newly reported outcomes, and keep the better of both models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from impressionist import config
from impressionist.operators import evaluation, sampling
from impressionist.operators.features import Codes, model_inputs
from impressionist.plans import models
from impressionist.sources.tables import RAW_SCHEMA

REPORT = "model string, train_rows bigint, test_rows bigint, test_clicks bigint, click_auc double, kept boolean"


def refresh_forest(
    current: PipelineModel, impressions: DataFrame, labelled: DataFrame, codes: Codes
) -> tuple[PipelineModel, DataFrame]:
    """The kept model and a report on both.

    ``labelled`` are requests with their reported outcome as label. The candidate learns from the
    training sides of both tables. Both models rank the other labelled requests, and the
    candidate is kept if it does so at least as well.
    """
    split = lambda rows: sampling.holdout_split(rows.select(*RAW_SCHEMA.fieldNames()), config.FOREST_HOLDOUT, config.SEED)
    old, _ = split(impressions)
    new, test = split(labelled)
    candidate = models.fit(models.forest_pipeline(), model_inputs(old.unionByName(new), codes, keep=["impid"]))
    tested = model_inputs(test, codes).persist()
    try:
        clicks, others = sampling.class_counts(tested)
        area = {k: evaluation.click_auc(models.score(m, tested, keep=["label_code"])) for k, m in (("current", current), ("candidate", candidate))}
    finally:
        tested.unpersist()
    better = None not in area.values() and area["candidate"] >= area["current"]
    learned = old.count()
    rows = [
        ("current", learned, clicks + others, clicks, area["current"], not better),
        ("candidate", learned + new.count(), clicks + others, clicks, area["candidate"], better),
    ]
    return candidate if better else current, impressions.sparkSession.createDataFrame(rows, REPORT)
