"""How the click forest would have done in use: trained on past weeks, tested on the next one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressionist import config
from impressionist.operators import evaluation
from impressionist.operators.features import Codes, model_inputs
from impressionist.operators.partitioning import placed_by_content
from impressionist.operators.profiles import timestamp_status
from impressionist.plans import models

WEEK = 7 * 86_400
REPORT = "week_start date, train_rows bigint, test_rows bigint, test_clicks bigint, click_auc double"


def by_week(impressions: DataFrame, codes: Codes, span: tuple[int, int] = config.DEFAULT_SPAN) -> DataFrame:
    """One row for each week of the span that has rows of its own and rows before it.

    Rows are encoded and placed once; each training window is a filter on them. The bid floors
    are filled from the training window alone.
    """
    inside = impressions.where(timestamp_status("timestamp", span) == "in_span")
    week = F.floor((F.col("timestamp") - span[0]) / WEEK).cast("int")
    inputs = model_inputs(inside.withColumn("_week", week), codes, keep=["impid", "_week"])
    prepared = placed_by_content(inputs).persist()
    try:
        clicks = F.count_if(F.col("label_code") == config.CLICK)
        weeks = {r["_week"]: r for r in prepared.groupBy("_week").agg(F.count("*").alias("n"), clicks.alias("c")).collect()}
        rows, before = [], 0
        for k in sorted(weeks):
            if before:
                model = models.forest_pipeline().fit(prepared.where(F.col("_week") < k))
                scored = models.score(model, prepared.where(F.col("_week") == k), keep=["label_code"])
                start = dt.datetime.fromtimestamp(span[0] + k * WEEK, dt.timezone.utc).date()
                rows.append((start, before, weeks[k].n, weeks[k].c, evaluation.click_auc(scored)))
            before += weeks[k].n
    finally:
        prepared.unpersist()
    return impressions.sparkSession.createDataFrame(rows, REPORT)
