"""Evaluation: confusion counts, accuracy, click recall and precision, ROC area, deciles.

All counts come from one global aggregate (partial per task, then final), so evaluating a
hold-out costs one pass and one tiny shuffle whatever its size. Class 0.0 is the click.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist.sources.storage import cut_lineage
from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.operators import ranking


def stand_in_prediction(time_zone: str = "UTC") -> Column:
    """A fixed rule used to test the evaluation steps without a model.

    Predicts a click (0.0) for an app placement between 20 and 23 h, and no click otherwise.
    """
    hit = (enc.placement_code("appOrSite") == 1) & (enc.daypart_code("timestamp", time_zone) == 1)
    return F.when(hit, F.lit(config.CLICK)).otherwise(F.lit(config.NO_CLICK))


def _cell(actual: str, predicted: str, a: float, p: float) -> Column:
    return F.count_if((F.col(actual) == a) & (F.col(predicted) == p))


def confusion_counts(df: DataFrame, actual: str = "label_code", predicted: str = "prediction") -> DataFrame:
    """One row with n00, n01, n10, n11: rows per (actual, predicted) class, 0 meaning click."""
    return df.agg(
        _cell(actual, predicted, 0.0, 0.0).alias("n00"),
        _cell(actual, predicted, 0.0, 1.0).alias("n01"),
        _cell(actual, predicted, 1.0, 0.0).alias("n10"),
        _cell(actual, predicted, 1.0, 1.0).alias("n11"),
    )


# The four (actual, predicted) class pairs and their count columns.
CELLS = [(0.0, 0.0, "n00"), (0.0, 1.0, "n01"), (1.0, 0.0, "n10"), (1.0, 1.0, "n11")]


def confusion_matrix(
    df: DataFrame,
    actual: str = "label_code",
    predicted: str = "prediction",
    actual_name: str = "actual",
) -> DataFrame:
    """Four rows (actual, prediction, n), one per class pair, zero-filled."""
    counts = confusion_counts(df, actual, predicted)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias(actual_name), F.lit(p).alias("prediction"), F.col(n).alias("n")
                    )
                    for a, p, n in CELLS
                ]
            )
        )
    )


def _ratio(num: Column, den: Column, scale: float = 100.0) -> Column:
    """``scale * num / den``; NULL, never NaN or an error, when ``den`` is 0."""
    return F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))


def metrics_from_counts(counts: DataFrame, percent: bool = True) -> DataFrame:
    """Add rows, accuracy, click recall and click precision to a frame holding n00 .. n11."""
    scale = 100.0 if percent else 1.0
    rows = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    return counts.select(
        "*",
        rows.alias("rows"),
        _ratio(F.col("n00") + F.col("n11"), rows, scale).alias("accuracy"),
        _ratio(F.col("n00"), F.col("n00") + F.col("n01"), scale).alias("click_recall"),
        _ratio(F.col("n00"), F.col("n00") + F.col("n10"), scale).alias("click_precision"),
    )


def click_auc(df: DataFrame, actual: str = "label_code", score: str = "click_probability") -> float | None:
    """Area under the ROC curve, ranking rows by click probability, clicks as positives.

    Uses MLlib's distributed evaluator without down-sampling the curve, so the area is exact.
    The evaluator reads the rows several times; they are persisted, so a model scores them once.
    None when the rows hold only one class.
    """
    labelled = df.select(
        F.when(F.col(actual) == config.CLICK, 1.0).otherwise(0.0).alias("_is_click"),
        F.col(score).cast("double").alias("_score"),
    ).persist()
    try:
        both = labelled.agg(F.countDistinct("_is_click").alias("k")).first()["k"]
        if both < 2:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_is_click", metricName="areaUnderROC", numBins=0
        )
        return float(evaluator.evaluate(labelled))
    finally:
        labelled.unpersist()


def probability_deciles(
    scored: DataFrame,
    actual: str = "label_code",
    score: str = "click_probability",
    groups: int = 10,
    tiebreak: Column | None = None,
) -> DataFrame:
    """Cut rows into ``groups`` equal groups by descending score; click rate per group.

    Positions come from an exact distributed row numbering (no single-partition window),
    and group k holds positions whose ``floor((pos - 1) * groups / n)`` is k - 1, so group
    sizes differ by at most one.
    """
    tie = tiebreak if tiebreak is not None else F.xxhash64(*[F.col(c) for c in scored.columns])
    ordered = scored.select(
        F.col(score).cast("double").alias("_p"),
        (F.col(actual) == config.CLICK).cast("int").alias("_click"),
        tie.alias("_tie"),
    )
    numbered, n = ranking.global_row_number(ordered, [F.col("_p").desc(), F.col("_tie")], "_pos")
    decile = (F.floor((F.col("_pos") - 1) * F.lit(groups) / F.lit(max(n, 1))) + 1).cast("int")
    return (
        numbered.groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("_click").cast("bigint").alias("clicks"),
            F.avg("_p").alias("mean_probability"),
        )
        .select(
            "decile", "rows", "clicks", "mean_probability",
            (F.col("clicks") / F.col("rows")).alias("click_rate"),
        )
    )


def threshold_sweep(
    scored: DataFrame,
    thresholds: list[float],
    actual: str = "label_code",
    score: str = "click_probability",
) -> DataFrame:
    """Hold-out counts and click recall/precision when a click is predicted at score >= t.

    One aggregate computes the four counts for every threshold at once, so the sweep costs a
    single pass whatever the number of thresholds.
    """
    p = F.col(score)
    click = F.col(actual) == config.CLICK
    aggs = []
    for i, t in enumerate(thresholds):
        hit = p >= F.lit(float(t))
        aggs += [
            F.count_if(click & hit).alias(f"a{i}"),
            F.count_if(click & ~hit).alias(f"b{i}"),
            F.count_if(~click & hit).alias(f"c{i}"),
            F.count_if(~click & ~hit).alias(f"d{i}"),
        ]
    counts = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"a{i}").alias("n00"),
                F.col(f"b{i}").alias("n01"),
                F.col(f"c{i}").alias("n10"),
                F.col(f"d{i}").alias("n11"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return metrics_from_counts(counts.select(F.inline(rows))).select(
        "threshold",
        (F.col("n00") + F.col("n10")).alias("predicted_clicks"),
        "n00", "n01", "n10", "n11",
        "click_recall",
        "click_precision",
    )


def calibration_bands(
    scored: DataFrame,
    bands: int = 20,
    actual: str = "label_code",
    score: str = "click_probability",
) -> DataFrame:
    """Mean predicted click probability against the actual click rate, per probability band.

    Band k (1..``bands``) holds scores in [(k-1)/bands, k/bands), the last band including 1.
    A well calibrated model has mean_probability close to click_rate in every band. One
    aggregate with a partial stage; only non-empty bands appear.
    """
    p = F.col(score).cast("double")
    band = F.least(F.floor(p * F.lit(bands)) + 1, F.lit(bands)).cast("int")
    return (
        scored.where(p.isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(actual) == config.CLICK).alias("clicks"),
            F.avg(p).alias("mean_probability"),
        )
        .select(
            "band",
            ((F.col("band") - 1) / F.lit(float(bands))).alias("low"),
            (F.col("band") / F.lit(float(bands))).alias("high"),
            "rows",
            "clicks",
            "mean_probability",
            (F.col("clicks") / F.col("rows")).alias("click_rate"),
        )
    )


def known_outcomes(outcomes: DataFrame) -> DataFrame:
    """request_id and label: true if any report says clicked, else false if any says not, else null."""
    return outcomes.groupBy("request_id").agg(F.max("clicked").alias("label"))


def live_outcomes(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Quality of scored requests (request_id, prediction, click_probability) on live traffic.

    A request is clicked if any of its reports says so, else not clicked if any says that, else
    unknown. Returns one row: requests, known, clicks, the confusion counts and metrics over the
    known requests, and the reports that belong to no request.
    """
    reports = outcomes.groupBy("request_id").agg(
        F.max(F.col("clicked")).alias("clicked"), F.count("*").alias("reports")
    )
    rows = scored.join(reports, "request_id", "left").withColumn(
        "label_code", F.when(F.col("clicked"), 0.0).when(~F.col("clicked"), 1.0)
    )
    rows = cut_lineage(rows.select("label_code", "prediction", "click_probability", "reports"))
    total = rows.agg(
        F.count("*").alias("requests"), F.coalesce(F.sum("reports"), F.lit(0)).alias("matched")
    ).first()
    known = rows.where("label_code IS NOT NULL")
    counts = confusion_counts(known, "label_code", "prediction")
    measures = metrics_from_counts(counts, percent=True)
    auc = F.lit(click_auc(known, "label_code", "click_probability")).cast("double")
    return measures.select(
        F.lit(total.requests).cast("bigint").alias("requests"),
        F.expr("n00 + n01 + n10 + n11").alias("known"),
        F.expr("n00 + n01").alias("clicks"),
        "n00", "n01", "n10", "n11", "accuracy", "click_recall", "click_precision",
        auc.alias("click_auc"),
        F.lit(outcomes.count() - total.matched).cast("bigint").alias("unmatched_reports"),
    )
