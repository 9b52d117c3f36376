"""The click forest: train and evaluate, score bid requests, and write the prediction report.

Training follows the original job: 34 inputs, 50 trees of depth 9 with 110 bins, seed 5043,
and a hold-out fifth. Departures, for correctness at scale: the split is a seeded hash of
``impid`` (repeatable, and repeated deliveries never straddle it), the bid-floor mean is fitted
on the training side only and saved inside the model, and the report needs no join because
the raw columns travel with the features through the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.operators import evaluation, sampling
from impressionist.operators.features import Codes, model_inputs
from impressionist.operators.partitioning import placed_by_content
from impressionist.plans import models


@dataclass
class TrainedModel:
    """A fitted pipeline with its split sizes and its scored hold-out rows."""

    model: PipelineModel
    train_rows: int
    test_rows: int
    test_scored: DataFrame
    train_clicks: int | None = None
    train_no_clicks: int | None = None


def split_inputs(
    impressions: DataFrame, codes: Codes, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Encoded model inputs (bid floors unfilled), split by a seeded hash of impid."""
    inputs = model_inputs(impressions, codes, keep=["impid"])
    return sampling.holdout_split(inputs, fraction, seed, key="impid")


def train_forest(
    impressions: DataFrame,
    codes: Codes,
    fraction: float = config.FOREST_HOLDOUT,
    seed: int = config.SEED,
    params: dict | None = None,
    balance: float | str | None = None,
    extra_inputs: Sequence[str] = (),
    weight_col: str | None = None,
) -> TrainedModel:
    """Fit the forest on the training side and score the hold-out.

    ``extra_inputs`` are columns of ``impressions`` to learn from besides the encoded ones, and
    ``weight_col`` holds the rows' weights in training.

    ``balance`` set to a class code or ``"minority"`` first under-samples the training side,
    keeping that class whole; the hold-out is never changed. Balancing works on the raw rows
    (the split and the class code do not depend on the encoding), which keeps its row hash
    over plain columns.
    """
    raw_train, raw_test = sampling.holdout_split(impressions, fraction, seed, key="impid")
    train_clicks = train_no_clicks = None
    if balance is not None:
        labelled = raw_train.withColumn("label_code", enc.label_code("label"))
        raw_train = sampling.undersample(labelled, "label_code", keep_class=balance, seed=seed).drop(
            "label_code"
        )
    weights = [weight_col] if weight_col else []
    train = model_inputs(raw_train, codes, keep=["impid", *extra_inputs, *weights])
    test = model_inputs(raw_test, codes, keep=["impid", *extra_inputs])
    if balance is not None:
        train_clicks, train_no_clicks = sampling.class_counts(train, "label_code")
    pipeline = models.forest_pipeline(params=params, weight_col=weight_col, extra_inputs=extra_inputs)
    model = models.fit(pipeline, train)
    scored = models.score(model, test, keep=["label_code"]).persist()
    n_train = train.count()
    n_test = scored.count()
    return TrainedModel(model, n_train, n_test, scored, train_clicks, train_no_clicks)


def holdout_metrics(trained: TrainedModel, percent: bool = True) -> dict:
    """Counts n00..n11, accuracy, click recall and precision, and click ROC area of the hold-out."""
    row = models.holdout_report(trained.test_scored, percent=percent).first().asDict()
    row["click_auc"] = evaluation.click_auc(trained.test_scored, "label_code", "click_probability")
    return row


TRAIN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("n00", T.LongType()),
        T.StructField("n01", T.LongType()),
        T.StructField("n10", T.LongType()),
        T.StructField("n11", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("click_recall", T.DoubleType()),
        T.StructField("click_precision", T.DoubleType()),
        T.StructField("click_auc", T.DoubleType()),
    ]
)


def training_report(spark: SparkSession, trained: TrainedModel, balanced: bool = False) -> DataFrame:
    """The one-row training summary of a fitted forest."""
    m = holdout_metrics(trained)
    values = dict(m, train_rows=trained.train_rows, test_rows=trained.test_rows)
    fields = list(TRAIN_REPORT_SCHEMA.fields)
    if balanced:
        values["train_clicks"] = trained.train_clicks
        values["train_no_clicks"] = trained.train_no_clicks
        fields = fields[:1] + [
            T.StructField("train_clicks", T.LongType()),
            T.StructField("train_no_clicks", T.LongType()),
        ] + fields[1:]
    schema = T.StructType(fields)
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


def score_requests(
    requests: DataFrame, codes: Codes, model: PipelineModel, keep_raw: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Score raw requests: click_probability, prediction, request_id if there is one, ``_raw`` if asked for.

    ``keep`` names further columns to carry, among them any inputs that the model has besides the encoded ones.
    """
    raw_cols = [c for c in requests.columns if c.lower() != "label"]
    key = [c for c in ("request_id",) if c in requests.columns] + list(keep)
    keep = key + ([F.struct(*raw_cols).alias("_raw")] if keep_raw else [])
    inputs = model_inputs(requests, codes, keep=keep)
    names = key + (["_raw"] if keep_raw else [])
    return models.score(model, inputs, keep=names)


def prediction_report(requests: DataFrame, codes: Codes, model: PipelineModel) -> DataFrame:
    """Each raw request with its predicted click flag first, size as text, no model columns."""
    scored = score_requests(requests, codes, model, keep_raw=True)
    raw = [c for c in requests.columns if c.lower() != "label"]
    cols = []
    for c in raw:
        v = F.col(f"_raw.{c}")
        cols.append(enc.size_text(v).alias(c) if c == "size" else v.alias(c))
    return scored.select(models.report_label("prediction").alias("label"), *cols)


CSV_OPTIONS = dict(
    header="true",
    ignoreLeadingWhiteSpace="false",
    ignoreTrailingWhiteSpace="false",
    multiLine="true",
    escape='"',
)


READ_NULL_MARKER = "\u0001\u0002null"


def write_csv_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report folder of CSV parts with a header, replacing any earlier report.

    NULL is written as an empty field and an empty string as ``""``; white space is kept.
    Returns the rows read back from the written files.
    """
    schema = report.schema
    report.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    spark = report.sparkSession
    # Unquoted empty fields are NULL and quoted ones are empty strings; a NULL marker that
    # cannot occur in the text keeps the reader from folding the two together.
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARKER)
    return reader.csv(path)


def thresholded_scores(
    requests: DataFrame,
    codes: Codes,
    model: PipelineModel,
    thresholds: tuple[float, float] = config.FOREST_THRESHOLDS,
) -> DataFrame:
    """request_id, click_probability and label with the per-class thresholds rule."""
    scored = score_requests(requests, codes, models.with_thresholds(model, thresholds))
    return scored.select(
        "request_id", "click_probability", models.report_label("prediction").alias("label")
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importance of each of the 34 inputs in a fitted forest, with its rank (1 = most)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(zip(config.FOREST_INPUTS, values))]
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(order)}
    out = [(name, pos, v, rank[pos]) for pos, name, v in rows]
    return spark.createDataFrame(
        out, "feature string, position int, importance double, rank int"
    )


def fold_column(key: str = "impid", folds: int = 3, seed: int = config.SEED):
    """Fold number 0..folds-1 from a seeded hash of the key; equal keys share a fold."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), F.col(key)), F.lit(folds)).cast("int")


def fits_at_once(rows: DataFrame, most: int) -> int:
    """How many models to fit on ``rows`` at a time: ``most``, or fewer if their tasks outnumber the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(most, most * cores // rows.rdd.getNumPartitions()))


def cross_validate(
    impressions: DataFrame,
    codes: Codes,
    grid: list[tuple[int, int]] = ((20, 5), (20, 9), (50, 5), (50, 9)),
    folds: int = 3,
    fraction: float = config.FOREST_HOLDOUT,
    seed: int = config.SEED,
    parallelism: int = 4,
) -> tuple[list[tuple[int, int, float]], tuple[int, int], PipelineModel]:
    """K-fold cross-validation of (trees, depth) on the training side, then a refit of the best.

    Folds are a seeded hash of impid. Models are fitted as separate Spark jobs over the same persisted
    training rows: up to ``parallelism`` at once on few rows, one at a time when one keeps the cluster
    busy, since every fit holds its own samples of the rows in memory.
    """
    train, _ = split_inputs(impressions, codes, fraction, seed)
    train = placed_by_content(train.withColumn("_fold", fold_column("impid", folds, seed))).persist()
    try:
        tasks = [(t, d, k) for (t, d) in grid for k in range(folds)]

        def run(task):
            trees, depth, k = task
            fit_rows = train.where(F.col("_fold") != k)
            eval_rows = train.where(F.col("_fold") == k)
            model = models.forest_pipeline(params=dict(numTrees=trees, maxDepth=depth)).fit(fit_rows)
            scored = models.score(model, eval_rows, keep=["label_code"])
            return task, evaluation.click_auc(scored)

        with ThreadPoolExecutor(max_workers=fits_at_once(train, parallelism)) as pool:
            results = list(pool.map(run, tasks))
        summary = []
        for trees, depth in grid:
            aucs = [a for (t, d, _k), a in results if (t, d) == (trees, depth) and a is not None]
            summary.append((trees, depth, sum(aucs) / len(aucs) if aucs else None))
        ranked = sorted(summary, key=lambda r: (-(r[2] if r[2] is not None else -1.0), r[0], r[1]))
        best = (ranked[0][0], ranked[0][1])
        final = models.fit(
            models.forest_pipeline(params=dict(numTrees=best[0], maxDepth=best[1])), train.drop("_fold")
        )
        return summary, best, final
    finally:
        train.unpersist()
