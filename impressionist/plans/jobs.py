"""Dataset jobs: each takes a session and a dataset folder of Parquet tables, returns a DataFrame.

A dataset folder holds ``impression_log``, ``bid_requests``, ``raw_log_lines`` and the code
tables ``ad_exchanges``, ``media_sources`` and ``interest_categories``. Jobs that write
(models, reports, tables) put their output under :func:`storage.dataset_root`, one folder per
dataset, and return DataFrames that read what they wrote. Fitted models are shared between
jobs of the same session and dataset, so one training run serves every job that needs it.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.operators import (
    bootstrap, dedupe, evaluation, features, history, itemsets, profiles, sampling, target_encoding,
)
from impressionist.operators.features import Codes
from impressionist.plans import backtest, calibration, drift_weights, forest, logistic, models, refresh
from impressionist.sources import json_lines, storage, tables

_lock = threading.RLock()
_shared: dict[tuple, object] = {}

def _key(spark: SparkSession, data_dir: str, name: str) -> tuple:
    return (spark.sparkContext.applicationId, storage.dataset_root(spark, data_dir), name)


def _memo(spark: SparkSession, data_dir: str, name: str, build, fresh: bool = False):
    """What ``build`` gave earlier in this session; ``fresh`` builds again and releases the old."""
    key = _key(spark, data_dir, name)
    with _lock:
        if fresh:
            old = getattr(_shared.pop(key, None), "test_scored", None)
            if old is not None:
                old.unpersist()
        if key not in _shared:
            _shared[key] = build()
        return _shared[key]


def path_for(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return "/".join([storage.dataset_root(spark, data_dir), *parts])


def codes(spark: SparkSession, data_dir: str) -> Codes:
    return features.codes_from_tables(spark, data_dir)


# ---------------------------------------------------------------- column encoders over requests


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.bid_requests(spark, data_dir)


def encode_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement code per bid request: app 1, site 2, anything else 3."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "appOrSite", enc.placement_code("appOrSite").alias("placement_code"))


def encode_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS code per bid request: android 1, ios 2, windows 3, rim 4, else 0."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "os", enc.os_code("os").alias("os_code"))


def encode_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daypart per bid request from its UTC hour: 20-23 h 1, 15-19 h 2, 10-14 h 3, 0-9 h 4, missing 5."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "timestamp", enc.daypart_code("timestamp").alias("daypart"))


def encode_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange code per bid request: the first coded exchange id its text contains, else 0."""
    ids = codes(spark, data_dir).exchange_ids
    r = _requests(spark, data_dir)
    return r.select("request_id", "exchange", enc.exchange_code("exchange", ids).alias("exchange_code"))


def encode_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media code per bid request: the first coded media id its text contains, else 0."""
    ids = codes(spark, data_dir).media_ids
    r = _requests(spark, data_dir)
    return r.select("request_id", "media", enc.media_code("media", ids).alias("media_code"))


def encode_ad_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad type code per bid request: exactly 0-3 as given, CLICK 4, anything else 5."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "type", enc.ad_type_code("type").alias("type_code"))


def encode_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orientation per bid request: landscape 2, portrait 3, square or missing size 0."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "size", enc.orientation_code("size").alias("orientation"))


def format_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad size of each bid request as report text such as [320,50]."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "size", enc.size_text("size").alias("size_text"))


def size_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad size of each bid request as a category such as 320x50 (N/A when missing)."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "size", enc.size_category("size").alias("size_category"))


def fill_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher of each bid request with a missing value replaced by N/A."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "publisher", enc.fill_missing_text("publisher").alias("publisher_filled"))


def fill_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User of each bid request with a missing value replaced by N/A."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "user", enc.fill_missing_text("user").alias("user_filled"))


def normalize_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest text of each bid request as bare category-number tokens."""
    r = _requests(spark, data_dir)
    return r.select("request_id", "interests", enc.interest_tokens("interests").alias("tokens"))


def interest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """IAB1..IAB26 flags per bid request: whether its tokens name each top category."""
    r = _requests(spark, data_dir)
    tokens = r.select("request_id", enc.interest_tokens("interests").alias("_t"))
    return tokens.select("request_id", *enc.interest_flag_columns("_t"))


def impute_bid_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid floor of each bid request, missing or NaN values filled with the input's mean.

    ``bidfloor`` and ``bidFloor`` differ only in case, so the rows belong to a session of their own
    that tells them apart; in any other they could not be written to a table.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    r = _requests(exact, data_dir)
    mean = features.bid_floor_mean(r)
    return r.select("request_id", "bidfloor", features.impute_bid_floor("bidfloor", mean).alias("bidFloor"))


def select_scoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request key and the eleven raw columns that scoring encodes."""
    r = _requests(spark, data_dir)
    return features.select_columns(r, ["request_id", *features.SCORING_COLUMNS])


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid requests encoded in place for scoring, with the 26 interest flags appended."""
    return features.scoring_features(_requests(spark, data_dir), codes(spark, data_dir))


# ---------------------------------------------------------------- labelled log: features, classes


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.impressions(spark, data_dir)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class code per labelled impression: no click 1.0, click or unknown 0.0."""
    log = _log(spark, data_dir)
    return log.select("impid", "label", enc.label_code("label").alias("label_code"))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38-column training feature table of every labelled impression (after impid)."""
    return features.training_features(_log(spark, data_dir), codes(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return log.select("*", enc.label_code("label").alias("label_code"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of all rows for each class code, both classes always present."""
    return sampling.class_balance(_labelled(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str, scheme: str = "share") -> DataFrame:
    """Per-impression class weight from the share of clicks (scheme share or inverse)."""
    rows = _labelled(spark, data_dir).select("impid", "label_code")
    return sampling.class_weights(rows, "label_code", scheme=scheme)


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of each impression's class code, the more common class ranked 0."""
    rows = _labelled(spark, data_dir).select("impid", "label_code")
    return features.index_label(rows).select("impid", "label_code", "pred")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency ranks of the five coded categories that logistic regression uses."""
    feats = features.training_features(_log(spark, data_dir), codes(spark, data_dir), bid_floor=0.0)
    return features.index_categories(feats)


def assemble_forest_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 forest inputs of each impression as an array of doubles, in model order."""
    feats = training_features(spark, data_dir)
    return features.assemble(feats, config.FOREST_INPUTS)


def assemble_logistic_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six logistic-regression inputs of each impression as an array of doubles."""
    feats = features.training_features(_log(spark, data_dir), codes(spark, data_dir))
    cols = list(config.INDEXED_CATEGORIES)
    indexer = features.category_indexer(cols, handle_invalid="error").fit(feats)
    indexed = indexer.transform(feats)
    return features.assemble(indexed, config.LOGISTIC_INPUTS)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A fixed number of labelled impressions, in no stated order, for previews and timing."""
    return _log(spark, data_dir).limit(n)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = config.SEED) -> DataFrame:
    """Every labelled impression with its rank in a repeatable seeded random order."""
    return sampling.shuffle_rows(_log(spark, data_dir), seed)


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = config.FOREST_HOLDOUT) -> DataFrame:
    """Training or hold-out side of every labelled impression, by a seeded hash of impid."""
    log = _log(spark, data_dir)
    return log.select("impid", sampling.split_side("impid", fraction, config.SEED).alias("side"))


def undersample_classes(
    spark: SparkSession, data_dir: str, keep_class: float | str = config.NO_CLICK
) -> DataFrame:
    """One class kept whole and the other capped at its size, repeatably."""
    return sampling.undersample(_labelled(spark, data_dir), "label_code", keep_class=keep_class)


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with a unique 64-bit id, written once so that re-reading keeps the ids."""
    path = path_for(spark, data_dir, "tables", "impressions_with_row_id")
    _log(spark, data_dir).withColumn("row_id", F.monotonically_increasing_id()).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- evaluation with a stand-in rule


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return log.select(
        enc.label_code("label").alias("label_code"),
        evaluation.stand_in_prediction().alias("prediction"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per (actual, predicted) class for the stand-in rule, four cells."""
    return evaluation.confusion_matrix(_stand_in(spark, data_dir), "label_code", "prediction")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, click recall and click precision in percent for the stand-in rule."""
    counts = evaluation.confusion_counts(_stand_in(spark, data_dir), "label_code", "prediction")
    metrics = evaluation.metrics_from_counts(counts)
    return metrics.select("rows", "accuracy", "click_recall", "click_precision")


def indexed_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in rule's matrix against frequency-indexed labels, as regression reports it."""
    indexed = features.index_label(_stand_in(spark, data_dir), "label_code", "pred")
    return evaluation.confusion_matrix(indexed, "pred", "prediction", actual_name="pred")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions computed apart from the raw rows, joined back by request_id."""
    r = _requests(spark, data_dir)
    preds = r.select("request_id", evaluation.stand_in_prediction().alias("prediction"))
    raw_cols = [c for c in r.columns if c != "request_id"]
    joined = preds.join(r, "request_id", "left")
    return joined.select(
        "request_id",
        enc.predicted_click("prediction").alias("label"),
        *[enc.size_text("size").alias("size") if c == "size" else F.col(c) for c in raw_cols],
    )


# ---------------------------------------------------------------- the click forest


def forest_model_path(spark: SparkSession, data_dir: str, name: str = "click_forest") -> str:
    return path_for(spark, data_dir, "models", name)


def trained_forest(spark: SparkSession, data_dir: str, fresh: bool = False) -> forest.TrainedModel:
    """The forest fitted on this dataset in this session, trained and saved on first use."""

    def build():
        trained = forest.train_forest(_log(spark, data_dir), codes(spark, data_dir))
        models.save(trained.model, forest_model_path(spark, data_dir))
        return trained

    return _memo(spark, data_dir, "forest", build, fresh)


def saved_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved click forest, trained first when none has been saved for this dataset."""
    path = forest_model_path(spark, data_dir)
    model = models.try_load(path)
    if model is None:
        trained_forest(spark, data_dir)
        model = models.load(path)
    return model


def train_click_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate on the hold-out fifth and save the click forest; one-row report."""
    return forest.training_report(spark, trained_forest(spark, data_dir, fresh=True))


def predict_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bid request with the saved forest and write the CSV report."""
    model = saved_forest(spark, data_dir)
    report = forest.prediction_report(_requests(spark, data_dir), codes(spark, data_dir), model)
    return forest.write_csv_report(report, path_for(spark, data_dir, "reports", "predictions"))


def evaluate_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted clicks of the bid requests against the outcomes reported for them; one row."""
    model = saved_forest(spark, data_dir)
    scored = forest.score_requests(_requests(spark, data_dir), codes(spark, data_dir), model)
    return evaluation.live_outcomes(scored, tables.read_table(spark, data_dir, "request_outcomes"))


def thresholded_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid request scores under per-class thresholds 0.965 (click) and 0.035."""
    model = saved_forest(spark, data_dir)
    return forest.thresholded_scores(_requests(spark, data_dir), codes(spark, data_dir), model)


def click_probability_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows in ten equal groups by click probability, with actual click rates."""
    scored = trained_forest(spark, data_dir).test_scored
    return evaluation.probability_deciles(scored, "label_code", "click_probability")


# Click-probability thresholds of the sweep report: 0.01 to 0.50 in steps of 0.01.
SWEEP_THRESHOLDS = [round(0.01 * k, 2) for k in range(1, 51)]


def click_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click recall and precision of the forest's hold-out when clicks are predicted at p >= t.

    The forest rarely reaches the most-probable-class rule's 0.5 with a 3.5% click rate, so
    this report shows which threshold buys which recall at which precision.
    """
    scored = trained_forest(spark, data_dir).test_scored
    return evaluation.threshold_sweep(scored, SWEEP_THRESHOLDS)


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean click probability against actual click rate in 20 probability bands of the hold-out."""
    return evaluation.calibration_bands(trained_forest(spark, data_dir).test_scored, 20)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 34 forest inputs in the fitted forest."""
    return forest.feature_importance(spark, trained_forest(spark, data_dir).model)


def balanced_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest trained on a class-balanced training side, evaluated on the untouched hold-out."""
    def build():
        trained = forest.train_forest(_log(spark, data_dir), codes(spark, data_dir), balance="minority")
        models.save(trained.model, forest_model_path(spark, data_dir, "balanced_forest"))
        return forest.training_report(spark, trained, balanced=True)

    return build()


def cross_validated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold search over forest size and depth; the best is refitted and saved."""
    def build():
        summary, best, final = forest.cross_validate(_log(spark, data_dir), codes(spark, data_dir))
        models.save(final, forest_model_path(spark, data_dir, "cross_validated_forest"))
        rows = [(t, d, auc, (t, d) == best) for t, d, auc in summary]
        return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_auc double, best boolean")

    return build()


def _report(report: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write a small report beside the models, replacing the last one, and read it back."""
    path = path_for(spark, data_dir, "reports", name)
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


HISTORY_IDS = ("user", "publisher")
HISTORY_INPUTS = [f"{c}_{what}" for c in HISTORY_IDS for what in ("impressions", "clicks")]


def train_history_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest with earlier impressions and clicks of user and publisher, and score the requests."""
    log, requests, rules = _log(spark, data_dir), _requests(spark, data_dir), codes(spark, data_dir)
    known, asked = log, requests
    for c in HISTORY_IDS:
        before = history.counts_before(log, c, requests)
        known, asked = history.with_counts(known, before, c), history.with_counts(asked, before, c)
    trained = forest.train_forest(storage.cut_lineage(known), rules, extra_inputs=HISTORY_INPUTS)
    models.save(trained.model, forest_model_path(spark, data_dir, "history_forest"))
    _report(forest.training_report(spark, trained), spark, data_dir, "history_forest")
    trained.test_scored.unpersist()
    scored = forest.score_requests(asked, rules, trained.model, keep=HISTORY_INPUTS)
    return scored.select("request_id", *HISTORY_INPUTS, "click_probability", models.report_label().alias("label"))


def backtest_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on past weeks and test it on the next one, week after week."""
    return backtest.by_week(_log(spark, data_dir), codes(spark, data_dir))


def out_of_fold_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher's and user's click rate for every impression, learned without its own outcome."""
    rows = target_encoding.prepared(_log(spark, data_dir), ["publisher", "user"])
    counts = {}
    for c in ("publisher", "user"):
        path = path_for(spark, data_dir, "encodings", f"{c}_click_rates")
        target_encoding.id_counts(rows, c).write.mode("overwrite").parquet(path)
        counts[c] = spark.read.parquet(path)
    overall = rows.agg(F.avg(F.col("click").cast("double")).alias("click_rate"), F.count("*").alias("rows"))
    _report(overall, spark, data_dir, "overall_click_rate")
    return target_encoding.out_of_fold(rows, counts).drop("click")


def frequent_interest_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of interest categories that at least 1% of impressions have, with their click rates."""
    return itemsets.frequent_combinations(_log(spark, data_dir), "0.01")


def calibrate_click_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rates of all bid requests, from the saved forest calibrated on its hold-out."""
    model, rules = saved_forest(spark, data_dir), codes(spark, data_dir)
    _, holdout = sampling.holdout_split(_log(spark, data_dir), config.FOREST_HOLDOUT, config.SEED)
    path = forest_model_path(spark, data_dir, "click_calibration")
    models.save(calibration.fit_calibration(model, holdout, rules), path)
    scored = forest.score_requests(_requests(spark, data_dir), rules, model)
    return calibration.click_rates(scored, IsotonicRegressionModel.load(path))


def compare_click_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and logistic regression on the same hold-out, with 95% intervals and their difference."""
    rules = codes(spark, data_dir)
    train, test = forest.split_inputs(_log(spark, data_dir), rules, config.FOREST_HOLDOUT, config.SEED)
    regression = models.fit(models.logistic_pipeline(), train)
    rows = models.score(saved_forest(spark, data_dir), test, keep=test.columns)
    rows = rows.drop("prediction").withColumnRenamed("click_probability", "forest")
    rows = models.score(regression, rows, keep=["impid", "label_code", "forest"])
    rows = storage.cut_lineage(rows.select("impid", "label_code", "forest", F.col("click_probability").alias("logistic")))
    clicks, others = sampling.class_counts(rows)
    found = [(*r, clicks + others, clicks) for r in bootstrap.auc_intervals(rows, ("forest", "logistic"))]
    kind = "measure string, click_auc double, low double, high double, test_rows bigint, test_clicks bigint"
    return spark.createDataFrame(found, kind)


def train_drift_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on a log weighted to resemble the bid requests; code shares before and after."""
    log, requests, rules = _log(spark, data_dir), _requests(spark, data_dir), codes(spark, data_dir)
    weighted = storage.cut_lineage(drift_weights.with_weights(log, requests, rules))
    trained = forest.train_forest(weighted, rules, weight_col="weight")
    models.save(trained.model, forest_model_path(spark, data_dir, "drift_weighted_forest"))
    _report(forest.training_report(spark, trained), spark, data_dir, "drift_weighted_forest")
    trained.test_scored.unpersist()
    return drift_weights.share_report(weighted, requests, rules)


def refresh_click_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forest with reported outcomes and keep it if it ranks recent clicks as well."""
    outcomes = evaluation.known_outcomes(tables.read_table(spark, data_dir, "request_outcomes"))
    labelled = _requests(spark, data_dir).join(outcomes.where("label IS NOT NULL"), "request_id")
    current = saved_forest(spark, data_dir)
    kept, report = refresh.refresh_forest(current, _log(spark, data_dir), storage.cut_lineage(labelled), codes(spark, data_dir))
    models.save(kept, forest_model_path(spark, data_dir, "refreshed_forest"))
    return report


# ---------------------------------------------------------------- logistic regression


def logistic_model_path(spark: SparkSession, data_dir: str) -> str:
    return path_for(spark, data_dir, "models", "click_logistic")


def trained_logistic(spark: SparkSession, data_dir: str, fresh: bool = False) -> logistic.TrainedLogistic:
    def build():
        trained = logistic.train_logistic(_log(spark, data_dir), codes(spark, data_dir))
        models.save(trained.model, logistic_model_path(spark, data_dir))
        return trained

    return _memo(spark, data_dir, "logistic", build, fresh)


def train_click_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate on a 30% hold-out and save logistic regression; one-row report."""
    return logistic.training_report(spark, trained_logistic(spark, data_dir, fresh=True))


def train_weighted_logistic(spark: SparkSession, data_dir: str, scheme: str = "share") -> DataFrame:
    """Logistic regression trained with class weights; one-row hold-out report."""
    def build():
        trained = logistic.train_logistic(_log(spark, data_dir), codes(spark, data_dir), weighting=scheme)
        return logistic.training_report(spark, trained)

    return build()


def score_with_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bid request with the saved logistic model, unseen codes included."""
    path = logistic_model_path(spark, data_dir)
    model = models.try_load(path)
    if model is None:
        trained_logistic(spark, data_dir)
        model = models.load(path)
    return logistic.score_requests(_requests(spark, data_dir), codes(spark, data_dir), model)


# ---------------------------------------------------------------- profiles and audits


def click_rate_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per raw publisher value."""
    return profiles.click_rate_by_publisher(_log(spark, data_dir))


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 publishers with most impressions and their share of all traffic."""
    return profiles.top_publishers(_log(spark, data_dir), 20)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, blanks and exact distinct values."""
    return profiles.raw_column_profile(_log(spark, data_dir))


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "interest_categories")


def interest_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw interest tokens that are not known tags, with occurrences and rows."""
    return profiles.interest_tag_audit(_log(spark, data_dir), _categories(spark, data_dir))


def click_rate_by_interest_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate per known interest tag (trimmed, upper-cased tokens)."""
    return profiles.click_rate_by_interest_tag(_log(spark, data_dir), _categories(spark, data_dir))


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per timestamp status: null, zero, milliseconds, in span, outside span."""
    return profiles.timestamp_audit(_log(spark, data_dir))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date of in-span impressions: rows, clicks and distinct users."""
    return profiles.daily_traffic(_log(spark, data_dir))


def click_rate_by_feature_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate for every value of every encoded feature."""
    return profiles.click_rate_by_feature_code(_log(spark, data_dir), codes(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index per encoded feature, scoring traffic against training."""
    return profiles.feature_drift(_log(spark, data_dir), _requests(spark, data_dir), codes(spark, data_dir))


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index per encoded feature for each UTC day of scoring traffic."""
    return profiles.daily_feature_drift(_log(spark, data_dir), _requests(spark, data_dir), codes(spark, data_dir))


def bid_floor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate bid-floor quantiles (rank error well under 1%)."""
    return profiles.bid_floor_quantiles(_log(spark, data_dir))


def distinct_users_per_publisher_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct users per publisher (within 10%)."""
    return profiles.distinct_users_per_publisher(_log(spark, data_dir))


def dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log rows with their copy counts, written as the de-duplicated impression table."""
    path = path_for(spark, data_dir, "tables", "impressions_deduplicated")
    dedupe.dedupe(_log(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def conflicting_impids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression ids seen in differing versions, with copies, versions and labels."""
    return dedupe.conflicting_ids(_log(spark, data_dir), "impid")


# ---------------------------------------------------------------- raw JSON lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_log_lines(spark, data_dir)


def ingest_raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON lines into the impression table and quarantine; returns good rows."""
    return json_lines.ingest(_lines(spark, data_dir), path_for(spark, data_dir, "tables", "ingested_lines"))[0]


def read_log_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lines as JSON Lines text files and read them back with type inference."""
    path = path_for(spark, data_dir, "landing", "json_lines")
    _lines(spark, data_dir).select("line").write.mode("overwrite").text(path)
    return json_lines.read_inferred(spark, path)


def landing_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, unreadable lines, re-delivered lines, first and last arrival."""
    return json_lines.landing_file_health(_lines(spark, data_dir))


def thresholded_scores_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, label and click_probability of every bid request under the saved forest."""
    model = saved_forest(spark, data_dir)
    scored = forest.score_requests(_requests(spark, data_dir), codes(spark, data_dir), model)
    return scored.select("request_id", models.report_label("prediction").alias("label"), "click_probability")
