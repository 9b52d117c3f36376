"""Model pipelines: parameters, saved state, reload, batch independence and scoring plans."""

import math

from pyspark.sql import functions as F

from impressionist import config
from impressionist.plans import forest, jobs, models
from tests.conftest import data_dir

SMALL = "sf0.001"


def test_forest_parameters_and_report(spark):
    d = data_dir(SMALL)
    trained = jobs.trained_forest(spark, d)
    rf = trained.model.stages[-1]
    assert rf.getNumTrees == 50 and rf.getOrDefault("maxDepth") == 9
    assert rf.getOrDefault("maxBins") == 110 and rf.getOrDefault("seed") == config.SEED
    assert rf.numFeatures == 34
    report = jobs.train_click_forest(spark, d).first()
    log_rows = spark.read.parquet(f"{d}/impression_log.parquet").count()
    assert report["train_rows"] + report["test_rows"] == log_rows
    assert report["n00"] + report["n01"] + report["n10"] + report["n11"] == report["test_rows"]


def test_saved_forest_scores_identically_and_row_by_row(spark, scratch):
    d = data_dir(SMALL)
    model = jobs.trained_forest(spark, d).model
    path = f"{scratch}/forest"
    models.save(model, path)
    reloaded = models.load(path)
    codes = jobs.codes(spark, d)
    requests = spark.read.parquet(f"{d}/bid_requests.parquet")
    a = {r["request_id"]: r["click_probability"] for r in forest.score_requests(requests, codes, model).collect()}
    b = {r["request_id"]: r["click_probability"] for r in forest.score_requests(requests, codes, reloaded).collect()}
    assert a == b
    one = requests.orderBy("request_id").limit(1)
    alone = forest.score_requests(one, codes, reloaded).first()
    assert alone["click_probability"] == a[alone["request_id"]]
    imputer = reloaded.stages[0]
    assert imputer.surrogateDF.first()[0] is not None


def test_probabilities_sum_to_one(spark):
    d = data_dir(SMALL)
    model = jobs.trained_forest(spark, d).model
    inputs = jobs.features.model_inputs(spark.read.parquet(f"{d}/bid_requests.parquet"), jobs.codes(spark, d))
    from pyspark.ml.functions import vector_to_array
    sums = model.transform(inputs).select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_scoring_plan_has_no_shuffle_or_python(spark):
    d = data_dir(SMALL)
    model = jobs.saved_forest(spark, d)
    report = forest.prediction_report(spark.read.parquet(f"{d}/bid_requests.parquet"), jobs.codes(spark, d), model)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_prediction_report_round_trips_through_csv(spark):
    d = data_dir("odd")
    out = jobs.predict_click_report(spark, d)
    requests = spark.read.parquet(f"{d}/bid_requests.parquet")
    assert out.columns[:2] == ["label", "request_id"]
    assert out.count() == requests.count()
    assert out.where(F.col("label").isNull()).count() == 0
    joined = out.alias("o").join(requests.alias("r"), "request_id")
    for c in ["impid", "appOrSite", "city", "exchange", "interests", "media", "network", "os",
              "publisher", "type", "user"]:
        differs = joined.where(~F.col(f"o.{c}").eqNullSafe(F.col(f"r.{c}"))).count()
        assert differs == 0, c
    floors = joined.where(~(F.col("o.bidfloor").eqNullSafe(F.col("r.bidfloor")) |
                            (F.isnan("o.bidfloor") & F.isnan("r.bidfloor")))).count()
    assert floors == 0
    assert out.where(F.col("label")).count() < 0.2 * out.count()


def test_thresholds_rule(spark):
    d = data_dir(SMALL)
    out = jobs.thresholded_forest_scores(spark, d).collect()
    for r in out:
        if abs(r["click_probability"] - 0.965) > 1e-9:
            assert r["label"] == (r["click_probability"] > 0.965)


def test_logistic_model_keeps_unseen_codes(spark, scratch):
    d = data_dir(SMALL)
    trained = jobs.trained_logistic(spark, d)
    indexer = trained.model.stages[1]
    assert indexer.getHandleInvalid() == "keep"
    lr = trained.model.stages[-1]
    assert lr.getOrDefault("regParam") == 0.02 and lr.getOrDefault("elasticNetParam") == 0.8
    scored = jobs.score_with_logistic(spark, d).collect()
    assert all(0.0 <= r["click_probability"] <= 1.0 for r in scored)
    # A code that never occurs in training (placement 7) still scores.
    inputs = spark.createDataFrame(
        [(7, 0.5, 4, 0, 1, 1)], "appOrSite int, bidFloor double, timestamp int, size int, os int, media int")
    row = trained.model.transform(inputs).select("probability").first()
    assert math.isclose(sum(row[0].toArray()), 1.0)


def test_report_keeps_extra_columns_and_drops_label(spark):
    d = data_dir(SMALL)
    model = jobs.saved_forest(spark, d)
    codes = jobs.codes(spark, d)
    requests = spark.read.parquet(f"{d}/bid_requests.parquet")
    with_id = requests.withColumn("id", F.col("request_id") % 7).withColumn("label", F.lit(True))
    report = forest.prediction_report(with_id, codes, model)
    assert "id" in report.columns and report.columns.count("label") == 1
    plain = {r["request_id"]: r["label"] for r in forest.prediction_report(requests, codes, model).collect()}
    got = report.collect()
    assert all(r["id"] == r["request_id"] % 7 for r in got)
    assert {r["request_id"]: r["label"] for r in got} == plain


def test_accuracy_matches_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from impressionist.operators import evaluation

    scored = jobs.trained_forest(spark, data_dir(SMALL)).test_scored
    ours = evaluation.metrics_from_counts(evaluation.confusion_counts(scored), percent=False).first()["accuracy"]
    mllib = MulticlassClassificationEvaluator(
        labelCol="label_code", predictionCol="prediction", metricName="accuracy"
    ).evaluate(scored)
    assert abs(ours - mllib) < 1e-12


def test_models_are_fitted_one_at_a_time_when_one_fills_the_cluster(spark):
    cores = spark.sparkContext.defaultParallelism
    assert forest.fits_at_once(spark.range(100).repartition(cores), 4) == 4
    assert forest.fits_at_once(spark.range(100).repartition(4 * cores), 4) == 1
