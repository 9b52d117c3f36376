"""Physical plans: no Python evaluation or all-pairs joins, pruned scans, one codegen stage."""

import inspect

import pytest

from impressionist.plans import jobs
from tests.conftest import data_dir

# Jobs that only build plans (no model fitting), so their plans can be inspected cheaply.
PLAN_JOBS = [
    "encode_placement", "encode_os", "encode_daypart", "encode_exchange", "encode_media",
    "encode_ad_type", "encode_orientation", "format_size", "size_category", "fill_publisher",
    "fill_user", "normalize_interests", "interest_flags", "impute_bid_floor",
    "select_scoring_columns", "scoring_features", "encode_label", "training_features",
    "class_balance", "confusion_matrix", "classification_metrics", "attach_predictions",
    "click_rate_by_publisher", "top_publishers", "raw_column_profile", "interest_tag_audit",
    "click_rate_by_interest_tag", "timestamp_audit", "daily_traffic", "click_rate_by_feature_code",
    "feature_drift", "daily_feature_drift", "bid_floor_quantiles_approx",
    "distinct_users_per_publisher_approx",
    "conflicting_impids", "landing_file_health", "holdout_split",
]

FORBIDDEN = ["PythonUDF", "EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_or_all_pairs_join(spark, name):
    fn = getattr(jobs, name)
    assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_encoder_scans_only_the_columns_it_uses(spark):
    plan = _plan(jobs.encode_os(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<request_id:bigint,os:string>" in plan


def test_training_features_prune_unused_columns_and_stay_in_codegen(spark):
    df = jobs.training_features(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "city" not in plan.split("ReadSchema:")[1].split(">")[0]
    assert "network" not in plan.split("ReadSchema:")[1].split(">")[0]
    assert "Exchange" not in plan
    assert "*(1) Project" in plan


def test_columns_that_differ_only_in_case_can_be_written(spark, scratch):
    df = jobs.impute_bid_floor(spark, data_dir("sf0.001"))
    df.write.parquet(f"{scratch}/floors")
    assert df.sparkSession.read.parquet(f"{scratch}/floors").columns == ["request_id", "bidfloor", "bidFloor"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_aggregates_are_partial_before_the_shuffle(spark):
    plan = _plan(jobs.click_rate_by_publisher(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2
