"""Streaming and merge jobs over a dataset folder: each runs to completion and returns its table.

The dataset's Parquet tables stand in for landing folders: a stream reads the table's files
as they are, processes everything available, stops, and the job returns what the sink holds.
Checkpoints and outputs live under the dataset's output folder, so running a job again resumes
from its checkpoint and adds nothing already written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from impressionist.plans import jobs, scores
from impressionist.sources import tables
from impressionist.streaming import pipelines


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = jobs.path_for(spark, data_dir, "streams", name)
    return f"{base}/checkpoint", f"{base}/output"


def stream_ingest_raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed JSON lines into the impression table and quarantine; returns good rows."""
    checkpoint, out = _paths(spark, data_dir, "ingest_raw_log_lines")
    pipelines.ingest_lines(
        spark,
        tables.table_path(data_dir, "raw_log_lines"),
        f"{out}/impressions",
        f"{out}/quarantine",
        checkpoint,
    )
    return pipelines.read_ingested(spark, f"{out}/impressions")


def stream_score_bid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bid requests through the saved forest into an append-only score table."""
    checkpoint, out = _paths(spark, data_dir, "score_bid_requests")
    model = jobs.saved_forest(spark, data_dir)
    pipelines.score_requests(
        spark,
        tables.table_path(data_dir, "bid_requests"),
        model,
        jobs.codes(spark, data_dir),
        out,
        checkpoint,
    )
    return spark.read.parquet(out)


def stream_hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the labelled log into hourly impression and click counts, late rows included."""
    checkpoint, out = _paths(spark, data_dir, "hourly_clicks")
    pipelines.hourly_clicks(spark, tables.table_path(data_dir, "impression_log"), out, checkpoint)
    return pipelines.read_hourly(spark, out)


def upsert_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all bid requests, merge them into an empty score table, then merge them again."""
    target = jobs.path_for(spark, data_dir, "tables", "request_scores")
    # Both merges take the same scores, so the model runs once.
    scored = jobs.thresholded_scores_default(spark, data_dir).persist()
    try:
        first = dt.datetime.now(dt.timezone.utc)
        scores.merge_scores(spark, target, scored, scored_at=first, replace=True)
        second = dt.datetime.now(dt.timezone.utc)
        scores.merge_scores(spark, target, scored, scored_at=second)
    finally:
        scored.unpersist()
    return scores.read_scores(spark, target)


def stream_label_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bid requests and their outcomes into a table of newly labelled impressions."""
    checkpoint, out = _paths(spark, data_dir, "label_requests")
    sources = [tables.table_path(data_dir, name) for name in ("bid_requests", "request_outcomes")]
    pipelines.label_requests(spark, *sources, out, checkpoint)
    return pipelines.read_labelled(spark, out)
