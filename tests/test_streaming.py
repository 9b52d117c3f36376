"""Streams that are stopped and restarted end with the same rows as the batch jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from impressionist.operators.profiles import is_click, timestamp_status
from impressionist.plans import forest, jobs, scores
from impressionist.sources import json_lines
from impressionist.streaming import pipelines
from tests.compare import rows_of
from tests.conftest import data_dir


def _land(df, folder, order, parts):
    """Write ``df`` as ``parts`` files into ``folder``, in ``order``, one write per file."""
    n = df.count()
    # The test inputs are small, so numbering them in one task is fine here.
    numbered = df.withColumn("_i", F.row_number().over(Window.orderBy(*order)))
    step = -(-n // parts)
    paths = []
    for k in range(parts):
        chunk = numbered.where((F.col("_i") > k * step) & (F.col("_i") <= (k + 1) * step)).drop("_i")
        path = f"{folder}/part-{k:03d}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, landing, start, stop):
    os.makedirs(landing, exist_ok=True)
    for p in paths[start:stop]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


def test_ingest_stream_survives_restarts(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('odd')}/raw_log_lines.parquet")
    staged = _land(lines, f"{scratch}/staged", ["received_at", "line_id"], 6)
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    good, bad = f"{scratch}/good", f"{scratch}/bad"
    for start, stop in [(0, 2), (2, 2), (2, 5), (5, 6), (6, 6)]:
        _move_in(staged, landing, start, stop)
        pipelines.ingest_lines(spark, landing, good, bad, ckpt, max_files_per_trigger=1)
    out = pipelines.read_ingested(spark, good)
    parsed = json_lines.parse_lines(lines, "line", keep=json_lines.LINE_KEYS)
    expected = json_lines.good_rows(parsed, json_lines.LINE_KEYS)
    cols = expected.columns
    assert rows_of([r.asDict() for r in out.collect()], cols) == rows_of([r.asDict() for r in expected.collect()], cols)
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() == json_lines.bad_lines(parsed, json_lines.LINE_KEYS).count()
    assert quarantined.select("line_id").distinct().count() == quarantined.count()


def test_hourly_stream_matches_batch_counts(spark, scratch):
    log = spark.read.parquet(f"{data_dir('odd')}/impression_log.parquet")
    staged = _land(log.withColumn("_pos", F.monotonically_increasing_id()), f"{scratch}/staged", ["_pos"], 5)
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/hourly"
    for start, stop in [(0, 1), (1, 3), (3, 5)]:
        _move_in(staged, landing, start, stop)
        pipelines.hourly_clicks(spark, landing, out, ckpt, max_files_per_trigger=2)
    got = {r["window_start"]: (r["rows"], r["clicks"]) for r in pipelines.read_hourly(spark, out).collect()}
    batch = (
        log.where(timestamp_status("timestamp") == "in_span")
        .groupBy(F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600).alias("h"))
        .agg(F.count("*").alias("rows"), F.count_if(is_click("label")).alias("clicks"))
    )
    assert got == {r["h"]: (r["rows"], r["clicks"]) for r in batch.collect()}


def test_score_stream_matches_batch_scores(spark, scratch):
    d = data_dir("sf0.001")
    requests = spark.read.parquet(f"{d}/bid_requests.parquet")
    model = jobs.saved_forest(spark, d)
    codes = jobs.codes(spark, d)
    staged = _land(requests, f"{scratch}/staged", ["request_id"], 4)
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/scores"
    for start, stop in [(0, 1), (1, 1), (1, 4), (4, 4)]:
        _move_in(staged, landing, start, stop)
        pipelines.score_requests(spark, landing, model, codes, out, ckpt, max_files_per_trigger=1)
    got = {r["request_id"]: (r["label"], r["click_probability"]) for r in spark.read.parquet(out).collect()}
    batch = forest.score_requests(requests, codes, model).collect()
    assert got == {r["request_id"]: (r["prediction"] == 0.0, r["click_probability"]) for r in batch}
    assert spark.read.parquet(out).count() == requests.count()


def test_merge_keeps_one_row_per_request(spark, scratch):
    target = f"{scratch}/scores"
    batch = spark.createDataFrame(
        [(1, True, 0.9), (2, False, 0.1), (3, False, 0.2)], "request_id long, label boolean, click_probability double")
    t1, t2, t3 = (dt.datetime(2026, 9, 1, h) for h in (1, 2, 3))
    scores.merge_scores(spark, target, batch, scored_at=t1, buckets=4, replace=True)
    scores.merge_scores(spark, target, batch, scored_at=t2, buckets=4)
    rows = {r["request_id"]: r for r in scores.read_scores(spark, target).collect()}
    assert len(rows) == 3 and all(r["scored_at"] == t2 for r in rows.values())
    update = spark.createDataFrame([(2, True, 0.7), (4, False, 0.3)], "request_id long, label boolean, click_probability double")
    scores.merge_scores(spark, target, update, scored_at=t3, buckets=4)
    rows = {r["request_id"]: r for r in scores.read_scores(spark, target).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[2]["label"] is True and rows[2]["scored_at"] == t3
    assert rows[1]["scored_at"] == t2 and rows[3]["click_probability"] == 0.2


def test_upsert_job_has_one_row_per_request(spark):
    d = data_dir("sf0.001")
    from impressionist.streaming import jobs as stream_jobs
    out = stream_jobs.upsert_request_scores(spark, d)
    n = spark.read.parquet(f"{d}/bid_requests.parquet").count()
    assert out.count() == n and out.select("request_id").distinct().count() == n
    assert out.select("scored_at").distinct().count() == 1


def test_stream_source_handles_files_and_folders(spark, scratch):
    single = f"{data_dir('odd')}/impression_log.parquet"
    folder, options = pipelines.stream_source(spark, single)
    assert folder == data_dir("odd") and options == {"pathGlobFilter": "impression_log.parquet"}
    spark.read.parquet(single).repartition(3).write.parquet(f"{scratch}/t.parquet")
    assert pipelines.stream_source(spark, f"{scratch}/t.parquet") == (f"{scratch}/t.parquet", {})


def test_score_stream_ignores_arrival_order(spark, scratch):
    d = data_dir("sf0.001")
    requests = spark.read.parquet(f"{d}/bid_requests.parquet")
    model = jobs.saved_forest(spark, d)
    codes = jobs.codes(spark, d)
    staged = _land(requests, f"{scratch}/staged", ["request_id"], 4)[::-1]
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/scores"
    for start, stop in [(0, 2), (2, 4)]:
        _move_in(staged, landing, start, stop)
        pipelines.score_requests(spark, landing, model, codes, out, ckpt, max_files_per_trigger=1)
    got = {r["request_id"]: (r["label"], r["click_probability"]) for r in spark.read.parquet(out).collect()}
    batch = forest.score_requests(requests, codes, model).collect()
    assert got == {r["request_id"]: (r["prediction"] == 0.0, r["click_probability"]) for r in batch}


def test_labels_from_two_streams(spark, scratch):
    d = data_dir("sf0.001")
    requests = spark.read.parquet(f"{d}/bid_requests.parquet")
    outcomes = spark.read.parquet(f"{d}/request_outcomes.parquet")
    asked = _land(requests, f"{scratch}/asked", ["request_id"], 3)
    told = _land(outcomes, f"{scratch}/told", [F.desc("outcome_id")], 3)
    landing, ckpt, out = [f"{scratch}/requests", f"{scratch}/outcomes"], f"{scratch}/ckpt", f"{scratch}/labelled"
    # Outcomes run ahead, then requests do; the last run finds nothing new.
    for a, b in [((0, 0), (0, 2)), ((0, 2), (2, 2)), ((2, 3), (2, 3)), ((3, 3), (3, 3))]:
        _move_in(asked, landing[0], *a)
        _move_in(told, landing[1], *b)
        pipelines.label_requests(spark, *landing, out, ckpt, max_files_per_trigger=1)
    labels = outcomes.where("clicked IS NOT NULL").groupBy("request_id").agg(F.max("clicked").alias("label"))
    want = requests.join(labels, "request_id")
    found = pipelines.read_labelled(spark, out)
    assert found.count() == want.count()
    assert rows_of((r.asDict() for r in found.collect()), found.columns) == rows_of((r.asDict() for r in want.collect()), found.columns)


def test_scores_that_differ_are_reported(spark):
    make = lambda rows: spark.createDataFrame(rows, "request_id long, label boolean")
    whole = make([(1, True), (2, False)])
    pipelines.check_scores(make([(2, False), (1, True)]), whole)
    for wrong in ([(1, True)], [(1, True), (2, True)], [(1, True), (2, False), (2, False)], [(1, True), (2, False), (3, True)]):
        with pytest.raises(pipelines.ScoresDiffer):
            pipelines.check_scores(make(wrong), whole)
