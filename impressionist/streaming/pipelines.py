"""Structured Streaming jobs: ingest landed lines, score arriving requests, count clicks per hour.

All three keep their progress in a checkpoint folder, so a stopped job resumes where it left
off. Outputs are exactly-once: the scoring job uses the file sink, whose commit log ignores a
replayed batch; the ingest and hourly jobs write each micro-batch with a dynamic partition
overwrite keyed by batch id or by hour, so replaying a batch replaces its own output instead
of adding to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.functions import encoders as enc
from impressionist.operators.features import Codes, model_inputs
from impressionist.operators.partitioning import spread
from impressionist.operators.profiles import is_click, timestamp_status
from impressionist.plans import models
from impressionist.sources import json_lines, tables, upsert

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())] + [
    f for f in tables.RAW_SCHEMA.fields if f.name != "label"
])


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Folder and reader options for a stream over ``path``.

    A folder (a landing folder, or a table written as part files) is watched as it is. A
    single file is read through its folder with a file-name filter, since the streaming file
    source watches folders.
    """
    name = path.rstrip("/").rpartition("/")[2]
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception:
        files = []
    if len(files) == 1 and files[0].rstrip("/").rpartition("/")[2] == name:
        return path.rstrip("/").rpartition("/")[0], {"pathGlobFilter": name}
    return path, {}


def _reader(spark: SparkSession, schema: T.StructType, source: str, max_files_per_trigger: int | None):
    folder, options = stream_source(spark, source)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, trigger: dict, timeout: float | None = None):
    """Start a streaming write, wait until it has consumed what is available, and stop it."""
    query = writer.trigger(**trigger).start()
    try:
        if trigger.get("availableNow") or trigger.get("once"):
            query.awaitTermination(timeout)
        else:
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def _overwrite_partitions(df: DataFrame, path: str, by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def ingest_lines(
    spark: SparkSession,
    source: str,
    impressions_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Parse newly landed raw-line files into the impression table and the quarantine.

    ``source`` is a folder (or file pattern) of Parquet files with line_id, file_name,
    received_at and line. Each micro-batch is parsed once and written to both tables under
    its batch id, so a replayed batch overwrites its own partitions and no line is written
    twice. Nothing is dropped for lateness.
    """
    stream = _reader(spark, RAW_LINE_SCHEMA, source, max_files_per_trigger)
    keys = json_lines.LINE_KEYS

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = json_lines.parse_lines(spread(batch), "line", keep=keys).persist()
        try:
            good = json_lines.good_rows(parsed, keys).withColumn("batch_id", F.lit(batch_id))
            bad = json_lines.bad_lines(parsed, keys).withColumn("batch_id", F.lit(batch_id))
            _overwrite_partitions(good, impressions_path, "batch_id")
            _overwrite_partitions(bad, quarantine_path, "batch_id")
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    _run(writer, trigger or {"availableNow": True})


def read_ingested(spark: SparkSession, impressions_path: str) -> DataFrame:
    """The ingested impression table without its batch column."""
    return spark.read.parquet(impressions_path).drop("batch_id")


def score_requests(
    spark: SparkSession,
    source: str,
    model: PipelineModel,
    codes: Codes,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Score arriving bid requests with a saved model and append (request_id, label, click_probability).

    Scoring is a projection through the model (its saved bid-floor mean included), so a
    request scores the same in any batch. The file sink's commit log makes the appends
    exactly-once across restarts.
    """
    stream = _reader(spark, REQUEST_SCHEMA, source, max_files_per_trigger)
    scored = models.score(model, model_inputs(stream, codes, keep=["request_id"]), keep=["request_id"])
    out = scored.select(
        "request_id", enc.predicted_click("prediction").alias("label"), "click_probability"
    )
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output_path)
    )
    _run(writer, trigger or {"availableNow": True})


def hourly_clicks(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Count in-span impressions and clicks per UTC hour of impression time, from a stream.

    Late rows count in the hour of their own timestamp: there is no watermark, so the state
    keeps one small counter pair per hour ever seen. Each batch upserts the hours it revised
    into the output table, which is partitioned by UTC day with one file per day; only the
    days holding revised hours are rewritten, and replaying a batch rewrites them identically.
    """
    stream = _reader(spark, tables.RAW_SCHEMA, source, max_files_per_trigger)
    rows = stream.where(timestamp_status("timestamp") == "in_span").select(
        F.timestamp_seconds("timestamp").alias("event_time"),
        is_click("label").alias("_click"),
    )
    counts = (
        rows.groupBy(F.window("event_time", "1 hour"))
        .agg(F.count("*").alias("rows"), F.count_if("_click").alias("clicks"))
        .select(
            (F.unix_seconds(F.col("window.start")) / 3600).cast("bigint").alias("hour_id"),
            "rows",
            "clicks",
        )
        .withColumn("day_id", F.floor(F.col("hour_id") / 24).cast("bigint"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert.upsert_partitions(
            batch.sparkSession, output_path, batch, ["hour_id"], "day_id"
        )

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, trigger or {"availableNow": True})


def read_hourly(spark: SparkSession, output_path: str) -> DataFrame:
    """The hourly table as (window_start, rows, clicks)."""
    table = spark.read.parquet(output_path)
    return table.select(
        F.timestamp_seconds(F.col("hour_id") * 3600).alias("window_start"), "rows", "clicks"
    )


OUTCOME_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("clicked", T.BooleanType())]
)
LABEL_BUCKETS = 64


def _known_so_far(rows: DataFrame) -> DataFrame:
    """One row a request: its columns if they have come, and true if any report says clicked."""
    return rows.groupBy("request_id", "bucket").agg(
        F.first("request", ignorenulls=True).alias("request"), F.max("clicked").alias("clicked")
    )


def label_requests(
    spark: SparkSession,
    requests: str,
    outcomes: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Join arriving bid requests with their arriving outcomes, however far apart they come.

    Both streams feed one table keyed by request, in hash buckets. It keeps what is known of each
    request, so nothing has to wait in the stream's state and no row is ever too late. A later
    report turns no click into a click, never back.
    """
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(LABEL_BUCKETS)).cast("int").alias("bucket")
    row = T.StructType([f for f in REQUEST_SCHEMA.fields if f.name != "request_id"])
    asked = _reader(spark, REQUEST_SCHEMA, requests, max_files_per_trigger).select(
        "request_id", bucket, F.struct(*row.fieldNames()).alias("request"), F.lit(None).cast("boolean").alias("clicked")
    )
    reported = _reader(spark, OUTCOME_SCHEMA, outcomes, max_files_per_trigger).where("request_id IS NOT NULL").select(
        "request_id", bucket, F.lit(None).cast(row).alias("request"), "clicked"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert.combine_partitions(batch.sparkSession, output_path, batch, "bucket", _known_so_far)

    both = asked.unionByName(reported)
    _run(both.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger or {"availableNow": True})


def read_labelled(spark: SparkSession, output_path: str) -> DataFrame:
    """The requests with a known outcome, as labelled impressions with their request_id."""
    table = spark.read.parquet(output_path).where("request IS NOT NULL AND clicked IS NOT NULL")
    columns = [F.col("clicked").alias(c) if c == "label" else F.col(f"request.{c}") for c in tables.RAW_SCHEMA.fieldNames()]
    return table.select("request_id", *columns)


class ScoresDiffer(RuntimeError):
    """Raised when a stream labelled a request otherwise than one scoring of the whole table."""


def check_scores(streamed: DataFrame, whole: DataFrame) -> None:
    """Fail unless both tables (request_id, label) hold the same requests once, with equal labels."""
    sides = streamed.select("request_id", F.struct("label").alias("s"), F.lit(None).alias("w")).unionByName(
        whole.select("request_id", F.lit(None).alias("s"), F.struct("label").alias("w"))
    )
    found = sides.groupBy("request_id").agg(
        F.count("s").alias("streamed"), F.count("w").alias("whole"), F.first("s", True).alias("s"), F.first("w", True).alias("w")
    )
    wrong = found.where("streamed <> 1 OR whole <> 1 OR NOT s.label <=> w.label")
    first = wrong.first()
    if first:
        raise ScoresDiffer(f"{wrong.count()} requests differ between stream and table, such as {first.request_id}")
