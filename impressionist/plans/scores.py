"""A persistent score table keyed by request, merged batch by batch.

The table is Parquet partitioned into hash buckets of ``request_id``. A merge rewrites only
the buckets the batch touches (see :mod:`impressionist.sources.upsert`): their old rows
minus the batch's requests, plus the batch. Merging the same batch twice leaves one row per
request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.sources import upsert

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("label", T.BooleanType()),
        T.StructField("click_probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

DEFAULT_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("request_id")), F.lit(buckets)).cast("int")


def merge_scores(
    spark: SparkSession,
    target_path: str,
    batch: DataFrame,
    scored_at: dt.datetime | None = None,
    buckets: int = DEFAULT_BUCKETS,
    replace: bool = False,
) -> None:
    """Upsert ``batch`` (request_id, label, click_probability) into the table at ``target_path``.

    Requests in the batch take its values and ``scored_at`` (now, by default; a naive time is
    read as UTC); all other rows stay as they were.
    ``replace`` treats the target as empty and rewrites the whole table with the batch.
    """
    stamp = scored_at or dt.datetime.now(dt.timezone.utc)
    if stamp.tzinfo is None:
        # A naive time is taken as UTC, whatever the machine's or session's time zone.
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    incoming = batch.select(
        "request_id", "label", "click_probability", F.lit(stamp).cast("timestamp").alias("scored_at")
    ).withColumn("bucket", _bucket(buckets))
    upsert.upsert_partitions(spark, target_path, incoming, ["request_id"], "bucket", replace=replace)


def read_scores(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).select(*SCORE_SCHEMA.fieldNames())
