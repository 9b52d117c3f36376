"""Repeated deliveries: exact de-duplication and replayed impression ids.

Both are aggregations over the whole row, so repeated copies collapse inside each task
(partial aggregation) before any shuffle; a row repeated a million times costs one shuffled
record per task. Grouping treats NULL as equal to NULL and NaN as equal to NaN, and compares
arrays element by element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row over all columns, with the number of input rows equal to it."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(copies))


def conflicting_ids(df: DataFrame, key: str = "impid") -> DataFrame:
    """Keys whose rows are not all equal: copies, distinct versions, labels seen and any click."""
    versions = dedupe(df, "_n")
    per_key = versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count("*").alias("versions"),
        (
            F.max((F.col("label") == F.lit(True)).cast("int"))
            + F.max((F.col("label") == F.lit(False)).cast("int"))
        ).alias("_labels"),
        F.coalesce(F.bool_or(F.col("label")), F.lit(False)).alias("any_click"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        key,
        "copies",
        "versions",
        F.coalesce(F.col("_labels"), F.lit(0)).cast("bigint").alias("labels"),
        "any_click",
    )
