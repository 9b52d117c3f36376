"""Upsert keyed rows into a partitioned Parquet table, rewriting only the partitions touched.

For each partition that receives rows, its current rows minus the incoming keys plus the
incoming rows become the partition's new content. That content is first written to the
checkpoint folder, which cuts the plan's link to the files being replaced, and then swapped in
with a dynamic partition overwrite. Applying the same rows twice gives the same table, so a
replayed batch never duplicates a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.sources import storage


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when there is no table yet."""
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else None


def upsert_partitions(
    spark: SparkSession,
    target_path: str,
    incoming: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    replace: bool = False,
) -> None:
    """Upsert ``incoming`` (which holds ``partition_col``) into the table at ``target_path``.

    Rows whose ``keys`` occur in ``incoming`` are replaced, other rows stay. Of incoming rows
    with equal keys the greatest (column by column) is taken. ``replace`` treats the target as
    empty. A small partition is written as one file and a large one as several.
    """

    def shaped(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", partition_col)

    columns = incoming.columns
    rest = [c for c in columns if c not in keys]
    incoming = incoming.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row"))
    incoming = incoming.select(*[F.col(c if c in keys else f"_row.{c}") for c in columns])

    current = None if replace else read_or_none(spark, target_path, incoming.schema)
    if current is None:
        shaped(incoming).write.mode("overwrite").partitionBy(partition_col).parquet(target_path)
        return
    # The incoming rows are read three times below (partitions touched, keys replaced, rows
    # added); persisting them computes them once.
    incoming = incoming.persist()
    try:
        touched = incoming.select(partition_col).distinct()
        kept = current.join(touched, partition_col, "left_semi").join(
            incoming.select(*keys), list(keys), "left_anti"
        )
        merged = storage.cut_lineage(kept.unionByName(incoming))
        (
            shaped(merged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(target_path)
        )
    finally:
        incoming.unpersist()


def combine_partitions(
    spark: SparkSession, target_path: str, incoming: DataFrame, partition_col: str, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Add ``incoming`` to the table at ``target_path``, joining old and new rows with ``combine``.

    ``combine`` gets the rows of the touched partitions together with the incoming ones. If
    combining a row twice is the same as once, so is a replayed batch.
    """
    incoming = storage.cut_lineage(combine(incoming))
    current = read_or_none(spark, target_path, incoming.schema)
    if current is not None:
        touched = incoming.select(partition_col).distinct()
        kept = current.join(touched, partition_col, "left_semi")
        incoming = storage.cut_lineage(combine(kept.unionByName(incoming)))
    writer = incoming.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(target_path)
