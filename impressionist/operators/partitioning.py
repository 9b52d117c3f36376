"""How rows are spread over partitions before CPU-heavy steps and model fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least as many partitions as the cluster runs tasks at once.

    Line parsing and model fits spend most of their time in CPU per row, one task per partition;
    an input read as a couple of large files would otherwise use a couple of cores. Inputs that already have enough partitions are left alone, so large
    inputs never pay for a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


# Fitted models draw random samples per partition, so the number of partitions must follow from
# the data alone.
ROWS_PER_PARTITION = 50_000
LEAST_PARTITIONS = 8
MOST_PARTITIONS = 10_000
# At every level of the trees each partition passes on counts for all their nodes, to as many
# partitions again. So from this many partitions on they get larger, up to a fixed number of rows.
FEW_PARTITIONS = 48
MOST_ROWS_PER_PARTITION = 500_000
COPIES_TOGETHER = 100


def placed_by_content(df: DataFrame) -> DataFrame:
    """The same rows, with partition count, placement and order fixed by the rows themselves.

    A model fitted on them doesn't depend on the number of cores or on how the input was split.
    Copies of one row are dealt out in groups of ``COPIES_TOGETHER``, so a row that makes up much
    of the input fills no single partition.
    """
    rows = df.count()
    partitions = min(max(LEAST_PARTITIONS, -(-rows // ROWS_PER_PARTITION)), MOST_PARTITIONS)
    fitted = min(partitions, max(FEW_PARTITIONS, -(-rows // MOST_ROWS_PER_PARTITION)))
    # Copies are counted in two steps, each on as many partitions as the rows need: a task's share
    # doesn't grow with the input, and the first step thins out frequent rows.
    dealt = df.withColumn("_content", F.xxhash64(*df.columns)).withColumn(
        "_deal", F.monotonically_increasing_id() % COPIES_TOGETHER
    )
    keys = ["_content", *df.columns]
    thinned = dealt.repartition(partitions, "_content", "_deal").groupBy("_deal", *keys).agg(F.count("*").alias("_copies"))
    counted = thinned.repartition(partitions, "_content").groupBy(*keys).agg(F.sum("_copies").alias("_copies"))
    groups = F.sequence(F.lit(0), F.expr(f"int((_copies - 1) div {COPIES_TOGETHER})"))
    placed = (
        counted.withColumn("_group", F.explode(groups))
        .repartition(fitted, "_content", "_group")
        .sortWithinPartitions("_content", "_group")
    )
    left = F.least(F.lit(COPIES_TOGETHER), F.col("_copies") - F.col("_group") * COPIES_TOGETHER)
    copies = F.array_repeat(F.lit(True), left.cast("int"))
    return placed.withColumn("_copy", F.explode(copies)).select(*df.columns)
