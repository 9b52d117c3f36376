"""Exact global row numbering without funnelling rows into one task.

``row_number()`` over a window with no partition key moves every row into a single task.
Here rows are range-partitioned on the sort key (a distributed sort), written once to the
checkpoint folder so that partition contents are fixed, and numbered as
``offset of the partition + position inside it``. Only one count per partition reaches the
driver, so the driver's share is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist.sources import storage

# monotonically_increasing_id() keeps the record number inside a partition in its low 33 bits
# and the partition index above them.
_RECORD_BITS = 33


# Rows per range partition when the caller gives no partition count; keeps each task's sort
# and its share of the checkpoint write small whatever the input size.
ROWS_PER_PARTITION = 200_000


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "row_number",
    num_partitions: int | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``out`` = 1..N in ``order``, and N.

    ``order`` should be a total order (add a tiebreak column) when the numbering must be
    repeatable; rows equal on every order column may otherwise swap positions. A random salt
    is the last sort key, so a long run of equal keys (many identical rows) is spread over
    several range partitions instead of landing in one task. Without ``num_partitions`` the
    partition count follows the row count (``rows_per_partition`` each), and is at least the
    number of tasks the cluster runs at once.
    """
    spark = df.sparkSession
    if num_partitions is None:
        by_size = -(-df.count() // rows_per_partition)
        num_partitions = max(spark.sparkContext.defaultParallelism, by_size, 1)
    salted = df.withColumn("_salt", F.rand(17))
    keys = [*order, F.col("_salt")]
    ranged = salted.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys).drop("_salt")
    fixed = storage.cut_lineage(ranged)
    tagged = fixed.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _RECORD_BITS))
    sizes = sorted((int(r["_part"]), int(r["count"])) for r in tagged.groupBy("_part").count().collect())
    offsets = []
    total = 0
    for part, count in sizes:
        offsets.append((part, total))
        total += count
    if not offsets:
        return fixed.withColumn(out, F.lit(None).cast("bigint")), 0
    # One row per partition: its size is bounded by the partition count, not by the data.
    table = spark.createDataFrame(offsets, "_part long, _offset long")
    record = F.col("_mid").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    numbered = tagged.join(F.broadcast(table), "_part").withColumn(
        out, F.col("_offset") + record + F.lit(1)
    )
    return numbered.drop("_mid", "_part", "_offset"), total
