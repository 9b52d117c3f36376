"""Click rates of ids as model inputs, learned without the outcome of the row that gets them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist import config
from impressionist.functions import encoders as enc

FOLDS = 5
# How many rows of average click rate are added to each id.
SMOOTHING = 100


def fold(key: str = "impid", folds: int = FOLDS, seed: int = config.SEED) -> Column:
    """The row's fold, from a seeded hash of its key: equal keys share one."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("rates"), F.col(key)), F.lit(folds)).cast("int")


def prepared(log: DataFrame, id_cols: list[str], folds: int = FOLDS, seed: int = config.SEED) -> DataFrame:
    """impid, the ids with missing ones filled, the fold and whether the row counts as a click."""
    return log.select(
        "impid", *[enc.fill_missing_text(c).alias(c) for c in id_cols], fold("impid", folds, seed).alias("fold"),
        (enc.label_code("label") == config.CLICK).alias("click"),
    )


def fold_counts(rows: DataFrame, folds: int = FOLDS) -> tuple[Column, Column]:
    """Aggregates: rows and clicks of each fold, as arrays."""
    each = range(folds)
    return (
        F.array(*[F.count_if(F.col("fold") == k) for k in each]).alias("rows"),
        F.array(*[F.count_if((F.col("fold") == k) & F.col("click")) for k in each]).alias("clicks"),
    )


def id_counts(rows: DataFrame, id_col: str, folds: int = FOLDS, smoothing: float = SMOOTHING) -> DataFrame:
    """For each id its rows and clicks by fold, and click_rate over all rows, for encoding new requests."""
    counts = fold_counts(rows, folds)
    total = rows.agg(*counts).first()
    overall = sum(total.clicks) / sum(total.rows) if sum(total.rows) else None
    found = rows.groupBy(F.col(id_col).alias("id")).agg(*counts)
    return found.withColumn("click_rate", smoothed(_sum("clicks"), _sum("rows"), F.lit(overall), smoothing))


def _sum(array: str) -> Column:
    return F.aggregate(array, F.lit(0).cast("bigint"), lambda a, x: a + x)


def smoothed(clicks: Column, rows: Column, mean: Column, smoothing: float = SMOOTHING) -> Column:
    return (clicks + smoothing * mean.cast("double")) / (rows + smoothing)


def out_of_fold(rows: DataFrame, counts: dict[str, DataFrame], folds: int = FOLDS, smoothing: float = SMOOTHING) -> DataFrame:
    """``rows`` with ``<id>_click_rate`` from the other folds' rows, for each id column of ``counts``.

    An id that the other folds lack gets their mean. The joins are on the ids alone; a very common id is
    split by Spark's adaptive skew join.
    """
    total = rows.agg(*fold_counts(rows, folds)).first()
    others = lambda values, k: sum(values) - values[k]
    means = [others(total.clicks, k) / others(total.rows, k) if others(total.rows, k) else None for k in range(folds)]
    mean = F.element_at(F.array(*[F.lit(m).cast("double") for m in means]), F.col("fold") + 1)
    for id_col, table in counts.items():
        table = table.select(F.col("id").alias("_id"), F.col("rows").alias("_rows"), F.col("clicks").alias("_clicks"))
        rest = lambda c: _sum(c) - F.element_at(c, F.col("fold") + 1)
        rows = rows.join(table, rows[id_col] == table["_id"], "left")
        rows = rows.withColumn(f"{id_col}_click_rate", smoothed(rest("_clicks"), rest("_rows"), mean, smoothing))
        rows = rows.drop("_id", "_rows", "_clicks")
    return rows
