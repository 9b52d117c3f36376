"""What the log knew of a user or publisher before an impression: earlier impressions and clicks.

Counts are first added up per id and second, then run along each day, and whole days are carried
over. So the rows of a busy id are spread over its days and seconds, and no task sees all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impressionist import config
from impressionist.operators.profiles import is_click, timestamp_status
from impressionist.sources.storage import cut_lineage

DAY = 86_400


def _usable(id_col: str, span: tuple[int, int]) -> Column:
    inside = timestamp_status("timestamp", span) == "in_span"
    return inside & F.coalesce(F.col(id_col) != "", F.lit(False))


def counts_before(
    log: DataFrame, id_col: str, others: DataFrame | None = None, span: tuple[int, int] = config.DEFAULT_SPAN
) -> DataFrame:
    """id, second, impressions and clicks: the in-span log rows of the id before that second.

    There is a row for every id and second of ``log`` and of ``others`` (rows yet to be scored).
    """
    place = [F.col(id_col).alias("id"), F.col("timestamp").alias("second")]
    seen = log.where(_usable(id_col, span)).groupBy(*place).agg(F.count("*").alias("n"), F.count_if(is_click()).alias("c"))
    if others is not None:
        asked = others.where(_usable(id_col, span)).select(*place, F.lit(0).alias("n"), F.lit(0).alias("c")).distinct()
        seen = seen.unionByName(asked).groupBy("id", "second").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    seen = cut_lineage(seen.withColumn("day", F.floor(F.col("second") / DAY)))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    days = seen.groupBy("id", "day").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    carried = earlier(Window.partitionBy("id").orderBy("day"))
    days = days.select("id", "day", F.sum("n").over(carried).alias("days_n"), F.sum("c").over(carried).alias("days_c"))
    today = earlier(Window.partitionBy("id", "day").orderBy("second"))
    running = seen.select("id", "day", "second", F.sum("n").over(today).alias("n"), F.sum("c").over(today).alias("c"))
    total = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return running.join(days, ["id", "day"]).select(
        "id", "second", total("n", "days_n").alias("impressions"), total("c", "days_c").alias("clicks")
    )


def with_counts(
    rows: DataFrame, before: DataFrame, id_col: str, span: tuple[int, int] = config.DEFAULT_SPAN
) -> DataFrame:
    """``rows`` with ``<id_col>_impressions`` and ``<id_col>_clicks`` from ``counts_before``.

    Both are 0 for a missing or empty id and for a timestamp outside the span.
    """
    # Rows without a history get a negative second, which joins nothing and spreads them.
    aside = -1 - F.pmod(F.xxhash64("impid", "timestamp"), F.lit(1_000_000))
    keyed = rows.withColumn("_second", F.when(_usable(id_col, span), F.col("timestamp")).otherwise(aside))
    same = (F.coalesce(keyed[id_col], F.lit("")) == before["id"]) & (keyed["_second"] == before["second"])
    return keyed.join(before, same, "left").select(
        *[keyed[c] for c in rows.columns],
        F.coalesce("impressions", F.lit(0)).alias(f"{id_col}_impressions"),
        F.coalesce("clicks", F.lit(0)).alias(f"{id_col}_clicks"),
    )
