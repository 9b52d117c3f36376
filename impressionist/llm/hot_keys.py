"""Joins on keys of which a few may hold a large share of all rows.

A key is hot if it holds more than 1/1000 of the rows, so there are fewer than 1,000 hot keys
whatever the size of the table, and they can be broadcast. The rows of a hot key are dealt to as many
parts as it has thousandths, and the other side's rows of that key are repeated for each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000


def hot_keys(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``parts`` of each hot key; ``counts`` has one row for each key, with its rows in ``n``."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    share = F.col("n") * PARTS / F.lit(max(total, 1))
    return counts.where(share > 1).select(*keys, F.ceil(share).alias("parts"))


def join_spread(rows: DataFrame, other: DataFrame, keys: list[str], hot: DataFrame, how: str) -> DataFrame:
    """Join ``rows``, which has the hot keys, with ``other``; ``how`` is inner, left_semi, left_anti or left.

    Keys must not be null, and no column may be called part or parts.
    """
    hot = F.broadcast(hot)
    place = F.pmod(F.xxhash64(*rows.columns), F.col("parts"))
    left = rows.join(hot, keys, "left").withColumn("part", F.coalesce(place, F.lit(0))).drop("parts")
    last = F.coalesce(F.col("parts"), F.lit(1)) - 1
    right = other.join(hot, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).drop("parts")
    return left.join(right, [*keys, "part"], how).drop("part")
