"""Splits, shuffles, class statistics, balancing and weighting.

Every random choice is a seeded hash of the row's key, never a random number drawn per
task, so results do not depend on partitioning, row order or batch boundaries, and a
repeated delivery of the same impression always lands on the same side of a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist import config
from impressionist.operators import ranking

_HASH_BUCKETS = 1_000_000_000


def unit_hash(cols: Sequence[Column | str], seed: int = config.SEED) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seeded 64-bit hash of ``cols``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))


def split_side(
    key: Column | str = "impid", fraction: float = config.FOREST_HOLDOUT, seed: int = config.SEED
) -> Column:
    """``test`` for about ``fraction`` of keys and ``train`` for the rest, by a seeded hash of the key."""
    return F.when(unit_hash([key], seed) < F.lit(fraction), F.lit("test")).otherwise(F.lit("train"))


def holdout_split(
    df: DataFrame,
    fraction: float = config.FOREST_HOLDOUT,
    seed: int = config.SEED,
    key: str = "impid",
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test) by key; rows with equal keys always share a side."""
    side = split_side(key, fraction, seed)
    return df.where(side == "train"), df.where(side == "test")


def row_hash(df: DataFrame, seed: int) -> Column:
    """Seeded hash of every column of the row."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def shuffle_rows(df: DataFrame, seed: int = config.SEED, out: str = "shuffle_rank") -> DataFrame:
    """Every row with ``out``, its position 1..N in a repeatable random order.

    The order is a seeded hash of the whole row, ties broken by the row's values, so the same
    seed gives the same rank to the same row however the input is partitioned.
    """
    order = [row_hash(df, seed)] + [F.col(c) for c in df.columns]
    numbered, _ = ranking.global_row_number(df.select("*"), order, out)
    return numbered


def class_counts(df: DataFrame, label_col: str = "label_code") -> tuple[int, int]:
    """Rows of class 0.0 and of class 1.0, from one aggregate."""
    row = df.agg(
        F.count_if(F.col(label_col) == config.CLICK).alias("c0"),
        F.count_if(F.col(label_col) == config.NO_CLICK).alias("c1"),
    ).first()
    return int(row["c0"]), int(row["c1"])


def class_balance(df: DataFrame, label_col: str = "label_code") -> DataFrame:
    """Two rows (label_code, rows, share), one per class, present even when empty."""
    counts = df.agg(
        F.count_if(F.col(label_col) == config.CLICK).alias("c0"),
        F.count_if(F.col(label_col) == config.NO_CLICK).alias("c1"),
        F.count("*").alias("n"),
    )
    def pair(code: float, rows: str) -> Column:
        return F.struct(F.lit(code).alias("label_code"), F.col(rows).alias("rows"), F.col("n").alias("n"))

    pairs = F.array(pair(config.CLICK, "c0"), pair(config.NO_CLICK, "c1"))
    return counts.select(F.inline(pairs)).select(
        "label_code", "rows", F.try_divide(F.col("rows").cast("double"), F.col("n")).alias("share")
    )


def class_weights(
    df: DataFrame, label_col: str = "label_code", scheme: str = "share", out: str = "class_weight"
) -> DataFrame:
    """Add a per-row class weight from r, the share of class 0.0.

    ``share`` (the original weighting) gives class 0.0 the weight r and class 1.0 the weight
    1 - r, which deepens the imbalance; ``inverse`` swaps them so both classes weigh the same
    in total.
    """
    if scheme not in ("share", "inverse"):
        raise ValueError(f"unknown weighting scheme {scheme!r}")
    c0, c1 = class_counts(df, label_col)
    n = c0 + c1
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("double"))
    r = c0 / n
    w0, w1 = (r, 1.0 - r) if scheme == "share" else (1.0 - r, r)
    return df.withColumn(out, F.when(F.col(label_col) == config.CLICK, F.lit(w0)).otherwise(F.lit(w1)))


# Hash buckets used to find the cut-off of a hash-ordered sample; one count each reaches the driver.
_CUT_BUCKETS_BITS = 16


def first_n_by_hash(df: DataFrame, n: int, seed: int = config.SEED) -> DataFrame:
    """The first ``n`` rows of ``df`` in a seeded hash order of the whole row, exactly.

    Rows are counted per hash bucket (the hash's top bits, so buckets follow the hash
    order). Buckets before the one where the running count reaches ``n`` are kept whole;
    only the rows of that one bucket are numbered, with the distributed row numbering.
    No full sort of the input is needed.
    """
    if n <= 0:
        return df.limit(0)
    h = row_hash(df, seed)
    shift = 64 - _CUT_BUCKETS_BITS
    bucket = (F.shiftright(h, shift) + F.lit(1 << (_CUT_BUCKETS_BITS - 1))).cast("int")
    tagged = df.select("*", h.alias("_h"), bucket.alias("_b"))
    counts = sorted((int(r["_b"]), int(r["count"])) for r in tagged.groupBy("_b").count().collect())
    before = 0
    cut = None
    for b, c in counts:
        if before + c >= n:
            cut = b
            break
        before += c
    if cut is None:
        return df
    whole = tagged.where(F.col("_b") < cut).drop("_h", "_b")
    edge = tagged.where(F.col("_b") == cut)
    order = [F.col("_h")] + [F.col(c) for c in df.columns]
    numbered, _ = ranking.global_row_number(edge, order, "_pos")
    part = numbered.where(F.col("_pos") <= n - before).drop("_h", "_b", "_pos")
    return whole.unionByName(part)


def undersample(
    df: DataFrame,
    label_col: str = "label_code",
    keep_class: float | str = config.NO_CLICK,
    seed: int = config.SEED,
) -> DataFrame:
    """Keep one class whole and at most as many rows of the other class.

    ``keep_class`` is a class code (1.0 by default, as in the original balancing step) or
    ``"minority"``. The capped class keeps its first ``n`` rows in a seeded hash order of the
    whole row (see :func:`first_n_by_hash`), so the output size is exact and repeatable. When
    the capped class is not larger, nothing is removed.
    """
    c0, c1 = class_counts(df, label_col)
    if keep_class == "minority":
        keep = config.CLICK if c0 <= c1 else config.NO_CLICK
    else:
        keep = float(keep_class)
    n_keep, n_other = (c0, c1) if keep == config.CLICK else (c1, c0)
    kept = df.where(F.col(label_col) == keep)
    other = df.where(F.col(label_col) != keep)
    if n_other <= n_keep:
        return kept.unionByName(other)
    return kept.unionByName(first_n_by_hash(other, n_keep, seed))
