"""How sure a ROC area is: intervals from resamples, all drawn in one pass over the rows.

In a resample each key counts a Poisson-distributed number of times, fixed by a hash of key and
resample. That is drawing with replacement, without a draw for the whole table. Rows are first
cut into score bands, so that every resample leaves only a small table of counts.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impressionist import config
from impressionist.operators.evaluation import click_auc

RESAMPLES = 500
BANDS = 200
# Chances that a key counts at most 0, 1, 2, ... times; more than 11 times never happens in practice.
POISSON = list(accumulate(exp(-1) / factorial(k) for k in range(12)))


def _times(key: str, resample: str, seed: int) -> Column:
    """How often the key counts in the resample; number -1 is the sample itself."""
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(resample)), F.lit(1 << 52)) / float(1 << 52)
    drawn = sum(((place >= p).cast("int") for p in POISSON), F.lit(0))
    return F.when(F.col(resample) < 0, 1).otherwise(drawn)


def _bands(scored: DataFrame, score: str) -> DataFrame:
    """``scored`` with ``<score>_band``, of about equally many rows each; equal scores share one."""
    shares = [k / BANDS for k in range(1, BANDS)]
    cuts = scored.agg(F.percentile_approx(score, shares, 20 * BANDS).alias("cuts")).first().cuts or []
    edges = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(edges) == 2:
        return scored.withColumn(f"{score}_band", F.lit(0.0))
    return Bucketizer(splits=edges, inputCol=score, outputCol=f"{score}_band").transform(scored)


def auc_intervals(
    scored: DataFrame, scores: tuple[str, str], key: str = "impid", resamples: int = RESAMPLES, seed: int = config.SEED
) -> list[tuple[str, float | None, float | None, float | None]]:
    """(name, ROC area, low, high) of two scores over the same rows, and of their difference.

    ``scored`` has label_code, the key whose rows are drawn together, and both scores. The interval is the
    middle 95% of the areas over the resamples; those that lack a class are left out. All
    three numbers are None if the rows themselves lack one.
    """
    exact = [click_auc(scored, score=s) for s in scores]
    names = [*scores, "difference"]
    if None in exact:
        return [(name, None, None, None) for name in names]
    banded = scored
    for s in scores:
        banded = _bands(banded, s)
    kinds = F.array(*[F.struct(F.lit(s).alias("score"), F.col(f"{s}_band").alias("band")) for s in scores])
    drawn = (
        banded.select(key, (F.col("label_code") == config.CLICK).alias("click"), kinds.alias("kinds"))
        .withColumn("resample", F.explode(F.sequence(F.lit(-1), F.lit(resamples - 1))))
        .withColumn("times", _times(key, "resample", seed))
        .where("times > 0")
        .select("resample", "click", "times", F.inline("kinds"))
    )
    counts = drawn.groupBy("resample", "score", "band").agg(
        F.sum(F.when(F.col("click"), F.col("times")).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("click"), 0).otherwise(F.col("times"))).alias("n"),
    )
    below = Window.partitionBy("resample", "score").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("n").over(below), F.lit(0)))
    area = F.try_divide(F.sum(F.col("p") * (F.col("below") + F.col("n") / 2)), F.sum("p") * F.sum("n"))
    found = ranked.groupBy("resample").pivot("score", list(scores)).agg(area).collect()
    areas = {r.resample: (r[scores[0]], r[scores[1]], r[scores[0]] - r[scores[1]]) for r in found if None not in r}
    sample = areas.pop(-1)
    result = []
    for k, (name, value) in enumerate(zip(names, [*exact, exact[0] - exact[1]])):
        # Bands shift all areas alike, so resamples are held against the sample in the same bands.
        moved = sorted(value + a[k] - sample[k] for a in areas.values())
        at = lambda share: moved[round(share * (len(moved) - 1))] if moved else None
        result.append((name, value, at(0.025), at(0.975)))
    return result
