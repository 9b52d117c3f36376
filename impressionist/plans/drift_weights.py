"""Weights that make an old log resemble current requests, for training on drifted traffic.

Raking: each code of each feature has a factor, and a row's weight is the product of its factors. All
factors are moved together, again and again, until the weighted log has the requests' share of every code. The
rounds run on the different combinations of codes, of which there are far fewer than rows. The
label plays no part.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist import config
from impressionist.operators.features import Codes, model_inputs

FEATURES = [*config.CODED_FEATURES, *config.INTEREST_FLAGS]
# Codes are whole numbers below this.
MOST_CODES = 8
ROUNDS = 30
# Features often occur together, so each makes up only a part of its gap at a time.
STEP = 0.5
# A share that the requests lack is brought down to this, and no factor is computed from less.
LEAST_SHARE = 1e-5


def _places() -> Column:
    """The row's codes, each as one number for feature and code."""
    return F.array(*[F.lit(k * MOST_CODES) + F.col(f).cast("int") for k, f in enumerate(FEATURES)])


def _weight(factors: dict[int, float]) -> Column:
    """The product of the factors of a row's ``places``; the factors are logarithms."""
    values = F.lit(",".join(str(factors.get(p, 0.0)) for p in range(len(FEATURES) * MOST_CODES)))
    values = F.split(values, ",").cast("array<double>")
    return F.exp(F.aggregate("places", F.lit(0.0), lambda total, p: total + F.get(values, p)))


def _shares(rows: DataFrame, value: Column) -> dict[int, float]:
    """Each code's share of the summed ``value`` within its feature, from rows with ``places``."""
    each = rows.select(value.alias("v"), F.explode("places").alias("place"))
    sums = {r.place: r.v for r in each.groupBy("place").agg(F.sum("v").alias("v")).collect()}
    total = sum(sums.values()) / len(FEATURES)
    return {place: v / total for place, v in sums.items()} if total else {}


def with_weights(log_rows: DataFrame, requests: DataFrame, codes: Codes, out: str = "weight") -> DataFrame:
    """``log_rows`` with a weight of at least 0 and mean 1 that brings its codes near those of ``requests``.

    All weights are 1 if either table is empty.
    """
    combined = lambda rows: model_inputs(rows, codes).groupBy(_places().alias("places")).agg(F.count("*").alias("n"))
    wanted = _shares(combined(requests), F.col("n").cast("double"))
    groups = combined(log_rows).persist()
    try:
        factors, best = {}, (float("inf"), {})
        for _ in range(ROUNDS if wanted else 0):
            found = _shares(groups, F.col("n") * _weight(factors))
            gap = sum(abs(found.get(k, 0.0) - wanted.get(k, 0.0)) for k in found.keys() | wanted.keys())
            if gap < best[0]:
                best = gap, dict(factors)
            if gap < 0.001 or gap > 2 * best[0]:
                break
            for k, share in found.items():
                change = log(max(wanted.get(k, 0.0), LEAST_SHARE) / max(share, LEAST_SHARE))
                factors[k] = factors.get(k, 0.0) + STEP * change
        weight = _weight(best[1])
        mean = groups.agg(F.sum(F.col("n") * weight) / F.sum("n")).first()[0] or 1.0
    finally:
        groups.unpersist()
    # The raw columns travel in one struct, beside the codes that share their names.
    raw = F.struct(*[F.col(c) for c in log_rows.columns]).alias("_raw")
    rows = model_inputs(log_rows, codes, keep=[raw]).select("_raw", _places().alias("places"))
    return rows.select("_raw.*", (weight / mean).alias(out))


def share_report(weighted: DataFrame, requests: DataFrame, codes: Codes, weight: str = "weight") -> DataFrame:
    """For each feature and code its share of the log, of the requests, and of the weighted log."""

    def sums(rows: DataFrame, values: list[Column], keep: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("code")) for f in FEATURES])
        return model_inputs(rows, codes, keep=keep).select(*keep, F.inline(pairs)).groupBy("feature", "code").agg(*values)

    log_sums = sums(weighted, [F.count("*").alias("l"), F.sum(weight).alias("w")], [weight])
    asked = sums(requests, [F.count("*").alias("r")], [])
    both = log_sums.join(asked, ["feature", "code"], "full").fillna(0)
    # A few rows for each feature.
    totals = both.groupBy("feature").agg(*[F.sum(c).alias(f"all_{c}") for c in "lrw"])
    share = lambda c: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col(f"all_{c}")), F.lit(0.0))
    return both.join(totals, "feature").select(
        "feature", "code", share("l").alias("log_share"), share("r").alias("request_share"), share("w").alias("weighted_share")
    )
