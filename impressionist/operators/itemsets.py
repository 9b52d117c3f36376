"""Interest categories that often occur together.

The log is reduced to one row for each distinct set of categories, held as bits of an integer. Larger
combinations are then counted level by level on those few rows: a set can only be frequent if
all its parts are.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.operators.profiles import is_click
from impressionist.sources.storage import cut_lineage


def category_bits(interests: str = "interests") -> Column:
    """The row's interest categories as bits: category k is bit k - 1."""
    numbers = F.transform(enc.interest_tokens(interests), lambda t: F.when(t.rlike(r"^[1-9][0-9]?\z"), t.cast("int")))
    known = F.filter(F.array_distinct(numbers), lambda k: k <= config.INTEREST_CATEGORIES)
    return F.aggregate(known, F.lit(0), lambda bits, k: bits + F.call_function("shiftleft", F.lit(1), k - 1))


def _candidates(level: set[int]) -> list[int]:
    """Sets one larger than those of ``level`` whose parts are all in it."""
    by_rest: dict[int, list[int]] = {}
    for s in level:
        top = 1 << (s.bit_length() - 1)
        by_rest.setdefault(s ^ top, []).append(top)
    joined = (rest | a | b for rest, tops in by_rest.items() for a, b in combinations(tops, 2))
    parts = lambda s: (s ^ (1 << k) for k in range(s.bit_length()) if s >> k & 1)
    return [s for s in joined if all(p in level for p in parts(s))]


def frequent_combinations(log: DataFrame, least_share: str = "0.01") -> DataFrame:
    """Every set of two or more categories that at least ``least_share`` of all rows have in full.

    Returns categories in ascending order, rows, clicks, click_rate and lift: how much more
    often the set occurs than it would if its categories were independent.
    """
    groups = log.groupBy(category_bits().alias("bits")).agg(F.count("*").alias("n"), F.count_if(is_click()).alias("c"))
    groups = cut_lineage(groups)
    total = groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(1, -(-Fraction(least_share) * total // 1))

    def count(sets: list[int]) -> dict[int, tuple[int, int]]:
        listed = F.split(F.lit(",".join(map(str, sets))), ",").cast("array<int>")
        held = groups.select("n", "c", F.explode(F.filter(listed, lambda s: F.col("bits").bitwiseAND(s) == s)).alias("s"))
        sums = held.groupBy("s").agg(F.sum("n").alias("n"), F.sum("c").alias("c")).where(F.col("n") >= int(least))
        return {r.s: (r.n, r.c) for r in sums.collect()}

    single = level = count([1 << k for k in range(config.INTEREST_CATEGORIES)])
    rows = []
    while candidates := _candidates(set(level)):
        level = count(candidates)
        for s, (n, c) in level.items():
            members = [k + 1 for k in range(s.bit_length()) if s >> k & 1]
            chance = 1.0
            for k in members:
                chance *= single[1 << (k - 1)][0] / total
            rows.append((members, n, c, c / n, n / total / chance))
    kind = "categories array<int>, `rows` bigint, clicks bigint, click_rate double, lift double"
    return log.sparkSession.createDataFrame(rows, kind)
