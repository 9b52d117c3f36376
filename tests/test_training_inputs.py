"""Inputs and weights learned from the log, against plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from impressionist import config
from impressionist.operators import history, itemsets, target_encoding
from impressionist.plans import drift_weights, jobs
from impressionist.sources.tables import RAW_SCHEMA
from tests.conftest import data_dir

START = config.DEFAULT_SPAN[0]
COLUMNS = "impid string, user string, publisher string, timestamp long, label boolean"


@pytest.fixture(scope="module")
def rows():
    """Made-up impressions: ties in time, repeated rows, missing ids, odd timestamps, a busy publisher."""
    rng = random.Random(1)
    times = [START, START, START + 5, START + history.DAY - 1, START + history.DAY, START + 9 * history.DAY, config.DEFAULT_SPAN[1], 0, None]
    pick = lambda ids: None if rng.random() < 0.1 else rng.choice(ids)
    found = [(f"i{k % 90}", pick(["u1", "u2", "U1", ""]), pick(["p", "p", "p", "q", " q"]), rng.choice(times), rng.choice([True, False, None])) for k in range(300)]
    return found + found[:40]


def test_history_counts(spark, rows):
    log, asked = spark.createDataFrame(rows[:250], COLUMNS), spark.createDataFrame(rows[250:], COLUMNS)
    inside = lambda t: t is not None and START <= t < config.DEFAULT_SPAN[1]
    for k, name in ((1, "user"), (2, "publisher")):
        before = history.counts_before(log, name, asked)
        for part, table in ((rows[:250], log), (rows[250:], asked)):
            want = []
            for row in part:
                known = [r for r in rows[:250] if row[k] and inside(row[3]) and inside(r[3]) and r[3] < row[3] and r[k] == row[k]]
                want.append((*row, len(known), sum(r[4] is True for r in known)))
            found = history.with_counts(table, before, name)
            assert Counter(map(tuple, found.collect())) == Counter(want)


def test_out_of_fold_rates(spark, rows):
    table = target_encoding.prepared(spark.createDataFrame(rows, COLUMNS), ["publisher", "user"])
    counts = {c: target_encoding.id_counts(table, c) for c in ("publisher", "user")}
    found = target_encoding.out_of_fold(table, counts).collect()
    assert len(found) == len(rows) and len({(r.impid, r.fold) for r in found}) == len({r.impid for r in found})
    for r in found:
        others = [x for x in found if x.fold != r.fold]
        mean = sum(x.click for x in others) / len(others)
        for c in ("publisher", "user"):
            same = [x.click for x in others if x[c] == r[c]]
            assert r[f"{c}_click_rate"] == pytest.approx((sum(same) + 100 * mean) / (len(same) + 100))
    one = table.where(F.col("impid") == "i1")
    alone = target_encoding.out_of_fold(one, {"user": target_encoding.id_counts(one, "user")})
    assert {r.user_click_rate for r in alone.collect()} == {None}


def test_every_frequent_combination_is_found(spark):
    tags = ["IAB1", "IAB2-3", "IAB7", "IAB7-1", "iab3", " IAB4", "IAB26", "IAB27", "12", "IAB05", "", "IAB8\n"]
    rng = random.Random(2)
    data = [(None if rng.random() < 0.1 else ",".join(rng.sample(tags, rng.randint(0, 8))), rng.choice([True, False, None])) for _ in range(400)]
    log = spark.createDataFrame(data, "interests string, label boolean")
    flags = log.select("label", *jobs.enc.interest_flag_columns(jobs.enc.interest_tokens("interests"))).collect()
    sets = [({k for k in range(1, 27) if r[f"IAB{k}"]}, r.label is True) for r in flags]
    want, single = {}, Counter(k for s, _ in sets for k in s)
    for size in range(2, 8):
        for group in combinations(sorted(single), size):
            held = [c for s, c in sets if s.issuperset(group)]
            if len(held) >= 0.05 * len(sets):
                want[group] = (len(held), sum(held))
    found = itemsets.frequent_combinations(log, "0.05").collect()
    assert {tuple(r.categories): (r.rows, r.clicks) for r in found} == want
    assert max(map(len, want)) == 3
    for r in found:
        chance = 1
        for k in r.categories:
            chance *= single[k] / len(sets)
        assert r.lift == pytest.approx(r.rows / len(sets) / chance) and r.click_rate == r.clicks / r.rows
    assert itemsets.frequent_combinations(log.limit(0)).count() == 0


def test_drift_weights(spark):
    d = data_dir("sf0.01")
    log, requests, codes = spark.read.parquet(f"{d}/impression_log.parquet"), spark.read.parquet(f"{d}/bid_requests.parquet"), jobs.codes(spark, d)
    weighted = drift_weights.with_weights(log, requests, codes)
    assert weighted.columns == [*log.columns, "weight"]
    assert weighted.agg(F.avg("weight")).first()[0] == pytest.approx(1) and weighted.where("weight < 0").isEmpty()
    report = drift_weights.share_report(weighted, requests, codes).collect()
    gap = lambda c: sum(abs(r[c] - r.request_share) for r in report)
    assert gap("weighted_share") < 0.05 * gap("log_share")
    sums = defaultdict(float)
    for r in report:
        for c in ("log_share", "request_share", "weighted_share"):
            sums[r.feature, c] += r[c]
    assert len(sums) == 3 * 33 and all(v == pytest.approx(1) for v in sums.values())
    assert {r.weight for r in drift_weights.with_weights(log, requests.limit(0), codes).collect()} == {1.0}
    swapped = drift_weights.with_weights(log.withColumn("label", ~F.col("label")), requests, codes)
    assert swapped.agg(F.sum("weight")).first() == weighted.agg(F.sum("weight")).first()
    assert drift_weights.with_weights(spark.createDataFrame([], RAW_SCHEMA), requests, codes).count() == 0
