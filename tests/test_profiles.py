"""Approximate profiles within their stated error, and the model-based reports' invariants."""

import math
from collections import Counter, defaultdict

from impressionist.plans import jobs
from tests.conftest import data_dir


def test_bid_floor_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    values = sorted(
        r[0] for r in spark.read.parquet(f"{d}/impression_log.parquet").select("bidfloor").collect()
        if r[0] is not None and not math.isnan(r[0])
    )
    n = len(values)
    for r in jobs.bid_floor_quantiles_approx(spark, d).collect():
        assert r["value"] in values
        lo = values.index(r["value"])
        hi = n - 1 - values[::-1].index(r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_distinct_users_within_ten_percent(spark):
    d = data_dir("sf0.01")
    rows = spark.read.parquet(f"{d}/impression_log.parquet").select("publisher", "user").collect()
    users = defaultdict(set)
    counts = Counter()
    for r in rows:
        counts[r["publisher"]] += 1
        if r["user"] is not None:
            users[r["publisher"]].add(r["user"])
    out = jobs.distinct_users_per_publisher_approx(spark, d).collect()
    assert len(out) == len(counts)
    for r in out:
        exact = len(users[r["publisher"]])
        assert r["rows"] == counts[r["publisher"]]
        assert abs(r["users_estimate"] - exact) <= 0.1 * exact


def test_feature_importance_covers_the_inputs(spark):
    out = jobs.forest_feature_importance(spark, data_dir("sf0.001")).collect()
    assert len(out) == 34
    assert abs(sum(r["importance"] for r in out) - 1.0) < 1e-6
    assert sorted(r["rank"] for r in out) == list(range(1, 35))


def test_balanced_training_is_balanced(spark):
    r = jobs.balanced_forest_training(spark, data_dir("sf0.001")).first()
    assert r["train_clicks"] == r["train_no_clicks"]
    assert r["train_rows"] == r["train_clicks"] + r["train_no_clicks"]


def test_cross_validation_picks_one_best(spark):
    out = jobs.cross_validated_forest(spark, data_dir("sf0.001")).collect()
    assert len(out) == 4 and sum(r["best"] for r in out) == 1
    assert all(0.0 <= r["mean_auc"] <= 1.0 for r in out)
    best = [r for r in out if r["best"]][0]
    assert best["mean_auc"] == max(r["mean_auc"] for r in out)


def test_deciles_job_sums_to_the_holdout(spark):
    d = data_dir("sf0.001")
    trained = jobs.trained_forest(spark, d)
    out = jobs.click_probability_deciles(spark, d).collect()
    assert sum(r["rows"] for r in out) == trained.test_rows


def test_daily_feature_drift_matches_counting(spark):
    import math
    from collections import Counter

    from impressionist import config
    from impressionist.operators.profiles import _feature_pairs, timestamp_status, utc_date

    d = data_dir("sf0.01")
    log = spark.read.parquet(f"{d}/impression_log.parquet")
    req = spark.read.parquet(f"{d}/bid_requests.parquet")
    codes = jobs.codes(spark, d)
    feats = list(config.CODED_FEATURES)
    t_rows = [(r["feature"], r["code"]) for r in _feature_pairs(log, feats, codes).collect()]
    in_span = req.where(timestamp_status("timestamp") == "in_span")
    s_rows = [(r["day"], r["feature"], r["code"])
              for r in _feature_pairs(in_span, feats, codes, [utc_date("timestamp").alias("day")]).collect()]
    t_count, s_count = Counter(t_rows), Counter(s_rows)
    t_tot, s_tot = Counter(f for f, _ in t_rows), Counter((dd, f) for dd, f, _ in s_rows)
    expected = {}
    for dd, f in s_tot:
        t_codes = {c for (ff, c) in t_count if ff == f}
        s_codes = {c for (d2, ff, c) in s_count if d2 == dd and ff == f}
        total = 0.0
        for c in t_codes | s_codes:
            t = t_count[(f, c)] / t_tot[f] or 0.0001
            s = s_count[(dd, f, c)] / s_tot[(dd, f)] or 0.0001
            total += (s - t) * math.log(s / t)
        expected[(dd, f)] = (total, len(t_codes | s_codes))
    got = {(r["day"], r["feature"]): (r["psi"], r["codes"]) for r in jobs.daily_feature_drift(spark, d).collect()}
    assert set(got) == set(expected)
    for k, (psi, n) in expected.items():
        assert abs(got[k][0] - psi) < 1e-9 and got[k][1] == n
