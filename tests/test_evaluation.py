"""Confusion counts, metrics, ROC area and deciles against hand counts and brute force."""

import random


from pyspark.sql import functions as F

from impressionist.operators import evaluation, features


def _pairs(spark, cells):
    rows = [(a, p) for (a, p), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label_code double, prediction double")


def test_metrics_on_twenty_rows(spark):
    df = _pairs(spark, {(0.0, 0.0): 3, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 14})
    m = evaluation.metrics_from_counts(evaluation.confusion_counts(df)).first()
    assert (m["n00"], m["n01"], m["n10"], m["n11"], m["rows"]) == (3, 2, 1, 14, 20)
    assert abs(m["accuracy"] - 85.0) < 1e-9
    assert abs(m["click_recall"] - 60.0) < 1e-9
    assert abs(m["click_precision"] - 75.0) < 1e-9
    matrix = {(r["actual"], r["prediction"]): r["n"] for r in evaluation.confusion_matrix(df).collect()}
    assert matrix == {(0.0, 0.0): 3, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 14}
    indexed = features.index_label(df, "label_code", "pred")
    swapped = {(r["pred"], r["prediction"]): r["n"] for r in evaluation.confusion_matrix(indexed, "pred", actual_name="pred").collect()}
    assert swapped == {(0.0, 0.0): 1, (0.0, 1.0): 14, (1.0, 0.0): 3, (1.0, 1.0): 2}


def test_undefined_ratios_are_null(spark):
    df = _pairs(spark, {(0.0, 1.0): 5, (1.0, 1.0): 15})
    m = evaluation.metrics_from_counts(evaluation.confusion_counts(df)).first()
    assert m["click_precision"] is None and m["click_recall"] == 0.0
    only_no_click = _pairs(spark, {(1.0, 1.0): 4, (1.0, 0.0): 1})
    m = evaluation.metrics_from_counts(evaluation.confusion_counts(only_no_click)).first()
    assert m["click_recall"] is None
    assert evaluation.confusion_matrix(only_no_click).count() == 4


def _brute_auc(rows):
    pos = [p for c, p in rows if c == 0.0]
    neg = [p for c, p in rows if c == 1.0]
    wins = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_click_auc_matches_pairwise_count(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        click = rng.random() < 0.2
        p = round(min(1.0, max(0.0, rng.gauss(0.6 if click else 0.4, 0.2))), 2)
        rows.append((0.0 if click else 1.0, p))
    df = spark.createDataFrame(rows, "label_code double, click_probability double")
    assert abs(evaluation.click_auc(df) - _brute_auc(rows)) < 1e-9
    one_class = spark.createDataFrame([(1.0, 0.3)], "label_code double, click_probability double")
    assert evaluation.click_auc(one_class) is None


def test_click_auc_scores_each_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    def score(k):
        scored.add(1)
        return k / 100

    rows = spark.range(100).select((F.col("id") % 2).cast("double").alias("label_code"), F.udf(score, "double")("id").alias("p"))
    assert evaluation.click_auc(rows, "label_code", "p") is not None
    assert scored.value == 100


def test_deciles_cover_all_rows_in_order(spark):
    rng = random.Random(5)
    rows = [((0.0 if rng.random() < 0.1 else 1.0), round(rng.random(), 1)) for _ in range(1003)]
    df = spark.createDataFrame(rows, "label_code double, click_probability double")
    out = sorted(evaluation.probability_deciles(df).collect(), key=lambda r: r["decile"])
    assert [r["decile"] for r in out] == list(range(1, 11))
    sizes = [r["rows"] for r in out]
    assert sum(sizes) == 1003 and max(sizes) - min(sizes) <= 1
    assert sum(r["clicks"] for r in out) == sum(1 for c, _ in rows if c == 0.0)
    means = [r["mean_probability"] for r in out]
    assert all(a >= b - 1e-12 for a, b in zip(means, means[1:]))
    ordered = sorted((p for _, p in rows), reverse=True)
    start = 0
    for r in out:
        chunk = ordered[start:start + r["rows"]]
        assert abs(sum(chunk) / len(chunk) - r["mean_probability"]) < 1e-9
        start += r["rows"]


def test_threshold_sweep_matches_counting(spark):
    rng = random.Random(11)
    rows = [((0.0 if rng.random() < 0.15 else 1.0), round(rng.random(), 2)) for _ in range(800)]
    df = spark.createDataFrame(rows, "label_code double, click_probability double")
    grid = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    out = {r["threshold"]: r for r in evaluation.threshold_sweep(df, grid).collect()}
    for t in grid:
        n00 = sum(1 for c, p in rows if c == 0.0 and p >= t)
        n01 = sum(1 for c, p in rows if c == 0.0 and p < t)
        n10 = sum(1 for c, p in rows if c == 1.0 and p >= t)
        r = out[t]
        assert (r["n00"], r["n01"], r["n10"]) == (n00, n01, n10)
        assert r["predicted_clicks"] == n00 + n10
        assert r["click_precision"] == (None if n00 + n10 == 0 else 100.0 * n00 / (n00 + n10))


def test_calibration_bands_match_counting(spark):
    rng = random.Random(13)
    rows = [((0.0 if rng.random() < 0.2 else 1.0), rng.random()) for _ in range(700)] + [(0.0, 1.0), (1.0, 0.0)]
    df = spark.createDataFrame(rows, "label_code double, click_probability double")
    out = {r["band"]: r for r in evaluation.calibration_bands(df, 10).collect()}
    expected = {}
    for c, p in rows:
        b = min(int(p * 10) + 1, 10)
        e = expected.setdefault(b, [0, 0, 0.0])
        e[0] += 1
        e[1] += c == 0.0
        e[2] += p
    assert sorted(out) == sorted(expected)
    for b, (n, clicks, total) in expected.items():
        assert out[b]["rows"] == n and out[b]["clicks"] == clicks
        assert abs(out[b]["mean_probability"] - total / n) < 1e-9
    assert sum(r["rows"] for r in out.values()) == len(rows)
