"""Column encoders on small hand-made rows covering every rule and edge case."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.functions import encoders as enc
from impressionist.operators import features


def values(spark, data, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data)], T.StructType([
        T.StructField("i", T.IntegerType()), T.StructField("v", dtype)]))
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_placement(spark):
    data = ["App", "site-app", "WebSITE", "", None, "mobile_app", "Site ", "web"]
    assert values(spark, data, T.StringType(), enc.placement_code) == [1, 1, 2, 3, 3, 1, 2, 3]


def test_os(spark):
    data = ["Android", "iOS", "KaiOS", "windows kiosk", "WindowsPhone", "Rim", "blackberry", None,
            "iPadOS", "android 13", " Android "]
    assert values(spark, data, T.StringType(), enc.os_code) == [1, 2, 2, 2, 3, 4, 0, 0, 0, 1, 1]


def test_daypart_utc(spark):
    data = [0, 35999, 36000, 53999, 54000, 71999, 72000, 86399, -1, None, 1788220817000]
    got = values(spark, data, T.LongType(), enc.daypart_code)
    # the last value is read as seconds even though it looks like milliseconds
    hour = (1788220817000 % 86400) // 3600
    last = 1 if hour >= 20 else 2 if hour >= 15 else 3 if hour >= 10 else 4
    assert got == [4, 4, 3, 3, 2, 2, 1, 1, 1, 5, last]


def test_interest_tokens(spark):
    data = ["IAB1,IAB1-2,IAB17-12", "IAB2, IAB3", "iab4,5,sci-fi", "", None, "IAB01"]
    got = values(spark, data, T.StringType(), enc.interest_tokens)
    assert got == [["1", "1", "17"], ["2", " 3"], ["iab4", "5", "scifi"], [""], ["UNKNOWN"], ["01"]]


def test_interest_flags(spark):
    data = ["IAB1,IAB1-2,IAB17-12", "IAB2, IAB3", "iab4,5,sci-fi", "IAB27,IAB01", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data)], "i int, v string")
    flags = df.orderBy("i").select(*enc.interest_flag_columns(enc.interest_tokens("v"))).collect()
    set_flags = [sorted(int(k[3:]) for k, v in r.asDict().items() if v == 1) for r in flags]
    assert set_flags == [[1, 17], [2], [5], [], []]


def test_exchange_and_media(spark):
    ids = ["E1", "E2", "E3", "E4"]
    data = ["E1", "x-E2", "E4,E3", "E4", "other", None, "e1"]
    assert values(spark, data, T.StringType(), lambda c: enc.exchange_code(c, ids)) == [1, 2, 3, 4, 0, 0, 0]
    assert values(spark, ["M1", "M2", "xM2M1", None], T.StringType(), lambda c: enc.media_code(c, ["M1", "M2"])) == [1, 2, 1, 0]


def test_ad_type(spark):
    data = ["0", "3", "CLICK", "click", "4", " 1", "", None]
    assert values(spark, data, T.StringType(), enc.ad_type_code) == [0, 3, 4, 5, 5, 5, 5, 5]


def test_orientation_size_text_and_category(spark):
    arr = T.ArrayType(T.LongType())
    data = [[320, 50], [320, 480], [250, 250], [300], [], None, [320, None], [10, 5, 99]]
    assert values(spark, data, arr, enc.orientation_code) == [2, 3, 0, 0, 0, 0, 0, 2]
    assert values(spark, data, arr, enc.size_text) == [
        "[320,50]", "[320,480]", "[250,250]", "[300]", "[]", "[]", "[320]", "[10,5,99]"]
    assert values(spark, data, arr, enc.size_category) == [
        "320x50", "320x480", "250x250", None, None, "N/A", None, "10x5"]
    assert values(spark, [[250, 250]], arr, lambda c: enc.orientation_code(c, square_code=1)) == [1]


def test_label_and_prediction(spark):
    assert values(spark, [False, True, None], T.BooleanType(), enc.label_code) == [1.0, 0.0, 0.0]
    assert values(spark, [0.0, 1.0, None], T.DoubleType(), enc.predicted_click) == [True, False, False]


def test_fill_text(spark):
    assert values(spark, [None, "", "x", " "], T.StringType(), enc.fill_missing_text) == ["N/A", "", "x", " "]


def test_bid_floor_mean_and_impute(spark):
    df = spark.createDataFrame([(1.0,), (None,), (4.0,), (float("nan"),)], "bidfloor double")
    mean = features.bid_floor_mean(df)
    assert mean == 2.5
    got = [r[0] for r in df.select(features.impute_bid_floor("bidfloor", mean)).collect()]
    assert got == [1.0, 2.5, 4.0, 2.5]


def test_bid_floor_mean_fails_without_usable_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "bidfloor double")
    with pytest.raises(features.NoUsableBidFloor):
        features.bid_floor_mean(df)
    with pytest.raises(features.NoUsableBidFloor):
        features.bid_floor_mean(df.where("false"))


def test_training_features_keeps_every_row_and_has_no_nulls(spark):
    from tests.conftest import data_dir
    from impressionist.plans import jobs

    d = data_dir("odd")
    out = jobs.training_features(spark, d)
    log = spark.read.parquet(f"{d}/impression_log.parquet")
    assert out.count() == log.count()
    assert len(out.columns) == 39
    nulls = out.select([F.count_if(F.col(c).isNull()).alias(c) for c in out.columns]).first()
    assert all(v == 0 for v in nulls)


def test_id_code_with_code_gaps_and_shared_codes(spark):
    pairs = [(1, "E1"), (3, "E3"), (3, "F3"), (4, "E4")]
    data = ["E1", "E3", "F3", "E4,E3", "E2", None]
    assert values(spark, data, T.StringType(), lambda c: enc.exchange_code(c, pairs)) == [1, 3, 3, 3, 0, 0]


def test_code_table_pairs(spark):
    from impressionist.sources import tables

    codes = spark.createDataFrame(
        [("a", 2, "x"), ("b", None, "y"), ("c", 1, "z"), ("d", 4, "w"), ("e", 5, "v"), ("a", 2, "x")], "exchange_id string, code int, exchange_name string")
    assert tables.coded_ids(codes, "exchange_id", tables.EXCHANGE_CODES) == [(1, "c"), (2, "a"), (4, "d")]


def test_daypart_in_another_zone_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = {}
        for session_zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            # 1788220800 is 2026-09-01 00:00 UTC, 20:00 the evening before in New York (EDT).
            got[session_zone] = values(
                spark, [1788220800, 1788220800 + 5 * 3600], T.LongType(),
                lambda c: enc.hour_of_day(c, "America/New_York"))
        assert got["UTC"] == got["Asia/Tokyo"] == [20, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_category_indexer_strict_and_keep_modes(spark):
    from impressionist.operators import features

    train = spark.createDataFrame([(1,), (1,), (2,), (10,)], "appOrSite int")
    strict = features.category_indexer(["appOrSite"], handle_invalid="error").fit(train)
    ranks = {r["appOrSite"]: r["appOrSiteIndex"] for r in strict.transform(train).collect()}
    assert ranks == {1: 0.0, 10: 1.0, 2: 2.0}
    unseen = spark.createDataFrame([(7,), (None,)], "appOrSite int")
    with pytest.raises(Exception):
        strict.transform(unseen).collect()
    kept = features.category_indexer(["appOrSite"], handle_invalid="keep").fit(train)
    assert {r["appOrSiteIndex"] for r in kept.transform(unseen).collect()} == {3.0}
