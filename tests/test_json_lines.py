"""The JSON-line parser against a plain-Python reading of the same rules, line by line."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from impressionist.plans import jobs
from impressionist.sources import json_lines
from tests.compare import rows_of
from tests.conftest import data_dir

FIELDS = ["impid", "appOrSite", "bidfloor", "city", "exchange", "interests", "label", "media",
          "network", "os", "publisher", "size", "timestamp", "type", "user"]


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v) if re.fullmatch(r"\s*[-+]?(\d+\.?\d*([eE][-+]?\d+)?|\.\d+|nan|NaN|inf|Infinity)\s*", v) else None
        except ValueError:
            return None
    return None


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[-+]?\d+\s*", v):
        return int(v)
    return None


def brute_parse(line):
    """Reason (or None) and typed fields of one line, following the ingest rules directly."""
    text = line.strip(" \t\r\n")
    if text == "":
        return "blank", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_a_json_object", None
    if not isinstance(obj, dict):
        return "not_a_json_object", None
    low = {}
    for k, v in obj.items():
        if v is not None and k.lower() not in low:
            low[k.lower()] = v
    row = {}
    for f in FIELDS:
        v = low.get(f.lower())
        if f == "bidfloor":
            row[f] = _number(v)
        elif f == "timestamp":
            row[f] = _integer(v)
        elif f == "label":
            if isinstance(v, bool):
                row[f] = v
            elif isinstance(v, str) and v.lower() in ("true", "false"):
                row[f] = v.lower() == "true"
            else:
                row[f] = None
        elif f == "size":
            ok = isinstance(v, list) and all(x is None or (isinstance(x, int) and not isinstance(x, bool)) for x in v)
            row[f] = list(v) if ok else None
        else:
            row[f] = v if isinstance(v, str) else None
    if not row["impid"]:
        return "no_impid", None
    return None, row


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_parser_matches_plain_python(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/raw_log_lines.parquet")
    parsed = json_lines.parse_lines(lines, "line", keep=("line_id",)).collect()
    raw = {r["line_id"]: r["line"] for r in lines.collect()}
    assert len(parsed) == len(raw)
    for r in parsed:
        reason, row = brute_parse(raw[r["line_id"]])
        assert r["_reason"] == reason, raw[r["line_id"]]
        if row is not None:
            got = rows_of([r.asDict()], FIELDS)
            assert got == rows_of([row], FIELDS), raw[r["line_id"]]


def test_parser_rules_on_made_up_lines(spark):
    # Lines made up for this test: each exercises one parsing rule.
    lines = [
        '{"impid": "a", "bidFloor": "0.5", "timestamp": "17", "label": "TRUE", "size": [1, null]}',
        '  {"impid": "b", "bidfloor": NaN, "label": false, "debug": {"x": [1, 2]}}  ',
        '{"impid": "c", "bidfloor": "NaN", "timestamp": 12.5, "label": "maybe", "size": "wide"}',
        '{"impid": "d", "appOrSite": null, "os": " Android "',
        '{"impid": ""}',
        "{}",
        "[]",
        "null",
        "   ",
        "<html><body>502</body></html>",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    out = {r["line_id"]: r for r in json_lines.parse_lines(df, "line", keep=("line_id",)).collect()}
    assert out[0]["_reason"] is None and out[0]["bidfloor"] == 0.5 and out[0]["timestamp"] == 17
    assert out[0]["label"] is True and out[0]["size"] == [1, None]
    assert out[1]["_reason"] is None and math.isnan(out[1]["bidfloor"]) and out[1]["label"] is False
    assert math.isnan(out[2]["bidfloor"]) and out[2]["timestamp"] is None
    assert out[2]["label"] is None and out[2]["size"] is None
    assert [out[i]["_reason"] for i in range(3, 10)] == [
        "not_a_json_object", "no_impid", "no_impid", "not_a_json_object", "not_a_json_object",
        "blank", "not_a_json_object"]


def test_ingest_writes_good_and_bad_lines_and_replaces_on_rerun(spark):
    d = data_dir("odd")
    lines = spark.read.parquet(f"{d}/raw_log_lines.parquet")
    first = jobs.ingest_raw_log_lines(spark, d).count()
    again = jobs.ingest_raw_log_lines(spark, d)
    quarantine = spark.read.parquet(jobs.path_for(spark, d, "tables", "ingested_lines") + "/status=bad")
    assert first == again.count()
    assert again.count() + quarantine.count() == lines.count()
    assert again.select("line_id").distinct().count() == again.count()
    assert set(quarantine.columns) >= {"line_id", "file_name", "reason"}


@pytest.mark.parametrize("kept", ["true", "line LIKE '{\"impid\"%'", "line = ''", "false"])
def test_ingested_rows_and_bad_lines_equal_the_parsed_ones(spark, scratch, kept):
    lines = [(1, '{"impid":"a","bidFloor":0.5}'), (2, '{"impid":"b"}'), (3, ""), (4, '{"bidfloor":1}'), (5, None)]
    raw = spark.createDataFrame(lines, "line_id long, line string").where(kept)
    raw = raw.selectExpr("line_id", "'f' AS file_name", "timestamp '2024-01-01' AS received_at", "line")
    parsed = json_lines.parse_lines(raw, "line", keep=json_lines.LINE_KEYS)
    good, bad = json_lines.ingest(raw, f"{scratch}/lines")
    for got, want in (
        (good, json_lines.good_rows(parsed, json_lines.LINE_KEYS)),
        (bad, json_lines.bad_lines(parsed, json_lines.LINE_KEYS)),
    ):
        assert got.columns == want.columns
        assert got.orderBy("line_id").collect() == want.orderBy("line_id").collect()


def test_landing_file_health_matches_plain_python(spark):
    d = data_dir("odd")
    rows = spark.read.parquet(f"{d}/raw_log_lines.parquet").collect()
    seen = set()
    expected = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["line_id"])):
        e = expected.setdefault(r["file_name"], [0, 0, 0, r["received_at"], r["received_at"]])
        e[0] += 1
        e[1] += brute_parse(r["line"])[0] is not None
        e[2] += r["line"] in seen
        seen.add(r["line"])
        e[3] = min(e[3], r["received_at"])
        e[4] = max(e[4], r["received_at"])
    got = jobs.landing_file_health(spark, d).collect()
    assert {r["file_name"]: [r["lines"], r["bad_lines"], r["repeated_lines"], r["first_received"], r["last_received"]]
            for r in got} == expected
    assert sum(r["lines"] for r in got) == len(rows)


def test_inferred_read_keeps_every_line(spark):
    d = data_dir("odd")
    out = jobs.read_log_inferred_schema(spark, d)
    n = spark.read.parquet(f"{d}/raw_log_lines.parquet").count()
    assert "_corrupt_record" in out.columns
    assert out.count() <= n
    names = [c.lower() for c in out.columns]
    assert len(names) == len(set(names))
    assert out.where(F.col("_corrupt_record").isNotNull()).count() > 0


def test_json_log_files_round_trip(spark, scratch):
    log = spark.read.parquet(f"{data_dir('odd')}/impression_log.parquet")
    log.write.json(f"{scratch}/log")
    with open(f"{scratch}/log/extra.json", "w", encoding="utf-8") as f:
        # A made-up truncated line, to check that bad lines come back separately.
        f.write('{"impid": "cut-off", "appOrSite": "ap\n')
    good, bad = json_lines.read_json_log(spark, f"{scratch}/log")
    cols = log.columns
    assert rows_of([r.asDict() for r in good.collect()], cols) == rows_of([r.asDict() for r in log.collect()], cols)
    assert [r["reason"] for r in bad.collect()] == ["not_a_json_object"]


def test_select_training_columns(spark):
    from impressionist.operators import features

    log = spark.read.parquet(f"{data_dir('odd')}/impression_log.parquet").withColumnRenamed("bidfloor", "BidFloor")
    out = features.select_training_columns(log)
    assert out.columns == features.TRAINING_COLUMNS
    assert out.count() == log.count()


def test_inferred_read_merges_keys_differing_by_case(spark, scratch):
    # Lines made up for this test: the same field under two spellings, and one broken line.
    lines = ['{"impid": "a", "bidfloor": 0.5}', '{"impid": "b", "bidFloor": 0.25}', '{"impid": "c"', '']
    with open(f"{scratch}/log.json", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    out = json_lines.read_inferred(spark, f"{scratch}/log.json")
    floors = [c for c in out.columns if c.lower() == "bidfloor"]
    assert len(floors) == 1
    got = {r["impid"]: r[floors[0]] for r in out.where(F.col("impid").isNotNull()).collect()}
    assert got == {"a": 0.5, "b": 0.25}
    assert out.where(F.col("_corrupt_record").isNotNull()).count() == 1


@pytest.mark.parametrize("line, want", [
    ('{"impid":"a","x":{"k":1,"k":2}}', ("a", None, None, None)),
    ('{"impid":"a","impid":"b","bidfloor":null,"bidFloor":NaN,"bidfloor":2}', ("a", "NaN", None, None)),
    (r'{"os":"5 \" : \\","city":": {z}, A","impid" : "a", "os":"x"}', ("a", None, '5 " : \\', ": {z}, A")),
    ('{"impid":"a","impid":"b"', None),
    ('{"impid":"a","impid":"b"} {}', None),
    ('{"impid":7,"impid":""}', None),
])
def test_lines_that_repeat_a_key(spark, line, want):
    row = json_lines.parse_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (row._reason is None) == (want is not None)
    if want:
        floor = "NaN" if row.bidfloor is not None and math.isnan(row.bidfloor) else row.bidfloor
        assert (row.impid, floor, row.os, row.city) == want
