"""Parse delivered JSON lines into typed impression rows, and quarantine the unreadable ones.

A line must be one complete JSON object. Keys match ignoring case (``bidFloor`` and ``bidfloor``
are the same field), of a repeated key the first value that isn't null counts, unknown keys are
ignored, and each field is typed on its own: a value of the
wrong type makes only that field NULL. Numbers written as JSON text are accepted for the bid
floor and timestamp, ``NaN`` (bare or quoted) for the bid floor, and ``"true"``/``"false"`` in any
case for the label. Text values are kept exactly. Lines are parsed as variants, which keep the
JSON type of every value; there is no schema-inference pass over the data and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist.operators.partitioning import spread
from impressionist.sources.tables import RAW_SCHEMA

# Characters JSON allows around a value.
JSON_SPACE = " \t\r\n"

# Reasons a line is quarantined, in the order they are tested.
BAD_BLANK = "blank"
BAD_NOT_OBJECT = "not_a_json_object"
BAD_NO_IMPID = "no_impid"

# A bare NaN isn't JSON; quoted, it is text that the bid floor accepts.
_BARE_NAN = r'("\s*:\s*)NaN(?=\s*[,}])'
_NUMBER_TEXT = r"^\s*-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_TEXT = r"^\s*-?\d+\s*$"


# A string with the colon after it, if it is a key; or what stands between strings.
_JSON_PIECE = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*:)?|[^"]+|"'
# Set apart from a key by a control character, which a raw JSON string can't hold.
_KEY_NUMBER = "\u0001[0-9]{9}$"


def _numbered_keys(text: Column) -> Column:
    """The same JSON text with each key made unique by its place, for objects that repeat a key."""
    number = lambda i: F.concat(F.lit("\\u0001"), F.lpad(i.cast("string"), 9, "0"), F.lit('":'))
    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_JSON_PIECE), F.lit(0)),
            lambda piece, i: F.when(
                piece.startswith('"') & piece.endswith(":"), F.concat(F.regexp_replace(piece, r'"\s*:$', ""), number(i))
            ).otherwise(piece),
        ),
        "",
    )


def _entries(text: Column) -> Column:
    """Lower-cased key, JSON type and text of each field; NULL unless ``text`` is one JSON object."""
    # Inside brackets anything that follows the object is an error or a second element.
    parse = lambda t: F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    quoted = F.regexp_replace(text, _BARE_NAN, '$1"NaN"')
    array = F.coalesce(parse(text), parse(quoted), parse(_numbered_keys(quoted)))
    item = F.try_variant_get(array, "$[0]", "map<string,variant>")
    alone = F.try_variant_get(array, "$[1]", "variant").isNull()
    return F.transform(
        F.map_entries(F.when(text.startswith("{") & alone, item)),
        lambda e: F.struct(
            F.lower(F.regexp_replace(e["key"], _KEY_NUMBER, "")).alias("k"),
            F.schema_of_variant(e["value"]).alias("t"),
            F.try_variant_get(e["value"], "$", "string").alias("v"),
        ),
    )


def _field(entries: Column, name: str) -> Column:
    """The first non-NULL value of the field ``name`` in any case, with its JSON type."""
    return F.get(F.filter(entries, lambda e: (e["k"] == name.lower()) & e["v"].isNotNull()), 0)


def _typed(field: Column, dtype: str) -> Column:
    kind, value = field["t"], field["v"]
    text = kind == "STRING"
    if dtype == "double":
        number = kind.rlike("^(BIGINT|DOUBLE|DECIMAL)") | (text & value.rlike(_NUMBER_TEXT))
        return F.when(number | (text & (value == "NaN")), value.try_cast("double"))
    if dtype == "bigint":
        return F.when(value.rlike(_INTEGER_TEXT) & (text | kind.rlike("^(BIGINT|DECIMAL)")), value.try_cast("bigint"))
    if dtype == "boolean":
        low = F.when(text | (kind == "BOOLEAN"), F.lower(value))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if dtype == "array<bigint>":
        return F.when(kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>"), F.from_json(value, "array<bigint>"))
    return F.when(text, value)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_reason`` (NULL for a good line) and the 15 typed impression fields to ``keep``."""
    text = F.btrim(F.col(line_col), F.lit(JSON_SPACE))
    parsed = lines.select(*keep, F.col(line_col).alias("_line"), _entries(text).alias("_e"))
    fields = [
        _typed(_field(F.col("_e"), f.name), f.dataType.simpleString()).cast(f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields
    ]
    typed = parsed.select(*keep, "_line", F.col("_e").isNotNull().alias("_object"), *fields)
    impid = F.col("impid")
    reason = (
        F.when(F.btrim(F.coalesce("_line", F.lit("")), F.lit(JSON_SPACE)) == "", F.lit(BAD_BLANK))
        .when(~F.col("_object"), F.lit(BAD_NOT_OBJECT))
        .when(impid.isNull() | (impid == ""), F.lit(BAD_NO_IMPID))
    )
    return typed.select("*", reason.alias("_reason")).drop("_object")


def good_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed impression rows of the good lines."""
    return parsed.where(F.col("_reason").isNull()).select(*keep, *RAW_SCHEMA.fieldNames())


def bad_lines(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quarantined lines with their reason and original text."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        *keep, F.col("_reason").alias("reason"), F.col("_line").alias("line")
    )


LINE_KEYS = ("line_id", "file_name", "received_at")


def ingest(raw_lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines and write them to the table at ``path``, replacing earlier output.

    The table has one folder for good rows and one for quarantined lines (``status``), so each line
    is parsed and written once and nothing is held in between. Returns (good rows, bad lines), each
    reading only its own folder and columns.
    """
    parsed, good = parse_lines(spread(raw_lines), "line", keep=LINE_KEYS), F.col("_reason").isNull()
    table = parsed.select(
        *LINE_KEYS,
        *[F.when(good, F.col(c)).alias(c) for c in RAW_SCHEMA.fieldNames()],
        F.col("_reason").alias("reason"),
        F.when(~good, F.col("_line")).alias("line"),
        F.when(good, "good").otherwise("bad").alias("status"),
    )
    table.write.mode("overwrite").partitionBy("status").parquet(path)
    # With the schema given, a table without good or without bad lines reads as well.
    written = raw_lines.sparkSession.read.schema(table.schema).parquet(path)
    rows = written.where("status = 'good'").select(*LINE_KEYS, *RAW_SCHEMA.fieldNames())
    return rows, written.where("status = 'bad'").select(*LINE_KEYS, "reason", "line")


def read_json_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines log files with the log's declared schema: (typed rows, bad lines)."""
    rows = read_log_files(spark, path)
    bad = rows.where("reason IS NOT NULL").select("reason", F.col("bad_line").alias("line"))
    return rows.where("reason IS NULL").drop("bad_line", "reason"), bad


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the JSON Lines files under ``path`` as one row.

    A good line gives the 15 typed fields; a bad one gives only bad_line, its exact text, and the
    reason. Folder names add no columns.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")
    parsed, good = parse_lines(files, "line"), F.col("_reason").isNull()
    return parsed.select(
        *[F.when(good, F.col(c)).alias(c) for c in RAW_SCHEMA.fieldNames()],
        F.when(~good, F.col("_line")).alias("bad_line"),
        F.col("_reason").alias("reason"),
    )


def read_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON Lines files letting the reader infer types, keeping bad text in ``_corrupt_record``.

    This is how the original job read its log; inference costs an extra pass over the files
    (or the sampled share of them). Logs may spell one key in several cases (``bidfloor``
    and ``bidFloor``), which a case-insensitive session cannot scan as separate columns. So
    the schema is inferred with case-sensitive names, the lines are parsed with that schema,
    and keys that differ only by case are merged into one column (first non-NULL value,
    under the first spelling seen).
    """
    apart = spark.newSession()  # its settings don't reach jobs that run at the same time
    apart.conf.set("spark.sql.caseSensitive", "true")
    inferred = (
        apart.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("samplingRatio", sampling_ratio)
        .json(path)
        .schema
    )
    groups: dict[str, list[int]] = {}
    for i, f in enumerate(inferred.fields):
        groups.setdefault(f.name.lower(), []).append(i)
    # Positional renaming: a struct cast maps fields by position, so unique names are safe.
    unique = T.StructType(
        [T.StructField(f"c{i}", f.dataType, True) for i, f in enumerate(inferred.fields)]
    )
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    text = spark.read.text(path)
    parsed = text.select(F.from_json("value", inferred, options).cast(unique).alias("r"))
    cols = []
    for indexes in groups.values():
        first = inferred.fields[indexes[0]]
        parts = [F.col(f"r.c{i}") for i in indexes]
        if len(parts) > 1 and any(inferred.fields[i].dataType != first.dataType for i in indexes):
            parts = [p.cast("string") for p in parts]
        cols.append((parts[0] if len(parts) == 1 else F.coalesce(*parts)).alias(first.name))
    return parsed.select(*cols)


def landing_file_health(raw_lines: DataFrame) -> DataFrame:
    """Per landing file: lines, unreadable lines, re-delivered lines, first and last arrival.

    A line is re-delivered when the same text arrived earlier anywhere (by received_at, then
    line_id). Each distinct text keeps one first copy, so re-delivered lines of a file are its
    lines minus the first copies it holds. That needs only aggregates keyed by a digest of
    the text and a join of per-file counts, never a join of the lines themselves.
    """
    parsed = parse_lines(spread(raw_lines), "line", keep=LINE_KEYS)
    per_file = parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("_reason").isNotNull()).alias("bad_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    digest = F.sha2(F.col("line"), 256)
    firsts = (
        raw_lines.groupBy(digest.alias("_d"))
        .agg(F.min_by("file_name", F.struct("received_at", "line_id")).alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("_firsts"))
    )
    return per_file.join(firsts, "file_name", "left").select(
        "file_name",
        "lines",
        "bad_lines",
        (F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated_lines"),
        "first_received",
        "last_received",
    )
