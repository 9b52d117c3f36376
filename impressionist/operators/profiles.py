"""Profiles and audits of the raw logs: click rates, publishers, tags, timestamps, drift.

Every profile is an aggregation with a partial (map-side) stage, so a hot key, such as the
publisher holding a tenth of the traffic, is pre-aggregated inside each task before the
shuffle. Small dimension tables are broadcast only after their size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.operators.features import Codes, encoded_column

# Characters counted as blank in text columns.
BLANK_CHARS = " \t\r\n"


def is_click(label: Column | str = "label") -> Column:
    """True only for a raw label that is true; NULL labels are not clicks here."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c.cast("boolean"), F.lit(False))


def click_rate_by_publisher(df: DataFrame) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per raw publisher (NULL and '' are groups)."""
    return (
        df.groupBy("publisher")
        .agg(
            F.count("*").alias("rows"),
            F.count("label").alias("labelled"),
            F.count_if(is_click("label")).alias("clicks"),
        )
        .withColumn("click_rate", F.try_divide(F.col("clicks").cast("double"), F.col("labelled")))
    )


def top_publishers(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` publishers with most rows, with their share of all rows.

    NULL and empty publishers are not ranked but count in the total. Ties rank the smaller
    publisher text first. The top-k runs as a per-task top-k followed by a merge.
    """
    total = df.count()
    ranked = (
        df.where(F.col("publisher").isNotNull() & (F.col("publisher") != ""))
        .groupBy("publisher")
        .agg(F.count("*").alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("publisher").asc())
        .limit(k)
    )
    # The limited result holds at most k rows, so ranking it in one task is bounded.
    w = Window.orderBy(F.col("rows").desc(), F.col("publisher").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "publisher",
        "rows",
        F.try_divide(F.col("rows").cast("double"), F.lit(total)).alias("share"),
    )


def _value_text(name: str, dtype: T.DataType) -> Column:
    """A text form of a column's value in which equal values give equal text."""
    c = F.col(name)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def raw_column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blanks (text only) and exact distinct non-NULL values.

    NULL and blank counts come from one aggregate. Distinct counts unpivot the table into
    pairs of a column and its value's 128-bit digest, de-duplicated map-side before one shuffle,
    so long texts never cross the network.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[
            (
                F.count_if(F.btrim(F.col(f.name), F.lit(BLANK_CHARS)) == "")
                if isinstance(f.dataType, T.StringType)
                else F.lit(0).cast("bigint")
            ).alias(f"b_{i}")
            for i, f in enumerate(fields)
        ],
    )
    nulls = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("rows").alias("rows"),
                        F.col(f"n_{i}").alias("nulls"),
                        F.col(f"b_{i}").alias("blanks"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.unhex(F.md5(_value_text(f.name, f.dataType))).alias("v"),
                    )
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.v")
    distinct = (
        pairs.where(F.col("v").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count("*").alias("distinct_values"))
    )
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", "rows", "nulls", "blanks",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def interest_tag_audit(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw interest tokens that are not known tags: occurrences and rows containing them.

    Tokens are split on every comma and kept exactly. Each row contributes each distinct
    token once, with its count inside the row, so repeated rows still count separately
    without needing a row key.
    """
    tokens = F.split(F.col("interests"), ",", -1)
    per_row = df.where(F.col("interests").isNotNull()).select(tokens.alias("t"))
    exploded = per_row.select(
        F.explode(F.array_distinct("t")).alias("token"), F.col("t")
    ).select(
        "token", (F.size("t") - F.size(F.array_remove("t", F.col("token")))).alias("occ")
    )
    known = categories.select(F.col("tag").alias("token")).distinct()
    unknown = exploded.join(known, "token", "left_anti")
    return unknown.groupBy("token").agg(
        F.sum("occ").cast("bigint").alias("occurrences"), F.count("*").alias("rows")
    )


def click_rate_by_interest_tag(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows and clicks per known interest tag; tokens trimmed and upper-cased; zeros kept."""
    tokens = F.array_distinct(
        F.transform(
            F.split(F.col("interests"), ",", -1), lambda t: F.upper(F.btrim(t, F.lit(BLANK_CHARS)))
        )
    )
    exploded = df.where(F.col("interests").isNotNull()).select(
        F.explode(tokens).alias("tag"), is_click("label").alias("_click")
    )
    cats = categories.select("tag", "category_id", "tag_name")
    known = exploded.join(cats.select("tag"), "tag", "left_semi")
    counted = known.groupBy("tag").agg(
        F.count("*").alias("rows"), F.count_if("_click").alias("clicks")
    )
    return cats.join(counted, "tag", "left").select(
        "tag",
        "category_id",
        "tag_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.try_divide(F.col("clicks").cast("double"), F.col("rows")).alias("click_rate"),
    )


TIMESTAMP_STATUSES = ["null", "zero", "milliseconds", "in_span", "outside_span"]


def timestamp_status(
    c: Column | str = "timestamp", span: tuple[int, int] = config.DEFAULT_SPAN
) -> Column:
    """First matching status of an epoch value: null, zero, milliseconds, in_span, outside_span."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == 0, F.lit("zero"))
        .when(c >= config.MILLISECONDS_FROM, F.lit("milliseconds"))
        .when((c >= span[0]) & (c < span[1]), F.lit("in_span"))
        .otherwise(F.lit("outside_span"))
    )


def timestamp_audit(df: DataFrame, span: tuple[int, int] = config.DEFAULT_SPAN) -> DataFrame:
    """Five rows (status, rows), zero-filled, from one aggregate."""
    status = timestamp_status("timestamp", span)
    counts = df.agg(*[F.count_if(status == s).alias(s) for s in TIMESTAMP_STATUSES])
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("rows")) for s in TIMESTAMP_STATUSES])
        )
    )


def utc_date(c: Column | str = "timestamp") -> Column:
    """UTC calendar date of an epoch-second value, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def daily_traffic(df: DataFrame, span: tuple[int, int] = config.DEFAULT_SPAN) -> DataFrame:
    """Per UTC date of in-span impressions: rows, clicks and distinct non-empty users."""
    rows = df.where(timestamp_status("timestamp", span) == "in_span")
    user = F.when(F.col("user") != "", F.col("user"))
    return rows.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(is_click("label")).alias("clicks"),
        F.countDistinct(user).alias("users"),
    )


def _feature_pairs(
    df: DataFrame, features: Sequence[str], codes: Codes, extra: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot encoded features into (feature, code) pairs, one per feature per row."""
    cols = []
    for name in features:
        if name.startswith("IAB"):
            continue
        cols.append(encoded_column(name, codes))
    flags = [f for f in features if f.startswith("IAB")]
    base = df.select(*cols, *extra, *([enc.interest_tokens("interests").alias("_tok")] if flags else []))
    if flags:
        base = base.select(
            "*",
            *[F.array_contains("_tok", F.lit(f[3:])).cast("int").alias(f) for f in flags],
        ).drop("_tok")
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("code")) for f in features]
    )
    keep = [c for c in base.columns if c not in features]
    return base.select(*keep, F.inline(pairs))


def click_rate_by_feature_code(df: DataFrame, codes: Codes) -> DataFrame:
    """Rows, clicks and click rate for every value of every encoded feature."""
    features = list(config.CODED_FEATURES) + list(config.INTEREST_FLAGS)
    pairs = _feature_pairs(df, features, codes, [is_click("label").alias("_click")])
    return pairs.groupBy("feature", "code").agg(
        F.count("*").alias("rows"), F.count_if("_click").alias("clicks")
    ).withColumn("click_rate", F.col("clicks") / F.col("rows"))


def code_shares(
    df: DataFrame, codes: Codes, features: Sequence[str] = tuple(config.CODED_FEATURES)
) -> DataFrame:
    """(feature, code, rows) for the encoded categories of a table."""
    return _feature_pairs(df, features, codes).groupBy("feature", "code").agg(F.count("*").alias("rows"))


def feature_drift(
    training: DataFrame,
    scoring: DataFrame,
    codes: Codes,
    features: Sequence[str] = tuple(config.CODED_FEATURES),
    floor: float = 0.0001,
) -> DataFrame:
    """Population stability index per feature between training and scoring code shares.

    psi = sum over codes of (s - t) ln(s / t), shares of 0 replaced by ``floor``. Both sides
    are reduced to a few rows per feature before they are joined; each side's row count is the
    sum of one feature's code counts, so no separate count pass is needed.
    """
    t = code_shares(training, codes, features).withColumnRenamed("rows", "t_rows")
    s = code_shares(scoring, codes, features).withColumnRenamed("rows", "s_rows")
    per_feature = Window.partitionBy("feature")
    both = t.join(s, ["feature", "code"], "full").select(
        "feature",
        F.coalesce(F.col("t_rows"), F.lit(0)).alias("t_rows"),
        F.coalesce(F.col("s_rows"), F.lit(0)).alias("s_rows"),
    )
    # A handful of rows per feature: the window runs on the reduced counts only.
    both = both.select(
        "*",
        F.sum("t_rows").over(per_feature).alias("t_total"),
        F.sum("s_rows").over(per_feature).alias("s_total"),
    )
    ts = F.try_divide(F.col("t_rows").cast("double"), F.col("t_total"))
    ss = F.try_divide(F.col("s_rows").cast("double"), F.col("s_total"))
    ts = F.when(F.coalesce(ts, F.lit(0.0)) == 0, F.lit(floor)).otherwise(ts)
    ss = F.when(F.coalesce(ss, F.lit(0.0)) == 0, F.lit(floor)).otherwise(ss)
    term = (ss - ts) * F.ln(ss / ts)
    return both.groupBy("feature").agg(F.sum(term).alias("psi"), F.count("*").alias("codes"))


def daily_feature_drift(
    training: DataFrame,
    scoring: DataFrame,
    codes: Codes,
    features: Sequence[str] = tuple(config.CODED_FEATURES),
    floor: float = 0.0001,
    span: tuple[int, int] = config.DEFAULT_SPAN,
) -> DataFrame:
    """Population stability index per feature for each UTC day of in-span scoring traffic.

    Training shares are taken over the whole training table, scoring shares per day; as in
    :func:`feature_drift`, codes present on either side are summed and shares of 0 become
    ``floor``. Training codes absent on a day contribute with share ``floor``; that part is
    the sum over all training codes taken as absent, minus the codes the day does have, so
    the job needs only equi-joins of small aggregates (no pairing of days with codes).
    """
    t = code_shares(training, codes, features).withColumnRenamed("rows", "t_rows")
    t = t.select("*", F.sum("t_rows").over(Window.partitionBy("feature")).alias("t_total"))
    t = t.select("feature", "code", (F.col("t_rows") / F.col("t_total")).alias("t"))
    in_span = scoring.where(timestamp_status("timestamp", span) == "in_span")
    pairs = _feature_pairs(in_span, features, codes, [utc_date("timestamp").alias("day")])
    s = pairs.groupBy("day", "feature", "code").agg(F.count("*").alias("s_rows"))
    s = s.select("*", F.sum("s_rows").over(Window.partitionBy("day", "feature")).alias("s_total"))
    s = s.select("day", "feature", "code", (F.col("s_rows") / F.col("s_total")).alias("s"))

    def term(sv, tv):
        return (sv - tv) * F.ln(sv / tv)

    fl = F.lit(floor)
    # Codes the day has, against the training share (floor when training never saw them).
    present = s.join(t, ["feature", "code"], "left").select(
        "day",
        "feature",
        term(F.col("s"), F.coalesce(F.col("t"), fl)).alias("a"),
        F.when(F.col("t").isNotNull(), term(fl, F.col("t"))).otherwise(F.lit(0.0)).alias("c"),
        F.col("t").isNotNull().cast("int").alias("shared"),
    )
    per_day = present.groupBy("day", "feature").agg(
        F.sum("a").alias("a"), F.sum("c").alias("c"),
        F.count("*").alias("day_codes"), F.sum("shared").alias("shared"),
    )
    # Every training code taken as absent on a day.
    absent = t.groupBy("feature").agg(
        F.sum(term(fl, F.col("t"))).alias("b"), F.count("*").alias("train_codes")
    )
    return per_day.join(absent, "feature", "left").select(
        "day",
        "feature",
        (F.col("a") + F.coalesce(F.col("b"), F.lit(0.0)) - F.col("c")).alias("psi"),
        (F.col("day_codes") + F.coalesce(F.col("train_codes"), F.lit(0)) - F.col("shared"))
        .cast("bigint")
        .alias("codes"),
    )


def bid_floor_quantiles(
    df: DataFrame,
    probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Approximate quantiles of the usable bid floors (rank error about 1/accuracy of n).

    One streaming-sketch aggregate: each task keeps a bounded summary, merged at the end.
    """
    probs = [float(p) for p in probabilities]
    est = df.agg(
        F.percentile_approx(
            enc.usable_double("bidfloor"), F.array(*[F.lit(p) for p in probs]), accuracy
        ).alias("v")
    )
    return est.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias("value"))
        )
    )


def distinct_users_per_publisher(df: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Exact rows and an estimate of distinct non-NULL users per raw publisher (NULL is a group).

    One sketch per publisher and task, merged after the shuffle, so a publisher with much of the
    traffic never has its users in one place. A sketch counts few users exactly.
    """
    # Sketches skip empty texts, which are users here like any other.
    user = F.concat(F.lit("u"), F.col("user"))
    return df.groupBy("publisher").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(user, log2_buckets)), F.lit(0))
        .cast("bigint")
        .alias("users_estimate"),
    )
