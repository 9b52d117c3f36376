"""Feature tables: the training and scoring encodings, bid-floor imputation and indexing.

The encodings are single projections over the raw log. The only data-dependent statistic is
the bid-floor mean, one global aggregate (partial per task, then final). Category indexes
come from Spark ML's ``StringIndexer``, whose fit is one aggregate per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.sources import tables


@dataclass(frozen=True)
class Codes:
    """Parameters of the category rules: coded exchange and media ids, and the time zone.

    Ids are given in code order (codes 1, 2, ...) or as (code, id) pairs.
    """

    exchange_ids: tuple = field(default_factory=lambda: tuple(config.DEFAULT_EXCHANGE_IDS))
    media_ids: tuple = field(default_factory=lambda: tuple(config.DEFAULT_MEDIA_IDS))
    time_zone: str = "UTC"


def codes_from_tables(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> Codes:
    """Read the coded ids from a dataset's ``ad_exchanges`` and ``media_sources`` tables."""
    return Codes(
        exchange_ids=tuple(tables.exchange_ids(spark, data_dir)),
        media_ids=tuple(tables.media_ids(spark, data_dir)),
        time_zone=time_zone,
    )


class NoUsableBidFloor(ValueError):
    """Raised when a bid-floor mean is needed but no row has a usable bid floor."""


def bid_floor_mean(df: DataFrame, column: str = "bidfloor") -> float:
    """Mean of the bid floors that are neither NULL nor NaN; zero, negative and huge values count."""
    value = df.agg(F.avg(enc.usable_double(column)).alias("m")).first()["m"]
    if value is None:
        raise NoUsableBidFloor(f"no usable value in {column!r}: every value is NULL or NaN")
    return float(value)


def impute_bid_floor(c: Column | str, mean: float) -> Column:
    """The bid floor, with NULL and NaN replaced by ``mean``."""
    return F.coalesce(enc.usable_double(c), F.lit(float(mean)))


def encoded_column(name: str, codes: Codes) -> Column | None:
    """The encoder for one raw column, aliased to the column's feature name, or None."""
    tz = codes.time_zone
    rules = {
        "appOrSite": lambda: enc.placement_code("appOrSite"),
        "os": lambda: enc.os_code("os"),
        "timestamp": lambda: enc.daypart_code("timestamp", tz),
        "size": lambda: enc.orientation_code("size"),
        "publisher": lambda: enc.fill_missing_text("publisher"),
        "user": lambda: enc.fill_missing_text("user"),
        "interests": lambda: enc.interest_tokens("interests"),
        "type": lambda: enc.ad_type_code("type"),
        "exchange": lambda: enc.exchange_code("exchange", codes.exchange_ids),
        "media": lambda: enc.media_code("media", codes.media_ids),
        "label": lambda: enc.label_code("label"),
    }
    rule = rules.get(name)
    return None if rule is None else rule().alias(name)


# Training feature columns after impid, in the order of the original cleaning step.
TRAINING_ORDER = [
    "appOrSite", "timestamp", "size", "label", "os", "bidFloor", "publisher", "media",
    "user", "interests", "type", "exchange",
]


def _bid_floor(mean: float | None) -> Column:
    if mean is None:
        return enc.usable_double("bidfloor").alias("bidFloor")
    return impute_bid_floor("bidfloor", mean).alias("bidFloor")


def _with_flags(df: DataFrame) -> DataFrame:
    return df.select("*", *enc.interest_flag_columns("interests"))


def training_features(
    df: DataFrame,
    codes: Codes,
    bid_floor: float | None | str = "fit",
    keep: Sequence[str] = ("impid",),
) -> DataFrame:
    """Encode labelled impressions into the 38-column training table (after the ``keep`` columns).

    ``bid_floor="fit"`` imputes with the mean of this input; a number imputes with that
    value; ``None`` leaves missing bid floors NULL (a model's imputer fills them later).
    No row is dropped.
    """
    mean = bid_floor_mean(df) if bid_floor == "fit" else bid_floor
    cols = []
    for name in TRAINING_ORDER:
        cols.append(_bid_floor(mean) if name == "bidFloor" else encoded_column(name, codes))
    return _with_flags(df.select(*keep, *cols))


def scoring_features(df: DataFrame, codes: Codes, bid_floor: float | None | str = "fit") -> DataFrame:
    """Encode raw requests in place: coded columns replace raw ones, others pass through unchanged.

    ``label`` is dropped if present, ``bidfloor`` becomes the imputed ``bidFloor``, and the 26
    interest flags are appended.
    """
    mean = bid_floor_mean(df) if bid_floor == "fit" else bid_floor
    cols = []
    for name in df.columns:
        if name.lower() == "label":
            continue
        if name.lower() == "bidfloor":
            cols.append(_bid_floor(mean))
            continue
        encoded = encoded_column(name, codes)
        cols.append(F.col(name) if encoded is None else encoded)
    return _with_flags(df.select(*cols))


def model_inputs(df: DataFrame, codes: Codes, keep: Sequence[str] = ()) -> DataFrame:
    """The 34 forest inputs plus the class code (when labelled), with bid floors left unfilled.

    Missing bid floors stay NULL so that a fitted imputer inside the model fills them with
    the mean it saved.
    """
    has_label = any(c.lower() == "label" for c in df.columns)
    base = [c for c in ("appOrSite", "timestamp", "size", "os", "media", "type", "exchange")]
    cols = [encoded_column(c, codes) for c in base]
    cols += [_bid_floor(None), enc.interest_tokens("interests").alias("_tokens")]
    if has_label:
        cols.append(enc.label_code("label").alias("label_code"))
    out = df.select(*keep, *cols)
    out = out.select("*", *enc.interest_flag_columns("_tokens")).drop("_tokens")
    return out


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names``, matched ignoring case, in the given spelling and order."""
    lookup = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in lookup]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(lookup[n.lower()]).alias(n) for n in names])


# Raw columns that training encodes, in the original selection order (impid, city and
# network are left out).
TRAINING_COLUMNS = [
    "appOrSite", "timestamp", "size", "label", "os", "bidfloor", "publisher", "media", "user",
    "interests", "type", "exchange",
]


def select_training_columns(df: DataFrame) -> DataFrame:
    """The twelve raw columns that training encodes, matched ignoring case."""
    return select_columns(df, TRAINING_COLUMNS)


# Raw columns that scoring encodes, in the original selection order.
SCORING_COLUMNS = [
    "appOrSite", "timestamp", "size", "os", "bidfloor", "publisher", "media", "user",
    "interests", "type", "exchange",
]


def category_indexer(
    columns: Sequence[str] = tuple(config.INDEXED_CATEGORIES), handle_invalid: str = "keep"
) -> StringIndexer:
    """Frequency indexer: the most frequent value of each column gets 0.0; ties by text order.

    With ``handle_invalid="keep"`` a value unseen at fit time gets one extra index instead
    of failing, so a saved model can score new traffic.
    """
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}Index" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def index_categories(features: DataFrame, keep: Sequence[str] = ("impid",)) -> DataFrame:
    """Add ``<name>Index`` frequency ranks for the five coded categories of the training table."""
    cols = list(config.INDEXED_CATEGORIES)
    model = category_indexer(cols, handle_invalid="error").fit(features)
    indexed = model.transform(features)
    return indexed.select(*keep, *cols, *[f"{c}Index" for c in cols])


def index_label(df: DataFrame, label_col: str = "label_code", out: str = "pred") -> DataFrame:
    """Add ``pred``, the frequency rank of the class code (the more common class gets 0.0)."""
    model = StringIndexer(inputCol=label_col, outputCol=out, stringOrderType="frequencyDesc").fit(df)
    return model.transform(df)


def assemble(df: DataFrame, inputs: Sequence[str], keep: Sequence[str] = ("impid",)) -> DataFrame:
    """Pack ``inputs`` into one vector and expose it as ``features``, an array of doubles."""
    vec = VectorAssembler(inputCols=list(inputs), outputCol="_vec").transform(df)
    return vec.select(*keep, vector_to_array("_vec").alias("features"))
