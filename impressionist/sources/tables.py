"""Readers for the impression tables and their small code tables.

The log tables are read as Parquet with their declared schemas, so the scan prunes columns
and pushes filters down. The code tables (exchanges, media) are tiny and fixed; the jobs
turn their coded rows into literal matching rules instead of joining them per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw impression record as the log delivers it.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("impid", T.StringType()),
        T.StructField("appOrSite", T.StringType()),
        T.StructField("bidfloor", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("interests", T.StringType()),
        T.StructField("label", T.BooleanType()),
        T.StructField("media", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("size", T.ArrayType(T.LongType())),
        T.StructField("timestamp", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("user", T.StringType()),
    ]
)

# Codes that the feature tables define; rows with any other code are uncoded.
EXCHANGE_CODES = range(1, 5)
MEDIA_CODES = range(1, 3)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(data_dir, name))


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled impression log."""
    return read_table(spark, data_dir, "impression_log")


def bid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled bid requests to score, keyed by ``request_id``."""
    return read_table(spark, data_dir, "bid_requests")


def raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impression log as delivered JSON lines, one row per received line."""
    return read_table(spark, data_dir, "raw_log_lines")


def coded_ids(
    table: DataFrame, id_col: str, codes: range, code_col: str = "code"
) -> list[tuple[int, str]]:
    """(code, id) pairs of a code table's rows with one of ``codes``, smallest code first.

    Each becomes a literal matching rule of the encoders.
    """
    coded = table.where(F.col(code_col).isin(list(codes))).select(code_col, id_col).distinct()
    return [(int(r[0]), r[1]) for r in coded.orderBy(code_col, id_col).collect()]


def exchange_ids(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    return coded_ids(read_table(spark, data_dir, "ad_exchanges"), "exchange_id", EXCHANGE_CODES)


def media_ids(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    return coded_ids(read_table(spark, data_dir, "media_sources"), "media_id", MEDIA_CODES)
