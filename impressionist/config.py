"""Constants and default parameters shared by every job.

Class polarity: the original job encodes a click as class 0.0 and no click as class 1.0,
and a missing label falls to 0.0. All encoders, models and metrics here keep that polarity,
so the click probability of a fitted model is ``probability[0]``.
"""

from __future__ import annotations

# Class codes produced by the label encoder.
CLICK = 0.0
NO_CLICK = 1.0

# Seed used by the original job for its split and its forest.
SEED = 5043

# Hold-out fractions of the original jobs: a fifth for the forest, 30% for regression.
FOREST_HOLDOUT = 0.2
LOGISTIC_HOLDOUT = 0.3

# Random forest hyperparameters of the original job.
FOREST_PARAMS = dict(
    numTrees=50,
    maxDepth=9,
    maxBins=110,
    impurity="gini",
    featureSubsetStrategy="auto",
    seed=SEED,
)

# Elastic-net logistic regression hyperparameters of the original job.
LOGISTIC_PARAMS = dict(maxIter=100, regParam=0.02, elasticNetParam=0.8)

# Per-class thresholds of the original (disabled) forest option: class 0.0, class 1.0.
FOREST_THRESHOLDS = (0.965, 0.035)

# Text put in place of a missing publisher or user id.
MISSING_TEXT = "N/A"

# Token that replaces a missing interest list before it is split.
UNKNOWN_INTERESTS = "UNKNOWN"

# Number of top-level interest categories flagged as IAB1 .. IAB26.
INTEREST_CATEGORIES = 26
INTEREST_FLAGS = [f"IAB{i}" for i in range(1, INTEREST_CATEGORIES + 1)]

# Exchange and media ids coded by the original job, in code order (1, 2, ...). They are the
# defaults when no code table is given; jobs over our tables read the code tables instead.
DEFAULT_EXCHANGE_IDS = [
    "f8dd61fb7d4ebfa62cd6acceae3f5c69",
    "c7a327a5027c1c4de094b0a9f33afad6",
    "46135ae0b4946b5f2f74274e5618e697",
    "fe86ac12a6d9ccaa8a2be14a80ace2f8",
]
DEFAULT_MEDIA_IDS = [
    "d476955e1ffb87c18490e87b235e48e7",
    "343bc308e60156fb39cd2af57337a958",
]

# The 15 columns of a raw impression record, in the log's own spelling and order.
RAW_COLUMNS = [
    "impid", "appOrSite", "bidfloor", "city", "exchange", "interests", "label", "media",
    "network", "os", "publisher", "size", "timestamp", "type", "user",
]

# The 34 forest inputs in the saved model's order.
FOREST_INPUTS = [
    "appOrSite", "bidFloor", "timestamp", "size", "os", "media", "type", "exchange",
] + INTEREST_FLAGS

# The coded categories that regression indexes by frequency, and its six inputs.
INDEXED_CATEGORIES = ["appOrSite", "timestamp", "size", "os", "media"]
LOGISTIC_INPUTS = [
    "appOrSiteIndex", "bidFloor", "timestampIndex", "sizeIndex", "osIndex", "mediaIndex",
]

# Encoded categorical features profiled by the reports, in report order.
CODED_FEATURES = ["appOrSite", "timestamp", "size", "os", "media", "type", "exchange"]

# Expected span of impression timestamps, epoch seconds [start, end): 2026-09-01 to 2026-10-01 UTC.
DEFAULT_SPAN = (1788220800, 1790812800)

# Timestamps at or above this value are taken to be in milliseconds.
MILLISECONDS_FROM = 100_000_000_000
