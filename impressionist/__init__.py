"""Click prediction for ad-impression logs, written as Spark DataFrame and ML jobs.

The package reads raw impression logs (Parquet tables or JSON Lines), encodes each
impression as numeric features, trains and evaluates click models, scores new bid
requests into reports, and profiles the logs. Every step is a DataFrame
transformation or a Spark ML pipeline, so it runs unchanged from a laptop to a cluster.

Layout:

- ``functions``: Column -> Column encoders (placement, OS, daypart, interests, ...).
- ``sources``: table readers, the raw JSON-line parser, report writers, storage paths.
- ``operators``: DataFrame -> DataFrame steps (features, sampling, evaluation, profiles).
- ``plans``: end-to-end jobs (train, score, report, merge) and the per-dataset jobs.
- ``streaming``: Structured Streaming versions of ingest, scoring and hourly counts.
"""

__version__ = "1.1.0"

__all__ = ["config", "__version__"]
