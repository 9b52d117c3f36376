"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from impressionist.plans import jobs, oracles
from tests.compare import diff, duck_rows, rows_of, spark_rows
from tests.conftest import data_dir

TABLES = [
    "impression_log", "bid_requests", "raw_log_lines", "ad_exchanges", "media_sources",
    "interest_categories",
]

SQL = oracles.reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    expected, cols = duck_rows(SQL[name], folder, TABLES)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    a = rows_of(got, df.columns)
    b = rows_of([{df.columns[i]: r[c] for i, c in enumerate(cols)} for r in expected], df.columns)
    assert a == b, diff(a, b)
