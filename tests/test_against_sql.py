"""Every report against an independent statement of it in DuckDB SQL."""

import pytest

from callmetrics import jobs
from callmetrics.plans.reference_sql import ORACLE_SQL
from compare import diff, duckdb_rows, normalise

# Jobs whose function name differs from the report name.
JOB_NAMES = {"provider_dimension": "providers_from_facts"}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, data_root, dataset, name):
    source = f"{data_root}/{dataset}"
    job = getattr(jobs, JOB_NAMES.get(name, name))
    df = job(spark, source)
    actual = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(source, ORACLE_SQL[name])
    assert list(df.columns) == columns
    assert normalise(actual) == normalise(expected), diff(expected, actual)
