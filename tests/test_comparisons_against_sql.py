"""Every comparison against an independent statement of it in DuckDB SQL."""

import pytest

from callmetrics import jobs
from callmetrics.plans.comparison_sql import COMPARISON_SQL
from compare import diff, duckdb_rows, normalise


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(COMPARISON_SQL))
def test_comparison_matches_sql(spark, data_root, dataset, name):
    source = f"{data_root}/{dataset}"
    df = getattr(jobs, name)(spark, source)
    columns, expected = duckdb_rows(source, COMPARISON_SQL[name])
    assert sorted(df.columns) == sorted(columns)
    actual = [tuple(r) for r in df.select(*columns).collect()]
    assert normalise(actual) == normalise(expected), diff(expected, actual)
