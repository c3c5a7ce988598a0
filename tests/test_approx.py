"""Approximate aggregates against exact values, within their stated bounds."""

import math

import pytest

from callmetrics import jobs
from callmetrics.plans.reference_sql import MODEL_CTES
from compare import duckdb_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_providers_within_bounds(spark, data_root, dataset):
    source = f"{data_root}/{dataset}"
    got = {(r["week_ending"], r["region_code"]): (r["providers"], r["lines"])
           for r in jobs.approx_providers_per_region_week(spark, source).collect()}
    _, exact = duckdb_rows(source, MODEL_CTES + (
        "SELECT week_ending, region_code, count(DISTINCT contract_code), count(*) FROM lines GROUP BY ALL"))
    assert len(got) == len(exact)
    within_5 = 0
    for week, region, providers, lines in exact:
        approx, approx_lines = got[(week, region)]
        assert approx_lines == lines
        if providers < 10:
            assert approx == providers
        assert abs(approx - providers) <= 0.15 * providers
        within_5 += abs(approx - providers) <= 0.05 * providers
    assert within_5 >= 0.95 * len(exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_weekly_quartiles_within_rank_bounds(spark, data_root, dataset):
    source = f"{data_root}/{dataset}"
    got = {r["week_ending"]: r for r in jobs.approx_weekly_rate_quantiles(spark, source).collect()}
    _, exact = duckdb_rows(source, MODEL_CTES + (
        "SELECT week_ending, list(calls_answered_60s::DOUBLE / calls_answered * 100 ORDER BY "
        "calls_answered_60s::DOUBLE / calls_answered * 100) FROM weekly WHERE calls_answered > 0 GROUP BY ALL"))
    assert len(got) == len(exact)
    for week, values in exact:
        row, n = got[week], len(values)
        assert row["n"] == n and row["min_rate"] == pytest.approx(values[0]) and row["max_rate"] == pytest.approx(values[-1])
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = min(max(math.floor(q * n - 0.01 * n), 1), n)
            hi = min(max(math.ceil(q * n + 0.01 * n), 1), n)
            assert values[lo - 1] - 1e-9 <= row[name] <= values[hi - 1] + 1e-9
