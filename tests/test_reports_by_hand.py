"""Reports on three provider weeks whose results are worked out by hand.

Provider A answers 76 of 80 calls in time (exactly 95%) in the first week and
120 of 160 (75%) in the second; provider B answers all of its 50."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import providers_df, weekly_df
from callmetrics.plans import dashboard, measures, reports
from callmetrics.plans.model import national_model

FIRST, SECOND = dt.date(2024, 1, 7), dt.date(2024, 1, 14)


@pytest.fixture(scope="module")
def weekly(spark):
    rows = weekly_df(spark, [("A", str(FIRST), 100, 80, 76, 20), ("A", str(SECOND), 200, 160, 120, 40), ("B", str(FIRST), 50, 50, 50, 0)])
    return rows.withColumns({"calls_triaged": F.lit(10).cast("long"), "referred_ambulance": F.lit(2).cast("long")})


@pytest.fixture(scope="module")
def listed(spark):
    return providers_df(spark, [("A", "Provider A", "RG01", "Capital"), ("B", "Provider B", "RG02", "North Coast")])


@pytest.fixture(scope="module")
def slices(weekly, listed):
    in_order = listed.withColumns({"lookup_file": F.lit("f"), "lookup_pos": F.monotonically_increasing_id()})
    choose = lambda **selection: dashboard.reporting_slice(weekly, national_model(weekly), in_order, **selection)
    return choose


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_national_reports(weekly):
    national = national_model(weekly)
    # The mean of the weekly rates 96.9 and 75.0 is 85.95; that of 13.3 and 20.0 is 16.65.
    assert rows(reports.period_summary(national)) == [(FIRST, SECOND, 2, 350, 290, 60, 86.0, 16.7, 1, 2, 50.0)]
    assert rows(reports.linear_trend(national)) == [(FIRST, 150, 50.0, 150.0, 150.0), (SECOND, 200, 50.0, 150.0, 200.0)]


def test_provider_reports(weekly, listed):
    trend = {(r.contract_code, r.week_ending): r.rolling_4wk_pct_60s for r in reports.provider_weekly_trend(weekly, listed).collect()}
    assert trend == {("A", FIRST): 95.0, ("A", SECOND): 85.0, ("B", FIRST): 100.0}
    regional = {tuple(r)[:2]: tuple(r)[3:] for r in reports.regional_weekly(weekly, listed).collect()}
    assert regional[SECOND, "Capital"] == (200, 160, 120, 40, 75.0, 20.0) and len(regional) == 3
    # A rate of exactly 95% is on target.
    assert rows(reports.persistent_exceptions(weekly, listed)) == [("Capital", "A", "Provider A", 2, 1, 50.0), ("North Coast", "B", "Provider B", 1, 0, 0.0)]
    assert sorted(rows(reports.exception_count(weekly))) == [("A", 1, 2), ("B", 0, 1)]
    assert rows(reports.exception_gaps(weekly)) == [(SECOND, "A", "Provider A", "RG01", 200, 75.0, -20.0)]
    series = {tuple(r)[::2]: r.value for r in reports.disposition_breakdown(weekly).collect()}
    assert series["A", "calls_triaged"] == 20 and series["A", "referred_ambulance"] == 4 and series["A", "recommended_etc"] is None


def test_dashboard_datasets(slices):
    nat, wk = slices()
    totals = rows(dashboard.headline_kpis(nat))[0]
    assert totals[:4] == (350, 290, 246, 60) and totals[7:] == (1, 2)
    assert totals[4:7] == pytest.approx((24600 / 290, 6000 / 350, 24600 / 290 - 95))
    assert rows(dashboard.busiest_weeks(nat)) == [(SECOND, 200, 75.0, 20.0), (FIRST, 150, 96.9, 13.3)]
    assert sorted(r.rag_60s for r in dashboard.national_series(nat).collect()) == ["Green", "Red"]
    assert rows(dashboard.exception_profile(wk)) == [
        ("A", "Provider A", "Capital", 2, 1, 75.0, 85.0, 50.0, True), ("B", "Provider B", "North Coast", 1, 0, 100.0, 100.0, 0.0, False)]
    assert rows(dashboard.exception_kpis(wk)) == [(1, 3, 33.0, 0, 75.0, "Provider A")]


def test_selections_by_list(slices):
    codes = lambda df: sorted({r.contract_code for r in df.collect()})
    assert codes(slices(regions=["North Coast", "nowhere"])[1]) == ["B"]
    assert codes(slices(regions=[])[1]) == [] and codes(slices()[1]) == ["A", "B"]
    nat, wk = slices(start=SECOND, end=SECOND, regions=["North Coast"])
    assert nat.count() == 1 and wk.count() == 0  # regions don't change the national weeks
    wk = slices()[1]
    assert codes(dashboard.compare_providers(wk, ["Provider B", "provider a"])) == ["B"]
    assert codes(dashboard.compare_providers(wk, [])) == [] and codes(dashboard.compare_providers(wk)) == ["A", "B"]


def test_demand_matrix_has_every_week(spark):
    weeks = [FIRST + dt.timedelta(weeks=i) for i in range(30)]
    cells = measures.demand_matrix(weekly_df(spark, [("A", str(w), i, 0, 0, 0) for i, w in enumerate(weeks)])).collect()
    assert sorted(map(tuple, cells)) == [("Provider A", w, i) for i, w in enumerate(weeks)]
