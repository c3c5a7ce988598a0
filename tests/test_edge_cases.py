"""Documented edge cases: ties, thresholds on rounded and unrounded rates,
empty weeks, unknown and repeated providers, and row versus calendar
windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import providers_df, regions_df, weekly_df
from callmetrics.operators.joins import join_providers
from callmetrics.plans import dashboard, measures, reports
from callmetrics.plans.model import decode_region, national_model

D = dt.date.fromisoformat

WEEKS = [
    ("P1", "2024-01-07", 100, 16, 13, 0),
    ("P1", "2024-01-14", 200, 80, 23, 20),
    ("P1", "2024-01-28", 300, 190, 190, 10),
    ("P1", "2024-02-04", 400, 300, 285, 0),
    ("P2", "2024-01-07", 11000, 10000, 9496, 531),
    ("P3", "2024-01-07", 110, 100, 89, 7),
    ("P3", "2024-02-11", 0, 0, 0, 0),
    ("P9", "2024-01-07", 50, 40, 40, 10),
]


@pytest.fixture(scope="module")
def weekly(spark):
    return weekly_df(spark, WEEKS)


@pytest.fixture(scope="module")
def providers(spark):
    rows = [("P1", "Provider P1", "RG01", "Capital"), ("P2", "Provider P2", "RG02", "North Coast"),
            ("P3", "Provider P3", "RG03", "Central Valleys")]
    return providers_df(spark, rows)


@pytest.fixture(scope="module")
def ordered_providers(providers):
    return providers.withColumns({"lookup_file": F.lit("providers.parquet"), "lookup_pos": F.monotonically_increasing_id()})


def test_stored_rates_round_half_even(weekly):
    got = {(r["contract_code"], r["week_ending"]): r["pct_answered_60s"] for r in weekly.collect()}
    assert got[("P1", D("2024-01-07"))] == 81.2
    assert got[("P1", D("2024-01-14"))] == 28.7
    assert got[("P3", D("2024-02-11"))] is None


def test_rounded_and_raw_targets_disagree(spark, weekly, providers, ordered_providers):
    sql_exceptions = {r["contract_code"] for r in reports.exception_weeks(weekly, providers).collect()}
    assert "P2" in sql_exceptions
    sql_abandon = {r["contract_code"] for r in reports.abandonment_exceptions(weekly, providers).collect()}
    assert "P2" in sql_abandon and ("P1", D("2024-01-28")) not in sql_abandon
    _, wk = dashboard.reporting_slice(weekly, national_model(weekly), ordered_providers)
    assert "P2" not in {r["contract_code"] for r in dashboard.exception_detail(wk).collect()}
    assert "P2" not in {r["contract_code"] for r in dashboard.high_abandonment(wk).collect()}


def test_exception_row_can_show_target_with_zero_gap(weekly, providers):
    row = [r for r in reports.exception_weeks(weekly, providers).collect() if r["contract_code"] == "P2"][0]
    assert row["pct_answered_60s"] == 95.0 and row["gap_to_target"] == 0.0


def test_amber_cut_off_differs_between_league_and_bands(weekly, providers, ordered_providers):
    league = {r["contract_code"]: r["rag_status"] for r in reports.provider_league(weekly, providers).collect()}
    rag = {r["contract_code"]: r["rag_60s"] for r in reports.provider_rag(weekly).collect()}
    assert league["P3"] == "Red" and rag["P3"] == "Amber"
    _, wk = dashboard.reporting_slice(weekly, national_model(weekly), ordered_providers)
    summary = {r["contract_code"]: r["rag"] for r in dashboard.provider_summary(wk).collect()}
    assert summary["P3"] == "Amber"


def test_empty_week_kept_by_reports_and_dropped_by_dashboard(weekly, ordered_providers):
    national = national_model(weekly)
    latest = reports.latest_week_kpis(national).first()
    assert latest["latest_week"] == D("2024-02-11") and latest["calls_received"] == 0
    nat, wk = dashboard.reporting_slice(weekly, national, ordered_providers)
    assert D("2024-02-11") not in {r["week_ending"] for r in nat.collect()}
    assert ("P3", D("2024-02-11")) not in {(r["contract_code"], r["week_ending"]) for r in wk.collect()}


def test_unknown_provider_region(weekly, providers, ordered_providers):
    regions = {r["region_name"] for r in reports.region_comparison(weekly, providers).collect()}
    assert None in regions
    _, wk = dashboard.reporting_slice(weekly, national_model(weekly), ordered_providers)
    assert None not in {r["region_name"] for r in dashboard.region_summary(wk).collect()}


def test_row_and_calendar_windows_differ_across_a_gap(spark, weekly):
    p1 = weekly.filter(F.col("contract_code") == "P1")
    change = {r["week_ending"]: r for r in measures.calendar_change_pct(p1).collect()}
    assert change[D("2024-01-28")]["wow_change_pct"] is None
    rolling = {r["week_ending"]: r for r in measures.calendar_rolling_mean(p1).collect()}
    assert rolling[D("2024-02-04")]["rolling_28d_avg_calls"] == 300.0
    national = national_model(p1)
    trend = {r["week_ending"]: r for r in reports.national_trend(national).collect()}
    assert trend[D("2024-01-28")]["wow_demand_change_pct"] == 50.0
    assert trend[D("2024-02-04")]["rolling_4wk_avg_calls"] == 250.0


def test_date_filter_precedes_rolling_means(weekly, ordered_providers):
    p1 = weekly.filter(F.col("contract_code") == "P1")
    nat, _ = dashboard.reporting_slice(p1, national_model(p1), ordered_providers, D("2024-01-28"), D("2024-12-31"))
    trend = {r["week_ending"]: r for r in dashboard.smoothed_trend(nat).collect()}
    assert trend[D("2024-02-04")]["rolling_4wk_calls"] == 350.0


def test_repeated_provider_row_multiplies_plain_join_only(spark, weekly, providers):
    doubled = providers.unionByName(providers.filter(F.col("contract_code") == "P1"))
    assert join_providers(weekly, doubled).count() == 12
    ordered = doubled.withColumns({"lookup_file": F.lit("p"), "lookup_pos": F.monotonically_increasing_id()})
    assert dashboard.region_names_last(weekly, ordered).count() == 8


def test_missing_outcomes_leave_null_rates(weekly):
    national = national_model(weekly)
    rows = reports.national_weekly_kpis(national).collect()
    assert all(r["pct_referred_ambulance"] is None for r in rows)
    assert reports.disposition_rates(weekly).count() == 0


def test_region_text_decodes_code_and_name(spark):
    texts = spark.createDataFrame([("RG01",), ("North Coast",), ("Nowhere",)], "region_code string")
    got = {r["region_code"]: r["decoded_region_name"] for r in decode_region(texts, regions_df(spark)).collect()}
    assert got == {"RG01": "Capital", "North Coast": "North Coast", "Nowhere": None}


def test_slice_through_dimension_never_multiplies(spark, weekly, providers):
    doubled = providers.unionByName(providers)
    chosen = dashboard.slice_star(weekly, doubled, F.col("region_name") == "Capital")
    assert chosen.count() == 4


def test_peak_demand_ties_do_not_extend(spark):
    rows = [("P1", f"2024-01-{d:02d}", 100, 10, 10, 0) for d in (7, 14, 21, 28)] + [("P1", "2024-02-04", 50, 1, 1, 0)]
    national = national_model(weekly_df(spark, rows))
    top = reports.peak_demand(national, k=2).collect()
    assert [r["week_ending"] for r in top] == [D("2024-01-07"), D("2024-01-14")]
    assert [r["demand_rank"] for r in top] == [1, 1]
