"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``daily_returns``, ``sheet_cells``, ``provider_lookup`` and
``region_lookup`` as Parquet) and returns the job's result as a DataFrame.

Every job reads the whole input tables and builds what it needs from them.
Reports over provider weeks or national weeks read those tables from the
model store (``plans.store``), which builds them from the return lines once
per version of the input; jobs that publish tables write them under the
shared folder named by ``spark.checkpoint.dir`` (see
``callmetrics.session``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import reshape
from .operators.partitions import task_count
from .plans import (
    bulletin, dashboard, drilldown, feeds, forecast, measures, providers, publish, quality, reports, revisions, shortfall,
)
from .plans.model import clean_lines, daily_model, national_model, provider_dimension, weekly_model
from .plans.store import ModelStore
from .session import output_root
from .sources import workbooks
from .sources.sinks import keep, new_folder, write_table
from .sources.tables import SHEET_CELLS_SCHEMA, read_daily_returns, read_provider_lookup, read_region_lookup, read_sheet_cells, read_table


class Inputs:
    """Lazily built inputs and model tables for one source folder. With
    ``use_store`` the weekly and national tables come from the model store;
    without it they are aggregated from the return lines in the job's own
    plan."""

    def __init__(self, spark: SparkSession, source_dir: str, use_store: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.use_store = use_store

    @cached_property
    def store(self) -> ModelStore:
        return ModelStore(self.spark, self.source_dir)

    @cached_property
    def returns(self) -> DataFrame:
        return read_daily_returns(self.spark, self.source_dir)

    @cached_property
    def lookup(self) -> DataFrame:
        return read_provider_lookup(self.spark, self.source_dir)

    @cached_property
    def lookup_ordered(self) -> DataFrame:
        return read_provider_lookup(self.spark, self.source_dir, with_position=True)

    @cached_property
    def regions(self) -> DataFrame:
        return read_region_lookup(self.spark, self.source_dir)

    @cached_property
    def cells(self) -> DataFrame:
        return read_sheet_cells(self.spark, self.source_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return clean_lines(self.returns)

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Clean lines with the time they arrived."""
        return clean_lines(self.returns, ["submitted_at"])

    @cached_property
    def weekly_with_region(self) -> DataFrame:
        return dashboard.region_names_last(self.weekly, self.lookup_ordered)

    @cached_property
    def weekly(self) -> DataFrame:
        return self.store.weekly() if self.use_store else weekly_model(self.lines)

    @cached_property
    def national(self) -> DataFrame:
        return self.store.national() if self.use_store else national_model(self.lines)

    def slice(self, start=None, end=None, regions=None) -> tuple[DataFrame, DataFrame]:
        return dashboard.reporting_slice(self.weekly, self.national, self.lookup_ordered, start, end, regions)

    def root(self, purpose: str = "model") -> str:
        return output_root(self.spark, self.source_dir, purpose)


# --- model ------------------------------------------------------------------------


def build_daily_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate return lines and publish the daily provider table, partitioned
    by week; returns the published table."""
    i = Inputs(spark, source_dir)
    return publish.write_model_table(spark, i.root(), "daily_metrics", daily_model(i.lines))


def build_weekly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish provider weeks with recomputed stored KPIs."""
    i = Inputs(spark, source_dir)
    return publish.write_model_table(spark, i.root(), "weekly_metrics", i.weekly)


def build_national_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish national weeks with stored KPIs."""
    i = Inputs(spark, source_dir)
    return publish.write_model_table(spark, i.root(), "national_weekly", i.national)


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the five model tables, register them for SQL and count rows."""
    i = Inputs(spark, source_dir)
    return publish.publish_version(spark, i.returns, i.regions, i.root("published"))


def export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the five model tables as headed CSV folders."""
    i = Inputs(spark, source_dir)
    model = publish.publish_returns_model(spark, i.returns, i.regions, i.root("export_model"))
    return publish.export_tables(spark, model.tables(), i.root("csv"))


def verify_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the five model tables as CSV, read the files back and tell
    whether they hold the same rows."""
    i = Inputs(spark, source_dir)
    tables = publish.publish_returns_model(spark, i.returns, i.regions, i.root("verified_model")).tables()
    publish.export_tables(spark, tables, i.root("verified_csv"))
    return publish.verify_csv_export(spark, tables, i.root("verified_csv"))


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row describing a refresh: sizes, date range, providers, regions and quality counters."""
    i = Inputs(spark, source_dir)
    return publish.load_summary(spark, i.returns, i.lookup, i.root("summary"))


def quarantine_invalid_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write lines failing validation, with reasons, to a quarantine table and
    return it."""
    i = Inputs(spark, source_dir)
    path = i.root("quarantine")
    rejected = quality.quarantine_invalid_returns(i.returns)
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def providers_from_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers as seen in the weekly facts (one row per code, name and region text), with region names decoded."""
    i = Inputs(spark, source_dir)
    return provider_dimension(i.weekly, i.regions)


def decode_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider-list row with its region text decoded."""
    from .functions import strip_space
    from .plans.model import decode_region as decode

    i = Inputs(spark, source_dir)
    texts = i.lookup.withColumn("region_text", strip_space("region_code"))
    decoded = decode(texts.withColumnRenamed("region_text", "region_key"), i.regions, "region_key")
    return decoded.select(
        "contract_code", "contract_name", F.col("region_key").alias("region_text"),
        "decoded_region_code", "decoded_region_name",
    )


def lookup_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each weekly row with the region name of its provider's last-stored provider-list row."""
    i = Inputs(spark, source_dir)
    return dashboard.region_names_last(i.weekly, i.lookup_ordered).select(
        "week_ending", "region_code", "contract_code", "contract_name", "region_name"
    )


# --- national reports ---------------------------------------------------------------


def national_weekly_kpis(spark, source_dir):
    """Every national week with its seven counts, four rates (half away from
    zero), the change in calls from the previous week present, and whether
    the unrounded answer ratio meets the target."""
    return reports.national_weekly_kpis(Inputs(spark, source_dir).national)


def period_summary(spark, source_dir):
    """One row for the whole period: range, totals, the unweighted mean of the
    stored weekly rates (summed as exact tenths) and weeks meeting target by
    the stored flag."""
    return reports.period_summary(Inputs(spark, source_dir).national)


def national_trend(spark, source_dir):
    """National trend: percent change in demand from the previous row and four-
    row rolling means of calls (0 dp) and of the stored answer rate (1 dp,
    nulls skipped but occupying a slot)."""
    return reports.national_trend(Inputs(spark, source_dir).national)


def peak_demand(spark, source_dir):
    """The k weeks with most calls (ties by earlier week, never extending the
    result), with the demand rank among all weeks."""
    return reports.peak_demand(Inputs(spark, source_dir).national)


def latest_week_kpis(spark, source_dir):
    """The most recent national week, even when all its counts are 0, with the
    status read from the stored flag."""
    return reports.latest_week_kpis(Inputs(spark, source_dir).national)


def linear_trend(spark, source_dir):
    """Least-squares line of weekly calls on the week index (weeks since the
    first Sunday of 2024): slope, intercept and the fitted value per week."""
    return reports.linear_trend(Inputs(spark, source_dir).national)


# --- provider reports ------------------------------------------------------------------


def provider_league(spark, source_dir):
    """Whole-period league: totals, pooled rates, weeks reported and weeks on
    target (stored flag) per provider and region name; RAG from the
    unrounded pooled ratio at 95/90."""
    i = Inputs(spark, source_dir)
    return reports.provider_league(i.weekly, i.lookup)


def provider_weekly_trend(spark, source_dir):
    """Provider-week series with stored rates and a four-row rolling mean of
    the unrounded answer rate within each provider code."""
    i = Inputs(spark, source_dir)
    return reports.provider_weekly_trend(i.weekly, i.lookup)


def regional_weekly(spark, source_dir):
    """Per week, provider-list region name and the facts' region code: four
    sums and pooled rates."""
    i = Inputs(spark, source_dir)
    return reports.regional_weekly(i.weekly, i.lookup)


def region_comparison(spark, source_dir):
    """Whole-period comparison per region name (unknown providers grouped under
    null): providers, calls and pooled rates, best first."""
    i = Inputs(spark, source_dir)
    return reports.region_comparison(i.weekly, i.lookup)


def disposition_rates(spark, source_dir):
    """Where triaged calls go, per provider code, name and region text:
    ambulance and emergency-treatment totals and rates."""
    return reports.disposition_rates(Inputs(spark, source_dir).weekly)


def provider_rag(spark, source_dir):
    """Red/amber/green per provider code, name and region text: answer rate at
    95/88 and abandon rate at 5/8, both from unrounded pooled ratios."""
    return reports.provider_rag(Inputs(spark, source_dir).weekly)


def exception_weeks(spark, source_dir):
    """Provider-weeks whose unrounded answer ratio is below target, with the
    gap to target, worst first."""
    i = Inputs(spark, source_dir)
    return reports.exception_weeks(i.weekly, i.lookup)


def persistent_exceptions(spark, source_dir):
    """Per provider and region name, over weeks with calls answered: weeks,
    exception weeks and their share (0 dp)."""
    i = Inputs(spark, source_dir)
    return reports.persistent_exceptions(i.weekly, i.lookup)


def abandonment_exceptions(spark, source_dir):
    """Provider-weeks with calls answered whose unrounded abandon ratio is
    above the limit, highest first."""
    i = Inputs(spark, source_dir)
    return reports.abandonment_exceptions(i.weekly, i.lookup)


def exception_count(spark, source_dir):
    """Per provider code: weekly rows whose stored answer rate is below target
    (a null stored rate is not counted) and all weekly rows."""
    return reports.exception_count(Inputs(spark, source_dir).weekly)


def exception_gaps(spark, source_dir):
    """Rows selected by the stored rate, reporting calls, the unrounded rate
    and its gap to target, worst first."""
    return reports.exception_gaps(Inputs(spark, source_dir).weekly)


def disposition_breakdown(spark, source_dir):
    """Triaged, ambulance and emergency-treatment totals per provider code and
    name, one row per series."""
    return reports.disposition_breakdown(Inputs(spark, source_dir).weekly)


def provider_scorecard(spark, source_dir):
    """One row per provider code: weeks, calls, pooled answer rate, exception
    and abandonment-breach weeks, the least-squares slope of weekly demand
    and the latest week."""
    return reports.provider_scorecard(Inputs(spark, source_dir).weekly)


# --- dashboard ----------------------------------------------------------------------------

# The dashboard's example selection: the weeks of 2025.
SLICE_START = dt.date(2025, 1, 5)
SLICE_END = dt.date(2025, 12, 28)


def reporting_slice(spark, source_dir):
    """Provider weeks of the dashboard's base dataset for the weeks of 2025
    and every region."""
    _, wk = Inputs(spark, source_dir).slice(SLICE_START, SLICE_END)
    return wk


def headline_kpis(spark, source_dir):
    """One row of cards: totals, pooled unrounded rates (0 without a
    denominator), gap to target and weeks whose rounded rate meets it."""
    nat, _ = Inputs(spark, source_dir).slice()
    return dashboard.headline_kpis(nat)


def provider_summary(spark, source_dir):
    """Provider table: sums, weeks, pooled rates (half to even) and a band from
    the rounded answer rate (null is Red)."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.provider_summary(wk)


def region_summary(spark, source_dir):
    """Regional comparison: sums, distinct providers and pooled answer rate per
    region name, best first."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.region_summary(wk)


def exception_profile(spark, source_dir):
    """Exception profile per provider, with is_max marking every provider tied
    for the most exception rows."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.exception_profile(wk)


def exception_kpis(spark, source_dir):
    """One row of exception cards, aggregated from the exception profile's
    groups: exception rows and their share, providers always below target,
    the lowest weekly rate and the provider with most exception rows (ties
    to the smallest code)."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.exception_kpis(wk)


def exception_detail(spark, source_dir):
    """Provider-weeks whose rounded answer rate is below target, worst first,
    banded Amber (at or above the amber cut-off) or Red."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.exception_detail(wk)


def formatted_exception_table(spark, source_dir):
    """The exception list with display labels for dates, counts and percentages, in its order."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.formatted_exception_table(dashboard.exception_detail(wk))


def high_abandonment(spark, source_dir):
    """Provider-weeks whose rounded abandon rate is above the limit, highest
    first."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.high_abandonment(wk)


def smoothed_trend(spark, source_dir):
    """Trend page: four-row means of the rounded answer rate (1 dp) and of
    calls (0 dp), both half to even over exact sums, and the unrounded
    percent change in calls."""
    nat, _ = Inputs(spark, source_dir).slice()
    return dashboard.smoothed_trend(nat)


def compare_providers(spark, source_dir):
    """Weekly answer rate for the chosen provider names (exact match); by
    default the first four names."""
    _, wk = Inputs(spark, source_dir).slice()
    return dashboard.compare_providers(wk)


def busiest_weeks(spark, source_dir):
    """The k busiest non-empty national weeks with both rates, no rank."""
    nat, _ = Inputs(spark, source_dir).slice()
    return dashboard.busiest_weeks(nat)


def national_series(spark, source_dir):
    """Weekly series for the overview charts with a band per week (N/A when the
    rate is null)."""
    nat, _ = Inputs(spark, source_dir).slice()
    return dashboard.national_series(nat)


def filter_domains(spark, source_dir):
    """Selection domains: each distinct region name of non-empty provider
    weeks, with the first and last non-empty national week on every row."""
    i = Inputs(spark, source_dir)
    return dashboard.filter_domains(i.weekly, i.national, i.lookup_ordered)


# The example star selection: providers listed in the Capital region.
SLICE_STAR_REGION = "Capital"


def slice_star(spark, source_dir):
    """Weekly rows of providers listed under the Capital region."""
    i = Inputs(spark, source_dir)
    return dashboard.slice_star(i.weekly, i.lookup, F.col("region_name") == SLICE_STAR_REGION)


# --- calendar measures ----------------------------------------------------------------------


def calendar_change_pct(spark, source_dir):
    """Change in calls per provider against exactly seven days earlier."""
    return measures.calendar_change_pct(Inputs(spark, source_dir).weekly)


def calendar_rolling_mean(spark, source_dir):
    """Mean weekly calls per provider over the weeks present in the 28 days
    ending on each week."""
    return measures.calendar_rolling_mean(Inputs(spark, source_dir).weekly)


def measures_by_region_week(spark, source_dir):
    """Unrounded measures per week and region name (the provider list's entry
    stored last), over provider weeks with calls."""
    i = Inputs(spark, source_dir)
    weekly = dashboard.drop_empty_periods(dashboard.region_names_last(i.weekly, i.lookup_ordered))
    return measures.evaluate_measures(weekly, ["week_ending", "region_name"])


def demand_matrix(spark, source_dir):
    """Calls received per provider name and week, over all weeks."""
    return measures.demand_matrix(Inputs(spark, source_dir).weekly)


# --- data quality -----------------------------------------------------------------------------


def provider_name_changes(spark, source_dir):
    """Codes that appear with two or more (name, region text) spellings, one
    row per spelling with its first and last date and line count."""
    return quality.provider_name_changes(Inputs(spark, source_dir).lines)


def duplicate_lines_report(spark, source_dir):
    """Line ids loaded more than once: copies, distinct full versions (nulls
    equal), first and last load time and distinct source files."""
    return quality.duplicate_lines_report(Inputs(spark, source_dir).returns)


def late_returns_report(spark, source_dir):
    """Per week and provider code with any line more than late_after days late:
    lines, late lines, the largest lag, calls on late lines and the last
    arrival."""
    i = Inputs(spark, source_dir)
    return quality.late_returns_report(clean_lines(i.returns, extra=["submitted_at"]))


def impossible_totals_report(spark, source_dir):
    """Provider-weeks whose counts cannot all be true, one row per broken rule
    with the excess of the left side over the right."""
    return quality.impossible_totals_report(Inputs(spark, source_dir).weekly)


def unknown_providers_report(spark, source_dir):
    """Codes filing returns that the provider list does not hold (exact match),
    with names, weeks, calls and first and last week."""
    i = Inputs(spark, source_dir)
    return quality.unknown_providers_report(i.weekly, i.lookup)


def lookup_key_conflicts(spark, source_dir):
    """Codes listed more than once in the provider list."""
    return quality.lookup_key_conflicts(Inputs(spark, source_dir).lookup)


def region_label_conflicts(spark, source_dir):
    """Region texts on clean lines that are not exactly a region code, with the
    code they decode to: by exact name, else by code ignoring case."""
    i = Inputs(spark, source_dir)
    return quality.region_label_conflicts(i.lines, i.regions)


def provider_series_gaps(spark, source_dir):
    """Runs of missing weeks inside each provider's weekly series."""
    return quality.provider_series_gaps(Inputs(spark, source_dir).weekly)


def empty_weeks_report(spark, source_dir):
    """Provider weeks and national weeks with no calls received."""
    i = Inputs(spark, source_dir)
    return quality.empty_weeks_report(i.weekly, i.national)


def outcome_coverage_report(spark, source_dir):
    """Per week: lines, lines carrying each outcome, and triaged calls on lines
    with both outcomes against all triaged calls."""
    return quality.outcome_coverage_report(Inputs(spark, source_dir).lines)


def source_file_arrivals(spark, source_dir):
    """Per source file: rows, distinct lines, repeated rows, providers
    (trimmed, non-blank codes), date coverage, arrival span and the largest
    lag in days."""
    return quality.source_file_arrivals(Inputs(spark, source_dir).returns)


def approx_weekly_rate_quantiles(spark, source_dir):
    """Approximate quartiles of provider answer rates per week (rank error at
    most n / accuracy), with the exact count, minimum and maximum."""
    return quality.approx_weekly_rate_quantiles(Inputs(spark, source_dir).weekly)


def approx_providers_per_region_week(spark, source_dir):
    """Distinct reporting providers and lines per week and region text; the
    counts are exact."""
    return quality.providers_per_region_week(Inputs(spark, source_dir).lines)


# --- workbooks ----------------------------------------------------------------------------------


def unpivot_sheet(spark, source_dir):
    """Observations of the single-metric sheets: one per provider row and date-
    headed column whose cell counts; the value truncated toward zero."""
    return reshape.unpivot_sheet(Inputs(spark, source_dir).cells)


def fill_header_bands(spark, source_dir):
    """The metric of every column of the banded sheet: the nearest label at or
    left of it."""
    return reshape.fill_header_bands(Inputs(spark, source_dir).cells)


def unpivot_banded_sheet(spark, source_dir):
    """Observations of the banded sheet, each column taking its band's metric;
    columns outside every band give none."""
    return reshape.unpivot_banded_sheet(Inputs(spark, source_dir).cells)


def pivot_metrics(spark, source_dir):
    """One wide daily row per provider from all workbook observations, duplicates summed."""
    cells = Inputs(spark, source_dir).cells
    return reshape.pivot_metrics(reshape.workbook_observations(cells), tasks=task_count(cells))


def workbook_overlap_report(spark, source_dir):
    """Day, provider and metric observed by two or more workbooks, which a refresh would add up."""
    cells = Inputs(spark, source_dir).cells
    return reshape.overlapping_observations(reshape.workbook_observations(cells), task_count(cells))


def workbook_layout_issues(spark, source_dir):
    """Per file and metric sheet: dated and text header columns, provider and
    blank-code rows, rejected body cells (text, negative or NaN) and
    accepted cells with a fraction."""
    return reshape.sheet_layout_issues(Inputs(spark, source_dir).cells)


def refresh_model_from_workbooks(spark, source_dir):
    """Full refresh of the five tables from decoded workbooks; returns the
    daily provider table."""
    i = Inputs(spark, source_dir)
    return publish.refresh_from_workbooks(spark, i.cells, i.regions, i.root("workbook_model"))


def scan_workbooks(spark, source_dir):
    """Decode the uploaded workbook files into the cell table; uploads that are
    no readable workbooks are listed in a table of their own."""
    i = Inputs(spark, source_dir)
    files = read_table(spark, source_dir, "workbook_files").withColumn("upload", F.col("workbook_id"))
    pieces = workbooks.open_workbooks(files, new_folder(i.root("scan"), "workbooks"))
    listed = f"{i.root('scan')}/unreadable_workbooks"
    write_table(workbooks.unreadable_workbooks(pieces), listed)
    print(f"{spark.read.parquet(listed).count()} unreadable workbooks, listed in {listed}")
    return workbooks.workbook_cells(pieces).select(*SHEET_CELLS_SCHEMA.names)


def load_uploaded_workbooks(spark, source_dir):
    """Refresh the model from the uploaded workbook files; returns what each
    upload delivered."""
    i = Inputs(spark, source_dir)
    return publish.load_uploaded_workbooks(spark, read_table(spark, source_dir, "workbook_files"), i.regions, i.root("upload_model"))


# --- comparisons over time and between feeds -------------------------------------------------


def reconcile_feeds(spark, source_dir):
    """Compare submitted returns with workbooks per provider and metric; every
    date on which they differ is written to a table with both values."""
    i = Inputs(spark, source_dir)
    tasks = max(task_count(i.returns), task_count(i.cells))
    values = keep(feeds.feed_values(i.lines, i.cells, tasks=tasks), i.root("reconciliation"), "values")
    write_table(feeds.differences(values), f"{i.root('reconciliation')}/differences")
    return feeds.reconciliation(values)


def published_figure_revisions(spark, source_dir):
    """Each provider week as first published, a week after it ended, and as it
    stands after late returns."""
    return revisions.published_figure_revisions(Inputs(spark, source_dir).dated_lines)


def publish_releases(spark, source_dir):
    """Publish the weekly provider table as it stood at each month's end, as
    releases that stay readable; returns how each differs from the one before."""
    i = Inputs(spark, source_dir)
    return revisions.publish_releases(spark, i.returns, i.dated_lines, i.root("releases"))


def demand_forecast(spark, source_dir):
    """Expected calls per provider for the coming week, and how such forecasts
    did over the past half year."""
    return forecast.demand_forecast(Inputs(spark, source_dir).weekly)


def target_shortfall(spark, source_dir):
    """Each provider's part in the shortfall against the answer target, largest
    first in the running share."""
    return shortfall.target_shortfall(Inputs(spark, source_dir).weekly)


def measures_with_selection(spark, source_dir):
    """Measures per provider for every region that can be selected in the
    provider list."""
    i = Inputs(spark, source_dir)
    return drilldown.measures_with_selection(i.weekly, i.lookup)


def performance_drilldown(spark, source_dir):
    """Measures of the nation, regions and providers, by week and in total."""
    return drilldown.performance_drilldown(Inputs(spark, source_dir).weekly_with_region)


def providers_in_period(spark, source_dir):
    """How many providers, and how many calls, stand behind any range of weeks;
    answered from a summary by week and region that is stored."""
    i = Inputs(spark, source_dir)
    path = f"{i.root('periods')}/active_weeks"
    write_table(drilldown.active_weeks(i.weekly_with_region), path)
    return drilldown.providers_in_period(spark.read.parquet(path))


def provider_history(spark, source_dir):
    """One name and region of each provider at any time, with their dates."""
    i = Inputs(spark, source_dir)
    return providers.provider_history(i.dated_lines, i.regions)


def demand_surges(spark, source_dir):
    """Days with at least twice the usual calls of a provider, and how many
    providers had one at once."""
    return providers.demand_surges(Inputs(spark, source_dir).lines)


def regional_bulletin(spark, source_dir):
    """Weekly figures of each region as text."""
    return bulletin.regional_bulletin(Inputs(spark, source_dir).weekly_with_region)
