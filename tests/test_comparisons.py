"""Comparisons over time and between feeds, on rows worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import line, providers_df, regions_df, returns_df, weekly_df
from callmetrics.operators.running import running_total
from callmetrics.plans import drilldown, feeds, forecast, providers, publish, revisions, shortfall
from callmetrics.plans.model import clean_lines, weekly_model
from callmetrics.sources.tables import SHEET_CELLS_SCHEMA


def dated(returns):
    return clean_lines(returns, ["submitted_at"])


def received_sheet(file, code, values):
    """A sheet of calls received from 1 January 2024 on, made up for the test."""
    cells = [(file, "Calls Received", 16, 2, "text", code, None, None)]
    for i, value in enumerate(values):
        cells.append((file, "Calls Received", 13, 5 + i, "date", None, None, dt.date(2024, 1, 1 + i)))
        cells.append((file, "Calls Received", 16, 5 + i, "number", None, float(value), None))
    return cells


def test_feeds_loaded_twice_count_once(spark):
    lines = [line("2024-01-01", "P1", rec=10, line_id=1), line("2024-01-01", "P1", rec=5, line_id=2), line("2024-01-02", "P1", rec=7, line_id=3),
             line("2024-01-09", "P1", rec=1, line_id=4)]
    cells = received_sheet("a.xlsx", "P1", [15, 8, 3]) + received_sheet("a_rev.xlsx", "P1", [15, 8, 3])
    sheets = spark.createDataFrame(cells, SHEET_CELLS_SCHEMA)
    values = feeds.feed_values(clean_lines(returns_df(spark, lines + lines[:2])), sheets).cache()
    row = next(r for r in feeds.reconciliation(values).collect() if r.metric_code == "A01")
    assert tuple(row)[2:] == (1, 1, 1, 1, 22, 23)
    assert [tuple(r) for r in feeds.differences(values).collect()] == [(dt.date(2024, 1, 2), "P1", "A01", 7, 8)]


def test_a_late_line_changes_only_the_final_figures(spark):
    on_time = line("2024-01-01", "P1", rec=100, ans=100, a60=95, submitted="2024-01-14 23:59:00")
    late = line("2024-01-02", "P1", rec=100, ans=100, a60=50, submitted="2024-01-15 00:00:00")
    row = revisions.published_figure_revisions(dated(returns_df(spark, [on_time, late]))).first()
    assert tuple(row)[2:] == (100, 200, 95.0, 72.5, 1, 0, True)
    row = revisions.published_figure_revisions(dated(returns_df(spark, [late]))).first()
    assert tuple(row)[2:] == (None, 100, None, 50.0, None, 0, None)


def release_returns(spark, months):
    lines = [line("2024-01-02", "P1", rec=10, submitted="2024-01-03 09:00:00", line_id=1), line("2024-01-03", "P1", rec=5, submitted="2024-02-01 00:00:00", line_id=2),
             line("2024-01-03", "P2", rec=None, ans=None, a60=None, ab=None, tri=None, submitted="2024-02-02 00:00:00", line_id=3),
             line("2024-01-04", "P2", rec=None, ans=None, a60=None, ab=None, tri=None, submitted="2024-03-02 00:00:00", line_id=4)]
    return returns_df(spark, [x for x in lines + lines[:1] if x[-2].month <= months])


def test_releases_stay_as_published(spark, scratch):
    def publish_all(months):
        returns = release_returns(spark, months)
        report = revisions.publish_releases(spark, returns, dated(returns), scratch)
        return [tuple(r) for r in report.orderBy("release_date").collect()]

    january, february, march = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
    assert publish_all(1) == [(january, 1, 10, 1, 0)]
    everything = [(january, 1, 10, 1, 0), (february, 2, 15, 1, 1), (march, 2, 15, 0, 0)]
    assert publish_all(3) == publish_all(3) == everything
    for months, date in ((1, january), (2, february), (3, march), (3, None)):
        then = weekly_model(clean_lines(release_returns(spark, months)))
        assert sorted(revisions.read_release(spark, scratch, date).collect()) == sorted(then.collect())


def test_a_release_that_stops_half_way_is_not_seen(spark, scratch, monkeypatch):
    returns = release_returns(spark, 1)
    revisions.publish_releases(spark, returns, dated(returns), scratch)
    before = sorted(revisions.read_release(spark, scratch).collect())
    more = release_returns(spark, 3)
    monkeypatch.setattr(revisions, "CATALOG", "release_date date, data string, gone long")  # fails once the data is written
    with pytest.raises(Exception, match="gone"):
        revisions.publish_releases(spark, more, dated(more), scratch).select("gone", "new_rows").collect()
    monkeypatch.undo()
    assert sorted(revisions.read_release(spark, scratch, dt.date(2024, 1, 31)).collect()) == before
    with pytest.raises(LookupError):
        revisions.read_release(spark, scratch, dt.date(2023, 1, 31))


def test_forecasts_use_earlier_weeks_only(spark):
    pick = random.Random(1)
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(weeks=i) for i in range(40)]
    rows = [(code, str(w), pick.randrange(50, 150), 1, 1, 1) for code in ("P1", "P2") for w in weeks if (code, w) != ("P2", weeks[20])]
    found = {(r.contract_code, r.week_ending): r for r in forecast.demand_forecast(weekly_df(spark, rows)).collect()}
    assert len(found) == 54 and found["P1", weeks[-1] + dt.timedelta(weeks=1)].actual is None and found["P2", weeks[20]].actual == 0
    changed = weekly_df(spark, [(c, w, n * 9 if w >= str(weeks[30]) else n, *x) for c, w, n, *x in rows])
    again = {(r.contract_code, r.week_ending): r for r in forecast.demand_forecast(changed).collect()}
    assert all(again[k].forecast == r.forecast for k, r in found.items() if k[1] <= weeks[30])
    assert again["P1", weeks[31]].forecast != found["P1", weeks[31]].forecast


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_repeating_last_week(spark, data_root, dataset):
    from callmetrics import jobs

    rows = jobs.demand_forecast(spark, f"{data_root}/{dataset}").collect()
    weeks = {(r.contract_code, r.week_ending): r.actual for r in rows}
    pairs = [(r, weeks.get((r.contract_code, r.week_ending - dt.timedelta(weeks=1)))) for r in rows if r.actual is not None]
    pairs = [(r, last) for r, last in pairs if last is not None]
    assert sum(abs(r.forecast - r.actual) for r, _ in pairs) < 0.95 * sum(abs(last - r.actual) for r, last in pairs)


def test_shortfall_shares_end_at_100(spark):
    weekly = weekly_df(spark, [("A", "2024-01-07", 0, 100, 95, 0), ("B", "2024-01-07", 0, 101, 95, 0), ("C", "2024-01-07", 0, 100, 93, 0), ("D", "2024-01-07", 5, 0, 0, 0)])
    found = {r.contract_code: tuple(r)[3:] for r in shortfall.target_shortfall(weekly).collect()}
    assert found == {"A": (0, 0.0, 100.0), "B": (1, pytest.approx(100 / 3), 100.0), "C": (2, pytest.approx(200 / 3), pytest.approx(200 / 3))}
    met = shortfall.target_shortfall(weekly.where("contract_code = 'A'")).first()
    assert tuple(met)[3:] == (0, None, None)


def test_running_total_over_many_tasks(spark):
    rows = spark.range(0, 20_000, 1, 7).select((F.col("id") * 7919 % 20_000).alias("k"), F.lit(2).alias("v"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running_total(rows, "v", [F.asc("k")], "total").select("k", "total").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(found) == 20_000 and all(r.total == 2 * (r.k + 1) for r in found)


def test_drilldown_tells_a_null_region_from_a_total(spark):
    weekly = weekly_df(spark, [("A", "2024-01-07", 10, 10, 10, 0), ("B", "2024-01-07", 20, 10, 8, 0), ("B", "2024-01-14", 5, 0, 0, 0)])
    named = weekly.withColumn("region_name", F.when(F.col("contract_code") == "A", "Capital"))
    rows = {(r.level, str(r.week_ending), r.region_name, r.contract_code): (r.providers, r.calls_received, r.rag_status) for r in drilldown.performance_drilldown(named).collect()}
    assert rows["nation", "None", None, None] == (2, 35, "Amber") and rows["region", "None", None, None] == (1, 25, "Red")
    assert rows["region", "2024-01-14", None, None] == rows["provider", "2024-01-14", None, "B"] == (1, 5, "Red")
    assert len(rows) == 3 + 2 + 3 + 2 + 3


def test_selection_never_multiplies_calls(spark):
    weekly = weekly_df(spark, [("A", "2024-01-07", 10, 10, 10, 0), ("B", "2024-01-07", 20, 10, 8, 0)])
    listed = providers_df(spark, [("A", "Old name", "RG01", "Capital"), ("A", "New name", "RG01", "Capital"), ("A", "New name", "RG02", "Coast"), ("B", "B", "RG01", None)])
    rows = drilldown.measures_with_selection(weekly, listed).collect()
    assert sorted((r.selected_region, r.contract_code, r.calls_received) for r in rows) == [("Capital", "A", 10), ("Coast", "A", 10)]


def test_new_weeks_extend_the_summary(spark):
    weekly = weekly_df(spark, [(c, w, 1, 0, 0, 0) for c, w in (("A", "2024-01-07"), ("B", "2024-01-07"), ("A", "2024-01-21"), ("C", "2024-01-28"))]).withColumn("region_name", F.lit("R"))
    old, new = weekly.where("week_ending < '2024-01-20'"), weekly.where("week_ending > '2024-01-20'")
    seen = old.groupBy("contract_code").agg(F.max("week_ending").alias("previous_week"))
    added = drilldown.active_weeks(old).unionByName(drilldown.active_weeks(new, seen))
    assert sorted(added.collect(), key=str) == sorted(drilldown.active_weeks(weekly).collect(), key=str)
    found = {(str(r.first_week), str(r.last_week)): r.providers for r in drilldown.providers_in_period(added).collect()}
    assert found == {("2024-01-07", "2024-01-07"): 2, ("2024-01-07", "2024-01-21"): 2, ("2024-01-07", "2024-01-28"): 3,
                     ("2024-01-21", "2024-01-21"): 1, ("2024-01-21", "2024-01-28"): 2, ("2024-01-28", "2024-01-28"): 1}


def test_names_hold_until_the_next_one(spark):
    lines = [line("2024-01-01", "P", name="Old", region="nowhere"), line("2024-01-05", "P", name="Old", region="capital"), line("2024-01-06", "P", name=" "),
             line("2024-02-01", "P", name="New", region="rg02"), line("2024-03-01", "P", name="Old", region=None), line("2024-01-01", "Q", name="")]
    rows = providers.provider_history(dated(returns_df(spark, lines)), regions_df(spark)).collect()
    day = dt.date
    assert sorted(map(tuple, rows), key=lambda r: (r[0], r[3])) == [
        ("P", "Old", "RG01", day(2024, 1, 1), day(2024, 1, 31)), ("P", "New", "RG02", day(2024, 2, 1), day(2024, 2, 29)),
        ("P", "Old", None, day(2024, 3, 1), None), ("Q", "", "RG01", day(2024, 1, 1), None)]


def test_surges_compare_with_the_same_weekday(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(5)]
    lines = [line(d, c, rec=n) for c in ("P", "Q") for d, n in zip(days, (10, 20, 30, 40, 50))] + [line("2024-01-30", "P", rec=900)]
    rows = providers.demand_surges(clean_lines(returns_df(spark, lines))).collect()
    assert sorted(map(tuple, rows)) == [(c, days[4], 50, 25.0, 2.0, 2) for c in ("P", "Q")]


def test_export_counts_rows_that_end_in_a_backslash(spark, scratch):
    # Invented names that a reader without the right escape sign would join.
    regions = spark.createDataFrame([("a,\\", "x"), ("b", "y"), ("c\n", '"z')], "region_code string, region_name string")
    assert [tuple(r) for r in publish.export_tables(spark, {"regions": regions}, scratch).collect()] == [("regions", 3)]
