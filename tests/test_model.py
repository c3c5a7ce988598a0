import datetime as dt

from pyspark.sql import functions as F

from builders import line, returns_df
from callmetrics.plans.model import add_kpis, clean_lines, daily_model, national_model, weekly_model


def test_repeated_line_counts_once_and_labels_are_cleaned(spark):
    rows = [
        line("2024-01-01", " P1\t", name="Provider P1 ", line_id=1, rec=100),
        line("2024-01-01", " P1\t", name="Provider P1 ", line_id=1, rec=100),  # a reloaded copy
        line("2024-01-01", "P1", name="Provider P1", line_id=2, rec=50, region="RG01 "),
        line("2024-01-01", "  ", line_id=3, rec=999),  # blank code: dropped
        line("2024-01-01", None, line_id=4, rec=999),
    ]
    daily = daily_model(clean_lines(returns_df(spark, rows))).collect()
    assert len(daily) == 1
    assert daily[0]["contract_code"] == "P1" and daily[0]["region_code"] == "RG01"
    assert daily[0]["calls_received"] == 150


def test_negative_codes_read_as_null_and_null_sums(spark):
    rows = [
        line("2024-01-02", "P1", line_id=1, rec=-9, ans=None, a60=-1, ab=None, tri=None),
        line("2024-01-03", "P1", line_id=2, rec=None, ans=None, a60=None, ab=None, tri=None),
    ]
    lines = clean_lines(returns_df(spark, rows))
    daily = {r["date"]: r for r in daily_model(lines).collect()}
    assert daily[dt.date(2024, 1, 2)]["calls_received"] is None
    assert daily[dt.date(2024, 1, 2)]["pct_answered_60s"] is None
    assert daily[dt.date(2024, 1, 2)]["meets_60s_target"] == 0
    weekly = weekly_model(lines).first()
    assert weekly["calls_received"] == 0 and weekly["calls_answered"] == 0
    assert weekly["referred_ambulance"] is None
    national = national_model(lines).first()
    assert national["calls_received"] == 0 and national["recommended_etc"] is None


def test_renamed_provider_keeps_one_row_per_name(spark):
    rows = [line("2024-01-01", "P1", name="Old Name"), line("2024-01-02", "P1", name="New Name")]
    weekly = weekly_model(clean_lines(returns_df(spark, rows)))
    assert weekly.count() == 2


def test_kpis_are_idempotent(spark):
    rows = [line("2024-01-01", "P1", ans=16, a60=13, ab=3)]
    weekly = weekly_model(clean_lines(returns_df(spark, rows)))
    again = add_kpis(weekly)
    assert weekly.collect() == again.select(*weekly.columns).collect()


def test_totals_agree_across_levels(spark, data_root):
    from callmetrics.sources.tables import read_daily_returns

    lines = clean_lines(read_daily_returns(spark, f"{data_root}/sf0.01"))
    cols = ["calls_received", "calls_answered", "calls_answered_60s", "calls_abandoned", "calls_triaged"]
    totals = [
        df.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols]).first().asDict()
        for df in (daily_model(lines), weekly_model(lines), national_model(lines))
    ]
    assert totals[0] == totals[1] == totals[2]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from callmetrics.sources.tables import read_daily_returns

    returns = read_daily_returns(spark, f"{data_root}/sf0.001")
    one = weekly_model(clean_lines(returns.coalesce(1))).collect()
    many = weekly_model(clean_lines(returns.repartition(13, "source_file"))).collect()
    assert sorted(one) == sorted(many)
