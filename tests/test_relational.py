from pyspark.sql import functions as F

from builders import weekly_df
from callmetrics.operators.relational import (
    filter_breaches,
    filter_groups,
    latest_row,
    pooled_rates,
    region_dimension,
    report_table,
    top_k,
)

WEEKS = [
    ("P1", "2024-01-07", 100, 16, 13, 0),
    ("P2", "2024-01-07", 11000, 10000, 9496, 531),
    ("P2", "2024-01-14", 100, 0, 0, 0),
    ("P3", "2024-01-14", 110, 100, 95, 5),
]


def test_breaches_on_raw_and_rounded_basis(spark):
    weekly = weekly_df(spark, WEEKS)
    raw = {r["contract_code"] for r in filter_breaches(weekly, "calls_answered_60s", "calls_answered", 95).collect()}
    rounded = {r["contract_code"] for r in filter_breaches(weekly, "calls_answered_60s", "calls_answered", 95,
                                                            basis="rounded").collect()}
    assert raw == {"P1", "P2"} and rounded == {"P1"}
    weekly = weekly.withColumn("abandon_base", F.col("calls_abandoned") + F.col("calls_answered"))
    above = filter_breaches(weekly, "calls_abandoned", "abandon_base", 5, side="above").collect()
    assert {r["contract_code"] for r in above} == {"P2"}


def test_pooled_rates_are_ratios_of_sums(spark):
    weekly = weekly_df(spark, WEEKS)
    total = pooled_rates(weekly).first()
    assert abs(total["pct_answered_60s"] - 9604 / 10116 * 100) < 1e-9
    by_code = {r["contract_code"]: r["pct_answered_60s"] for r in pooled_rates(weekly, ["contract_code"]).collect()}
    assert abs(by_code["P2"] - 94.96) < 1e-9


def test_group_filter_top_k_and_latest(spark):
    weekly = weekly_df(spark, WEEKS)
    busy = filter_groups(weekly, ["contract_code"], [F.sum("calls_received").alias("calls")], F.col("calls") > 150)
    assert {r["contract_code"] for r in busy.collect()} == {"P2"}
    top = top_k(weekly, "calls_received", 2, ["week_ending", "contract_code"]).collect()
    assert [r["calls_received"] for r in top] == [11000, 110]
    assert latest_row(weekly.filter(F.col("contract_code") == "P2"), "week_ending").first()["calls_received"] == 100


def test_report_table_and_region_dimension(spark):
    weekly = weekly_df(spark, WEEKS)
    table = report_table(weekly, {"provider": "contract_code", "calls": F.format_number("calls_received", 0)},
                         [F.desc("calls_received")]).collect()
    assert (table[0]["provider"], table[0]["calls"]) == ("P2", "11,000")
    regions = region_dimension(spark, {"RG02": "North Coast", "RG01": "Capital"}).collect()
    assert [tuple(r) for r in regions] == [("RG01", "Capital"), ("RG02", "North Coast")]


def test_summary_and_distinct_counts(spark):
    from callmetrics.operators.relational import distinct_counts, summary_stats

    weekly = weekly_df(spark, WEEKS)
    stats = summary_stats(weekly, [], ["pct_answered_60s"]).first()
    assert (stats["min_pct_answered_60s"], stats["max_pct_answered_60s"]) == (81.2, 95.0)
    counts = distinct_counts(weekly, [], ["contract_code", "week_ending"]).first()
    assert (counts["distinct_contract_code"], counts["distinct_week_ending"]) == (3, 2)


def test_measures_at_any_grain_under_a_selection(spark):
    from builders import providers_df
    from callmetrics.plans.measures import evaluate_measures

    weekly = weekly_df(spark, WEEKS)
    providers = providers_df(spark, [("P1", "a", "RG01", "Capital"), ("P2", "b", "RG02", "North Coast"),
                                     ("P2", "b", "RG02", "North Coast")])
    total = evaluate_measures(weekly).first()
    assert total["calls_received"] == 11310
    chosen = evaluate_measures(weekly, ["contract_code"], providers=providers,
                               provider_filter=F.col("region_name") == "North Coast").collect()
    assert [(r["contract_code"], r["calls_received"], r["target_status"]) for r in chosen] == [
        ("P2", 11100, "Below Target")
    ]
