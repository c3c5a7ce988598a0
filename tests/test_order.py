"""Reports come out in their documented order."""

import pytest

from callmetrics import jobs


def key_list(rows, keys):
    return [tuple(r[k] for k, _ in keys) for r in rows]


def is_sorted(rows, keys):
    """Each key is (column, 'asc' | 'desc' | 'desc_nulls_last' | 'asc_nulls_first')."""
    def sort_key(row):
        out = []
        for col, how in keys:
            v = row[col]
            if how == "desc_nulls_last":
                out.append((v is None, 0 if v is None else -v))
            elif how == "desc":
                out.append(-v)
            elif how == "asc_nulls_first":
                out.append((v is not None, v if v is not None else ""))
            else:
                out.append(v)
        return tuple(out)
    keys_seen = [sort_key(r) for r in rows]
    return keys_seen == sorted(keys_seen)


ORDERS = {
    "provider_league": [("pct_answered_60s", "desc_nulls_last"), ("contract_code", "asc")],
    "exception_weeks": [("gap_to_target", "asc"), ("contract_code", "asc"), ("week_ending", "asc")],
    "persistent_exceptions": [("pct_weeks_below_target", "desc"), ("exception_weeks", "desc"), ("contract_code", "asc")],
    "abandonment_exceptions": [("pct_abandoned", "desc"), ("contract_code", "asc"), ("week_ending", "asc")],
    "regional_weekly": [("week_ending", "asc"), ("region_name", "asc_nulls_first"), ("region_code", "asc")],
    "region_comparison": [("pct_answered_60s", "desc_nulls_last")],
    "disposition_rates": [("pct_ambulance", "desc_nulls_last")],
    "exception_gaps": [("gap_to_target", "asc"), ("contract_code", "asc"), ("week_ending", "asc")],
    "provider_summary": [("pct_60s", "desc_nulls_last"), ("contract_code", "asc")],
    "region_summary": [("pct_60s", "desc_nulls_last"), ("region_name", "asc")],
    "exception_profile": [("exception_weeks", "desc"), ("contract_code", "asc")],
    "exception_detail": [("pct_60s", "asc"), ("contract_code", "asc"), ("week_ending", "asc")],
    "high_abandonment": [("pct_abandoned", "desc"), ("contract_code", "asc"), ("week_ending", "asc")],
    "national_weekly_kpis": [("week_ending", "asc")],
    "national_trend": [("week_ending", "asc")],
    "smoothed_trend": [("week_ending", "asc")],
    "peak_demand": [("calls_received", "desc"), ("week_ending", "asc")],
    "busiest_weeks": [("calls_received", "desc"), ("week_ending", "asc")],
    "provider_weekly_trend": [("contract_code", "asc"), ("week_ending", "asc"), ("contract_name", "asc")],
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_report_order(spark, data_root, name):
    rows = getattr(jobs, name)(spark, f"{data_root}/sf0.01").collect()
    assert rows and is_sorted(rows, ORDERS[name])


def test_formatted_table_keeps_detail_order(spark, data_root):
    detail = jobs.exception_detail(spark, f"{data_root}/sf0.01").collect()
    table = jobs.formatted_exception_table(spark, f"{data_root}/sf0.01").collect()
    assert [r["contract_name"] for r in detail] == [r["provider"] for r in table]
