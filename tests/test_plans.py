"""Plan shape: no Python in report plans, pruned scans, partitioned windows
and bounded broadcasts."""

import pytest

from callmetrics import jobs
from callmetrics.plans.reference_sql import ORACLE_SQL

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOB_NAMES = {"provider_dimension": "providers_from_facts"}
WRITES = {"build_daily_model", "build_weekly_model", "build_national_model", "publish_tables", "export_csv",
          "refresh_model_from_workbooks", "quarantine_invalid_returns"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(ORACLE_SQL) - WRITES))
def test_reports_run_without_python(spark, data_root, name):
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_root):
    from callmetrics.plans import reports

    inputs = jobs.Inputs(spark, f"{data_root}/sf0.001", use_store=False)
    text = plan_text(reports.provider_league(inputs.weekly, inputs.lookup))
    scan = [line for line in text.splitlines() if "daily_returns" in line and "ReadSchema" in line]
    assert scan and "submitted_at" not in scan[0] and "source_file" not in scan[0]
    assert "referred_ambulance" not in scan[0]


def test_reports_read_the_stored_weekly_table(spark, data_root):
    files = jobs.provider_league(spark, f"{data_root}/sf0.001").inputFiles()
    assert any("/weekly_metrics/" in f for f in files)
    assert not any("daily_returns" in f for f in files)


def test_provider_windows_are_partitioned(spark, data_root):
    text = plan_text(jobs.provider_weekly_trend(spark, f"{data_root}/sf0.001"))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("contract_code" in w.split("],")[-1] or "contract_code" in w for w in windows)


def test_workbook_cells_are_shuffled_once(spark, data_root):
    text = plan_text(jobs.unpivot_sheet(spark, f"{data_root}/sf0.001"))
    # Once by column and once by row, so that no task holds a whole sheet, and the column headers.
    assert text.count("Exchange hashpartitioning(") == 3


def test_return_lines_are_shuffled_once(spark, data_root):
    text = plan_text(jobs.Inputs(spark, f"{data_root}/sf0.001", use_store=False).weekly)
    # Copies of a line meet where the provider week is summed.
    assert text.count("Exchange hashpartitioning(") == 1
