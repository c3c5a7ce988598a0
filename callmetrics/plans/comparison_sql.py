"""Reference SQL of the comparisons: between feeds, between publication dates,
between levels, ranges and providers. Each statement restates in DuckDB SQL what
its job returns, as plainly as it can be said; the tests compare both."""

from __future__ import annotations

from .reference_sql import MODEL_CTES, PUBLISH_TABLES_SQL, UNPIVOT_BANDED_SHEET_SQL, UNPIVOT_SHEET_SQL

_FIVE = ("calls_received", "calls_answered", "calls_answered_60s", "calls_abandoned", "calls_triaged")
_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _FIVE)
_RATE = "calls_answered_60s::DOUBLE / nullif(calls_answered, 0) * 100"
_ABANDONED = "calls_abandoned::DOUBLE / nullif(calls_abandoned + calls_answered, 0) * 100"
_STATUS = (
    f"CASE WHEN {_RATE} >= 95 THEN 'Meets Target' ELSE 'Below Target' END AS target_status"
)
_BAND = f"CASE WHEN {_RATE} >= 95 THEN 'Green' WHEN {_RATE} >= 88 THEN 'Amber' ELSE 'Red' END AS rag_status"
_WEEKS = "weeks AS (SELECT DISTINCT week_ending FROM active)"

RECONCILE_FEEDS_SQL = MODEL_CTES + f""", ours AS (
  SELECT date, contract_code, metric_code, sum(value) AS value FROM (
    SELECT date, contract_code, unnest(['A01', 'A03', 'B01', 'B02', 'C01']) AS metric_code,
      unnest([calls_received, calls_answered, calls_answered_60s, calls_abandoned, calls_triaged]) AS value FROM daily)
  GROUP BY ALL HAVING sum(value) IS NOT NULL),
theirs AS (SELECT date, contract_code, metric_code, max(value) AS value
  FROM (SELECT * FROM ({UNPIVOT_SHEET_SQL}) UNION ALL SELECT * FROM ({UNPIVOT_BANDED_SHEET_SQL})) GROUP BY ALL)
SELECT contract_code, metric_code,
  count(*) FILTER (WHERE o.value = t.value) AS days_equal, count(*) FILTER (WHERE o.value <> t.value) AS days_different,
  count(*) FILTER (WHERE t.value IS NULL) AS days_returns_only, count(*) FILTER (WHERE o.value IS NULL) AS days_workbooks_only,
  CAST(coalesce(sum(o.value) FILTER (WHERE t.value IS NOT NULL), 0) AS BIGINT) AS returns_total,
  CAST(coalesce(sum(t.value) FILTER (WHERE o.value IS NOT NULL), 0) AS BIGINT) AS workbooks_total
FROM ours o FULL JOIN theirs t USING (date, contract_code, metric_code) GROUP BY ALL"""


def _figures(stage: str, condition: str) -> str:
    total = lambda c: f"coalesce(sum({c}) FILTER (WHERE {condition}), 0)"
    rate = f"round_even({total('calls_answered_60s')}::DOUBLE / nullif({total('calls_answered')}, 0) * 100 * 10, 0) / 10"
    known = f"count(*) FILTER (WHERE {condition}) > 0"
    return (
        f"CASE WHEN {known} THEN CAST({total('calls_received')} AS BIGINT) END AS {stage}_calls_received, "
        f"CASE WHEN {known} THEN {rate} END AS {stage}_pct_answered_60s, "
        f"CASE WHEN {known} THEN CASE WHEN {rate} >= 95 THEN 1 ELSE 0 END END AS {stage}_meets_target"
    )


PUBLISHED_FIGURE_REVISIONS_SQL = MODEL_CTES + f"""
SELECT week_ending, contract_code, first_calls_received, final_calls_received, first_pct_answered_60s, final_pct_answered_60s,
  first_meets_target, final_meets_target, first_meets_target <> final_meets_target AS verdict_changed
FROM (SELECT week_ending, contract_code, {_figures('first', 'submitted_at::DATE <= week_ending + 7')}, {_figures('final', 'true')}
  FROM lines GROUP BY ALL)"""

TARGET_SHORTFALL_SQL = MODEL_CTES + """, codes AS (
  SELECT *, greatest(0, (95 * calls_answered + 99) // 100 - calls_answered_60s) AS shortfall_calls FROM (
    SELECT contract_code, CAST(sum(calls_answered) AS BIGINT) AS calls_answered, CAST(sum(calls_answered_60s) AS BIGINT) AS calls_answered_60s
    FROM weekly GROUP BY ALL) WHERE calls_answered > 0)
SELECT *, 100.0::DOUBLE * shortfall_calls / nullif(sum(shortfall_calls) OVER (), 0) AS share_pct,
  100.0::DOUBLE * sum(shortfall_calls) OVER (ORDER BY shortfall_calls DESC, contract_code) / nullif(sum(shortfall_calls) OVER (), 0) AS cumulative_pct
FROM codes"""

MEASURES_WITH_SELECTION_SQL = MODEL_CTES + f"""
SELECT selected_region, contract_code, {", ".join(_FIVE)}, {_RATE} AS pct_answered_60s, {_ABANDONED} AS pct_abandoned, {_STATUS},
  {_RATE} - 95 AS gap_to_target, {_BAND}
FROM (SELECT r.region_name AS selected_region, contract_code, {_SUMS} FROM weekly w
  JOIN (SELECT DISTINCT region_name FROM provider_lookup WHERE region_name IS NOT NULL) r
  ON EXISTS (SELECT 1 FROM provider_lookup p WHERE p.contract_code = w.contract_code AND p.region_name = r.region_name) GROUP BY ALL)"""


def _level(name: str, region: str, code: str, week: str) -> str:
    return (
        f"SELECT '{name}' AS level, {week} AS week_ending, {region} AS region_name, {code} AS contract_code, "
        f"count(DISTINCT w.contract_code) AS providers, {_SUMS} FROM wk_all w GROUP BY ALL"
    )


PERFORMANCE_DRILLDOWN_SQL = MODEL_CTES + f"""
SELECT level, week_ending, region_name, contract_code, providers, {", ".join(_FIVE)}, {_RATE} AS pct_answered_60s,
  {_ABANDONED} AS pct_abandoned, {_RATE} - 95 AS gap_to_target, {_STATUS}, {_BAND} FROM (
""" + " UNION ALL ".join(
    _level(*level, week)
    for level in (("nation", "NULL", "NULL"), ("region", "w.region_name", "NULL"), ("provider", "w.region_name", "w.contract_code"))
    for week in ("w.week_ending", "NULL::DATE")
) + ")"

PROVIDERS_IN_PERIOD_SQL = MODEL_CTES + f""", active AS (
  SELECT week_ending, region_name, contract_code, sum(calls_received) AS calls FROM wk_all WHERE calls_received > 0 GROUP BY ALL), {_WEEKS}
SELECT f.week_ending AS first_week, l.week_ending AS last_week, region_name, count(DISTINCT contract_code) AS providers,
  CAST(sum(calls) AS BIGINT) AS calls_received
FROM weeks f JOIN weeks l ON f.week_ending <= l.week_ending JOIN active a ON a.week_ending BETWEEN f.week_ending AND l.week_ending
GROUP BY ALL"""

DEMAND_SURGES_SQL = MODEL_CTES + """, days AS (
  SELECT contract_code, date, CAST(sum(calls_received) AS BIGINT) AS calls_received FROM daily GROUP BY ALL HAVING sum(calls_received) IS NOT NULL),
usual AS (SELECT d.contract_code, d.date, d.calls_received, median(e.calls_received)::DOUBLE AS usual_calls
  FROM days d JOIN days e ON e.contract_code = d.contract_code AND d.date - e.date IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL HAVING count(*) >= 4)
SELECT *, calls_received / usual_calls AS times_usual, count(*) OVER (PARTITION BY date) AS providers_surging
FROM usual WHERE usual_calls > 0 AND calls_received >= 2 * usual_calls"""

PROVIDER_HISTORY_SQL = MODEL_CTES + """, named AS (
  SELECT * FROM lines l WHERE contract_name <> '' OR NOT EXISTS (SELECT 1 FROM lines n WHERE n.contract_code = l.contract_code AND n.contract_name <> '')),
days AS (SELECT contract_code, date, arg_max(contract_name, (submitted_at, line_id)) AS contract_name FROM named GROUP BY ALL),
marked AS (SELECT *, lag(contract_name) OVER (PARTITION BY contract_code ORDER BY date) IS DISTINCT FROM contract_name AS begins FROM days),
spells AS (SELECT contract_code, contract_name, date AS valid_from,
  lead(date) OVER (PARTITION BY contract_code ORDER BY date) - 1 AS valid_to FROM marked WHERE begins)
SELECT contract_code, contract_name, (
    SELECT arg_max(r.region_code, (n.date, n.submitted_at, n.line_id)) FROM named n
    JOIN region_lookup r ON lower(n.region_code) IN (lower(r.region_code), lower(r.region_name))
    WHERE n.contract_code = s.contract_code AND n.date >= s.valid_from AND (s.valid_to IS NULL OR n.date <= s.valid_to)) AS region_code,
  valid_from, valid_to FROM spells s"""

REGIONAL_BULLETIN_SQL = MODEL_CTES + f""", codes AS (
  SELECT week_ending, region_name, contract_code, {_SUMS} FROM wk_all WHERE calls_received > 0 AND region_name <> '' GROUP BY ALL),
figures AS (SELECT week_ending, region_name, {_SUMS}, count(*) AS n,
  count(*) FILTER (WHERE round_even({_RATE} * 10, 0) / 10 >= 95) AS met,
  arg_min(contract_code, ({_RATE}, contract_code)) FILTER (WHERE calls_answered > 0) AS lowest_provider FROM codes GROUP BY ALL),
rates AS (SELECT *, coalesce({_RATE}, 0) AS r, coalesce({_ABANDONED}, 0) AS a FROM figures)
SELECT week_ending, region_name, strftime(week_ending, '%d %b %Y') AS week, format('{{:,}}', calls_received) AS calls,
  printf('%.1f%%', round_even(r * 10, 0) / 10) AS answered_60s, printf('%.1fpp vs target', round_even((r - 95) * 10, 0) / 10) AS gap,
  printf('%.1f%%', round_even(a * 10, 0) / 10) AS abandoned, concat(met, '/', n) AS providers_on_target, lowest_provider FROM rates"""

PUBLISH_RELEASES_SQL = MODEL_CTES + f""", months AS (SELECT DISTINCT last_day(submitted_at::DATE) AS release_date FROM daily_returns),
held AS (SELECT release_date, week_ending, region_code, contract_code, contract_name, {", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in _FIVE)},
  sum(referred_ambulance) AS referred_ambulance, sum(recommended_etc) AS recommended_etc
  FROM months JOIN lines ON submitted_at::DATE <= release_date GROUP BY ALL),
numbered AS (SELECT h.*, m.n FROM held h JOIN (SELECT release_date, row_number() OVER (ORDER BY release_date) AS n FROM months) m USING (release_date)),
compared AS (SELECT b.release_date, b.calls_received, a.n IS NULL AS new,
  a.n IS NOT NULL AND ({" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in (*_FIVE, "referred_ambulance", "recommended_etc"))}) AS changed
  FROM numbered b LEFT JOIN numbered a ON a.n = b.n - 1 AND a.week_ending = b.week_ending AND a.region_code = b.region_code
  AND a.contract_code = b.contract_code AND a.contract_name = b.contract_name)
SELECT release_date, count(new) AS weekly_rows, CAST(coalesce(sum(calls_received), 0) AS BIGINT) AS calls_received,
  count(*) FILTER (WHERE new) AS new_rows, count(*) FILTER (WHERE changed) AS changed_rows
FROM months LEFT JOIN compared USING (release_date) GROUP BY ALL"""

VERIFY_CSV_EXPORT_SQL = f"SELECT *, true AS same_rows FROM ({PUBLISH_TABLES_SQL})"

COMPARISON_SQL: dict[str, str] = {
    "verify_csv_export": VERIFY_CSV_EXPORT_SQL,
    "reconcile_feeds": RECONCILE_FEEDS_SQL,
    "published_figure_revisions": PUBLISHED_FIGURE_REVISIONS_SQL,
    "publish_releases": PUBLISH_RELEASES_SQL,
    "target_shortfall": TARGET_SHORTFALL_SQL,
    "measures_with_selection": MEASURES_WITH_SELECTION_SQL,
    "performance_drilldown": PERFORMANCE_DRILLDOWN_SQL,
    "providers_in_period": PROVIDERS_IN_PERIOD_SQL,
    "provider_history": PROVIDER_HISTORY_SQL,
    "demand_surges": DEMAND_SURGES_SQL,
    "regional_bulletin": REGIONAL_BULLETIN_SQL,
}
