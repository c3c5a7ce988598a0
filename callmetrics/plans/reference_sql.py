"""Reference SQL: what each report returns, stated independently in DuckDB SQL
over the input tables (``daily_returns``, ``provider_lookup``,
``region_lookup``, ``sheet_cells``) registered as views under their names.

The tests run each statement and compare its rows with the Spark job's.
Every statement is self-contained: it restates the cleaning and the model
as common table expressions, then the report. Rounding is written the way
the library defines it: half to even as ``round_even`` of the floating
point rate times ten, half away from zero in exact integer arithmetic.
"""

from __future__ import annotations

_COUNTS5 = ["calls_received", "calls_answered", "calls_answered_60s", "calls_abandoned", "calls_triaged"]
_OUTCOMES = ["referred_ambulance", "recommended_etc"]
_COUNTS7 = _COUNTS5 + _OUTCOMES


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _pct_even(n: str, d: str) -> str:
    """Half-to-even 1 dp of n / d * 100 in floating point; null on d = 0."""
    return f"(round_even((({n})::DOUBLE / nullif({d}, 0)) * 100::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE)"


def _q_up(n: str, d: str) -> str:
    """Exact n / d rounded half away from zero (n may be negative, d > 0)."""
    return f"(sign({n}) * ((2 * abs({n}) + ({d})) // (2 * ({d}))))"


def _pct_up(n: str, d: str, places: int = 1) -> str:
    s = 10**places
    return f"(({_q_up(f'(({n}) * {100 * s})', f'nullif({d}, 0)')})::DOUBLE / {s}::DOUBLE)"


def _pct_raw(n: str, d: str) -> str:
    return f"((({n})::DOUBLE / nullif({d}, 0)) * 100::DOUBLE)"


_LINES = (
    "dedup AS (SELECT * FROM daily_returns QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY submitted_at) = 1),\n"
    "cleaned AS (SELECT line_id, date, submitted_at, source_file,\n"
    "  date + CAST(7 - isodow(date) AS INTEGER) AS week_ending,\n"
    + ",\n".join(f"  coalesce({_trim(c)}, '') AS {c}" for c in ["region_code", "contract_code", "contract_name"])
    + ",\n"
    + ",\n".join(f"  CASE WHEN {c} >= 0 THEN {c} END AS {c}" for c in _COUNTS7)
    + "\n  FROM dedup),\n"
    "lines AS (SELECT * FROM cleaned WHERE contract_code <> '')"
)


def _kpi_select(src: str) -> str:
    return (
        f"SELECT *, CASE WHEN pct_answered_60s >= 95 THEN 1 ELSE 0 END AS meets_60s_target FROM ("
        f"SELECT *, {_pct_even('calls_answered_60s', 'calls_answered')} AS pct_answered_60s, "
        f"{_pct_even('calls_abandoned', 'calls_abandoned + calls_answered')} AS pct_abandoned FROM {src})"
    )


def _sums(zero: list[str], null: list[str]) -> str:
    return ", ".join(
        [f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in zero]
        + [f"CAST(sum({c}) AS BIGINT) AS {c}" for c in null]
    )


_MODEL = (
    "WITH " + _LINES + ",\n"
    "daily_counts AS (SELECT date, region_code, contract_code, contract_name, " + _sums([], _COUNTS7)
    + " FROM lines GROUP BY ALL),\n"
    "daily AS (" + _kpi_select("(SELECT *, date + CAST(7 - isodow(date) AS INTEGER) AS week_ending FROM daily_counts)") + "),\n"
    "weekly_counts AS (SELECT week_ending, region_code, contract_code, contract_name, " + _sums(_COUNTS5, _OUTCOMES)
    + " FROM lines GROUP BY ALL),\n"
    "weekly AS (" + _kpi_select("weekly_counts") + "),\n"
    "national_counts AS (SELECT week_ending, " + _sums(_COUNTS5, _OUTCOMES) + " FROM lines GROUP BY ALL),\n"
    "national AS (" + _kpi_select("national_counts") + "),\n"
    "paired AS (SELECT w.*, p.region_name FROM weekly w LEFT JOIN provider_lookup p ON w.contract_code = p.contract_code),\n"
    "lookup_last AS (SELECT contract_code, region_name FROM (SELECT *, row_number() OVER () AS pos FROM provider_lookup) "
    "QUALIFY row_number() OVER (PARTITION BY contract_code ORDER BY pos DESC) = 1),\n"
    "wk_all AS (SELECT w.*, l.region_name, "
    + _pct_even("calls_answered_60s", "calls_answered") + " AS pct_60s, "
    + _pct_even("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned_r "
    "FROM weekly w LEFT JOIN lookup_last l ON w.contract_code = l.contract_code),\n"
    "wk AS (SELECT * FROM wk_all WHERE calls_received > 0 AND region_name IS NOT NULL),\n"
    "nat AS (SELECT * FROM national WHERE calls_received > 0)\n"
)

# The cleaning and model as common table expressions, for statements
# composed elsewhere.
MODEL_CTES = _MODEL

_WEEKLY_COLS = "week_ending, region_code, contract_code, contract_name, " + ", ".join(_COUNTS7) + ", pct_answered_60s, pct_abandoned, meets_60s_target"
_NATIONAL_COLS = "week_ending, " + ", ".join(_COUNTS7) + ", pct_answered_60s, pct_abandoned, meets_60s_target"

BUILD_DAILY_MODEL_SQL = _MODEL + (
    "SELECT date, region_code, contract_code, contract_name, " + ", ".join(_COUNTS7)
    + ", week_ending, pct_answered_60s, pct_abandoned, meets_60s_target FROM daily"
)
BUILD_WEEKLY_MODEL_SQL = _MODEL + f"SELECT {_WEEKLY_COLS} FROM weekly"
BUILD_NATIONAL_MODEL_SQL = _MODEL + f"SELECT {_NATIONAL_COLS} FROM national"

NATIONAL_WEEKLY_KPIS_SQL = _MODEL + (
    "SELECT week_ending, " + ", ".join(_COUNTS7) + ", "
    + _pct_up("calls_answered_60s", "calls_answered") + " AS pct_answered_60s, "
    + _pct_up("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned, "
    + _pct_up("referred_ambulance", "calls_triaged") + " AS pct_referred_ambulance, "
    + _pct_up("recommended_etc", "calls_triaged") + " AS pct_recommended_etc, "
    "calls_received - lag(calls_received) OVER (ORDER BY week_ending) AS wow_calls_change, "
    "CASE WHEN calls_answered > 0 AND calls_answered_60s * 100 >= 95 * calls_answered THEN 'Meets Target' ELSE 'Below Target' END AS target_status "
    "FROM national ORDER BY week_ending"
)

PERIOD_SUMMARY_SQL = _MODEL + (
    "SELECT period_start, period_end, weeks_in_period, total_calls_received, total_calls_answered, total_abandoned, "
    "(" + _q_up("t60", "nullif(n60, 0)") + ")::DOUBLE / 10 AS avg_pct_answered_60s, "
    "(" + _q_up("tab", "nullif(nab, 0)") + ")::DOUBLE / 10 AS avg_pct_abandoned, "
    "weeks_meeting_target, total_weeks, " + _pct_up("weeks_meeting_target", "total_weeks", 0) + " AS pct_weeks_meeting_target "
    "FROM (SELECT min(week_ending) AS period_start, max(week_ending) AS period_end, "
    "CAST(count(DISTINCT week_ending) AS BIGINT) AS weeks_in_period, "
    "CAST(sum(calls_received) AS BIGINT) AS total_calls_received, CAST(sum(calls_answered) AS BIGINT) AS total_calls_answered, "
    "CAST(sum(calls_abandoned) AS BIGINT) AS total_abandoned, "
    "CAST(sum(CAST(round(pct_answered_60s * 10) AS BIGINT)) AS BIGINT) AS t60, count(pct_answered_60s) AS n60, "
    "CAST(sum(CAST(round(pct_abandoned * 10) AS BIGINT)) AS BIGINT) AS tab, count(pct_abandoned) AS nab, "
    "CAST(count(*) FILTER (WHERE meets_60s_target = 1) AS BIGINT) AS weeks_meeting_target, CAST(count(*) AS BIGINT) AS total_weeks "
    "FROM national)"
)

NATIONAL_TREND_SQL = _MODEL + (
    "SELECT week_ending, calls_received, calls_answered_60s, pct_answered_60s, pct_abandoned, "
    "(" + _q_up("(calls_received - prev) * 1000", "nullif(prev, 0)") + ")::DOUBLE / 10 AS wow_demand_change_pct, "
    "(" + _q_up("s4", "c4") + ")::DOUBLE AS rolling_4wk_avg_calls, "
    "(" + _q_up("t4", "nullif(n4, 0)") + ")::DOUBLE / 10 AS rolling_4wk_avg_60s, meets_60s_target "
    "FROM (SELECT *, lag(calls_received) OVER (ORDER BY week_ending) AS prev, "
    "sum(calls_received) OVER w AS s4, count(*) OVER w AS c4, "
    "sum(CAST(round(pct_answered_60s * 10) AS BIGINT)) OVER w AS t4, count(pct_answered_60s) OVER w AS n4 "
    "FROM national WINDOW w AS (ORDER BY week_ending ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)) ORDER BY week_ending"
)

PEAK_DEMAND_SQL = _MODEL + (
    "SELECT week_ending, calls_received, pct_answered_60s, pct_abandoned, "
    "CAST(rank() OVER (ORDER BY calls_received DESC) AS INTEGER) AS demand_rank FROM national "
    "ORDER BY calls_received DESC, week_ending LIMIT 5"
)

LATEST_WEEK_KPIS_SQL = _MODEL + (
    "SELECT week_ending AS latest_week, calls_received, calls_answered, pct_answered_60s, pct_abandoned, "
    "CASE WHEN meets_60s_target = 1 THEN 'Meets Target' ELSE 'Below Target' END AS target_status "
    "FROM national ORDER BY week_ending DESC LIMIT 1"
)

_LEAGUE_BODY = (
    "SELECT region_name, contract_code, contract_name, total_calls_received, total_calls_answered, total_answered_60s, "
    + _pct_up("total_answered_60s", "total_calls_answered") + " AS pct_answered_60s, "
    + _pct_up("total_abandoned", "total_abandoned + total_calls_answered") + " AS pct_abandoned, "
    "weeks_reported, weeks_meeting_target, "
    "CASE WHEN total_calls_answered > 0 AND total_answered_60s * 100 >= 95 * total_calls_answered THEN 'Green' "
    "WHEN total_calls_answered > 0 AND total_answered_60s * 100 >= 90 * total_calls_answered THEN 'Amber' ELSE 'Red' END AS rag_status "
    "FROM (SELECT contract_code, contract_name, region_name, CAST(sum(calls_received) AS BIGINT) AS total_calls_received, "
    "CAST(sum(calls_answered) AS BIGINT) AS total_calls_answered, CAST(sum(calls_answered_60s) AS BIGINT) AS total_answered_60s, "
    "CAST(sum(calls_abandoned) AS BIGINT) AS total_abandoned, CAST(count(DISTINCT week_ending) AS BIGINT) AS weeks_reported, "
    "CAST(count(*) FILTER (WHERE meets_60s_target = 1) AS BIGINT) AS weeks_meeting_target "
    "FROM paired GROUP BY ALL) ORDER BY pct_answered_60s DESC NULLS LAST, contract_code"
)
PROVIDER_LEAGUE_SQL = _MODEL + _LEAGUE_BODY

PROVIDER_WEEKLY_TREND_SQL = _MODEL + (
    "SELECT week_ending, contract_code, contract_name, region_name, calls_received, calls_answered, calls_answered_60s, "
    "calls_abandoned, pct_answered_60s, pct_abandoned, meets_60s_target, "
    "round(avg(" + _pct_raw("calls_answered_60s", "calls_answered") + ") OVER (PARTITION BY contract_code "
    "ORDER BY week_ending, contract_name, region_code, region_name NULLS FIRST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) * 10) / 10 "
    "AS rolling_4wk_pct_60s FROM paired ORDER BY contract_code, week_ending, contract_name, region_code, region_name NULLS FIRST"
)

REGIONAL_WEEKLY_SQL = _MODEL + (
    "SELECT week_ending, region_name, region_code, calls_received, calls_answered, calls_answered_60s, calls_abandoned, "
    + _pct_up("calls_answered_60s", "calls_answered") + " AS pct_answered_60s, "
    + _pct_up("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned "
    "FROM (SELECT week_ending, region_name, region_code, CAST(sum(calls_received) AS BIGINT) AS calls_received, "
    "CAST(sum(calls_answered) AS BIGINT) AS calls_answered, CAST(sum(calls_answered_60s) AS BIGINT) AS calls_answered_60s, "
    "CAST(sum(calls_abandoned) AS BIGINT) AS calls_abandoned FROM paired GROUP BY ALL) "
    "ORDER BY week_ending, region_name NULLS FIRST, region_code"
)

REGION_COMPARISON_SQL = _MODEL + (
    "SELECT region_name, n_providers, total_calls, " + _pct_up("a60", "ans") + " AS pct_answered_60s, "
    + _pct_up("ab", "ab + ans") + " AS pct_abandoned FROM (SELECT region_name, "
    "CAST(count(DISTINCT contract_code) AS BIGINT) AS n_providers, CAST(sum(calls_received) AS BIGINT) AS total_calls, "
    "sum(calls_answered) AS ans, sum(calls_answered_60s) AS a60, sum(calls_abandoned) AS ab FROM paired GROUP BY ALL) "
    "ORDER BY pct_answered_60s DESC NULLS LAST, region_name NULLS FIRST"
)

DISPOSITION_RATES_SQL = _MODEL + (
    "SELECT contract_name, region_code, total_triaged, referred_ambulance, recommended_etc, "
    + _pct_up("referred_ambulance", "total_triaged") + " AS pct_ambulance, "
    + _pct_up("recommended_etc", "total_triaged") + " AS pct_etc FROM (SELECT contract_code, contract_name, region_code, "
    "CAST(sum(calls_triaged) AS BIGINT) AS total_triaged, CAST(sum(referred_ambulance) AS BIGINT) AS referred_ambulance, "
    "CAST(sum(recommended_etc) AS BIGINT) AS recommended_etc FROM weekly GROUP BY ALL HAVING sum(calls_triaged) > 0) "
    "ORDER BY pct_ambulance DESC NULLS LAST, contract_code"
)

PROVIDER_RAG_SQL = _MODEL + (
    "SELECT contract_code, contract_name, region_code, " + _pct_up("a60", "ans") + " AS overall_pct_60s, "
    "CASE WHEN ans > 0 AND a60 * 100 >= 95 * ans THEN 'Green' WHEN ans > 0 AND a60 * 100 >= 88 * ans THEN 'Amber' ELSE 'Red' END AS rag_60s, "
    "CASE WHEN ab + ans > 0 AND ab * 100 <= 5 * (ab + ans) THEN 'Green' WHEN ab + ans > 0 AND ab * 100 <= 8 * (ab + ans) THEN 'Amber' ELSE 'Red' END AS rag_abandoned "
    "FROM (SELECT contract_code, contract_name, region_code, sum(calls_answered) AS ans, sum(calls_answered_60s) AS a60, "
    "sum(calls_abandoned) AS ab FROM weekly GROUP BY ALL)"
)

_BREACH = "calls_answered > 0 AND calls_answered_60s * 100 < 95 * calls_answered"
_ABANDON = "calls_answered > 0 AND calls_abandoned * 100 > 5 * (calls_abandoned + calls_answered)"

EXCEPTION_WEEKS_SQL = _MODEL + (
    "SELECT week_ending, region_name, contract_code, contract_name, calls_received, calls_answered, calls_answered_60s, "
    + _pct_up("calls_answered_60s", "calls_answered") + " AS pct_answered_60s, "
    "(" + _q_up("calls_answered_60s * 1000 - 950 * calls_answered", "calls_answered") + ")::DOUBLE / 10 AS gap_to_target "
    f"FROM paired WHERE {_BREACH} ORDER BY gap_to_target, contract_code, week_ending"
)

PERSISTENT_EXCEPTIONS_SQL = _MODEL + (
    "SELECT region_name, contract_code, contract_name, total_weeks, exception_weeks, "
    + _pct_up("exception_weeks", "total_weeks", 0) + " AS pct_weeks_below_target FROM (SELECT contract_code, contract_name, region_name, "
    f"CAST(count(*) AS BIGINT) AS total_weeks, CAST(count(*) FILTER (WHERE {_BREACH}) AS BIGINT) AS exception_weeks "
    "FROM paired WHERE calls_answered > 0 GROUP BY ALL) ORDER BY pct_weeks_below_target DESC, exception_weeks DESC, contract_code"
)

ABANDONMENT_EXCEPTIONS_SQL = _MODEL + (
    "SELECT week_ending, region_name, contract_code, contract_name, calls_received, calls_abandoned, "
    + _pct_up("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned "
    f"FROM paired WHERE {_ABANDON} ORDER BY pct_abandoned DESC, contract_code, week_ending"
)

EXCEPTION_COUNT_SQL = _MODEL + (
    "SELECT contract_code, CAST(count(*) FILTER (WHERE pct_answered_60s < 95) AS BIGINT) AS exception_weeks, "
    "CAST(count(*) AS BIGINT) AS weekly_rows FROM weekly GROUP BY contract_code"
)

EXCEPTION_GAPS_SQL = _MODEL + (
    "SELECT week_ending, contract_code, contract_name, region_code, calls_received, "
    + _pct_raw("calls_answered_60s", "calls_answered") + " AS pct_answered_60s_raw, "
    + _pct_raw("calls_answered_60s", "calls_answered") + " - 95 AS gap_to_target "
    "FROM weekly WHERE pct_answered_60s < 95 ORDER BY gap_to_target, contract_code, week_ending"
)

DISPOSITION_BREAKDOWN_SQL = _MODEL + (
    "SELECT contract_code, contract_name, series, value FROM (SELECT contract_code, contract_name, "
    "CAST(coalesce(sum(calls_triaged), 0) AS BIGINT) AS calls_triaged, CAST(sum(referred_ambulance) AS BIGINT) AS referred_ambulance, "
    "CAST(sum(recommended_etc) AS BIGINT) AS recommended_etc FROM weekly GROUP BY ALL) "
    "UNPIVOT INCLUDE NULLS (value FOR series IN (calls_triaged, referred_ambulance, recommended_etc))"
)

PROVIDER_SCORECARD_SQL = _MODEL + (
    "SELECT contract_code, CAST(count(*) AS BIGINT) AS weeks, CAST(sum(rec) AS BIGINT) AS calls_received, "
    + _pct_up("sum(a60)", "sum(ans)") + " AS pct_answered_60s, CAST(sum(exc) AS BIGINT) AS exception_weeks, "
    "CAST(sum(brc) AS BIGINT) AS abandon_breach_weeks, "
    "CASE WHEN count(*) >= 2 THEN regr_slope(rec::DOUBLE, (week_ending - DATE '2024-01-07')::DOUBLE / 7) END AS demand_slope, "
    "max(week_ending) AS latest_week FROM (SELECT contract_code, week_ending, sum(calls_received) AS rec, "
    "sum(calls_answered) AS ans, sum(calls_answered_60s) AS a60, "
    f"count(*) FILTER (WHERE {_BREACH}) AS exc, count(*) FILTER (WHERE {_ABANDON}) AS brc "
    "FROM weekly GROUP BY ALL) GROUP BY contract_code"
)

LINEAR_TREND_SQL = _MODEL + (
    "SELECT week_ending, calls_received, slope, intercept, intercept + slope * x AS fitted FROM "
    "(SELECT week_ending, calls_received, (week_ending - DATE '2024-01-07')::DOUBLE / 7 AS x FROM national) "
    "CROSS JOIN (SELECT CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope, "
    "CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept FROM "
    "(SELECT calls_received::DOUBLE AS y, (week_ending - DATE '2024-01-07')::DOUBLE / 7 AS x FROM national)) ORDER BY week_ending"
)

# --- dashboard ---

REPORTING_SLICE_SQL = _MODEL + (
    "SELECT week_ending, region_code, contract_code, contract_name, region_name, calls_received, calls_answered, "
    "calls_answered_60s, calls_abandoned, calls_triaged, pct_60s, pct_abandoned_r AS pct_abandoned, "
    "coalesce(pct_60s >= 95, false) AS meets_target FROM wk "
    "WHERE week_ending BETWEEN DATE '2025-01-05' AND DATE '2025-12-28'"
)

HEADLINE_KPIS_SQL = _MODEL + (
    "SELECT tr AS total_calls_received, ta AS total_calls_answered, t60 AS total_answered_60s, tab AS total_abandoned, "
    "coalesce(t60::DOUBLE / nullif(ta, 0) * 100, 0) AS pct_answered_60s, "
    "coalesce(tab::DOUBLE / nullif(tab + ta, 0) * 100, 0) AS pct_abandoned, "
    "coalesce(t60::DOUBLE / nullif(ta, 0) * 100, 0) - 95 AS gap_to_target, weeks_meeting_target, weeks FROM ("
    "SELECT CAST(coalesce(sum(calls_received), 0) AS BIGINT) AS tr, CAST(coalesce(sum(calls_answered), 0) AS BIGINT) AS ta, "
    "CAST(coalesce(sum(calls_answered_60s), 0) AS BIGINT) AS t60, CAST(coalesce(sum(calls_abandoned), 0) AS BIGINT) AS tab, "
    "CAST(count(*) FILTER (WHERE " + _pct_even("calls_answered_60s", "calls_answered") + " >= 95) AS BIGINT) AS weeks_meeting_target, "
    "CAST(count(*) AS BIGINT) AS weeks FROM nat)"
)

PROVIDER_SUMMARY_SQL = _MODEL + (
    "SELECT *, CASE WHEN pct_60s >= 95 THEN 'Green' WHEN pct_60s >= 88 THEN 'Amber' ELSE 'Red' END AS rag FROM ("
    "SELECT contract_code, contract_name, region_name, total_calls, calls_answered, calls_answered_60s, calls_abandoned, weeks, "
    + _pct_even("calls_answered_60s", "calls_answered") + " AS pct_60s, "
    + _pct_even("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned FROM ("
    "SELECT contract_code, contract_name, region_name, CAST(sum(calls_received) AS BIGINT) AS total_calls, "
    "CAST(sum(calls_answered) AS BIGINT) AS calls_answered, CAST(sum(calls_answered_60s) AS BIGINT) AS calls_answered_60s, "
    "CAST(sum(calls_abandoned) AS BIGINT) AS calls_abandoned, CAST(count(DISTINCT week_ending) AS BIGINT) AS weeks "
    "FROM wk GROUP BY ALL)) ORDER BY pct_60s DESC NULLS LAST, contract_code"
)

REGION_SUMMARY_SQL = _MODEL + (
    "SELECT *, " + _pct_even("calls_answered_60s", "calls_answered") + " AS pct_60s FROM ("
    "SELECT region_name, CAST(sum(calls_answered) AS BIGINT) AS calls_answered, CAST(sum(calls_answered_60s) AS BIGINT) AS calls_answered_60s, "
    "CAST(sum(calls_received) AS BIGINT) AS calls_received, CAST(sum(calls_abandoned) AS BIGINT) AS calls_abandoned, "
    "CAST(count(DISTINCT contract_code) AS BIGINT) AS providers FROM wk GROUP BY ALL) ORDER BY pct_60s DESC NULLS LAST, region_name"
)

_EXC_GROUPS = (
    "SELECT contract_code, contract_name, region_name, CAST(count(DISTINCT week_ending) AS BIGINT) AS total_weeks, "
    "CAST(count(*) FILTER (WHERE pct_60s < 95) AS BIGINT) AS exception_weeks, min(pct_60s) AS worst_pct, avg(pct_60s) AS avg_pct, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM wk WHERE calls_answered > 0 GROUP BY ALL"
)


def _q_even(n: str, d: str) -> str:
    """Exact n / d (n >= 0, d > 0) rounded half to even."""
    return (
        f"(CASE WHEN 2 * (({n}) % ({d})) > ({d}) OR (2 * (({n}) % ({d})) = ({d}) AND (({n}) // ({d})) % 2 = 1) "
        f"THEN ({n}) // ({d}) + 1 ELSE ({n}) // ({d}) END)"
    )


EXCEPTION_PROFILE_SQL = _MODEL + (
    "SELECT contract_code, contract_name, region_name, total_weeks, exception_weeks, worst_pct, avg_pct, "
    "(" + _q_even("exception_weeks * 100", "nullif(total_weeks, 0)") + ")::DOUBLE AS pct_exception, "
    "exception_weeks = max(exception_weeks) OVER () AS is_max FROM (" + _EXC_GROUPS + ") "
    "ORDER BY exception_weeks DESC, contract_code"
)

EXCEPTION_KPIS_SQL = _MODEL + (
    "SELECT CAST(coalesce(sum(exception_weeks), 0) AS BIGINT) AS exception_provider_weeks, "
    "CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS provider_weeks, "
    "(" + _q_even("sum(exception_weeks) * 100", "nullif(sum(n_rows), 0)") + ")::DOUBLE AS share_below_pct, "
    "CAST(count(*) FILTER (WHERE " + _q_even("exception_weeks * 100", "nullif(total_weeks, 0)") + " = 100) AS BIGINT) AS providers_always_below, "
    "min(worst_pct) AS lowest_pct, "
    "arg_min(contract_name, (-exception_weeks, contract_code, contract_name)) AS worst_provider FROM (" + _EXC_GROUPS + ")"
)

EXCEPTION_DETAIL_SQL = _MODEL + (
    "SELECT week_ending, contract_code, contract_name, region_name, calls_received, pct_60s, pct_abandoned_r AS pct_abandoned, "
    "CASE WHEN pct_60s >= 88 THEN 'Amber' ELSE 'Red' END AS band FROM wk WHERE calls_answered > 0 AND pct_60s < 95 "
    "ORDER BY pct_60s, contract_code, week_ending"
)

FORMATTED_EXCEPTION_TABLE_SQL = _MODEL + (
    "SELECT strftime(week_ending, '%d %b %Y') AS week_label, contract_name AS provider, coalesce(region_name, '—') AS region, "
    "format('{:,}', calls_received) AS calls_label, "
    "CASE WHEN pct_60s IS NULL THEN '—' ELSE printf('%.1f%%', pct_60s) END AS pct_60s_label, "
    "CASE WHEN pct_abandoned_r IS NULL THEN '—' ELSE printf('%.1f%%', pct_abandoned_r) END AS pct_abandoned_label "
    "FROM wk WHERE calls_answered > 0 AND pct_60s < 95 ORDER BY pct_60s, contract_code, week_ending"
)

HIGH_ABANDONMENT_SQL = _MODEL + (
    "SELECT week_ending, contract_code, contract_name, region_name, calls_received, calls_abandoned, pct_abandoned_r AS pct_abandoned "
    "FROM wk WHERE calls_answered > 0 AND pct_abandoned_r > 5 ORDER BY pct_abandoned DESC, contract_code, week_ending"
)

SMOOTHED_TREND_SQL = _MODEL + (
    "SELECT week_ending, calls_received, pct_answered_60s, "
    "(" + _q_even("t4", "nullif(n4, 0)") + ")::DOUBLE / 10 AS rolling_4wk_pct_60s, "
    "(" + _q_even("s4", "c4") + ")::DOUBLE AS rolling_4wk_calls, "
    "(calls_received - prev)::DOUBLE / nullif(prev, 0) * 100 AS wow_change_pct FROM ("
    "SELECT *, lag(calls_received) OVER (ORDER BY week_ending) AS prev, sum(calls_received) OVER w AS s4, count(*) OVER w AS c4, "
    "sum(CAST(round(pct_answered_60s * 10) AS BIGINT)) OVER w AS t4, count(pct_answered_60s) OVER w AS n4 FROM ("
    "SELECT week_ending, calls_received, " + _pct_even("calls_answered_60s", "calls_answered") + " AS pct_answered_60s FROM nat) "
    "WINDOW w AS (ORDER BY week_ending ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)) ORDER BY week_ending"
)

COMPARE_PROVIDERS_SQL = _MODEL + (
    "SELECT week_ending, contract_code, contract_name, region_name, pct_60s FROM wk WHERE contract_name IN "
    "(SELECT DISTINCT contract_name FROM wk ORDER BY contract_name COLLATE \"binary\" LIMIT 4)"
)

BUSIEST_WEEKS_SQL = _MODEL + (
    "SELECT week_ending, calls_received, " + _pct_even("calls_answered_60s", "calls_answered") + " AS pct_answered_60s, "
    + _pct_even("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned "
    "FROM nat ORDER BY calls_received DESC, week_ending LIMIT 5"
)

NATIONAL_SERIES_SQL = _MODEL + (
    "SELECT *, CASE WHEN pct_answered_60s IS NULL THEN 'N/A' WHEN pct_answered_60s >= 95 THEN 'Green' "
    "WHEN pct_answered_60s >= 88 THEN 'Amber' ELSE 'Red' END AS rag_60s FROM (SELECT week_ending, calls_received, "
    + _pct_even("calls_answered_60s", "calls_answered") + " AS pct_answered_60s, "
    + _pct_even("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned FROM nat) ORDER BY week_ending"
)

FILTER_DOMAINS_SQL = _MODEL + (
    "SELECT r.region_name, s.first_week, s.last_week FROM (SELECT DISTINCT region_name FROM wk_all "
    "WHERE calls_received > 0 AND region_name IS NOT NULL) r CROSS JOIN "
    "(SELECT min(week_ending) AS first_week, max(week_ending) AS last_week FROM nat) s ORDER BY region_name"
)

SLICE_STAR_SQL = _MODEL + (
    f"SELECT {_WEEKLY_COLS} FROM weekly WHERE contract_code IN "
    "(SELECT contract_code FROM provider_lookup WHERE region_name = 'Capital')"
)

LOOKUP_LAST_SQL = _MODEL + "SELECT week_ending, region_code, contract_code, contract_name, region_name FROM wk_all"

_CODE_WEEKS = "code_weeks AS (SELECT contract_code, week_ending, CAST(sum(calls_received) AS BIGINT) AS calls_received FROM weekly GROUP BY ALL)\n"

CALENDAR_CHANGE_PCT_SQL = _MODEL.rstrip("\n") + ",\n" + _CODE_WEEKS + (
    "SELECT c.contract_code, c.week_ending, c.calls_received, p.calls_received AS prev_calls, "
    "(c.calls_received - p.calls_received)::DOUBLE / nullif(p.calls_received, 0) * 100 AS wow_change_pct "
    "FROM code_weeks c LEFT JOIN code_weeks p ON p.contract_code = c.contract_code AND p.week_ending = c.week_ending - 7"
)

CALENDAR_ROLLING_MEAN_SQL = _MODEL.rstrip("\n") + ",\n" + _CODE_WEEKS + (
    "SELECT c.contract_code, c.week_ending, c.calls_received, CAST(count(*) AS BIGINT) AS weeks_in_window, "
    "avg(p.calls_received) AS rolling_28d_avg_calls FROM code_weeks c JOIN code_weeks p ON p.contract_code = c.contract_code "
    "AND p.week_ending BETWEEN c.week_ending - 27 AND c.week_ending GROUP BY c.contract_code, c.week_ending, c.calls_received"
)

# --- data quality ---

PROVIDER_NAME_CHANGES_SQL = _MODEL + (
    "SELECT contract_code, contract_name, region_code, min(date) AS first_date, max(date) AS last_date, "
    "CAST(count(*) AS BIGINT) AS lines FROM lines WHERE contract_code IN (SELECT contract_code FROM "
    "(SELECT DISTINCT contract_code, contract_name, region_code FROM lines) GROUP BY contract_code HAVING count(*) >= 2) "
    "GROUP BY ALL"
)

DUPLICATE_LINES_REPORT_SQL = (
    "SELECT line_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT (line_id, date, region_code, contract_code, "
    "contract_name, calls_received, calls_answered, calls_answered_60s, calls_abandoned, calls_triaged, referred_ambulance, "
    "recommended_etc, submitted_at, source_file)) AS BIGINT) AS distinct_versions, min(submitted_at) AS first_loaded, "
    "max(submitted_at) AS last_loaded, CAST(count(DISTINCT source_file) AS BIGINT) AS source_files FROM daily_returns "
    "GROUP BY line_id HAVING count(*) > 1"
)

LATE_RETURNS_REPORT_SQL = _MODEL + (
    "SELECT week_ending, contract_code, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE lag > 14) AS BIGINT) AS late_lines, "
    "CAST(max(lag) AS INTEGER) AS max_lag_days, CAST(coalesce(sum(calls_received) FILTER (WHERE lag > 14), 0) AS BIGINT) AS late_calls_received, "
    "max(submitted_at) AS last_submitted FROM (SELECT *, CAST(submitted_at AS DATE) - date AS lag FROM lines) "
    "GROUP BY ALL HAVING count(*) FILTER (WHERE lag > 14) > 0"
)

IMPOSSIBLE_TOTALS_REPORT_SQL = _MODEL + (
    "SELECT * FROM (SELECT week_ending, region_code, contract_code, contract_name, 'in_60s_over_answered' AS rule, "
    "calls_answered_60s - calls_answered AS excess FROM weekly UNION ALL "
    "SELECT week_ending, region_code, contract_code, contract_name, 'answered_over_received', calls_answered - calls_received FROM weekly UNION ALL "
    "SELECT week_ending, region_code, contract_code, contract_name, 'answered_abandoned_over_received', "
    "calls_answered + calls_abandoned - calls_received FROM weekly UNION ALL "
    "SELECT week_ending, region_code, contract_code, contract_name, 'triaged_over_answered', calls_triaged - calls_answered FROM weekly UNION ALL "
    "SELECT week_ending, region_code, contract_code, contract_name, 'outcomes_over_triaged', "
    "greatest(referred_ambulance - calls_triaged, recommended_etc - calls_triaged) FROM weekly) WHERE excess > 0"
)

UNKNOWN_PROVIDERS_REPORT_SQL = _MODEL + (
    "SELECT contract_code, CAST(count(DISTINCT contract_name) AS BIGINT) AS names, CAST(count(DISTINCT week_ending) AS BIGINT) AS weeks, "
    "CAST(sum(calls_received) AS BIGINT) AS calls_received, min(week_ending) AS first_week, max(week_ending) AS last_week "
    "FROM weekly WHERE contract_code NOT IN (SELECT contract_code FROM provider_lookup WHERE contract_code IS NOT NULL) "
    "GROUP BY contract_code"
)

LOOKUP_KEY_CONFLICTS_SQL = (
    "SELECT contract_code, CAST(count(*) AS BIGINT) AS listed, CAST(count(DISTINCT contract_name) AS BIGINT) AS names, "
    "CAST(count(DISTINCT region_code) AS BIGINT) AS regions, CAST(count(DISTINCT region_name) AS BIGINT) AS region_names "
    "FROM provider_lookup GROUP BY contract_code HAVING count(*) >= 2"
)

REGION_LABEL_CONFLICTS_SQL = _MODEL + (
    "SELECT t.region_text, coalesce((SELECT min(r.region_code) FROM region_lookup r WHERE r.region_name = t.region_text), "
    "(SELECT min(r.region_code) FROM region_lookup r WHERE lower(r.region_code) = lower(t.region_text))) AS decoded_code, "
    "t.lines, t.providers FROM (SELECT region_code AS region_text, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(DISTINCT contract_code) AS BIGINT) AS providers FROM lines GROUP BY region_code) t "
    "WHERE t.region_text NOT IN (SELECT region_code FROM region_lookup) ORDER BY t.region_text"
)

PROVIDER_SERIES_GAPS_SQL = _MODEL + (
    "SELECT contract_code, prev + 7 AS gap_start, week_ending - 7 AS gap_end, CAST((week_ending - prev) // 7 - 1 AS BIGINT) AS missing_weeks "
    "FROM (SELECT contract_code, week_ending, lag(week_ending) OVER (PARTITION BY contract_code ORDER BY week_ending) AS prev "
    "FROM (SELECT DISTINCT contract_code, week_ending FROM weekly)) WHERE week_ending - prev > 7"
)

EMPTY_WEEKS_REPORT_SQL = _MODEL + (
    "SELECT 'provider' AS scope, week_ending, region_code, contract_code, contract_name, calls_answered FROM weekly "
    "WHERE calls_received = 0 UNION ALL SELECT 'national', week_ending, NULL, NULL, NULL, calls_answered FROM national "
    "WHERE calls_received = 0"
)

OUTCOME_COVERAGE_REPORT_SQL = _MODEL + (
    "SELECT week_ending, CAST(count(*) AS BIGINT) AS lines, CAST(count(referred_ambulance) AS BIGINT) AS lines_with_ambulance, "
    "CAST(count(recommended_etc) AS BIGINT) AS lines_with_etc, CAST(coalesce(sum(calls_triaged) FILTER "
    "(WHERE referred_ambulance IS NOT NULL AND recommended_etc IS NOT NULL), 0) AS BIGINT) AS triaged_covered, "
    "CAST(coalesce(sum(calls_triaged), 0) AS BIGINT) AS triaged_total FROM lines GROUP BY week_ending"
)

SOURCE_FILE_ARRIVALS_SQL = (
    "SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT line_id) AS BIGINT) AS distinct_lines, "
    "CAST(count(*) - count(DISTINCT line_id) AS BIGINT) AS repeated_rows, "
    "CAST(count(DISTINCT nullif(" + _trim("contract_code") + ", '')) AS BIGINT) AS providers, "
    "min(date) AS first_date, max(date) AS last_date, min(submitted_at) AS first_arrival, max(submitted_at) AS last_arrival, "
    "CAST(max(CAST(submitted_at AS DATE) - date) AS INTEGER) AS max_lag_days FROM daily_returns GROUP BY source_file"
)

QUARANTINE_INVALID_RETURNS_SQL = (
    "WITH d AS (SELECT * FROM daily_returns QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY submitted_at) = 1), "
    "c AS (SELECT line_id, coalesce(" + _trim("contract_code") + ", '') AS code, date, source_file, "
    + ", ".join(f"{k}" for k in _COUNTS7) + " FROM d) "
    "SELECT line_id, 'blank_code' AS reason, code AS contract_code, date, source_file FROM c WHERE code = '' UNION ALL "
    "SELECT line_id, 'negative_count', code, date, source_file FROM c WHERE "
    + " OR ".join(f"{k} < 0" for k in _COUNTS7) + " UNION ALL "
    "SELECT line_id, 'answered_over_received', code, date, source_file FROM c WHERE calls_answered >= 0 AND calls_received >= 0 "
    "AND calls_answered > calls_received UNION ALL "
    "SELECT line_id, 'in_60s_over_answered', code, date, source_file FROM c WHERE calls_answered_60s >= 0 AND calls_answered >= 0 "
    "AND calls_answered_60s > calls_answered"
)

PROVIDER_DIMENSION_SQL = _MODEL + (
    "SELECT d.contract_code, d.contract_name, d.region_code, coalesce(bc.region_name, bn.region_name) AS region_name FROM "
    "(SELECT DISTINCT contract_code, contract_name, region_code FROM weekly) d "
    "LEFT JOIN region_lookup bc ON bc.region_code = d.region_code LEFT JOIN region_lookup bn ON bn.region_name = d.region_code"
)

DECODE_REGION_SQL = (
    "SELECT p.contract_code, p.contract_name, " + _trim("p.region_code") + " AS region_text, "
    "coalesce(bc.region_code, bn.region_code) AS decoded_region_code, coalesce(bc.region_name, bn.region_name) AS decoded_region_name "
    "FROM provider_lookup p LEFT JOIN region_lookup bc ON bc.region_code = " + _trim("p.region_code")
    + " LEFT JOIN region_lookup bn ON bn.region_name = " + _trim("p.region_code")
)

LOAD_SUMMARY_SQL = _MODEL + (
    "SELECT (SELECT CAST(count(*) AS BIGINT) FROM daily) AS daily_rows, (SELECT CAST(count(*) AS BIGINT) FROM weekly) AS weekly_rows, "
    "(SELECT min(date) FROM daily) AS first_date, (SELECT max(date) FROM daily) AS last_date, "
    "(SELECT CAST(count(DISTINCT contract_code) AS BIGINT) FROM daily) AS providers, "
    "(SELECT CAST(count(DISTINCT nullif(region_code, '')) AS BIGINT) FROM daily) AS regions, "
    "(SELECT CAST(count(*) AS BIGINT) FROM (SELECT line_id FROM daily_returns GROUP BY line_id HAVING count(*) > 1)) AS repeated_lines, "
    "(SELECT CAST(count(*) AS BIGINT) FROM (SELECT contract_code FROM provider_lookup GROUP BY contract_code HAVING count(*) > 1)) "
    "AS lookup_duplicate_codes, (SELECT CAST(count(*) AS BIGINT) FROM weekly WHERE calls_answered_60s > calls_answered "
    "OR calls_answered + calls_abandoned > calls_received) AS impossible_weeks"
)

PUBLISH_TABLES_SQL = _MODEL + (
    "SELECT 'daily_metrics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM daily UNION ALL "
    "SELECT 'weekly_metrics', CAST(count(*) AS BIGINT) FROM weekly UNION ALL "
    "SELECT 'national_weekly', CAST(count(*) AS BIGINT) FROM national UNION ALL "
    "SELECT 'providers', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT contract_code, contract_name, region_code FROM weekly) UNION ALL "
    "SELECT 'regions', CAST(count(*) AS BIGINT) FROM region_lookup"
)

# --- workbooks ---

_CELLS = (
    "WITH cells AS (SELECT *, coalesce(text, CAST(number AS VARCHAR), CAST(date AS VARCHAR)) AS as_text FROM sheet_cells),\n"
    "hdr AS (SELECT file, sheet, col, date AS hdate FROM cells WHERE row = 13 AND col >= 5 AND kind = 'date'),\n"
    "rowlab AS (SELECT file, sheet, row, "
    "coalesce(" + _trim("max(CASE WHEN col = 1 THEN as_text END)") + ", '') AS region_code, "
    "coalesce(" + _trim("max(CASE WHEN col = 2 THEN as_text END)") + ", '') AS contract_code, "
    "coalesce(" + _trim("max(CASE WHEN col = 3 THEN as_text END)") + ", '') AS contract_name "
    "FROM cells WHERE row >= 16 GROUP BY file, sheet, row),\n"
    "body AS (SELECT c.file, c.sheet, c.row, c.col, h.hdate AS date, r.region_code, r.contract_code, r.contract_name, "
    "CAST(trunc(c.number) AS BIGINT) AS value FROM cells c JOIN hdr h USING (file, sheet, col) JOIN rowlab r USING (file, sheet, row) "
    "WHERE c.row >= 16 AND c.col >= 5 AND r.contract_code <> '' AND c.kind IN ('number', 'bool') AND c.number IS NOT NULL "
    "AND NOT isnan(c.number) AND c.number >= 0),\n"
    "labels AS (SELECT file, col, CASE WHEN contains(text, 'A03') THEN 'A03' WHEN contains(text, 'B01') THEN 'B01' END AS label "
    "FROM cells WHERE sheet = 'Calls Answered in 60s' AND row = 12 AND col >= 5 AND "
    "(contains(text, 'A03') OR contains(text, 'B01'))),\n"
    "spans AS (SELECT l.file, min(l.col) AS first_col, (SELECT max(col) FROM cells c WHERE c.file = l.file AND "
    "c.sheet = 'Calls Answered in 60s') AS last_col FROM labels l GROUP BY l.file),\n"
    "bands AS (SELECT s.file, g.col, (SELECT l.label FROM labels l WHERE l.file = s.file AND l.col <= g.col ORDER BY l.col DESC LIMIT 1) "
    "AS metric_code FROM spans s, LATERAL (SELECT unnest(range(s.first_col, s.last_col + 1)) AS col) g),\n"
    "single_obs AS (SELECT file, sheet, row, col, date, region_code, contract_code, contract_name, "
    "CASE sheet WHEN 'Calls Received' THEN 'A01' WHEN 'Calls Abandoned' THEN 'B02' WHEN 'Triaged Calls' THEN 'C01' END AS metric_code, "
    "value FROM body WHERE sheet IN ('Calls Received', 'Calls Abandoned', 'Triaged Calls')),\n"
    "banded_obs AS (SELECT b.file, b.sheet, b.row, b.col, b.date, b.region_code, b.contract_code, b.contract_name, "
    "bd.metric_code, b.value FROM body b JOIN bands bd ON bd.file = b.file AND bd.col = b.col "
    "WHERE b.sheet = 'Calls Answered in 60s' AND bd.metric_code IS NOT NULL),\n"
    "obs AS (SELECT * FROM single_obs UNION ALL SELECT * FROM banded_obs)\n"
)

UNPIVOT_SHEET_SQL = _CELLS + "SELECT * FROM single_obs"
UNPIVOT_BANDED_SHEET_SQL = _CELLS + "SELECT * FROM banded_obs"
FILL_HEADER_BANDS_SQL = _CELLS + "SELECT file, CAST(col AS INTEGER) AS col, metric_code FROM bands"

_PIVOT = (
    "SELECT date, region_code, contract_code, contract_name, "
    "CAST(sum(value) FILTER (WHERE metric_code = 'A01') AS BIGINT) AS calls_received, "
    "CAST(sum(value) FILTER (WHERE metric_code = 'A03') AS BIGINT) AS calls_answered, "
    "CAST(sum(value) FILTER (WHERE metric_code = 'B01') AS BIGINT) AS calls_answered_60s, "
    "CAST(sum(value) FILTER (WHERE metric_code = 'B02') AS BIGINT) AS calls_abandoned, "
    "CAST(sum(value) FILTER (WHERE metric_code = 'C01') AS BIGINT) AS calls_triaged FROM obs GROUP BY ALL"
)
PIVOT_METRICS_SQL = _CELLS + _PIVOT

REFRESH_MODEL_FROM_WORKBOOKS_SQL = _CELLS.rstrip("\n") + ",\nwide AS (" + _PIVOT + ")\n" + (
    "SELECT date, region_code, contract_code, contract_name, calls_received, calls_answered, calls_answered_60s, "
    "calls_abandoned, calls_triaged, date + CAST(7 - isodow(date) AS INTEGER) AS week_ending, pct_answered_60s, pct_abandoned, "
    "CASE WHEN pct_answered_60s >= 95 THEN 1 ELSE 0 END AS meets_60s_target FROM (SELECT *, "
    + _pct_even("calls_answered_60s", "calls_answered") + " AS pct_answered_60s, "
    + _pct_even("calls_abandoned", "calls_abandoned + calls_answered") + " AS pct_abandoned FROM wide)"
)

WORKBOOK_OVERLAP_REPORT_SQL = _CELLS + (
    "SELECT date, contract_code, metric_code, CAST(count(DISTINCT file) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_obs, "
    "CAST(sum(value) AS BIGINT) AS total_value, min(value) AS min_value, max(value) AS max_value FROM obs "
    "GROUP BY ALL HAVING count(DISTINCT file) >= 2"
)

WORKBOOK_LAYOUT_ISSUES_SQL = (
    "WITH cells AS (SELECT *, coalesce(text, CAST(number AS VARCHAR), CAST(date AS VARCHAR)) AS as_text FROM sheet_cells "
    "WHERE sheet IN ('Calls Received', 'Calls Abandoned', 'Triaged Calls', 'Calls Answered in 60s')),\n"
    "hdr AS (SELECT file, sheet, col, kind AS hkind FROM cells WHERE row = 13),\n"
    "codes AS (SELECT file, sheet, row, coalesce(" + _trim("max(CASE WHEN col = 2 THEN as_text END)") + ", '') AS code "
    "FROM cells WHERE row >= 16 GROUP BY ALL),\n"
    "body AS (SELECT c.* FROM cells c JOIN hdr h USING (file, sheet, col) JOIN codes k USING (file, sheet, row) "
    "WHERE c.row >= 16 AND c.col >= 5 AND h.hkind = 'date' AND k.code <> '')\n"
    "SELECT s.file, s.sheet, "
    "CAST((SELECT count(*) FROM cells c WHERE c.file = s.file AND c.sheet = s.sheet AND row = 13 AND col >= 5 AND kind = 'date') AS BIGINT) AS date_columns, "
    "CAST((SELECT count(*) FROM cells c WHERE c.file = s.file AND c.sheet = s.sheet AND row = 13 AND col >= 5 AND kind = 'text') AS BIGINT) AS text_header_columns, "
    "CAST((SELECT count(*) FROM codes k WHERE k.file = s.file AND k.sheet = s.sheet AND code <> '') AS BIGINT) AS provider_rows, "
    "CAST((SELECT count(*) FROM codes k WHERE k.file = s.file AND k.sheet = s.sheet AND code = '') AS BIGINT) AS blank_code_rows, "
    "CAST((SELECT count(*) FROM body b WHERE b.file = s.file AND b.sheet = s.sheet AND (kind = 'text' OR "
    "(number IS NOT NULL AND (isnan(number) OR number < 0)))) AS BIGINT) AS rejected_cells, "
    "CAST((SELECT count(*) FROM body b WHERE b.file = s.file AND b.sheet = s.sheet AND kind IN ('number', 'bool') "
    "AND number IS NOT NULL AND NOT isnan(number) AND number >= 0 AND number <> floor(number)) AS BIGINT) AS fractional_cells "
    "FROM (SELECT DISTINCT file, sheet FROM cells) s"
)

MEASURES_BY_REGION_WEEK_SQL = _MODEL + (
    "SELECT week_ending, region_name, rec AS calls_received, ans AS calls_answered, a60 AS calls_answered_60s, "
    "ab AS calls_abandoned, rate AS pct_answered_60s, ab::DOUBLE / nullif(ab + ans, 0) * 100 AS pct_abandoned, "
    "CASE WHEN rate >= 95 THEN 'Meets Target' ELSE 'Below Target' END AS target_status, rate - 95 AS gap_to_target, "
    "CASE WHEN rate IS NULL THEN 'Red' WHEN rate >= 95 THEN 'Green' WHEN rate >= 88 THEN 'Amber' ELSE 'Red' END AS rag_60s "
    "FROM (SELECT *, a60::DOUBLE / nullif(ans, 0) * 100 AS rate FROM (SELECT week_ending, region_name, "
    "CAST(sum(calls_received) AS BIGINT) AS rec, CAST(sum(calls_answered) AS BIGINT) AS ans, "
    "CAST(sum(calls_answered_60s) AS BIGINT) AS a60, CAST(sum(calls_abandoned) AS BIGINT) AS ab "
    "FROM wk_all WHERE calls_received > 0 GROUP BY ALL))"
)

DEMAND_MATRIX_SQL = _MODEL.rstrip("\n") + (
    "\nSELECT contract_name, week_ending, CAST(sum(calls_received) AS BIGINT) AS calls_received "
    "FROM weekly GROUP BY contract_name, week_ending"
)

ORACLE_SQL: dict[str, str] = {
    "build_daily_model": BUILD_DAILY_MODEL_SQL,
    "build_weekly_model": BUILD_WEEKLY_MODEL_SQL,
    "build_national_model": BUILD_NATIONAL_MODEL_SQL,
    "national_weekly_kpis": NATIONAL_WEEKLY_KPIS_SQL,
    "period_summary": PERIOD_SUMMARY_SQL,
    "national_trend": NATIONAL_TREND_SQL,
    "peak_demand": PEAK_DEMAND_SQL,
    "latest_week_kpis": LATEST_WEEK_KPIS_SQL,
    "provider_league": PROVIDER_LEAGUE_SQL,
    "provider_weekly_trend": PROVIDER_WEEKLY_TREND_SQL,
    "regional_weekly": REGIONAL_WEEKLY_SQL,
    "region_comparison": REGION_COMPARISON_SQL,
    "disposition_rates": DISPOSITION_RATES_SQL,
    "provider_rag": PROVIDER_RAG_SQL,
    "exception_weeks": EXCEPTION_WEEKS_SQL,
    "persistent_exceptions": PERSISTENT_EXCEPTIONS_SQL,
    "abandonment_exceptions": ABANDONMENT_EXCEPTIONS_SQL,
    "exception_count": EXCEPTION_COUNT_SQL,
    "exception_gaps": EXCEPTION_GAPS_SQL,
    "disposition_breakdown": DISPOSITION_BREAKDOWN_SQL,
    "provider_scorecard": PROVIDER_SCORECARD_SQL,
    "linear_trend": LINEAR_TREND_SQL,
    "reporting_slice": REPORTING_SLICE_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "provider_summary": PROVIDER_SUMMARY_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "exception_profile": EXCEPTION_PROFILE_SQL,
    "exception_kpis": EXCEPTION_KPIS_SQL,
    "exception_detail": EXCEPTION_DETAIL_SQL,
    "formatted_exception_table": FORMATTED_EXCEPTION_TABLE_SQL,
    "high_abandonment": HIGH_ABANDONMENT_SQL,
    "smoothed_trend": SMOOTHED_TREND_SQL,
    "compare_providers": COMPARE_PROVIDERS_SQL,
    "busiest_weeks": BUSIEST_WEEKS_SQL,
    "national_series": NATIONAL_SERIES_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "slice_star": SLICE_STAR_SQL,
    "lookup_last": LOOKUP_LAST_SQL,
    "calendar_change_pct": CALENDAR_CHANGE_PCT_SQL,
    "calendar_rolling_mean": CALENDAR_ROLLING_MEAN_SQL,
    "provider_name_changes": PROVIDER_NAME_CHANGES_SQL,
    "duplicate_lines_report": DUPLICATE_LINES_REPORT_SQL,
    "late_returns_report": LATE_RETURNS_REPORT_SQL,
    "impossible_totals_report": IMPOSSIBLE_TOTALS_REPORT_SQL,
    "unknown_providers_report": UNKNOWN_PROVIDERS_REPORT_SQL,
    "lookup_key_conflicts": LOOKUP_KEY_CONFLICTS_SQL,
    "region_label_conflicts": REGION_LABEL_CONFLICTS_SQL,
    "provider_series_gaps": PROVIDER_SERIES_GAPS_SQL,
    "empty_weeks_report": EMPTY_WEEKS_REPORT_SQL,
    "outcome_coverage_report": OUTCOME_COVERAGE_REPORT_SQL,
    "source_file_arrivals": SOURCE_FILE_ARRIVALS_SQL,
    "quarantine_invalid_returns": QUARANTINE_INVALID_RETURNS_SQL,
    "provider_dimension": PROVIDER_DIMENSION_SQL,
    "decode_region": DECODE_REGION_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "publish_tables": PUBLISH_TABLES_SQL,
    "export_csv": PUBLISH_TABLES_SQL,
    "unpivot_sheet": UNPIVOT_SHEET_SQL,
    "unpivot_banded_sheet": UNPIVOT_BANDED_SHEET_SQL,
    "fill_header_bands": FILL_HEADER_BANDS_SQL,
    "pivot_metrics": PIVOT_METRICS_SQL,
    "refresh_model_from_workbooks": REFRESH_MODEL_FROM_WORKBOOKS_SQL,
    "workbook_overlap_report": WORKBOOK_OVERLAP_REPORT_SQL,
    "workbook_layout_issues": WORKBOOK_LAYOUT_ISSUES_SQL,
    "measures_by_region_week": MEASURES_BY_REGION_WEEK_SQL,
    "demand_matrix": DEMAND_MATRIX_SQL,
}
