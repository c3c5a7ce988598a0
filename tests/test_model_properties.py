"""The weekly model against a plain-Python computation of its rules, on
return lines generated for the test, with copies, 'not available' codes,
nulls and padded codes."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import returns_df
from callmetrics.plans.model import clean_lines, weekly_model

COUNTS = ["calls_received", "calls_answered", "calls_answered_60s", "calls_abandoned", "calls_triaged",
          "referred_ambulance", "recommended_etc"]

count = st.one_of(st.none(), st.integers(0, 500), st.sampled_from([-1, -9, -99]))
code = st.sampled_from(["P1", " P1", "P1\t", "P2", "", " ", None, "p1"])
line = st.tuples(
    st.integers(0, 40),  # day offset from 2024-01-01
    st.sampled_from(["RG01", "RG01 ", None]),
    code,
    st.sampled_from(["Alpha", "Alpha ", None]),
    st.lists(count, min_size=7, max_size=7),
)


def brute_force(rows):
    seen, groups = set(), {}
    for row in rows:
        if row[0] in seen:
            continue
        seen.add(row[0])
        date, region, code_, name = row[1], row[2], row[3], row[4]
        code_ = (code_ or "").strip()
        if not code_:
            continue
        week = date + dt.timedelta(days=6 - date.weekday())
        key = (week, (region or "").strip(), code_, (name or "").strip())
        acc = groups.setdefault(key, [None] * 7)
        for i, v in enumerate(row[5:12]):
            if v is not None and v >= 0:
                acc[i] = (acc[i] or 0) + v
    out = []
    for key, acc in groups.items():
        sums = [a or 0 for a in acc[:5]] + acc[5:]
        rec, ans, a60, ab = sums[0], sums[1], sums[2], sums[3]
        pct = round(a60 / ans * 100 * 10) / 10 if ans else None
        pab = round(ab / (ab + ans) * 100 * 10) / 10 if ab + ans else None
        out.append((*key, *sums, pct, pab, 1 if pct is not None and pct >= 95 else 0))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25), st.lists(st.integers(0, 24), max_size=5))
def test_weekly_model_matches_brute_force(spark, lines, copies):
    base = dt.date(2024, 1, 1)
    rows = [
        (i + 1, base + dt.timedelta(days=d), region, c, name, *counts, dt.datetime(2024, 3, 1), "f.csv")
        for i, (d, region, c, name, counts) in enumerate(lines)
    ]
    rows += [rows[i % len(rows)] for i in copies]  # reloaded copies
    got = sorted((tuple(r) for r in weekly_model(clean_lines(returns_df(spark, rows))).collect()), key=repr)
    assert got == brute_force(rows)
