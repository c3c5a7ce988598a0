"""Data quality reports on small inputs with results worked out by hand."""

import datetime as dt

from builders import line, providers_df, returns_df
from pyspark.sql import functions as F

from callmetrics.plans import quality


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicate_lines_tell_equal_copies_from_changed_ones(spark):
    same = line("2024-01-01", "P1", line_id=1, submitted="2024-01-02T09:00")
    changed = dict(line_id=2, submitted="2024-01-03T09:00")
    df = returns_df(spark, [
        same, same,
        line("2024-01-01", "P1", **changed, source="a.csv"),
        line("2024-01-01", "P1", **changed, source="b.csv"),
        line("2024-01-01", "P1", line_id=2, submitted="2024-01-05T09:00", rec=7, source="b.csv"),
        line("2024-01-01", "P1", line_id=3),
    ])
    assert rows(quality.duplicate_lines_report(df)) == [
        (1, 2, 1, dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 2, 9), 1),
        (2, 3, 3, dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 5, 9), 2),
    ]


def test_returns_are_late_after_more_than_fourteen_days(spark):
    df = returns_df(spark, [
        line("2024-01-01", "P1", rec=10, submitted="2024-01-15T23:00"),
        line("2024-01-02", "P1", rec=40, submitted="2024-01-17T01:00"),
        line("2024-01-03", "P1", rec=None, submitted="2024-01-23T08:00"),
        line("2024-01-03", "P2", submitted="2024-01-02T08:00"),
    ]).withColumn("week_ending", F.lit(dt.date(2024, 1, 7)))
    assert rows(quality.late_returns_report(df)) == [
        (dt.date(2024, 1, 7), "P1", 3, 2, 20, 40, dt.datetime(2024, 1, 23, 8)),
    ]


def test_lookup_conflicts_count_missing_region_names_as_none(spark):
    df = providers_df(spark, [
        ("P1", "Old name", "RG01", None), ("P1", "New name", "RG01", "Capital"),
        ("P2", "Only name", "RG02", "North Coast"),
    ])
    assert rows(quality.lookup_key_conflicts(df)) == [("P1", 2, 2, 1, 1)]
