"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from callmetrics.plans.model import WEEKLY_COLUMNS, add_kpis
from callmetrics.sources.tables import DAILY_RETURNS_SCHEMA, PROVIDER_LOOKUP_SCHEMA, REGION_LOOKUP_SCHEMA

_ids = itertools.count(1)


def line(date, code, *, region="RG01", name=None, rec=100, ans=90, a60=86, ab=5, tri=80, amb=None, etc=None,
         line_id=None, submitted=None, source="returns_a.csv"):
    """One return line; unspecified counts take ordinary values."""
    date = dt.date.fromisoformat(date) if isinstance(date, str) else date
    submitted = submitted or dt.datetime.combine(date + dt.timedelta(days=1), dt.time(9, 0))
    if isinstance(submitted, str):
        submitted = dt.datetime.fromisoformat(submitted)
    return (
        line_id if line_id is not None else next(_ids), date, region, code, name if name is not None else f"Provider {code}",
        rec, ans, a60, ab, tri, amb, etc, submitted, source,
    )


def returns_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, DAILY_RETURNS_SCHEMA)


def providers_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PROVIDER_LOOKUP_SCHEMA)


def regions_df(spark: SparkSession) -> DataFrame:
    # The region list used by the tests; names are invented.
    rows = [("RG01", "Capital"), ("RG02", "North Coast"), ("RG03", "Central Valleys")]
    return spark.createDataFrame(rows, REGION_LOOKUP_SCHEMA)


def weekly_df(spark: SparkSession, rows) -> DataFrame:
    """Weekly model rows from (code, week, received, answered, in_60s,
    abandoned); other columns take fixed values and KPIs are computed."""
    full = [
        (dt.date.fromisoformat(w), "RG01", code, f"Provider {code}", rec, ans, a60, ab, 0, None, None)
        for code, w, rec, ans, a60, ab in rows
    ]
    schema = (
        "week_ending date, region_code string, contract_code string, contract_name string, calls_received long, "
        "calls_answered long, calls_answered_60s long, calls_abandoned long, calls_triaged long, "
        "referred_ambulance long, recommended_etc long"
    )
    return add_kpis(spark.createDataFrame(full, schema)).select(*WEEKLY_COLUMNS)
