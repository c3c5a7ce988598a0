import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmetrics.functions import (
    clean_label,
    count_label,
    date_label,
    gap_half_up,
    mean_half_even,
    mean_half_up,
    pct_half_even,
    pct_half_up,
    pct_label,
    rag_high,
    rag_low,
    week_ending,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "num,den,even,up",
    [
        (13, 16, 81.2, 81.3),  # exact tie
        (23, 80, 28.7, 28.8),  # a tie that floating point misses
        (190, 190, 100.0, 100.0),
        (285, 300, 95.0, 95.0),
        (9496, 10000, 95.0, 95.0),
        (89, 100, 89.0, 89.0),
        (0, 7, 0.0, 0.0),
    ],
)
def test_rate_rounding_modes(spark, num, den, even, up):
    schema = "n long, d long"
    assert one(spark, pct_half_even("n", "d"), schema, (num, den)) == even
    assert one(spark, pct_half_up("n", "d"), schema, (num, den)) == up


def test_zero_denominator_gives_null(spark):
    assert one(spark, pct_half_even("n", "d"), "n long, d long", (0, 0)) is None
    assert one(spark, pct_half_up("n", "d"), "n long, d long", (5, 0)) is None


@pytest.mark.parametrize("num,den,gap", [(9496, 10000, 0.0), (13, 16, -13.8), (1, 3, -61.7), (99, 100, 4.0), (18999, 20000, -0.0)])
def test_gap_is_rounded_on_magnitude_without_negative_zero(spark, num, den, gap):
    value = one(spark, gap_half_up("n", "d"), "n long, d long", (num, den))
    assert value == gap
    assert str(value) != "-0.0"


def test_means_of_integers_round_exactly(spark):
    # 2.5 rounds to 2 half-even and 3 half-up; 7.5 tenths is 0.75 -> 0.8 either way
    assert one(spark, mean_half_even("s", "c"), "s long, c long", (5, 2)) == 2.0
    assert one(spark, mean_half_up("s", "c"), "s long, c long", (5, 2)) == 3.0
    assert one(spark, mean_half_up("s", "c", 10), "s long, c long", (15, 2)) == 0.8
    assert one(spark, mean_half_up("s", "c"), "s long, c long", (5, 0)) is None


def test_week_ending_is_the_sunday_on_or_after(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", week_ending("d").alias("w"))
    got = {r["d"]: r["w"] for r in df.collect()}
    for d in days[:7]:
        assert got[d] == dt.date(2024, 1, 7)
    assert got[dt.date(2024, 1, 8)] == dt.date(2024, 1, 14)
    assert all(w.weekday() == 6 and 0 <= (w - d).days <= 6 for d, w in got.items())


def test_clean_label_strips_unicode_space_and_keeps_case(spark):
    rows = [("\t P1  ",), (None,), ("  ",), ("Mañton Care ",)]
    got = [r["v"] for r in spark.createDataFrame(rows, "s string").select(clean_label("s").alias("v")).collect()]
    assert got == ["P1", "", "", "Mañton Care"]


def test_bands_and_null_labels(spark):
    df = spark.createDataFrame([(95.0,), (88.0,), (87.9,), (None,)], "r double")
    assert [r[0] for r in df.select(rag_high("r")).collect()] == ["Green", "Amber", "Red", "Red"]
    assert [r[0] for r in df.select(rag_high("r", null_label="N/A")).collect()][-1] == "N/A"
    low = spark.createDataFrame([(5.0,), (8.0,), (8.1,)], "r double")
    assert [r[0] for r in low.select(rag_low("r")).collect()] == ["Green", "Amber", "Red"]


def test_display_labels(spark):
    row = spark.createDataFrame([(dt.date(2026, 1, 4), 12345, 78.2, None)], "d date, n long, p double, q double").select(
        date_label("d").alias("d"), count_label("n").alias("n"), pct_label("p").alias("p"), pct_label("q").alias("q")
    ).first()
    assert (row["d"], row["n"], row["p"], row["q"]) == ("04 Jan 2026", "12,345", "78.2%", "—")


def test_label_of_integral_rate(spark):
    assert one(spark, pct_label(F.col("p")), "p double", (100.0,)) == "100.0%"
