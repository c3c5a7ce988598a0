import datetime as dt
import pathlib

from pyspark.sql import functions as F

import pytest

from builders import line, regions_df, returns_df
from callmetrics.plans import publish
from callmetrics.sources.sinks import export_csv, scan_csv, write_table


def test_csv_export_round_trip_keeps_quotes_commas_and_nulls(spark, scratch):
    # Invented provider names with a comma, a quote and a non-ASCII letter.
    rows = [("P1", 'Fenmere, "North"', None, dt.date(2024, 1, 7), 5), ("P2", "Mañton", "RG02", None, None),
            ("", " edge ", "two\nlines", None, 0), (None, '"', '""', None, 1), ("\\", "a\\", ",", None, 2)]
    df = spark.createDataFrame(rows, "code string, name string, region string, week date, n long")
    export_csv(df, f"{scratch}/t")
    back = scan_csv(spark, f"{scratch}/t", df.schema)
    assert set(back.collect()) == set(df.collect())


def test_publish_replaces_tables_and_registers_them(spark, scratch):
    returns = returns_df(spark, [line("2024-01-01", "P1"), line("2024-01-09", "P2", region="North Coast")])
    model = publish.model_from_returns(returns, regions_df(spark))
    first = {r["table_name"]: r["row_count"] for r in publish.publish_tables(spark, model, scratch).collect()}
    second = {r["table_name"]: r["row_count"] for r in publish.publish_tables(spark, model, scratch).collect()}
    assert first == second == {"daily_metrics": 2, "weekly_metrics": 2, "national_weekly": 2, "providers": 2, "regions": 3}
    assert spark.sql("SELECT count(*) FROM weekly_metrics").first()[0] == 2
    providers = {r["contract_code"]: r["region_name"] for r in spark.table("providers").collect()}
    assert providers == {"P1": "Capital", "P2": "North Coast"}


def test_partitioned_daily_table_is_replaced_not_appended(spark, scratch):
    returns = returns_df(spark, [line("2024-01-01", "P1"), line("2024-01-09", "P1")])
    daily = publish.model_from_returns(returns, regions_df(spark)).daily
    publish.write_model_table(spark, scratch, "daily_metrics", daily)
    again = publish.write_model_table(spark, scratch, "daily_metrics", daily.filter(F.col("week_ending") == "2024-01-07"))
    assert again.count() == 1
    assert sorted(p.name for p in pathlib.Path(scratch, "daily_metrics").glob("week_ending=*")) == [
        "week_ending=2024-01-07"
    ]


def test_a_large_week_is_written_by_several_tasks(spark, scratch):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000).selectExpr("uuid() AS text", "DATE'2024-01-07' AS week_ending").repartition(8)
        write_table(rows, f"{scratch}/weeks", "week_ending")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list(pathlib.Path(scratch, "weeks").glob("week_ending=*/*.parquet"))) > 1


def test_readers_keep_the_old_tables_until_all_new_ones_are_written(spark, scratch, monkeypatch):
    with pytest.raises(LookupError):
        publish.read_published(spark, scratch, "weekly_metrics")
    returns = returns_df(spark, [line("2024-01-01", "P1")])
    publish.publish_version(spark, returns, regions_df(spark), scratch)
    before = publish.read_published(spark, scratch, "weekly_metrics").collect()
    write, more = publish.write_table, returns.unionByName(returns_df(spark, [line("2024-01-09", "P2")]))

    def stops_at_the_national_table(df, path, *args, **options):
        if path.endswith("national_weekly"):
            raise OSError("stopped")
        write(df, path, *args, **options)

    monkeypatch.setattr(publish, "write_table", stops_at_the_national_table)
    with pytest.raises(OSError):
        publish.publish_version(spark, more, regions_df(spark), scratch)
    assert publish.read_published(spark, scratch, "weekly_metrics").collect() == before
    monkeypatch.undo()
    publish.publish_version(spark, more, regions_df(spark), scratch)
    assert publish.read_published(spark, scratch, "weekly_metrics").count() == 2


def test_verification_notices_a_changed_file(spark, scratch):
    regions = regions_df(spark)
    publish.export_tables(spark, {"regions": regions}, scratch)
    assert [tuple(r) for r in publish.verify_csv_export(spark, {"regions": regions}, scratch).collect()] == [("regions", 3, True)]
    publish.export_tables(spark, {"regions": regions.withColumn("region_name", F.lower("region_name"))}, scratch)
    assert [tuple(r) for r in publish.verify_csv_export(spark, {"regions": regions}, scratch).collect()] == [("regions", 3, False)]
