import os

from pyspark.sql import functions as F

from builders import line, returns_df
from callmetrics.plans.model import clean_lines, weekly_model
from callmetrics.plans.store import ModelStore, input_version


def source_with(spark, folder, rows):
    returns_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "daily_returns.parquet"))


def test_store_serves_the_model_and_rebuilds_when_input_changes(spark, scratch):
    source = os.path.join(scratch, "source")
    first = [line("2024-01-01", "P1", rec=100), line("2024-01-08", "P2", rec=50)]
    source_with(spark, source, first)
    store = ModelStore(spark, source)
    assert sorted(store.weekly().collect()) == sorted(weekly_model(clean_lines(returns_df(spark, first))).collect())
    assert ModelStore(spark, source).weekly().agg(F.sum("calls_received")).first()[0] == 150
    version = input_version(spark, os.path.join(source, "daily_returns.parquet"))
    source_with(spark, source, first + [line("2024-01-09", "P2", rec=7)])
    assert input_version(spark, os.path.join(source, "daily_returns.parquet")) != version
    assert ModelStore(spark, source).national().agg(F.sum("calls_received")).first()[0] == 157


def test_unfinished_build_is_not_served(spark, scratch):
    source = os.path.join(scratch, "source")
    source_with(spark, source, [line("2024-01-01", "P1", rec=100)])
    store = ModelStore(spark, source)
    version = input_version(spark, os.path.join(source, "daily_returns.parquet"))
    # A build that stopped before recording itself complete:
    stray = os.path.join(store.root, version, "stopped-build", "weekly_metrics")
    os.makedirs(stray)
    assert store.weekly().count() == 1
    assert "stopped-build" not in store._folder()
