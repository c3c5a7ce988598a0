"""Joins against the provider and region dimensions.

No join names its strategy: the dimensions grow with the number of providers,
and adaptive execution broadcasts a side only if its measured bytes are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_providers(fact: DataFrame, providers: DataFrame, columns: tuple[str, ...] = ("region_name",)) -> DataFrame:
    """Left join facts to every provider row of equal ``contract_code``, adding
    ``columns`` from the provider side. A code listed twice pairs twice (as a
    plain SQL join does); a code with no provider row keeps nulls."""
    dim = providers.select("contract_code", *columns)
    return fact.join(dim, "contract_code", "left")


def latest_per_key(dim: DataFrame, key: str, value: str, order: Column | str) -> DataFrame:
    """One row per ``key``: the ``value`` of the row with the greatest
    ``order``; a dictionary built from the rows, the last one winning."""
    return dim.groupBy(key).agg(F.max_by(F.col(value), order).alias(value))


def lookup_last(fact: DataFrame, dim: DataFrame, key: str, value: str, order: Column | str) -> DataFrame:
    """Attach ``value`` from the last ``dim`` row of each ``key`` to every fact
    row. Rows never multiply or vanish; a miss is null."""
    table = latest_per_key(dim, key, value, order)
    return fact.join(table, key, "left")


def semi_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` appears in ``dim``; each fact row at most once,
    however many dimension rows match."""
    return fact.join(dim.select(key).distinct(), key, "left_semi")


def anti_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` appears nowhere in ``dim``."""
    return fact.join(dim.select(key).distinct(), key, "left_anti")
