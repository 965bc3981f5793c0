"""Ranking of aggregated results.

``rank_bounded`` numbers the rows of an *aggregated* frame with one global window. A global window
runs in a single task, so it is only used where the row count is bounded by a small domain (stations,
months, weather conditions), never on raw rows. ``top_k`` keeps the first k rows, which Spark plans
as a distributed ``TakeOrderedAndProject`` (a per-partition top k, then a merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_bounded(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position by ``order``; ``order`` must be a total order for stable output."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position."""
    return rank_bounded(df.orderBy(*order).limit(k), order, name)
