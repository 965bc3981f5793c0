"""Parallelism for CPU-heavy row work (regex parsing, document parsing, text splitting).

A scan yields one partition per file split, so a small input stored in one file is processed by one
task however many cores there are. :func:`ensure_parallelism` spreads such an input round-robin over
the cluster's default parallelism before the heavy stage; an input that already has enough
partitions (the normal case for large tables) is left as it is, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """``df`` with at least ``minimum`` partitions (default: the session's default parallelism)."""
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
