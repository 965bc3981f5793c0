"""Delimited uploads with a header row and detected column types."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def snake_case(name: str) -> str:
    """``REVIEW_ID`` or ``Review Id`` to ``review_id``."""
    s = re.sub(r"[^0-9A-Za-z]+", "_", name.strip())
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.strip("_").lower()


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV files with a header, inferring column types; column names become lower snake case.

    Type inference reads the data once more before the load; on large uploads pass a
    ``sampling_ratio`` below 1 or declare the schema instead.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("multiLine", True)
        .option("escape", '"')
        .option("preferDate", True)
        .csv(path)
    )
    return df.toDF(*[snake_case(c) for c in df.columns])
