"""The input tables and their schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_COLUMNS = [
    ("tripduration", T.LongType()),
    ("starttime", T.TimestampNTZType()),
    ("stoptime", T.TimestampNTZType()),
    ("start_station_id", T.LongType()),
    ("start_station_name", T.StringType()),
    ("start_station_latitude", T.DoubleType()),
    ("start_station_longitude", T.DoubleType()),
    ("end_station_id", T.LongType()),
    ("end_station_name", T.StringType()),
    ("end_station_latitude", T.DoubleType()),
    ("end_station_longitude", T.DoubleType()),
    ("bikeid", T.LongType()),
    ("membership_type", T.StringType()),
    ("usertype", T.StringType()),
    ("birth_year", T.LongType()),
    ("gender", T.LongType()),
]

# The 16 positional CSV columns of a trip file.
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

# The loaded trip table: the 16 file columns plus the load time.
TRIP_TABLE_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
