"""Typed weather observations and their join to trips by start hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import hour_start
from spokeline.operators.joins import broadcast_if_small
from spokeline.operators.ranking import rank_bounded

# The sixteen view columns: output name, JSON key (case-sensitive) and type.
WEATHER_FIELDS = [
    ("observation_time", "obsTime", "timestamp_ntz"),
    ("station_id", "station", "string"),
    ("city_name", "name", "string"),
    ("country", "country", "string"),
    ("city_lat", "latitude", "double"),
    ("city_lon", "longitude", "double"),
    ("weather_conditions", "weatherCondition", "string"),
    ("weather_conditions_code", "coco", "bigint"),
    ("temp", "temp", "double"),
    ("rain", "prcp", "double"),
    ("tsun", "tsun", "double"),
    ("wind_dir", "wdir", "double"),
    ("wind_speed", "wspd", "double"),
    ("dew_point", "dwpt", "double"),
    ("relative_humidity", "rhum", "double"),
    ("pressure", "pres", "double"),
]

# The station the trip analyses join to.
TRIP_WEATHER_STATION = "72502"


def weather_view(raw: DataFrame, station: str | None = TRIP_WEATHER_STATION) -> DataFrame:
    """Typed columns from each raw element ``v``; keeps one station when ``station`` is given.

    A missing key or JSON null gives NULL; so does a value of the wrong type (lenient ``try`` reads).
    The observation time is text and is parsed as a wall-clock timestamp; the station id is read as
    text so a numeric 72502 reads as '72502'.
    """
    cols = []
    for name, key, dtype in WEATHER_FIELDS:
        path = f"$.{key}"
        if dtype == "timestamp_ntz":
            c = F.try_variant_get("v", path, "string").try_cast("timestamp_ntz")
        else:
            c = F.try_variant_get("v", path, dtype)
        cols.append(c.alias(name))
    view = raw.select(*cols)
    if station is not None:
        view = view.where(F.col("station_id") == F.lit(station))
    return view


def observations_in_month(view: DataFrame, year: int, month: int) -> DataFrame:
    """View rows observed in one calendar month, as a half-open range that Parquet can push down."""
    lo = f"{year:04d}-{month:02d}-01 00:00:00"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    hi = f"{ny:04d}-{nm:02d}-01 00:00:00"
    t = F.col("observation_time")
    return view.where(
        (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))
    ).select("observation_time", "weather_conditions", "temp")


def store_observations(view: DataFrame, path: str) -> None:
    """Write typed observations partitioned by ``obs_month`` (first day of the month, as text).

    Month filters on the stored table then prune whole folders instead of parsing every body.
    """
    month = F.date_format(F.col("observation_time"), "yyyy-MM")
    view.withColumn("obs_month", month).write.mode("overwrite").partitionBy("obs_month").parquet(path)


def stored_observations_in_month(spark, path: str, year: int, month: int) -> DataFrame:
    """Rows of one month from :func:`store_observations` output, read by partition pruning.

    The month partition is selected by its folder value and the half-open time range is still
    applied, so the result equals :func:`observations_in_month` on the view.
    """
    stored = spark.read.parquet(path).where(F.col("obs_month") == f"{year:04d}-{month:02d}")
    return observations_in_month(stored, year, month)


def trip_weather_pairs(trips: DataFrame, view: DataFrame) -> DataFrame:
    """Each trip left-joined to the observations in its start hour: one row per matching pair.

    The observation side has at most a few rows per station-hour, so it is broadcast behind an
    explicit size check and the trip side is never shuffled.
    """
    obs = view.select(
        hour_start("observation_time").alias("_hour"),
        "observation_time",
        "weather_conditions",
        "temp",
    ).where(F.col("_hour").isNotNull())
    t = trips.select("starttime", "bikeid", "start_station_id").withColumn(
        "_hour", hour_start("starttime")
    )
    return t.join(broadcast_if_small(obs), "_hour", "left").select(
        "starttime", "bikeid", "start_station_id", "observation_time", "weather_conditions", "temp"
    )


def weather_pair_counts(trips: DataFrame, view: DataFrame) -> DataFrame:
    """Number of (trip, observation) pairs in the same start hour, per non-NULL condition.

    Equal to counting the rows of :func:`trip_weather_pairs` per condition, but both sides are first
    reduced to counts per hour (trips) and per hour and condition (observations); the pairs per
    condition are then the sum of products. Nothing fans out, and the join is between two tables of
    at most one row per hour.
    """
    trips_per_hour = (
        trips.where(F.col("starttime").isNotNull())
        .groupBy(hour_start("starttime").alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    obs_per_hour = (
        view.where(F.col("weather_conditions").isNotNull() & F.col("observation_time").isNotNull())
        .groupBy(hour_start("observation_time").alias("_hour"), "weather_conditions")
        .agg(F.count(F.lit(1)).alias("_obs"))
    )
    return (
        trips_per_hour.join(obs_per_hour, "_hour")
        .groupBy(F.col("weather_conditions").alias("conditions"))
        .agg(F.sum(F.col("_trips") * F.col("_obs")).cast("bigint").alias("num_trips"))
    )


def trips_by_weather(trips: DataFrame, view: DataFrame) -> DataFrame:
    """Pairs per condition, ranked by count descending, ties by condition."""
    return rank_bounded(
        weather_pair_counts(trips, view),
        [F.col("num_trips").desc(), F.col("conditions").asc()],
    )
