"""Bike-trip analytics: hourly and monthly figures, station rankings and trip distances.

All aggregations group a large trip table into a small result (hours, months, station names), so
Spark's partial aggregation does nearly all the work map-side and only one row per group and task is
shuffled. A hot station or hour therefore costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import haversine_km, hour_start, month_start
from spokeline.operators.ranking import rank_bounded, top_k


def trip_distance(trips: DataFrame) -> DataFrame:
    """Great-circle km between start and end coordinates of every trip (NULL if any is missing)."""
    return trips.select(
        "starttime",
        "bikeid",
        "start_station_id",
        "end_station_id",
        haversine_km(
            "start_station_latitude",
            "start_station_longitude",
            "end_station_latitude",
            "end_station_longitude",
        ).alias("distance_km"),
    )


def hourly_stats(trips: DataFrame, with_distance: bool = True) -> DataFrame:
    """Per start hour: trips, average minutes and (optionally) average km.

    ``avg`` skips NULL durations and distances; a NULL start time forms its own hour.
    """
    aggs = [
        F.count(F.lit(1)).alias("num_trips"),
        (F.avg("tripduration") / 60.0).alias("avg_duration_mins"),
    ]
    if with_distance:
        aggs.append(
            F.avg(
                haversine_km(
                    "start_station_latitude",
                    "start_station_longitude",
                    "end_station_latitude",
                    "end_station_longitude",
                )
            ).alias("avg_distance_km")
        )
    return trips.groupBy(hour_start("starttime").alias("hour")).agg(*aggs)


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips per start month, ranked largest first (ties by month)."""
    per_month = trips.groupBy(month_start("starttime").alias("month")).agg(
        F.count(F.lit(1)).alias("num_trips")
    )
    return rank_bounded(per_month, [F.col("num_trips").desc(), F.col("month").asc_nulls_last()])


def station_rides(trips: DataFrame) -> DataFrame:
    """Rides per start-station name exactly as stored (NULL is a group)."""
    return trips.groupBy(F.col("start_station_name").alias("station")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def _station_order() -> list:
    return [F.col("rides").desc(), F.col("station").asc_nulls_last()]


def station_ranking(trips: DataFrame) -> DataFrame:
    """Every start-station name with its rides and position (rides desc, name asc, NULL last)."""
    return rank_bounded(station_rides(trips), _station_order())


def top_stations(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` start-station names with the most rides."""
    return top_k(station_rides(trips), _station_order(), k)


def station_map(trips: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest start-station names with mean coordinates.

    Groups without coordinates are dropped *after* the cut, so fewer than ``k`` rows may remain;
    ``rank`` is the position before dropping.
    """
    per_station = trips.groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.avg("start_station_latitude").alias("lat"),
        F.avg("start_station_longitude").alias("lon"),
    )
    order = [F.col("num_trips").desc(), F.col("start_station_name").asc_nulls_last()]
    return top_k(per_station, order, k).dropna(subset=["lat", "lon"])


def route_counts(trips: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest (start, end) station-name routes with mean great-circle km.

    Routes are at most stations squared, so the grouping is map-side combined; the top ``k`` is a
    distributed top-k, not a global sort.
    """
    per_route = trips.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(
            haversine_km(
                "start_station_latitude",
                "start_station_longitude",
                "end_station_latitude",
                "end_station_longitude",
            )
        ).alias("avg_distance_km"),
    )
    order = [
        F.col("rides").desc(),
        F.col("start_station_name").asc_nulls_last(),
        F.col("end_station_name").asc_nulls_last(),
    ]
    return top_k(per_route, order, k)


def row_count(df: DataFrame, name: str = "num_rows") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))
