"""Trip analytics jobs: hourly, monthly and station figures, distances and the trip count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators import trips as ops
from spokeline.session import configure
from spokeline.tables import read_table


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "bike_trips")


def hourly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start hour: trips, average minutes and average great-circle km."""
    return ops.hourly_stats(_trips(spark, data_dir))


def hourly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard summary per start hour: trips and average minutes (distance pruned away)."""
    return ops.hourly_stats(_trips(spark, data_dir), with_distance=False)


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start month, largest first."""
    return ops.monthly_counts(_trips(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 start-station names with the most rides."""
    return ops.top_stations(_trips(spark, data_dir), 20)


def station_rides_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and position of every start-station name."""
    return ops.station_ranking(_trips(spark, data_dir))


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest start-station names with mean coordinates, NULL coordinates dropped after."""
    return ops.station_map(_trips(spark, data_dir), 100)


def trip_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance of every trip."""
    return ops.trip_distance(_trips(spark, data_dir))


def station_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest start-to-end station routes with their mean distance."""
    return ops.route_counts(_trips(spark, data_dir), 100)


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the trip table."""
    return ops.row_count(_trips(spark, data_dir))


# Great-circle km between start and end, with h capped at 1 (DuckDB).
_HAVERSINE_SQL = """2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END))"""
_H_SQL = """pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
      + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
      * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)"""

HOURLY_TRIP_STATS_SQL = f"""
SELECT date_trunc('hour', starttime) AS hour, count(*) AS num_trips,
       avg(tripduration) / 60.0 AS avg_duration_mins,
       avg({_HAVERSINE_SQL}) AS avg_distance_km
FROM (SELECT *, {_H_SQL} AS h FROM bike_trips) t
GROUP BY 1
"""

HOURLY_TRIP_SUMMARY_SQL = """
SELECT date_trunc('hour', starttime) AS hour, count(*) AS num_trips,
       avg(tripduration) / 60.0 AS avg_duration_mins
FROM bike_trips GROUP BY 1
"""

MONTHLY_TRIP_COUNTS_SQL = """
SELECT month, num_trips,
       row_number() OVER (ORDER BY num_trips DESC, month ASC NULLS LAST) AS rank
FROM (SELECT date_trunc('month', starttime) AS month, count(*) AS num_trips
      FROM bike_trips GROUP BY 1) m
"""

STATION_RIDES_ALL_SQL = """
SELECT station, rides,
       row_number() OVER (ORDER BY rides DESC, station ASC NULLS LAST) AS rank
FROM (SELECT start_station_name AS station, count(*) AS rides FROM bike_trips GROUP BY 1) s
"""

TOP_STATIONS_SQL = f"SELECT * FROM ({STATION_RIDES_ALL_SQL}) r WHERE rank <= 20"

STATION_MAP_SQL = """
SELECT * FROM (
  SELECT start_station_name, num_trips, lat, lon,
         row_number() OVER (ORDER BY num_trips DESC, start_station_name ASC NULLS LAST) AS rank
  FROM (SELECT start_station_name, count(*) AS num_trips,
               avg(start_station_latitude) AS lat, avg(start_station_longitude) AS lon
        FROM bike_trips GROUP BY 1) s
) r WHERE rank <= 100 AND lat IS NOT NULL AND lon IS NOT NULL
"""

TRIP_DISTANCE_KM_SQL = f"""
SELECT starttime, bikeid, start_station_id, end_station_id, {_HAVERSINE_SQL} AS distance_km
FROM (SELECT *, {_H_SQL} AS h FROM bike_trips) t
"""

TRIP_COUNT_SQL = "SELECT count(*) AS num_rows FROM bike_trips"

STATION_ROUTE_COUNTS_SQL = f"""
SELECT * FROM (
  SELECT start_station_name, end_station_name, rides, avg_distance_km,
         row_number() OVER (ORDER BY rides DESC, start_station_name ASC NULLS LAST,
                                     end_station_name ASC NULLS LAST) AS rank
  FROM (SELECT start_station_name, end_station_name, count(*) AS rides,
               avg({_HAVERSINE_SQL}) AS avg_distance_km
        FROM (SELECT *, {_H_SQL} AS h FROM bike_trips) t GROUP BY 1, 2) r
) x WHERE rank <= 100
"""
