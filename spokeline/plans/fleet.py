"""Fleet jobs: the station directory, station balances, bikes moved without a ride, and doubtful trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators import fleet as ops
from spokeline.session import configure, new_work_dir
from spokeline.tables import read_table


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station master table, written and read back: one name, position and period of use per station id."""
    path = new_work_dir(configure(spark), "station_directory")
    ops.station_directory(read_table(spark, data_dir, "bike_trips")).write.parquet(f"{path}/stations")
    return spark.read.parquet(f"{path}/stations")


def station_bike_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour: bikes that left and arrived, and how the balance runs."""
    return ops.station_balance(read_table(configure(spark), data_dir, "bike_trips"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and times between which a bike was moved without a ride."""
    return ops.bike_relocations(read_table(configure(spark), data_dir, "bike_trips"))


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips to review for their duration.

    The trips are written as two tables: ``outlier=true`` is the review table returned here, and
    ``outlier=false`` holds the trips that averages should read.
    """
    path = new_work_dir(configure(spark), "trip_durations")
    for outlier, trips in ops.split_by_duration(read_table(spark, data_dir, "bike_trips")).items():
        trips.write.parquet(f"{path}/outlier={str(outlier).lower()}")
    return spark.read.parquet(f"{path}/outlier=true")


_MENTIONS_SQL = """
  SELECT start_station_id AS station_id, start_station_name AS name, start_station_latitude AS latitude,
         start_station_longitude AS longitude, starttime AS time, 1 AS departs FROM bike_trips
  UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, stoptime, 0 FROM bike_trips
"""

STATION_DIRECTORY_SQL = f"""
WITH m AS (SELECT *, regexp_replace(trim(name, ' '), ' +', ' ', 'g') AS clean
           FROM ({_MENTIONS_SQL}) s WHERE station_id IS NOT NULL),
names AS (SELECT station_id, clean,
                 row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, clean) AS place
          FROM m WHERE clean != '' GROUP BY 1, 2)
SELECT m.station_id, any_value(names.clean) AS station_name, avg(latitude) AS latitude, avg(longitude) AS longitude,
       CAST(sum(departs) AS BIGINT) AS num_departures, CAST(sum(1 - departs) AS BIGINT) AS num_arrivals,
       min(time) AS first_seen, max(time) AS last_seen
FROM m LEFT JOIN names ON m.station_id = names.station_id AND names.place = 1 GROUP BY 1
"""

STATION_BIKE_BALANCE_SQL = f"""
SELECT *, CAST(sum(net_bikes) OVER (PARTITION BY station_id ORDER BY hour) AS BIGINT) AS running_net
FROM (SELECT station_id, date_trunc('hour', time) AS hour, CAST(sum(departs) AS BIGINT) AS departures,
             CAST(sum(1 - departs) AS BIGINT) AS arrivals, CAST(sum(1 - 2 * departs) AS BIGINT) AS net_bikes
      FROM ({_MENTIONS_SQL}) m WHERE station_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2) h
"""

BIKE_RELOCATIONS_SQL = """
SELECT bikeid, end_station_id AS from_station_id, stoptime AS left_at, to_station_id, found_at
FROM (SELECT *, lead(start_station_id) OVER w AS to_station_id, lead(starttime) OVER w AS found_at
      FROM (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM bike_trips
            WHERE bikeid IS NOT NULL AND starttime IS NOT NULL) t
      WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, stoptime NULLS FIRST, start_station_id NULLS FIRST,
                                                end_station_id NULLS FIRST)) p
WHERE end_station_id != to_station_id AND stoptime <= found_at
"""

TRIP_DURATION_OUTLIERS_SQL = """
SELECT * FROM (
  SELECT *, coalesce(abs(tripduration - elapsed_seconds) >= 1, false) AS disagrees,
         coalesce(tripduration >= 86400, false) OR coalesce(elapsed_seconds >= 86400, false) AS lasts_days
  FROM (SELECT *, date_diff('microsecond', starttime, stoptime) / 1e6 AS elapsed_seconds FROM bike_trips) t
) c WHERE disagrees OR lasts_days
"""
