"""Weather jobs: raw JSON load, quarantine, the typed view and its joins to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators import weather as ops
from spokeline.session import configure, new_work_dir
from spokeline.sources import weather as src
from spokeline.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "weather_files")


def weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw elements straight from the files (no write)."""
    return src.explode_weather(_files(spark, data_dir))


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-72502 weather view over every readable file."""
    return ops.weather_view(weather_raw(spark, data_dir))


def weather_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw weather table and its quarantine; return the table as written."""
    work = new_work_dir(spark, "weather_json_ingest")
    src.load_weather(_files(spark, data_dir), f"{work}/raw", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/raw").select(*src.RAW_COLUMNS)


def weather_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather files whose text is not a JSON array."""
    return src.weather_rejects(_files(spark, data_dir))


def weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen typed columns per observation, station 72502 only."""
    return view(spark, data_dir)


def weather_month_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather view rows of March 2019."""
    return ops.observations_in_month(view(spark, data_dir), 2019, 3)


def weather_observations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed view partitioned by month, then read March 2019 by partition pruning."""
    path = f"{new_work_dir(spark, 'weather_observations_by_month')}/observations"
    ops.store_observations(view(spark, data_dir), path)
    return ops.stored_observations_in_month(spark, path, 2019, 3)


def trip_weather_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips left-joined to the observations of their start hour."""
    trips = read_table(configure(spark), data_dir, "bike_trips")
    # stored once, since the join first measures its smaller side
    path = f"{new_work_dir(spark, 'trip_weather_pairs')}/observations"
    view(spark, data_dir).write.parquet(path)
    return ops.trip_weather_pairs(trips, spark.read.parquet(path))


def trips_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-observation pairs per weather condition, largest first."""
    trips = read_table(configure(spark), data_dir, "bike_trips")
    return ops.trips_by_weather(trips, view(spark, data_dir))


# Elements of every body that is a JSON array, typed by key (DuckDB).
WEATHER_VIEW_SQL = """
WITH elements AS (
  SELECT unnest(json_extract(body, '$[*]')) AS e
  FROM weather_files WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), typed AS (
  SELECT TRY_CAST(e->>'obsTime' AS TIMESTAMP) AS observation_time,
         e->>'station' AS station_id, e->>'name' AS city_name, e->>'country' AS country,
         TRY_CAST(e->>'latitude' AS DOUBLE) AS city_lat, TRY_CAST(e->>'longitude' AS DOUBLE) AS city_lon,
         e->>'weatherCondition' AS weather_conditions,
         TRY_CAST(e->>'coco' AS BIGINT) AS weather_conditions_code,
         TRY_CAST(e->>'temp' AS DOUBLE) AS temp, TRY_CAST(e->>'prcp' AS DOUBLE) AS rain,
         TRY_CAST(e->>'tsun' AS DOUBLE) AS tsun, TRY_CAST(e->>'wdir' AS DOUBLE) AS wind_dir,
         TRY_CAST(e->>'wspd' AS DOUBLE) AS wind_speed, TRY_CAST(e->>'dwpt' AS DOUBLE) AS dew_point,
         TRY_CAST(e->>'rhum' AS DOUBLE) AS relative_humidity, TRY_CAST(e->>'pres' AS DOUBLE) AS pressure
  FROM elements
)
SELECT * FROM typed WHERE station_id = '72502'
"""

WEATHER_MONTH_FILTER_SQL = f"""
SELECT observation_time, weather_conditions, temp FROM ({WEATHER_VIEW_SQL}) w
WHERE date_trunc('month', observation_time) = TIMESTAMP '2019-03-01 00:00:00'
"""

TRIP_WEATHER_PAIRS_SQL = f"""
SELECT t.starttime, t.bikeid, t.start_station_id, w.observation_time, w.weather_conditions, w.temp
FROM bike_trips t LEFT JOIN ({WEATHER_VIEW_SQL}) w
  ON date_trunc('hour', w.observation_time) = date_trunc('hour', t.starttime)
"""

TRIPS_BY_WEATHER_SQL = f"""
SELECT conditions, num_trips,
       row_number() OVER (ORDER BY num_trips DESC, conditions ASC) AS rank
FROM (SELECT weather_conditions AS conditions, count(*) AS num_trips
      FROM ({TRIP_WEATHER_PAIRS_SQL}) p WHERE weather_conditions IS NOT NULL GROUP BY 1) c
"""
