"""Table history jobs on a versioned copy of the trip and weather tables.

Each job starts from the loaded tables in a fresh folder, applies the statements of its scenario and
returns the rows it reads at the end. The clock is a parameter so commit times are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.operators.history import (
    TableDroppedError,
    VersionedTable,
    latest_statement_like,
)
from spokeline.operators.trips import top_stations
from spokeline.operators.weather import trips_by_weather, weather_view
from spokeline.plans.weather import TRIPS_BY_WEATHER_SQL, WEATHER_VIEW_SQL
from spokeline.session import configure, new_work_dir
from spokeline.sources.weather import explode_weather
from spokeline.streaming.refresh import WeatherSummary
from spokeline.tables import TRIP_TABLE_SCHEMA, read_table

TRIP_COLUMN_NAMES = TRIP_TABLE_SCHEMA.fieldNames()


class ManualClock:
    """A clock that moves only when told to."""

    def __init__(self, start: dt.datetime):
        self.now = start

    def __call__(self) -> dt.datetime:
        return self.now

    def advance(self, **kwargs) -> None:
        self.now = self.now + dt.timedelta(**kwargs)


def _trip_table(spark: SparkSession, data_dir: str, job: str, clock=None) -> VersionedTable:
    spark = configure(spark)
    table = VersionedTable(spark, new_work_dir(spark, job), "trips", clock or ManualClock(dt.datetime(2019, 7, 1)))
    table.create(read_table(spark, data_dir, "bike_trips").select(*TRIP_COLUMN_NAMES), "create table trips")
    return table


def _table_figures(name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("tripduration").cast("bigint").alias("total_duration"),
    )


def trips_clone_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the trips, zero every clone duration, and report both tables' figures."""
    trips = _trip_table(spark, data_dir, "trips_clone_update")
    dev = trips.clone("trips_dev")
    dev.update({"tripduration": F.lit(0)}, "update trips_dev set tripduration = 0")
    return _table_figures("trips", trips.current()).unionByName(
        _table_figures("trips_dev", dev.current())
    )


def _oops_update(trips: VersionedTable):
    return trips.update(
        {"start_station_name": F.lit("oops")}, "update trips set start_station_name = 'oops'"
    )


def station_name_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mistaken update renames every start station; the top-station list then has one group."""
    trips = _trip_table(spark, data_dir, "station_name_overwrite")
    _oops_update(trips)
    return top_stations(trips.current(), 20)


def trips_restore_before_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo the mistaken update by restoring the version just before its statement."""
    trips = _trip_table(spark, data_dir, "trips_restore_before_update")
    bad = _oops_update(trips)
    trips.restore(trips.version_before_statement(bad.statement_id))
    return trips.current()


def trips_restore_at_offset(spark: SparkSession, data_dir: str, offset_seconds: int = 600) -> DataFrame:
    """Restore the state of ``offset_seconds`` ago, undoing an update made 5 minutes before now."""
    clock = ManualClock(dt.datetime(2019, 7, 1, 9, 0, 0))
    trips = _trip_table(spark, data_dir, "trips_restore_at_offset", clock)
    clock.advance(minutes=20)
    _oops_update(trips)
    clock.advance(minutes=5)
    trips.restore(trips.version_at_offset(offset_seconds))
    return trips.current()


def weather_drop_undrop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw weather table, check that reads fail, undrop it and read it back."""
    spark = configure(spark)
    raw = VersionedTable(spark, new_work_dir(spark, "weather_drop_undrop"), "json_weather_data")
    raw.create(explode_weather(read_table(spark, data_dir, "weather_files")))
    raw.drop()
    try:
        raw.current()
    except TableDroppedError:
        pass
    else:
        raise AssertionError("a dropped table was readable")
    raw.undrop()
    return raw.current()


def latest_update_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent statement starting with 'update' in the trip table's history."""
    clock = ManualClock(dt.datetime(2019, 7, 1, 9, 0, 0))
    trips = _trip_table(spark, data_dir, "latest_update_statement", clock)
    clock.advance(minutes=1)
    trips.update({"tripduration": F.col("tripduration")}, "update trips set tripduration = tripduration")
    clock.advance(minutes=1)
    _oops_update(trips)
    clock.advance(minutes=1)
    insert_values(spark, trips, [LATE_TRIP] * 10, clock())
    return latest_statement_like(trips.history(), "update")


def trips_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes between the trips and the trips after the mistaken update."""
    trips = _trip_table(spark, data_dir, "trips_change_feed")
    before = trips.latest().version
    _oops_update(trips)
    return trips.changes(before)


# The hand-typed trip the worksheet inserts ten times; omitted columns are NULL.
LATE_TRIP = {
    "tripduration": 269,
    "starttime": dt.datetime(2019, 3, 1, 0, 0, 0),
    "stoptime": dt.datetime(2019, 3, 1, 0, 30, 0),
    "start_station_id": 471,
    "end_station_id": 3077,
    "bikeid": 20828,
    "usertype": "Subscriber",
    "birth_year": 1983,
    "gender": 2,
}


def insert_values(spark: SparkSession, table: VersionedTable, rows: list[dict], loaded_at: dt.datetime):
    """``INSERT INTO t (cols) VALUES ...``: omitted columns are NULL, duplicates stay."""
    schema = table.latest().schema
    cols = list(rows[0])
    typed = T.StructType([schema[c] for c in cols])
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], typed)
    return table.append(df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz")),
                        f"insert into {table.name} values ...")


def late_trip_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ten identical late trips and read trips by weather over the new table."""
    clock = ManualClock(dt.datetime(2019, 7, 1, 9, 0, 0))
    trips = _trip_table(spark, data_dir, "late_trip_insert", clock)
    clock.advance(minutes=1)
    insert_values(spark, trips, [LATE_TRIP] * 10, clock())
    view = weather_view(explode_weather(read_table(spark, data_dir, "weather_files")))
    return trips_by_weather(trips.current(), view)


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trips-by-weather summary after a refresh over the current sources."""
    clock = ManualClock(dt.datetime(2019, 7, 1, 9, 0, 0))
    trips = _trip_table(spark, data_dir, "summary_refresh", clock)
    raw = VersionedTable(spark, trips.root, "json_weather_data", clock)
    raw.create(explode_weather(read_table(spark, data_dir, "weather_files")))
    summary = WeatherSummary(trips, raw)
    summary.refresh()
    return summary.read()


TRIPS_CLONE_UPDATE_SQL = """
SELECT 'trips' AS table_name, count(*) AS row_count, CAST(sum(tripduration) AS BIGINT) AS total_duration
FROM bike_trips
UNION ALL
SELECT 'trips_dev', count(*), CAST(0 AS BIGINT) FROM bike_trips
"""

STATION_NAME_OVERWRITE_SQL = "SELECT 'oops' AS station, count(*) AS rides, CAST(1 AS BIGINT) AS rank FROM bike_trips"

TRIPS_RESTORE_SQL = "SELECT * FROM bike_trips"

TRIPS_CHANGE_FEED_SQL = """
WITH new AS (
  SELECT tripduration, starttime, stoptime, start_station_id, 'oops' AS start_station_name,
         start_station_latitude, start_station_longitude, end_station_id, end_station_name,
         end_station_latitude, end_station_longitude, bikeid, membership_type, usertype,
         birth_year, gender, loaded_at FROM bike_trips
)
SELECT 'insert' AS change_type, * FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM bike_trips)
UNION ALL
SELECT 'delete' AS change_type, * FROM (SELECT * FROM bike_trips EXCEPT ALL SELECT * FROM new)
"""

LATE_TRIP_INSERT_SQL = """
WITH late AS (
  SELECT 269 AS tripduration, TIMESTAMP '2019-03-01 00:00:00' AS starttime,
         471 AS start_station_id, 20828 AS bikeid FROM range(10)
), trips AS (
  SELECT starttime, bikeid, start_station_id FROM bike_trips
  UNION ALL SELECT starttime, bikeid, start_station_id FROM late
)
SELECT conditions, num_trips, row_number() OVER (ORDER BY num_trips DESC, conditions ASC) AS rank
FROM (SELECT w.weather_conditions AS conditions, count(*) AS num_trips
      FROM trips t JOIN ({view}) w
        ON date_trunc('hour', w.observation_time) = date_trunc('hour', t.starttime)
      WHERE w.weather_conditions IS NOT NULL GROUP BY 1) c
""".replace("{view}", WEATHER_VIEW_SQL)

SUMMARY_REFRESH_SQL = f"SELECT conditions, num_trips FROM ({TRIPS_BY_WEATHER_SQL}) s"
