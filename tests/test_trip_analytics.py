"""Trip and weather analytics against their DuckDB SQL, plus edge cases on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokeline.functions import haversine_km, hour_start, month_start
from spokeline.operators import trips as trip_ops
from spokeline.plans import loads, trips, weather
from spokeline.tables import TRIP_TABLE_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    (trips.hourly_trip_stats, trips.HOURLY_TRIP_STATS_SQL),
    (trips.hourly_trip_summary, trips.HOURLY_TRIP_SUMMARY_SQL),
    (trips.monthly_trip_counts, trips.MONTHLY_TRIP_COUNTS_SQL),
    (trips.top_stations, trips.TOP_STATIONS_SQL),
    (trips.station_rides_all, trips.STATION_RIDES_ALL_SQL),
    (trips.station_map, trips.STATION_MAP_SQL),
    (trips.trip_distance_km, trips.TRIP_DISTANCE_KM_SQL),
    (trips.trip_count, trips.TRIP_COUNT_SQL),
    (trips.station_route_counts, trips.STATION_ROUTE_COUNTS_SQL),
    (weather.weather_view, weather.WEATHER_VIEW_SQL),
    (weather.weather_month_filter, weather.WEATHER_MONTH_FILTER_SQL),
    (weather.trip_weather_pairs, weather.TRIP_WEATHER_PAIRS_SQL),
    (weather.trips_by_weather, weather.TRIPS_BY_WEATHER_SQL),
    (loads.stage_list, loads.STAGE_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:9] + CASES[12:13], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_haversine_edges(spark):
    df = spark.createDataFrame(
        [(40.7, -74.0, 40.7, -74.0), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - 3.141592653589793 * 6371) < 1e-6
    assert got[2] is None


def test_truncation_is_wall_clock(spark):
    # 02:30 on a daylight-saving change day in New York stays 02:00 whatever the session zone.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30),)], "ts timestamp_ntz")
        row = df.select(hour_start("ts").alias("h"), month_start("ts").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == dt.datetime(2019, 3, 10, 2, 0)
    assert row.m == dt.datetime(2019, 3, 1, 0, 0)


def test_station_ranking_ties_and_nulls(spark):
    rows = [(None,), (None,), ("b",), ("b",), ("a",), ("a",), ("a ",)]
    df = spark.createDataFrame(rows, "start_station_name string")
    got = [tuple(r) for r in trip_ops.station_ranking(df).orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), (None, 2, 3), ("a ", 1, 4)]


def test_station_map_drops_after_cut(spark):
    rows = [("x", None, None)] * 3 + [("y", 40.0, -73.0)] * 2 + [("z", 41.0, -74.0)]
    df = spark.createDataFrame(
        rows, "start_station_name string, start_station_latitude double, start_station_longitude double"
    )
    got = trip_ops.station_map(df, 2).collect()
    assert [(r.start_station_name, r.rank) for r in got] == [("y", 2)]


def test_hourly_stats_null_hour_and_empty_average(spark):
    rows = [
        (None, None, None, None, None, None, None),
        (60, dt.datetime(2019, 1, 1, 5, 10), 40.7, -74.0, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "tripduration bigint, starttime timestamp_ntz, start_station_latitude double, "
        "start_station_longitude double, end_station_latitude double, end_station_longitude double, x int",
    )
    got = {r.hour: r for r in trip_ops.hourly_stats(df).collect()}
    assert got[None].num_trips == 1 and got[None].avg_duration_mins is None
    assert got[dt.datetime(2019, 1, 1, 5)].avg_duration_mins == 1.0
    assert got[dt.datetime(2019, 1, 1, 5)].avg_distance_km is None


def test_trip_table_schema_has_load_time():
    assert TRIP_TABLE_SCHEMA.fieldNames()[-1] == "loaded_at"
    assert F is not None


def test_stored_month_read_prunes_partitions(spark, odd):
    df = weather.weather_observations_by_month(spark, odd)
    assert_same_rows(df, odd, weather.WEATHER_MONTH_FILTER_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_month" in plan and "2019-03" in plan


def test_broadcast_guard_checks_rows_and_bytes(spark):
    from spokeline.operators.joins import broadcast_if_small, row_bytes

    df = spark.createDataFrame(
        [(1, "a" * 1000, [1.0, 2.0]), (2, None, None)], "k int, text string, v array<double>"
    )
    sizes = sorted(r[0] for r in df.select(row_bytes(df).alias("b")).collect())
    assert sizes[0] == 16 + 4 and sizes[1] >= 16 + 4 + 1000
    assert broadcast_if_small(df) is not df
    assert broadcast_if_small(df, max_rows=1) is df
    assert broadcast_if_small(df, max_bytes=500) is df
    joined = df.join(broadcast_if_small(df.select("k")), "k")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
