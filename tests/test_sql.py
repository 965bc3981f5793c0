"""The SQL surface gives the same answers as the DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokeline import sql
from spokeline.plans import trips, weather
from spokeline.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sql_functions_and_views_match_dataframe_jobs(spark, odd):
    sql.register(spark, odd)
    via_sql = spark.sql(
        """SELECT hour_start(starttime) AS hour, count(*) AS num_trips,
                  avg(tripduration) / 60.0 AS avg_duration_mins,
                  avg(haversine_km(start_station_latitude, start_station_longitude,
                                   end_station_latitude, end_station_longitude)) AS avg_distance_km
           FROM bike_trips GROUP BY 1"""
    )
    def rounded(df):
        return df.select("hour", "num_trips", *[F.round(c, 9) for c in ["avg_duration_mins", "avg_distance_km"]])

    assert _same(rounded(via_sql), rounded(trips.hourly_trip_stats(spark, odd)))
    assert _same(spark.table("weather_view"), weather.weather_view(spark, odd))


def test_parameters_are_bound_not_spliced(spark, odd):
    sql.register(spark, odd)
    name = read_table(spark, odd, "bike_trips").where("start_station_name is not null").first().start_station_name
    got = sql.query(spark, sql.STATION_HOURLY_SQL, station=name)
    want = read_table(spark, odd, "bike_trips").where(F.col("start_station_name") == name)
    assert got.agg(F.sum("num_trips")).first()[0] == want.count()
    # a quote in the value is data, not SQL
    assert sql.query(spark, sql.STATION_HOURLY_SQL, station="x' OR '1'='1").count() == 0


def test_normalize_for_display_sql(spark):
    sql.register_functions(spark)
    row = spark.sql(r"SELECT normalize_for_display('a\\r\\nb\\nc\\td\\x') AS s, normalize_for_display(NULL) AS n").first()
    assert row.s == "a\nb\nc\td\\x" and row.n == ""
