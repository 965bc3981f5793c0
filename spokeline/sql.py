"""The SQL surface: input tables and the typed weather view as views, helpers as SQL functions.

After :func:`register`, SQL users write the same analyses as the DataFrame jobs, for example::

    SELECT hour_start(starttime) AS hour, count(*) AS num_trips,
           avg(haversine_km(start_station_latitude, start_station_longitude,
                            end_station_latitude, end_station_longitude)) AS avg_distance_km
    FROM bike_trips GROUP BY 1

The functions are SQL functions defined by expressions, so they inline into Catalyst plans and run
in generated code like built-ins. Values from users are bound as parameters, never spliced in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators.weather import weather_view
from spokeline.session import configure
from spokeline.sources.weather import explode_weather
from spokeline.tables import read_table

# SQL helper functions: name and definition.
SQL_FUNCTIONS = {
    "haversine_km": """
CREATE OR REPLACE TEMPORARY FUNCTION haversine_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
RETURNS DOUBLE
RETURN 2 * 6371.0 * asin(sqrt(
  CASE WHEN h > 1 THEN 1.0 ELSE h END))
""",
    "hour_start": """
CREATE OR REPLACE TEMPORARY FUNCTION hour_start(ts TIMESTAMP_NTZ)
RETURNS TIMESTAMP_NTZ
RETURN make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0)
""",
    "month_start": """
CREATE OR REPLACE TEMPORARY FUNCTION month_start(ts TIMESTAMP_NTZ)
RETURNS TIMESTAMP_NTZ
RETURN CAST(trunc(to_date(ts), 'MM') AS TIMESTAMP_NTZ)
""",
    "normalize_for_display": r"""
CREATE OR REPLACE TEMPORARY FUNCTION normalize_for_display(s STRING)
RETURNS STRING
RETURN replace(replace(replace(coalesce(s, ''), '\\r\\n', '\n'), '\\n', '\n'), '\\t', '\t')
""",
}

_H = (
    "pow(sin((radians(lat2) - radians(lat1)) / 2), 2)"
    " + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)"
)
SQL_FUNCTIONS["haversine_km"] = SQL_FUNCTIONS["haversine_km"].replace("h > 1", f"({_H}) > 1").replace(
    "ELSE h END", f"ELSE {_H} END"
)

TABLES = ["bike_trips", "landing_lines", "weather_files", "user_reviews", "terms_docs", "search_questions", "embeddings"]


def register_functions(spark: SparkSession) -> list[str]:
    """Define the helper SQL functions on the session; returns their names."""
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Temporary views of every present input table, plus ``json_weather_data`` and ``weather_view``."""
    names = []
    for name in TABLES:
        if os.path.exists(f"{data_dir.rstrip('/')}/{name}.parquet") or "://" in data_dir:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
            names.append(name)
    if "weather_files" in names:
        raw = explode_weather(spark.table("weather_files"))
        raw.createOrReplaceTempView("json_weather_data")
        weather_view(raw).createOrReplaceTempView("weather_view")
        names += ["json_weather_data", "weather_view"]
    return names


def register(spark: SparkSession, data_dir: str) -> SparkSession:
    """Views and functions in one call."""
    configure(spark)
    register_functions(spark)
    register_views(spark, data_dir)
    return spark


def query(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL with named parameters (``:name`` markers) bound by Spark, not by string formatting."""
    return spark.sql(text, args=params or None)


STATION_HOURLY_SQL = """
SELECT hour_start(starttime) AS hour, count(*) AS num_trips,
       avg(tripduration) / 60.0 AS avg_duration_mins
FROM bike_trips
WHERE start_station_name = :station
GROUP BY 1
"""
