"""Where stations and bikes stand: the station directory, hourly balances, moves without a ride, doubtful trips.

A trip tells of two places, its start and its end. ``station_mentions`` gives both sides as rows, so each job reads the
trips once and groups the sides map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions import hour_start

DAY_SECONDS = 86_400


def station_mentions(trips: DataFrame) -> DataFrame:
    """Two rows per trip: the start and the end, as ``station_id, name, latitude, longitude, time, departs``."""

    def side(name: str, time: str, departs: int) -> Column:
        return F.struct(
            F.col(f"{name}_station_id").alias("station_id"),
            F.col(f"{name}_station_name").alias("name"),
            F.col(f"{name}_station_latitude").alias("latitude"),
            F.col(f"{name}_station_longitude").alias("longitude"),
            F.col(time).alias("time"),
            F.lit(departs).alias("departs"),
        )

    return trips.select(F.inline(F.array(side("start", "starttime", 1), side("end", "stoptime", 0))))


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per station id: its usual name, mean position, departures, arrivals and period of use.

    Names are compared without outer spaces and with runs of spaces made one; the most frequent wins, ties go to
    the lowest. Ids without any name or position keep NULL there.
    """
    name = F.regexp_replace(F.trim("name"), " +", " ")
    by_name = (
        station_mentions(trips)
        .where("station_id IS NOT NULL")
        .groupBy("station_id", F.when(name != "", name).alias("name"))
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.sum("departs").alias("departures"),
            *[F.sum(c).alias(f"{c}_sum") for c in ("latitude", "longitude")],
            *[F.count(c).alias(f"{c}_count") for c in ("latitude", "longitude")],
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    rank = F.when(F.col("name").isNotNull(), F.struct((-F.col("mentions")).alias("order"), "name"))
    return by_name.groupBy("station_id").agg(
        F.min(rank)["name"].alias("station_name"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(c) for c in ("latitude", "longitude")],
        F.sum("departures").alias("num_departures"),
        F.sum(F.col("mentions") - F.col("departures")).alias("num_arrivals"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def station_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals, their difference and its running sum per station and hour with any traffic.

    The running sum windows over the hours of a station, not over its trips, so a busy station stays small.
    """
    hourly = (
        station_mentions(trips)
        .where("station_id IS NOT NULL AND time IS NOT NULL")
        .groupBy("station_id", hour_start("time").alias("hour"))
        .agg(F.sum("departs").alias("departures"), F.sum(1 - F.col("departs")).alias("arrivals"))
        .withColumn("net_bikes", F.col("arrivals") - F.col("departures"))
    )
    so_far = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("running_net", F.sum("net_bikes").over(so_far))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Moves without a ride: a bike's next trip starts at another station than its last one ended.

    Trips are put in order within each bike and day; a day's last trip then meets the next day's first among the
    outer trips of the days alone. So one bike id with very many trips is spread over its days. Copies of a
    trip count once; trips without a bike or start time are left out.
    """
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    ascending = [F.col(c).asc_nulls_first() for c in order]
    following = F.struct(F.col("start_station_id").alias("to_station_id"), F.col("starttime").alias("found_at"))
    day = Window.partitionBy("bikeid", "day").orderBy(*ascending)
    ordered = (
        trips.select("bikeid", *order)
        .where("bikeid IS NOT NULL AND starttime IS NOT NULL")
        .distinct()
        .withColumn("day", F.to_date("starttime"))
        .withColumns({"next": F.lead(following).over(day), "opens_day": F.row_number().over(day) == 1})
    )
    outer = ordered.where("opens_day OR next IS NULL")
    bike = Window.partitionBy("bikeid").orderBy(*ascending)
    across = outer.withColumns({"closes_day": F.col("next").isNull(), "next": F.lead(following).over(bike)})
    pairs = ordered.where("next IS NOT NULL").unionByName(
        across.where("closes_day AND next IS NOT NULL").drop("closes_day")
    )
    return pairs.where("end_station_id != next.to_station_id AND stoptime <= next.found_at").select(
        "bikeid",
        F.col("end_station_id").alias("from_station_id"),
        F.col("stoptime").alias("left_at"),
        "next.to_station_id",
        "next.found_at",
    )


def check_durations(trips: DataFrame) -> DataFrame:
    """``trips`` with ``elapsed_seconds`` between their times and two flags that are never NULL.

    ``disagrees``: the recorded duration is off by a second or more. ``lasts_days``: either figure reaches a
    day. Missing values raise neither flag.
    """
    elapsed = F.timestamp_diff("MICROSECOND", F.col("starttime"), F.col("stoptime")) / 1e6
    checked = trips.withColumn("elapsed_seconds", elapsed)
    longest = F.greatest(F.col("tripduration").cast("double"), "elapsed_seconds")
    return checked.withColumns(
        {
            "disagrees": F.coalesce(F.abs(F.col("tripduration") - F.col("elapsed_seconds")) >= 1, F.lit(False)),
            "lasts_days": F.coalesce(longest >= DAY_SECONDS, F.lit(False)),
        }
    )


def split_by_duration(trips: DataFrame) -> dict[bool, DataFrame]:
    """The checked trips with a flag (True) and without one (False).

    Each side only filters, so it can be written row by row; one write partitioned by the flag would sort all trips of a task.
    """
    checked = check_durations(trips)
    outlier = F.col("disagrees") | F.col("lasts_days")
    return {True: checked.where(outlier), False: checked.where(~outlier)}
