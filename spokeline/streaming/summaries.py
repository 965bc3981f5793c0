"""Summaries maintained as trips stream in: hourly statistics and trips by weather.

The trip stream is aggregated per start hour with Structured Streaming's stateful aggregation. There
is deliberately no watermark: a row loaded months after its hour still updates that hour. The state
is one row per hour, so it stays small however long the stream runs. Each micro-batch receives the
hours that changed and rewrites only the months they lie in, as a new version of a versioned table, so readers
always see a whole result and a re-run batch only publishes the same result again. Progress (source
offsets and state) lives in the checkpoint folder, so a restart resumes without losing or double
counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions import haversine_km, hour_start
from spokeline.operators.history import VersionedTable
from spokeline.operators.joins import broadcast_if_small


def hourly_state(trips: DataFrame) -> DataFrame:
    """Streaming per-hour trips, average minutes and average km (no watermark)."""
    return trips.groupBy(hour_start("starttime").alias("hour")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        (F.avg("tripduration") / 60.0).alias("avg_duration_mins"),
        F.avg(
            haversine_km("start_station_latitude", "start_station_longitude",
                         "end_station_latitude", "end_station_longitude")
        ).alias("avg_distance_km"),
    )


def update_hours(table: VersionedTable, batch: DataFrame, hour: str) -> None:
    """Put the rows of ``batch`` in the place of those with the same ``hour``; only their months are written."""
    if not table.commits():
        table.create_empty(batch.schema)
    month = F.coalesce(F.date_format(hour, "yyyy-MM"), F.lit("none"))
    batch = batch.withColumn("month", month).persist()
    try:
        months = [r.month for r in batch.select("month").distinct().collect()]  # one value a month
        if months:
            changed = broadcast_if_small(batch.select(F.col(hour).alias("changed")))
            kept = table.partitions("month", months)
            kept = kept.join(changed, F.col(hour).eqNullSafe(F.col("changed")), "left_anti").withColumn("month", month)
            table.replace_partitions(kept.unionByName(batch), "month", months, f"update changed hours of {table.name}")
    finally:
        batch.unpersist()


def _start(agg: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, processing_time: str, name: str) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.queryName(name).start()


def start_hourly_stats(
    trips: DataFrame, table: VersionedTable, checkpoint: str,
    available_now: bool = False, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep ``table`` equal to the hourly statistics of every trip streamed so far."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        update_hours(table, batch, "hour")

    return _start(hourly_state(trips), publish, checkpoint, available_now, processing_time,
                  f"hourly_stats_{abs(hash(table.path))}")


def start_weather_summary(
    trips: DataFrame, weather_view: Callable[[], DataFrame], table: VersionedTable, checkpoint: str,
    available_now: bool = False, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep ``table`` equal to trips by weather over every trip streamed so far.

    Trips are counted per start hour in the stream and kept in a table of their own, next to ``table``. Each batch updates its
    hours there and joins the counts to the current observations per hour and condition (``weather_view`` is read again every batch, so new weather
    is picked up) and sums the products: the number of trip and observation pairs per condition.
    """
    counts = trips.where(F.col("starttime").isNotNull()).groupBy(hour_start("starttime").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_trips")
    )

    hours = VersionedTable(table.spark, table.root, f"{table.name}_hours", table.clock)

    def publish(batch: DataFrame, batch_id: int) -> None:
        update_hours(hours, batch, "_hour")
        obs = (
            weather_view()
            .where(F.col("weather_conditions").isNotNull() & F.col("observation_time").isNotNull())
            .groupBy(hour_start("observation_time").alias("_hour"), "weather_conditions")
            .agg(F.count(F.lit(1)).alias("_obs"))
        )
        summary = (
            hours.current().join(broadcast_if_small(obs), "_hour")
            .groupBy(F.col("weather_conditions").alias("conditions"))
            .agg(F.sum(F.col("_trips") * F.col("_obs")).cast("bigint").alias("num_trips"))
        )
        table.create(summary, f"refresh trips by weather batch {batch_id}")

    return _start(counts, publish, checkpoint, available_now, processing_time,
                  f"weather_summary_{abs(hash(table.path))}")


def read_trip_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a plain trip table, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
