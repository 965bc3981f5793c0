"""Fleet jobs against their DuckDB SQL, and the move search on a small built table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from spokeline.operators import fleet as ops
from spokeline.plans import fleet
from tests.oracle import assert_same_rows

CASES = [
    (fleet.station_directory, fleet.STATION_DIRECTORY_SQL),
    (fleet.station_bike_balance, fleet.STATION_BIKE_BALANCE_SQL),
    (fleet.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
    (fleet.trip_duration_outliers, fleet.TRIP_DURATION_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_moves_within_a_day_and_over_days(spark):
    def at(day, hour):
        return dt.datetime(2019, 6, day, hour)

    rides = [
        (1, at(1, 8), at(1, 9), 10, 11),
        (1, at(1, 8), at(1, 9), 10, 11),  # a copy
        (1, at(1, 12), at(1, 13), 12, 13),  # found at 12, left at 11
        (1, at(4, 7), at(4, 8), 14, 14),  # found at 14 three days after it was left at 13
        (1, at(4, 9), None, 14, None),
        (1, at(5, 9), at(5, 10), 20, 20),  # follows a trip without an end
        (None, at(1, 9), at(1, 10), 1, 2),
    ]
    trips = spark.createDataFrame(
        rides,
        "bikeid bigint, starttime timestamp_ntz, stoptime timestamp_ntz, start_station_id bigint, "
        "end_station_id bigint",
    )
    moves = {(r.from_station_id, r.to_station_id, r.found_at) for r in ops.bike_relocations(trips).collect()}
    assert moves == {(11, 12, at(1, 12)), (13, 14, at(4, 7))}
    assert ops.bike_relocations(trips.limit(0)).count() == 0


def test_trips_are_split_by_duration_without_sorting(spark, tmp_path, monkeypatch):
    def sorts(self, *columns):
        raise AssertionError("a partitioned write sorts all trips of a task")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    start = dt.datetime(2019, 6, 1, 8)
    hour = dt.timedelta(hours=1)
    rides = [(3600, start, start + hour), (60, start, start + hour), (60, start, start + hour), (None, start, None), (90_000, None, None)]
    trips = spark.createDataFrame(rides, "tripduration bigint, starttime timestamp_ntz, stoptime timestamp_ntz")
    trips.write.parquet(f"{tmp_path}/bike_trips.parquet")
    assert sorted(r.tripduration for r in fleet.trip_duration_outliers(spark, str(tmp_path)).collect()) == [60, 60, 90_000]
    rest = ops.split_by_duration(trips)[False].select(*trips.columns).collect()
    assert sorted(map(str, rest)) == sorted(map(str, (r for r in trips.collect() if r.tripduration in (None, 3600))))
