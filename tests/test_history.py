"""Versioned tables: clone isolation, restores, drop and undrop, change feeds and refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokeline.operators.history import (
    TableDroppedError,
    VersionedTable,
    VersionNotFoundError,
    row_changes,
)
from spokeline.plans import history
from spokeline.session import new_work_dir
from tests.oracle import assert_same_rows

CASES = [
    (history.trips_clone_update, history.TRIPS_CLONE_UPDATE_SQL),
    (history.station_name_overwrite, history.STATION_NAME_OVERWRITE_SQL),
    (history.trips_restore_before_update, history.TRIPS_RESTORE_SQL),
    (history.trips_restore_at_offset, history.TRIPS_RESTORE_SQL),
    (history.trips_change_feed, history.TRIPS_CHANGE_FEED_SQL),
    (history.late_trip_insert, history.LATE_TRIP_INSERT_SQL),
    (history.summary_refresh, history.SUMMARY_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_jobs_match_duckdb_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def _table(spark, rows, clock=None):
    t = VersionedTable(spark, new_work_dir(spark, "test"), "t", clock or history.ManualClock(dt.datetime(2020, 1, 1)))
    t.create(spark.createDataFrame(rows, "k string, n bigint"))
    return t


def test_clone_is_isolated(spark):
    src = _table(spark, [("a", 1), ("a", 1), (None, 2)])
    dev = src.clone("dev")
    dev.update({"n": F.lit(0)})
    assert sorted(r.n for r in src.current().collect()) == [1, 1, 2]
    assert [r.n for r in dev.current().collect()] == [0, 0, 0]


def test_drop_then_undrop(spark):
    t = _table(spark, [("a", 1)])
    t.drop()
    with pytest.raises(TableDroppedError):
        t.current()
    t.undrop()
    assert [tuple(r) for r in t.current().collect()] == [("a", 1)]


def test_unknown_statement_and_early_offset_are_errors(spark):
    clock = history.ManualClock(dt.datetime(2020, 1, 1))
    t = _table(spark, [("a", 1)], clock)
    with pytest.raises(VersionNotFoundError):
        t.version_before_statement("no-such-statement")
    clock.advance(seconds=30)
    with pytest.raises(VersionNotFoundError):
        t.version_at_offset(60)


def test_restore_keeps_history(spark):
    t = _table(spark, [("a", 1)])
    bad = t.update({"k": F.lit("oops")})
    t.restore(t.version_before_statement(bad.statement_id))
    assert [r.k for r in t.current().collect()] == ["a"]
    assert [r.k for r in t.at_version(bad.version).collect()] == ["oops"]
    assert [c.action for c in t.commits()] == ["create", "update", "restore"]


def test_truncate_and_append(spark):
    t = _table(spark, [("a", 1)])
    t.truncate()
    assert t.current().count() == 0
    t.append(spark.createDataFrame([("b",)], "k string"))
    assert [tuple(r) for r in t.current().collect()] == [("b", None)]


def test_change_feed_counts_duplicates(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("oops", 1), (None, None)], "k string, n bigint")
    new = old.withColumn("k", F.lit("oops"))
    got = sorted((r.change_type, str(r.k)) for r in row_changes(old, new).collect())
    assert got == [("delete", "None"), ("delete", "a"), ("delete", "a"),
                   ("insert", "oops"), ("insert", "oops"), ("insert", "oops")]


def test_summary_refresh_follows_changes(spark, odd):
    from spokeline.sources.weather import explode_weather
    from spokeline.streaming.refresh import WeatherSummary
    from spokeline.tables import read_table

    clock = history.ManualClock(dt.datetime(2020, 1, 1))
    trips = VersionedTable(spark, new_work_dir(spark, "test"), "trips", clock)
    base = read_table(spark, odd, "bike_trips")
    trips.create(base)
    raw = VersionedTable(spark, trips.root, "raw", clock)
    raw.create(explode_weather(read_table(spark, odd, "weather_files")))
    summary = WeatherSummary(trips, raw)
    assert summary.refresh() == "full"
    assert summary.refresh() == "none"
    history.insert_values(spark, trips, [history.LATE_TRIP] * 10, clock())
    assert summary.refresh() == "incremental"
    incremental = {r.conditions: r.num_trips for r in summary.read().collect()}
    trips.update({"start_station_name": F.lit("x")})
    assert summary.refresh() == "full"
    full = {r.conditions: r.num_trips for r in summary.read().collect()}
    assert incremental == full
    trips.truncate()
    summary.refresh()
    assert summary.read().count() == 0


def test_repeat_rows_spreads_heavy_rows(spark):
    from spokeline.operators.history import repeat_rows

    df = spark.createDataFrame([("hot", 2500), ("cold", 3), ("one", 1)], "k string, n long")
    out = repeat_rows(df, "n", per_task=1000)
    got = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"hot": 2500, "cold": 3, "one": 1}
    assert out.columns == ["k"]


def test_latest_update_statement_is_the_rename(spark, odd):
    row = history.latest_update_statement(spark, odd).collect()
    assert len(row) == 1 and row[0].statement_text.startswith("update trips set start_station_name")


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_changes_read_only_differing_parts_and_equal_full_diff(spark):
    t = _table(spark, [("a", 1), ("b", 2)])
    v0 = t.latest().version
    t.append(spark.createDataFrame([("c", 3), ("a", 1)], "k string, n bigint"))
    t.update({"n": F.col("n") + 10})
    t.restore(t.commit_of(v0 + 1))
    staged = new_work_dir(spark, "staged")
    spark.createDataFrame([("d", 4)], "k string, n bigint").write.parquet(staged)
    t.append_files(staged)
    t.append_files(staged)
    assert _bag(t.current()).count(("d", "4")) == 2
    versions = [c.version for c in t.commits()]
    for i in versions:
        for j in versions:
            assert _bag(t.changes(i, j)) == _bag(row_changes(t.at_version(i), t.at_version(j))), (i, j)
    # an append is read as its new part only
    appended = t.commit_of(v0 + 1).parts[-1]
    files = t.changes(v0, v0 + 1).inputFiles()
    assert files and all(appended.rstrip("/").split("/")[-1] in f for f in files)
    with pytest.raises(VersionNotFoundError):
        t.changes(99)


def test_unreachable_log_is_an_error_not_an_empty_table(spark):
    # a made-up file system that no reader knows
    with pytest.raises(Exception, match="(?i)nowhere"):
        VersionedTable(spark, "nowhere://tables", "trips").commits()
