"""Trip CSV loads: DuckDB SQL on the landing tables and dialect edge cases on hand-built lines."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

import pytest

from spokeline.plans import loads
from spokeline.session import configure
from tests.oracle import assert_same_rows

CASES = [
    (loads.trip_csv_ingest, loads.TRIP_CSV_INGEST_SQL),
    (loads.trip_load_file_report, loads.TRIP_LOAD_FILE_REPORT_SQL),
    (loads.trip_truncate_reload, loads.TRIP_TRUNCATE_RELOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loads_match_duckdb_sql(spark, data_root, scale, job, sql):
    d = os.path.join(data_root, scale)
    assert_same_rows(job(spark, d), d, sql)


def test_weather_files_read_whole(spark):
    from spokeline.sources.weather import explode_weather, read_weather_files

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/weather/72502")
    with open(f"{root}/weather/72502/obs_1.json", "w") as fh:
        fh.write('[\n  {"obsTime": "2019-01-01 00:51:00", "station": 72502},\n  {"temp": null}\n]\n')
    files = read_weather_files(spark, root)
    assert files.count() == 1
    assert sorted(r.element_index for r in explode_weather(files).collect()) == [0, 1]


def test_weather_body_must_be_one_array(spark):
    from spokeline.sources.weather import explode_weather, weather_rejects

    configure(spark)
    bodies = {
        "two elements": '[{"a":1},{"a":2}]',
        "repeated key": '[{"a":1,"a":2}]',
        "empty": " [ ] ",
        "text after it": '[{"a":1}] junk',
        "two arrays": '[{"a":1}][{"a":2}]',
        "two arrays with a comma": '[{"a":1}],[{"a":2}]',
        "bracket and text after it": '[{"a":1}]] junk',
        "brace and text after it": '[{"a":1}]} junk',
        "object": '{"a":1}',
        "null": "null",
        "nothing": "",
    }
    files = spark.createDataFrame(list(bodies.items()), "file_path string, body string")
    loaded = [r.file_path for r in explode_weather(files).collect()]
    assert sorted(loaded) == ["repeated key", "two elements", "two elements"]
    rejected = {r.file_path: r.reason for r in weather_rejects(files).collect()}
    assert set(rejected) == set(bodies) - {"two elements", "repeated key", "empty"}
    assert {k for k, reason in rejected.items() if "not an array" in reason} == {"object", "null"}
