"""Trip load jobs over the landing area: listing, typed load, quarantine, report, truncate and reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spokeline.operators.history import VersionedTable
from spokeline.session import configure, new_work_dir
from spokeline.sources import landing
from spokeline.tables import TRIP_SCHEMA, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "landing_lines")


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of the landing area with their line and byte counts and pattern match."""
    return landing.stage_listing(_lines(spark, data_dir))


def run_trip_load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The full load: files listed, trip table appended, quarantine and per-file report written.

    The lines are parsed once; the loaded rows become a part of the trip table as written (no copy),
    and the quarantine and report are derived from the same staged parse.
    """
    work = new_work_dir(spark, "trip_csv_load")
    landing.stage_listing(_lines(spark, data_dir)).write.parquet(f"{work}/listing")
    staged = landing.ingest_trip_lines(_lines(spark, data_dir), work)
    table = VersionedTable(spark, work, "trips")
    table.create_empty(TRIP_SCHEMA, "create table trips")
    table.append_files(staged["loaded"], "copy into trips from @landing pattern='.*csv.*'")
    landing.rejected_lines(spark, staged["staging"]).write.mode("append").parquet(f"{work}/quarantine")
    landing.load_report(spark, staged["staging"]).write.mode("append").parquet(f"{work}/load_report")
    return {
        "listing": spark.read.parquet(f"{work}/listing"),
        "trips": table.current(),
        "rejects": spark.read.parquet(f"{work}/quarantine"),
        "report": spark.read.parquet(f"{work}/load_report"),
    }


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows loaded from the matching landing files."""
    return run_trip_load(spark, data_dir)["trips"]


def trip_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines the trip load could not type."""
    return run_trip_load(spark, data_dir)["rejects"]


def trip_load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file report of the trip load."""
    return run_trip_load(spark, data_dir)["report"]


def trip_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, truncate, reload without a pattern; the row count after each stage."""
    spark = configure(spark)
    work = new_work_dir(spark, "trip_truncate_reload")
    lines = _lines(spark, data_dir)
    table = VersionedTable(spark, work, "trips")
    table.create_empty(TRIP_SCHEMA, "create table trips")
    counts = []
    first = landing.ingest_trip_lines(lines, f"{work}/first")
    table.append_files(first["loaded"], "copy into trips from @landing pattern='.*csv.*'")
    counts.append(("first_load", table.current().count()))
    table.truncate("truncate table trips")
    counts.append(("after_truncate", table.current().count()))
    again = landing.ingest_trip_lines(lines, f"{work}/reload", pattern=None)
    table.append_files(again["loaded"], "copy into trips from @landing")
    counts.append(("reload", table.current().count()))
    schema = T.StructType(
        [T.StructField("stage", T.StringType()), T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame(counts, schema)


STAGE_LIST_SQL = """
SELECT file_path, count(*) AS n_lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
       regexp_full_match(file_path, '.*csv.*') AS matches_pattern
FROM landing_lines GROUP BY file_path
"""


def _typed_sql(value: str, dtype: str) -> str:
    if dtype == "bigint":
        return f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN TRY_CAST({value} AS BIGINT) END"
    if dtype == "double":
        return (f"CASE WHEN regexp_full_match({value}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({value} AS DOUBLE) END")
    if dtype == "timestamp_ntz":
        return (
            f"CASE WHEN regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?') "
            f"THEN TRY_CAST(replace({value}, 'T', ' ') AS TIMESTAMP) "
            f"WHEN regexp_full_match({value}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({value}, '%m/%d/%Y %H:%M:%S') END"
        )
    return value


def _trip_lines_sql(pattern: str | None) -> str:
    where = f"WHERE regexp_full_match(file_path, '{pattern}')" if pattern else ""
    fields = ", ".join(
        f"NULLIF(CASE WHEN length(f[{i + 1}]) >= 2 AND f[{i + 1}][1] = '\"' AND f[{i + 1}][-1] = '\"' "
        f"THEN replace(f[{i + 1}][2:-2], '\"\"', '\"') "
        f"ELSE regexp_replace(f[{i + 1}], '\\\\(.)', '\\1', 'g') END, '') AS v{i}"
        for i in range(len(TRIP_SCHEMA.fields))
    )
    typed = ", ".join(
        f"{_typed_sql(f'v{i}', f.dataType.simpleString())} AS {f.name}" for i, f in enumerate(TRIP_SCHEMA.fields)
    )
    bad = " OR ".join(
        f"(v{i} IS NOT NULL AND ({_typed_sql(f'v{i}', f.dataType.simpleString())}) IS NULL)"
        for i, f in enumerate(TRIP_SCHEMA.fields)
    )
    return f"""
WITH split AS (
  SELECT file_path, line_no, line,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|(?:\\\\.|[^,\\\\])*),', 1) AS f
  FROM landing_lines {where}
), vals AS (SELECT file_path, line_no, line, {fields} FROM split)
SELECT file_path, line_no, line, {typed}, ({bad}) AS rejected FROM vals
"""


_TRIP_NAMES_SQL = ", ".join(f.name for f in TRIP_SCHEMA.fields)

TRIP_CSV_INGEST_SQL = (
    f"SELECT {_TRIP_NAMES_SQL} FROM ({_trip_lines_sql(landing.TRIP_FILE_PATTERN)}) t WHERE NOT rejected"
)

TRIP_CSV_REJECTS_KEYS_SQL = (
    f"SELECT file_path, line_no, line FROM ({_trip_lines_sql(landing.TRIP_FILE_PATTERN)}) t WHERE rejected"
)

TRIP_LOAD_FILE_REPORT_SQL = f"""
SELECT file_path,
       CASE WHEN errors_seen = 0 THEN 'LOADED' WHEN rows_loaded > 0 THEN 'PARTIALLY_LOADED'
            ELSE 'LOAD_FAILED' END AS status,
       rows_parsed, rows_loaded, errors_seen
FROM (SELECT file_path, count(*) AS rows_parsed, count(*) FILTER (WHERE NOT rejected) AS rows_loaded,
             count(*) FILTER (WHERE rejected) AS errors_seen
      FROM ({_trip_lines_sql(landing.TRIP_FILE_PATTERN)}) t GROUP BY file_path) r
"""

TRIP_TRUNCATE_RELOAD_SQL = f"""
SELECT 'first_load' AS stage, count(*) AS row_count FROM ({_trip_lines_sql(landing.TRIP_FILE_PATTERN)}) a WHERE NOT rejected
UNION ALL SELECT 'after_truncate', 0
UNION ALL SELECT 'reload', count(*) FROM ({_trip_lines_sql(None)}) b WHERE NOT rejected
"""
