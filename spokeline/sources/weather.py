"""Weather observation files: one JSON array per file, one semi-structured row per element.

Files arrive as rows ``(file_path, loaded_at, body)`` (the text of each file), either from a table or
from :func:`read_weather_files`. Bodies are parsed into VARIANT; a body that is not one JSON value as a whole, or
whose top-level value is not an array, goes to quarantine instead of failing the load. Of a repeated key the last
value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = ["file_path", "element_index", "v"]


def read_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file below ``path`` whole, as ``(file_path, loaded_at, body)``."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
            F.col("value").alias("body"),
        )
    )


def _parsed(files: DataFrame) -> DataFrame:
    # The parser stops at the end of the first value. Inside brackets the whole body must be one value: text after it breaks
    # it, and a second value makes a second element. Only a body that closes more brackets than it opens could still pass,
    # so a body that isn't an array or has two closing brackets in a row is also parsed inside braces.
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    plain = F.col("body").rlike(r"^\s*\[") & ~F.col("body").rlike(r"\]\s*\]")
    closed = F.when(plain, True).otherwise(F.try_parse_json(F.concat(F.lit('{"a":'), "body", F.lit("}"))).isNotNull())
    whole = files.select("file_path", F.when((F.size(wrapped) == 1) & closed, wrapped[0]).alias("doc"))
    return whole.withColumn("elements", F.try_variant_get("doc", "$", "array<variant>"))


def explode_weather(files: DataFrame) -> DataFrame:
    """One row per array element: ``file_path, element_index`` (0-based) and the element ``v``."""
    return (
        _parsed(files)
        .where(F.col("elements").isNotNull())
        .select("file_path", F.posexplode("elements").alias("element_index", "v"))
        .withColumn("element_index", F.col("element_index").cast("bigint"))
    )


def weather_rejects(files: DataFrame) -> DataFrame:
    """Files whose body is not a JSON array, with the reason."""
    return (
        _parsed(files)
        .where(F.col("elements").isNull())
        .select(
            "file_path",
            F.when(F.col("doc").isNull(), F.lit("body is not valid JSON"))
            .otherwise(
                F.concat(
                    F.lit("top-level JSON value is "),
                    F.coalesce(F.schema_of_variant("doc"), F.lit("null")),
                    F.lit(", not an array"),
                )
            )
            .alias("reason"),
        )
    )


def load_weather(files: DataFrame, raw_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Write the raw weather table and the quarantine of unreadable files.

    The body is parsed once per write; writes are plain Parquet, so a retried task rewrites only its
    own file and a failed job leaves no committed output.
    """
    explode_weather(files).write.mode(mode).parquet(raw_path)
    weather_rejects(files).write.mode(mode).parquet(quarantine_path)
