"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side that is ever broadcast, in rows and in estimated bytes. A broadcast copy goes to every
# executor, so the bounds are on what one executor can hold next to its tasks, not on the cluster's
# size. Both are checked: many narrow rows and a few very wide ones (long texts) are both too big.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
ROW_OVERHEAD_BYTES = 16
# Fixed widths of the flat types, in bytes; any other flat type counts as 8.
FIXED_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _field_bytes(df: DataFrame, field: T.StructField) -> Column:
    c = df[field.name]
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(FIXED_WIDTHS.get(type(t), 8))


def row_bytes(df: DataFrame) -> Column:
    """Estimated in-memory size of each row: text and nested values by their length, others fixed."""
    size = F.lit(ROW_OVERHEAD_BYTES)
    for field in df.schema.fields:
        size = size + _field_bytes(df, field)
    return size


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Both are measured by an explicit job that adds them up inside each task, so the broadcast never
    depends on a plan-time size estimate and no rows are moved to measure them. Beyond either bound the join falls back to
    a shuffle join, where adaptive execution splits skewed keys.
    """
    n, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes(df))).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df
