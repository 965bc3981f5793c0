"""Zone-free truncation of wall-clock (TIMESTAMP_NTZ) values.

``date_trunc`` turns a TIMESTAMP_NTZ into a zoned TIMESTAMP and truncates in the session zone, which
moves hours across daylight-saving gaps. Rebuilding the value from its fields stays wall-clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, as TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def month_start(ts: Column | str) -> Column:
    """``ts`` truncated to the first of its month at 00:00, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")
