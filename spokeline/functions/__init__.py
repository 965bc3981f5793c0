"""Column-expression helpers: everything here compiles to JVM expressions (no Python per row)."""

from spokeline.functions.geo import haversine_km
from spokeline.functions.text import fill_prompt, is_blank, normalize_escapes
from spokeline.functions.timeparts import hour_start, month_start

__all__ = [
    "fill_prompt",
    "haversine_km",
    "hour_start",
    "is_blank",
    "month_start",
    "normalize_escapes",
]
