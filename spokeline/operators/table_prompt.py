"""Put a table into a model prompt within a character budget.

Rows are rendered to text in Spark and their total length is one aggregation. When the whole table
fits the budget it is used whole; otherwise only the first ``max_rows`` rows in table order are used,
followed by a truncation marker. Only that bounded text reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROMPT_BUDGET_CHARS = 15_000
TRUNCATED_ROWS = 100
TRUNCATION_MARKER = "... (table truncated)"


@dataclass(frozen=True)
class TableText:
    text: str
    truncated: bool
    total_chars: int


def render_rows(df: DataFrame, columns: list[str], sep: str = " | ") -> Column:
    """One text line per row: the columns' values (NULL as empty) joined by ``sep``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def table_text(df: DataFrame, order: list[Column], budget: int = PROMPT_BUDGET_CHARS,
               max_rows: int = TRUNCATED_ROWS, sep: str = " | ") -> TableText:
    """The table as text: a header line and one line per row, truncated as described above."""
    header = sep.join(df.columns)
    lines = df.withColumn("_line", render_rows(df, df.columns, sep))
    total = lines.agg(F.sum(F.length("_line") + 1).alias("n")).first().n or 0
    total += len(header)
    truncated = total > budget
    picked = lines.orderBy(*order)
    if truncated:
        picked = picked.limit(max_rows)
    body = [r["_line"] for r in picked.select("_line").collect()]
    text = "\n".join([header, *body] + ([TRUNCATION_MARKER] if truncated else []))
    return TableText(text, truncated, total)
