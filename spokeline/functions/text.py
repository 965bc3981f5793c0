"""Text helpers as Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only white space of any kind that Unicode knows."""
    return F.coalesce(~_col(c).rlike(r"\P{IsWhite_Space}"), F.lit(True))


def normalize_escapes(c: Column | str) -> Column:
    """Literal backslash escapes to real characters, for display.

    NULL becomes ''. Replaced in order: backslash-r-backslash-n and backslash-n by a newline,
    backslash-t by a tab. Other backslashes are left alone.
    """
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    s = F.replace(s, F.lit("\\r\\n"), F.lit("\n"))
    s = F.replace(s, F.lit("\\n"), F.lit("\n"))
    return F.replace(s, F.lit("\\t"), F.lit("\t"))


def fill_prompt(template: str, *args: Column | str) -> Column:
    """Fill positional ``{0}``, ``{1}``, ... placeholders of ``template`` with columns.

    The template is split once on the driver and rebuilt with ``concat``; a NULL argument becomes ''.
    """
    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{(\d+)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.coalesce(_col(args[int(m.group(1))]).cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")
