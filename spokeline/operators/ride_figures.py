"""Ride figures for a prompt: every hour of data counts, however many there are.

The hourly summary of some years is too long for a prompt, and a part of it gives wrong answers. Its hours are therefore rolled
up by hour of the day, part of the day, weekday, month and year in Spark. The text holds these totals, one fact
a line, and grows by a line a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import hour_start

# First hour of each part of the day, with the words that users ask for it by.
DAY_PARTS = [(0, "late night 深夜"), (5, "morning 朝"), (11, "midday 昼"), (16, "evening 夕方"), (20, "night 夜")]


def hourly_totals(trips: DataFrame) -> DataFrame:
    """(hour, rides, timed, seconds): all rides per start hour, those with a duration, and their seconds."""
    return trips.groupBy(hour_start("starttime").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"), F.count("tripduration").alias("timed"), F.coalesce(F.sum("tripduration"), F.lit(0)).alias("seconds")
    )


def _rolled_up(totals: DataFrame) -> dict[str, dict]:
    """For each way to look at time, its values in order with (rides, mean minutes)."""
    part = F.lit(DAY_PARTS[0][1])
    for first, name in DAY_PARTS[1:]:
        part = F.when(F.hour("hour") >= first, F.lit(name)).otherwise(part)
    views = {
        "hour of the day": F.date_format("hour", "HH"),
        "part of the day": part,
        "weekday": F.date_format("hour", "EEEE"),
        "month": F.date_format("hour", "MMMM"),
        "year": F.date_format("hour", "yyyy"),
        "all": F.lit("all"),
    }
    keyed = totals.select("*", F.explode(F.create_map(*[c for k, v in views.items() for c in (F.lit(k), v)])).alias("view", "value"))
    sums = keyed.groupBy("view", "value").agg(F.min("hour").alias("first"), *[F.sum(c).alias(c) for c in ("rides", "timed", "seconds")])
    out: dict[str, dict] = {view: {} for view in views}
    # at most 24 + 5 + 7 + 12 rows and one a year
    for r in sorted(sums.collect(), key=lambda r: (r.value is None, r.value)):
        out[r.view][r.value] = (r.rides, r.seconds / r.timed / 60 if r.timed else None)
    return out


def figures_text(totals: DataFrame) -> str:
    """The facts about ``totals`` (see :func:`hourly_totals`), one a line. Rides without a start time count in the sum only."""
    views = _rolled_up(totals)
    rides, minutes = views.pop("all").get("all", (0, None))

    def listed(values: dict, number) -> str:
        return ", ".join(f"{k}: {number(v)}" for k, v in values.items() if k is not None and number(v) is not None)

    def count(v: tuple) -> int:
        return v[0]

    def mean(v: tuple) -> str | None:
        return None if v[1] is None else f"{v[1]:.1f}"

    lines = [f"Rides in total 合計: {rides}" + ("" if minutes is None else f", {minutes:.1f} minutes on average")]
    hours = {int(h): v for h, v in views["hour of the day"].items() if h is not None}
    if hours:
        busiest = min(hours, key=lambda h: (-hours[h][0], h))
        quietest = min(hours, key=lambda h: (hours[h][0], h))
        lines += [
            f"Most rides take place, the busiest hour, 利用が一番多い時間帯: hour {busiest} of the day ({busiest}時), {hours[busiest][0]} rides",
            f"Fewest rides take place, the quietest hour, 利用が一番少ない時間帯: hour {quietest} of the day ({quietest}時), {hours[quietest][0]} rides",
        ]
        timed = {h: v[1] for h, v in hours.items() if v[1] is not None}
        if timed:
            longest = min(timed, key=lambda h: (-timed[h], h))
            lines.append(f"Which hour has the longest average trip 平均利用時間が一番長い時間帯: hour {longest} of the day ({longest}時), {timed[longest]:.1f} minutes")
    for view, values in views.items():
        lines.append(f"Number of rides by {view} 利用回数: {listed(values, count)}")
        lines.append(f"Average minutes by {view} 平均利用時間はどのくらい: {listed(values, mean)}")
    return "\n".join(lines)
