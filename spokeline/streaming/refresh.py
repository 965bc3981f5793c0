"""A stored summary that follows its versioned sources.

The summary remembers which source versions it was computed from. ``refresh`` does nothing when no
source has a new version. When only inserts reached the trip table since the last refresh (and the
weather is unchanged) it adds the counts of the new trip parts to the stored counts; any other change
(update, truncate, restore, new weather) recomputes the summary from the current sources. A refresh
writes the summary as a new version of its own versioned table, so readers never see a half-written
result.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.operators.history import VersionedTable
from spokeline.operators.weather import weather_pair_counts, weather_view


class WeatherSummary:
    """``trips_by_weather_summary``: pairs per condition over a trip table and a raw weather table."""

    def __init__(self, trips: VersionedTable, weather_raw: VersionedTable, name: str = "trips_by_weather_summary"):
        self.trips = trips
        self.weather_raw = weather_raw
        self.table = VersionedTable(trips.spark, trips.root, name, trips.clock)

    def _sources_seen(self) -> dict | None:
        commits = self.table.commits()
        if not commits:
            return None
        text = commits[-1].statement_text
        return json.loads(text[text.index("{"):])

    def _compute(self, trips: DataFrame) -> DataFrame:
        return weather_pair_counts(trips, weather_view(self.weather_raw.current()))

    def refresh(self) -> str:
        """Bring the stored table up to date; returns 'none', 'incremental' or 'full'."""
        # sources may have been changed by other writers: read their logs afresh
        self.trips.refresh()
        self.weather_raw.refresh()
        trips_now, weather_now = self.trips.latest(), self.weather_raw.latest()
        seen = self._sources_seen()
        stamp = {"trips": trips_now.version, "weather": weather_now.version}
        if seen == stamp:
            return "none"
        text = "refresh " + json.dumps(stamp)
        appended_only = (
            seen is not None
            and seen["weather"] == weather_now.version
            and all(
                c.action == "insert"
                for c in self.trips.commits()
                if seen["trips"] < c.version <= trips_now.version
            )
        )
        if appended_only:
            delta = self._compute(self.trips.added_rows(seen["trips"], trips_now.version))
            merged = (
                self.table.current()
                .unionByName(delta)
                .groupBy("conditions")
                .agg(F.sum("num_trips").cast("bigint").alias("num_trips"))
            )
            self.table.create(merged, text)
            return "incremental"
        self.table.create(self._compute(self.trips.current()), text)
        return "full"

    def read(self) -> DataFrame:
        return self.table.current()
