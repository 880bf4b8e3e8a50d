"""Heavy keys of a running stream, known at its next start without reading the topic again.

Every micro-batch counts its most frequent keys with Spark's sketch for them, as a metric observed on the
way, so the stream does no further pass. The counts are merged into a summary of bounded size, kept in a
note beside the checkpoint. Only the way a join is spread depends on it, never a result, so it doesn't
matter if the last micro-batch's counts are lost with the job.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from podium.sources.notes import read_note, write_note

#: Keys that a summary holds. A key with more than one in so many of all events is never missing.
TRACKED = 1000


def merged_counts(one: dict[int, int], two: dict[int, int], most: int = TRACKED) -> dict[int, int]:
    """The counts of two summaries together. If there are more than ``most`` keys, every count is lowered by
    that of the first one too many, and keys without a count are dropped: counts are then too small by at most
    the events' number over ``most``, in whatever order summaries are merged."""
    counts = {key: one.get(key, 0) + two.get(key, 0) for key in one.keys() | two.keys()}
    ranked = sorted(counts.values(), reverse=True)
    floor = ranked[most] if len(ranked) > most else 0
    return {key: count - floor for key, count in counts.items() if count > floor}


def _summary(spark: SparkSession, note: str) -> tuple[int, dict[int, int]]:
    found = json.loads(read_note(spark, note) or '{"events": 0, "counts": {}}')
    return found["events"], {int(key): count for key, count in found["counts"].items()}


def known_heavy(spark: SparkSession, note: str, share: float = 0.01) -> list[int] | None:
    """The keys with at least ``share`` of all events noted so far; None before the first micro-batch."""
    events, counts = _summary(spark, note)
    return sorted(key for key, count in counts.items() if count >= share * events) if events else None


class HeavyKeys(StreamingQueryListener):
    """Keeps the summary of one stream up to date while it runs."""

    def __init__(self, spark: SparkSession, note: str):
        self.spark, self.note, self.metric = spark, note, f"heavy_keys_{uuid.uuid4().hex}"
        self.run: str | None = None

    def watch(self, events: DataFrame, on: str) -> DataFrame:
        """The same events, counted by the whole-number column ``on`` on their way."""
        self.spark.streams.addListener(self)
        frequent = F.expr(f"approx_top_k(`{on}`, {TRACKED}, {10 * TRACKED})")
        return events.observe(self.metric, F.count(F.lit(1)).alias("events"), frequent.alias("frequent"))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        seen = event.progress.observedMetrics.get(self.metric)
        if seen:
            self.run = str(event.progress.runId)
        if seen and seen["events"]:
            events, counts = _summary(self.spark, self.note)
            frequent = {one["item"]: one["count"] for one in seen["frequent"] if one["item"] is not None}
            write_note(self.spark, self.note, json.dumps({"events": events + seen["events"], "counts": merged_counts(counts, frequent)}))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run:
            self.spark.streams.removeListener(self)
