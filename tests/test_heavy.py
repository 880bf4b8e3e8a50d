"""Heavy athletes noted by a running stream, for its next start."""

from __future__ import annotations

import json
import random
import time
from collections import Counter

from podium.plans import queries, stream
from podium.sources.notes import read_note
from podium.sources.topics import Topic, write_messages
from podium.streaming.heavy import known_heavy, merged_counts



def _publish(spark, topic, athletes):
    """Made-up results, one message for each athlete named."""
    rows = [(None, json.dumps({"athlete_id": athlete, "sport": "Judo"})) for athlete in athletes]
    write_messages(spark.createDataFrame(rows, "key string, value string"), topic)


def test_an_athlete_that_becomes_heavy_later_is_spread(spark, scratch, monkeypatch):
    topic = Topic.files("athlete_event_results", f"{scratch}/topic")
    bio = spark.createDataFrame([(number, "Male", "FRA", "180", "80") for number in range(400)], "athlete_id long, sex string, country_noc string, height string, weight string")
    checkpoint = f"{scratch}/checkpoint"
    _publish(spark, topic, range(400))
    assert stream.hot_athletes(spark, topic, checkpoint) == []
    spread = []
    original = stream.enrich_stream
    monkeypatch.setattr(stream, "enrich_stream", lambda *args, **named: spread.append(named["hot_keys"]) or original(*args, **named))
    for athletes, total in (([7] * 300 + [None] * 20, 400), ([1, 2, 3], 720)):
        queries.run_stats_stream(spark, topic, bio, scratch, broadcast_limit=0)
        note = stream.heavy_note(checkpoint)
        for _ in range(100):  # progress is reported shortly after a micro-batch
            if known_heavy(spark, note) is not None and json.loads(read_note(spark, note))["events"] >= total:
                break
            time.sleep(0.1)
        _publish(spark, topic, athletes)
    # The first messages alone wouldn't show it.
    monkeypatch.setattr(stream, "FIRST_MESSAGES", 0)
    queries.run_stats_stream(spark, topic, bio, scratch, broadcast_limit=0)
    assert spread == [[], [], [7]]


def test_merged_counts_keep_every_heavy_key():
    draw = random.Random(1)
    events = [draw.choice([5] * 2 + [6] + list(range(10, 400)) * 1) if draw.random() < 0.8 else 5 for _ in range(20_000)]
    summaries = [dict(Counter(events[low : low + 500])) for low in range(0, len(events), 500)]
    exact = Counter(events)
    for order in (summaries, summaries[::-1]):
        counts = {}
        for summary in order:
            counts = merged_counts(counts, summary, most=50)
        assert len(counts) <= 50 and 5 in counts
        assert all(0 <= exact[key] - count <= len(events) / 50 for key, count in counts.items())
        assert all(key in counts for key, count in exact.items() if count > len(events) / 50)
