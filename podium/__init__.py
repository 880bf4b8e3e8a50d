"""Athlete statistics on Spark.

Enriches athlete results with the athlete dimension and computes mean height and weight
per sport, medal, sex and country, two ways:

* a batch lake: landed CSV records -> bronze -> silver (normalised, deduplicated) -> gold;
* a stream: results published as JSON messages -> decoded -> joined to the validated
  dimension -> running means, each snapshot delivered to a message topic and a table.

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on batch and streaming frames and stays inside
whole-stage code generation.
"""

from podium.spec import LAKE_STATS, STREAM_STATS, StatsSpec

__all__ = ["LAKE_STATS", "STREAM_STATS", "StatsSpec"]
