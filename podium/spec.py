"""Column names and schemas shared by the batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class StatsSpec:
    """Which column joins the facts to the dimension, which columns are grouped, and which
    dimension columns are averaged.

    ``keys`` is the output order of the group columns; those listed in ``dim_keys`` come from the
    dimension, the rest from the facts. Each measure is reported as ``avg_<measure>``.
    """

    on: str
    keys: tuple[str, ...]
    dim_keys: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def fact_keys(self) -> list[str]:
        return [k for k in self.keys if k not in self.dim_keys]

    def mean_name(self, measure: str) -> str:
        return f"avg_{measure}"


# The lake groups by the result's own country code; the bio's copy is renamed away.
LAKE_STATS = StatsSpec(
    on="athlete_id",
    keys=("sport", "medal", "sex", "country_noc"),
    dim_keys=("sex",),
    measures=("height", "weight"),
)
# The stream's events carry no country, so the bio's country code is the group value.
STREAM_STATS = StatsSpec(
    on="athlete_id",
    keys=("sport", "medal", "sex", "country_noc"),
    dim_keys=("sex", "country_noc"),
    measures=("height", "weight"),
)

# Order of the statistics columns in every sink and in the gold table.
STATS_COLUMNS = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp"]

# Payload of a result event on the results topic.
EVENT_SCHEMA = StructType(
    [
        StructField("athlete_id", IntegerType()),
        StructField("sport", StringType()),
        StructField("medal", StringType()),
    ]
)

# Payload of a statistics row on the statistics topic: the writer's own column names and types.
STATS_SCHEMA = StructType(
    [
        StructField("sport", StringType()),
        StructField("medal", StringType()),
        StructField("sex", StringType()),
        StructField("country_noc", StringType()),
        StructField("avg_height", DoubleType()),
        StructField("avg_weight", DoubleType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Columns of a message as a Kafka source yields it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Bronze tables as landed from CSV: every column is text except these typed ones.
BIO_COLUMNS = [
    "athlete_id", "name", "sex", "born", "height", "weight",
    "country", "country_noc", "description", "special_notes",
]
RESULT_COLUMNS = [
    "result_id", "athlete_id", "edition", "edition_id", "country_noc", "sport",
    "event", "athlete", "pos", "medal", "is_team_sport",
]
BRONZE_TYPES = {
    "athlete_bio": {"athlete_id": "bigint"},
    "athlete_event_results": {
        "result_id": "bigint",
        "athlete_id": "bigint",
        "edition_id": "bigint",
        "is_team_sport": "boolean",
    },
}
BRONZE_COLUMNS = {"athlete_bio": BIO_COLUMNS, "athlete_event_results": RESULT_COLUMNS}

RESULTS_TOPIC = "athlete_event_results"
STATS_TOPIC = "aggregated_athlete_stats"
STATS_TABLE = "aggregated_athlete_stats"
