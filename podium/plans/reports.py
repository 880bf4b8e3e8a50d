"""Reports over both paths: medals counted live from the results topic, and the statistics of the
stream and the lake side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import encode_keyed
from podium.functions.stamp import utc_day
from podium.functions.text import normalize_text
from podium.operators.cleaning import normalize_strings, rename_conflicts
from podium.operators.stats import means_over_join
from podium.plans import lake, stream
from podium.sources.topics import Topic, read_messages
from podium.spec import LAKE_STATS, STREAM_STATS
from podium.streaming.sinks import drain, file_sink

MEDALS = ("gold", "silver", "bronze")


def record_medals(spark: SparkSession, results: Topic, ledger: str, checkpoint: str) -> DataFrame:
    """Appends every medal on the results topic that ``checkpoint`` hasn't seen to the folder
    ``ledger`` and returns the whole ledger. A retried micro-batch may repeat rows."""
    kept = ("partition", "offset", "key", "value", "timestamp")
    events = stream.decode_events(read_messages(spark, results), "json", keep=kept)
    medals = events.withColumn("medal", normalize_text(F.col("medal"))).where(F.col("medal").isin(*MEDALS)).drop("sport")
    spark.createDataFrame([], medals.schema).write.mode("append").parquet(ledger)  # read back even if no record comes
    drain(medals, file_sink(ledger), checkpoint)
    return spark.read.schema(medals.schema).parquet(ledger)


def medals_by_day(ledger: DataFrame, bio: DataFrame) -> DataFrame:
    """Medals per UTC day and country. Records of equal key and value are one result, won on the day
    of the earliest; a record without a key is a result of its own. A result counts once for every
    country of its athlete, and for none (NULL) if the athlete is unknown."""
    position = F.when(F.col("key").isNull(), F.struct("partition", "offset"))
    results = ledger.groupBy("key", "value", position.alias("position"), "athlete_id", "medal").agg(F.min("timestamp").alias("won"))
    # An athlete's results become a few rows before they meet the countries.
    totals = results.groupBy(utc_day(F.col("won")).alias("day"), F.col("athlete_id").cast("long").alias("athlete_id")).agg(
        *[F.count_if(F.col("medal") == medal).alias(medal) for medal in MEDALS])
    countries = normalize_strings(bio.select("athlete_id", "country_noc")).distinct()
    return totals.join(countries, "athlete_id", "left").groupBy("day", "country_noc").agg(*[F.sum(medal).alias(medal) for medal in MEDALS])


def compare_paths(bio: DataFrame, facts: DataFrame) -> DataFrame:
    """The groups and means of the lake and of the stream over the same two tables, with the joined
    rows behind each. The stream's text is normalised like the lake's so that groups meet; a side
    without the group has NULL means and no rows."""
    results = lake.silver(facts)
    athletes = rename_conflicts(lake.silver(bio), results, [LAKE_STATS.on], "bio_")
    events = stream.decode_events(encode_keyed(facts, "result_id", ["athlete_id", "sport", "medal"]))
    sides = {
        "lake": means_over_join(results, athletes, LAKE_STATS, rows="rows"),
        "stream": means_over_join(normalize_strings(events), normalize_strings(stream.stream_dimension(bio)), STREAM_STATS, rows="rows"),
    }
    keys, values = LAKE_STATS.keys, ("avg_height", "avg_weight", "rows")
    both = None
    for side, means in sides.items():
        tagged = means.select(*keys, *[F.col(value).alias(f"{side}_{value}") for value in values])
        both = tagged if both is None else both.unionByName(tagged, allowMissingColumns=True)
    # Each side has a group once, so the greatest value is its only one.
    return both.groupBy(*keys).agg(
        *[F.max(f"{side}_{value}").alias(f"{side}_{value}") for value in values[:2] for side in sides],
        *[F.coalesce(F.max(f"{side}_rows"), F.lit(0)).alias(f"{side}_rows") for side in sides])
