"""Tables over the history of the Games, from cleaned results and athletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.measures import parse_measure
from podium.operators.cleaning import deduplicate

MEDALS = ("gold", "silver", "bronze")


def edition_year(edition: Column) -> Column:
    """The year an edition starts with; NULL if its first four characters aren't digits."""
    return F.when(edition.rlike("^[0-9]{4}"), F.substring(edition, 1, 4).cast("int"))


def medal_table(results: DataFrame) -> DataFrame:
    """Medals per edition and country, ranked within the edition by gold, silver, bronze.

    A team's medal counts once however many members hold it, an individual's once per athlete.
    Copies collapse in a partial aggregation, and only one row per country reaches the ranking."""
    holder = F.when(F.coalesce("is_team_sport", F.lit(False)), F.lit(None)).otherwise(F.struct("athlete_id"))
    won = results.where(F.col("medal").isin(*MEDALS)).select("edition", "country_noc", "event", "medal", holder.alias("holder")).distinct()
    counts = won.groupBy("edition", "country_noc").agg(*[F.count_if(F.col("medal") == medal).alias(medal) for medal in MEDALS])
    best_first = Window.partitionBy("edition").orderBy(*[F.desc(medal) for medal in MEDALS])
    return counts.withColumn("rank", F.rank().over(best_first).cast("long"))


def athlete_careers(results: DataFrame, bio: DataFrame) -> DataFrame:
    """One row per athlete with a result: the least of the athlete's names, Games attended, first
    and last year, sports, and the events with each medal. Copies of a row change nothing.

    What is counted becomes distinct facts, a row each. Distinct counts side by side would have every
    task hold each of its athletes once more for every count."""
    won = F.col("medal").isin(*MEDALS)
    kept = [F.when(won, F.col(name)).alias(name) for name in ("event", "medal")]
    results = deduplicate(results.where("athlete_id is not null").select("athlete_id", "edition", "sport", *kept))
    fact = lambda kind, value, event: F.struct(kind.alias("kind"), F.col(value).alias("value"), event.alias("event"))
    none = F.lit(None).cast("string")
    facts = F.array(fact(F.lit("games"), "edition", none), fact(F.lit("sports"), "sport", none), fact(F.col("medal"), "edition", F.col("event")))
    facts = results.select("athlete_id", F.explode(facts).alias("fact")).select("athlete_id", "fact.*").where("kind is not null").distinct()
    year = F.when(F.col("kind") == "games", edition_year(F.col("value")))
    known = lambda kind: F.count_if((F.col("kind") == kind) & F.col("value").isNotNull()).alias(kind)
    careers = facts.groupBy("athlete_id").agg(
        known("games"), F.min(year).alias("first_year"), F.max(year).alias("last_year"), known("sports"),
        *[F.count_if(F.col("kind") == medal).alias(medal) for medal in MEDALS])
    names = bio.groupBy("athlete_id").agg(F.min("name").alias("name"))
    return careers.join(names, "athlete_id", "left").select("athlete_id", "name", "games", "first_year", "last_year", "sports", *MEDALS)


def body_trends(pairs: DataFrame) -> DataFrame:
    """The change of height and weight per decade for each sport and sex: ten times the slope of the
    least-squares line over the years, NULL over fewer than two different years. ``pairs`` are
    results with their athlete's text measures; NaN and infinite ones count as missing."""
    columns = [F.col("sport"), F.col("sex"), edition_year(F.col("edition")).cast("double").alias("year")]
    for name in ("height", "weight"):
        value = parse_measure(F.col(name))
        columns.append(F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value).alias(name))
    slopes, counts = [], []
    for name in ("height", "weight"):
        year = F.when(F.col(name).isNotNull(), F.col("year"))
        slope = F.when(F.min(year) < F.max(year), F.round(10 * F.regr_slope(name, "year"), 8) + 0.0)
        slopes.append(slope.alias(f"{name}_per_decade"))
        counts.append(F.count(year).alias(f"{name}_rows"))
    return pairs.select(*columns).groupBy("sport", "sex").agg(*slopes, *counts)
