"""The registered queries. Each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

Inputs: ``athlete_bio`` (dimension, as read from the source database), ``athlete_event_results``
(facts), ``result_messages`` and ``stat_messages`` (the two topics, as Kafka records) and
``landed_csv`` (CSV records landed for the lake, one row per record). Jobs that write layers,
topics, tables or checkpoints do so in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import encode_rows
from podium.functions.value_types import common_type
from podium.operators.cleaning import coerce_numeric, deduplicate, normalize_strings, parses, rejected, rename_conflicts
from podium.operators import history, ratings, versions
from podium.operators.quality import all_null, out_of_order, parse_outcomes, repeated_keys, repeats, unmatched
from podium.operators.stats import heavy_keys, join_dimension, means_over_join, with_history
from podium.plans import delivery, increments, lake, reports, stream
from podium.sources.lake import preview, read_layer, table_parts, write_layer
from podium.sources.landed import malformed_records, parse_records, profile_columns, table_records
from podium.sources.tables import Table, append_table, overwrite_table, read_by_ranges, read_even_ranges, read_table
from podium.sources.topics import Topic, as_text, read_messages, read_messages_batch
from podium.spec import BRONZE_COLUMNS, RESULTS_TOPIC, STATS_COLUMNS, STATS_SCHEMA, STATS_TOPIC, STREAM_STATS, StatsSpec
from podium.streaming.sinks import drain, fan_out, file_sink, log_sink
from podium.workspace import new_workspace, table_name


BIO = "athlete_bio"
RESULTS = "athlete_event_results"
MEASURES = ("height", "weight")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def topic_of(tables_dir: str, name: str, topic: str) -> Topic:
    """A message table in the input folder, one file or a folder of them, read as a topic. Its path is
    written as a pattern, since Spark streams a single file only if a pattern finds it."""
    return Topic.files(topic, f"{tables_dir.rstrip('/')}/{name}.parque[t]")


# ---------------------------------------------------------------- batch lake


def bronze_athlete_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the athlete bio CSV records as the bronze table, field text unchanged."""
    root = new_workspace(spark, "lake")
    records = table(spark, tables_dir, "landed_csv")
    return lake.landing_to_bronze(spark, records, root, tables=[BIO])[BIO]


def bronze_event_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the athlete result CSV records as the bronze table, field text unchanged."""
    root = new_workspace(spark, "lake")
    records = table(spark, tables_dir, "landed_csv")
    return lake.landing_to_bronze(spark, records, root, tables=[RESULTS])[RESULTS]


def bronze_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both landed tables written as bronze with the types that their values fit; the results table."""
    root = new_workspace(spark, "lake")
    return lake.landing_to_bronze(spark, table(spark, tables_dir, "landed_csv"), root, infer=True)[RESULTS]


def profile_landed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the columns of the landed tables hold: the type that fits, missing, distinct and numeric values."""
    records, parts = table(spark, tables_dir, "landed_csv"), []
    for name in (BIO, RESULTS):
        found = profile_columns(parse_records(table_records(records, name), BRONZE_COLUMNS[name]))
        parts.append(found.select(F.lit(name).alias("table_name"), *found.columns))
    # The profile has no use for how wide a whole number is, or whether a moment has a time.
    names = {"int": "bigint", "date": "timestamp"}
    kinds = {classes: common_type(classes) for classes in range(1 << 8)}
    kinds = {classes: "double" if kind.startswith("decimal") else names.get(kind, kind) for classes, kind in kinds.items()}
    kind = F.element_at(F.array(*[F.lit(kinds[classes]) for classes in range(1 << 8)]), F.col("classes") + 1)
    found = reduce(DataFrame.union, parts)
    return found.select("table_name", "column_name", kind.alias("inferred_type"), "filled", "missing", "distinct_values", "numeric")


def _silver_layer(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = new_workspace(spark, "lake")
    write_layer(lake.silver(table(spark, tables_dir, name)), root, "silver", name)
    out = read_layer(spark, root, "silver", name)
    preview(out)
    return out


def silver_athlete_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze athlete bio normalised and deduplicated, written as silver."""
    return _silver_layer(spark, tables_dir, BIO)


def silver_event_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze athlete results normalised and deduplicated, written as silver."""
    return _silver_layer(spark, tables_dir, RESULTS)


def _silver_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return lake.silver(table(spark, tables_dir, RESULTS)), lake.silver(table(spark, tables_dir, BIO))


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, bio = _silver_pair(spark, tables_dir)
    return lake.gold_stats(results, bio)


def gold_avg_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean height and weight per sport, medal, sex and result country from the silver rules,
    stamped and written as the gold table."""
    root = new_workspace(spark, "lake")
    write_layer(_gold(spark, tables_dir), root, "gold", lake.GOLD_TABLE)
    out = read_layer(spark, root, "gold", lake.GOLD_TABLE)
    preview(out)
    return out


def multi_hop_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole lake in one job: landed CSV records through bronze and silver to gold."""
    root = new_workspace(spark, "lake")
    return lake.run_lake(spark, table(spark, tables_dir, "landed_csv"), root)


def normalize_result_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of the raw results normalised, every row kept."""
    return normalize_strings(table(spark, tables_dir, RESULTS))


def deduplicate_event_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw results with exact duplicate rows dropped, text compared as is."""
    return deduplicate(table(spark, tables_dir, RESULTS))


def coerce_bio_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bio row with height and weight as numbers, NULL where they do not parse."""
    return coerce_numeric(table(spark, tables_dir, BIO), MEASURES)


def join_results_to_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver results joined to the silver bio on athlete_id, the bio's country renamed."""
    results, bio = _silver_pair(spark, tables_dir)
    return join_dimension(results, rename_conflicts(bio, results, ["athlete_id"], "bio_"), "athlete_id")


def group_means_by_sport_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean height and weight per sport and sex under the lake rules."""
    results, bio = _silver_pair(spark, tables_dir)
    spec = StatsSpec(on="athlete_id", keys=("sport", "sex"), dim_keys=("sex",), measures=MEASURES)
    return means_over_join(results, rename_conflicts(bio, results, ["athlete_id"], "bio_"), spec)


def _gold_layer(spark: SparkSession, gold: DataFrame, name: str) -> DataFrame:
    root = new_workspace(spark, "lake")
    write_layer(gold, root, "gold", name)
    return read_layer(spark, root, "gold", name)


def medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medals per country at every edition of the Games, ranked; written as gold."""
    return _gold_layer(spark, history.medal_table(lake.silver(table(spark, tables_dir, RESULTS))), "medal_table")


def athlete_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, years, sports and medals of every athlete with a result; written as gold."""
    results, bio = (normalize_strings(table(spark, tables_dir, name)) for name in (RESULTS, BIO))
    return _gold_layer(spark, history.athlete_careers(results, bio), "athlete_careers")


def country_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries rated by who finishes ahead of whom in the same events; written as gold."""
    return _gold_layer(spark, ratings.country_strength(lake.silver(table(spark, tables_dir, RESULTS))), "country_strength")


def athlete_bio_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bio row that ever stood, normalised, with the days on which it was valid; written as gold."""
    bio, changes = (normalize_strings(table(spark, tables_dir, name)) for name in (BIO, "athlete_bio_changes"))
    return _gold_layer(spark, versions.row_history(bio, changes, "athlete_id", "changed_on"), "athlete_bio_history")


def body_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How height and weight changed per decade, for each sport and sex."""
    return history.body_trends(join_results_to_bio(spark, tables_dir))


def lake_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every landed CSV record went on its way to the gold join, per table."""
    records, root = table(spark, tables_dir, "landed_csv"), new_workspace(spark, "lake")
    for name in (BIO, RESULTS):
        write_layer(lake.silver(lake.bronze_from_records(records, name)), root, "silver", name)
    layers = {name: read_layer(spark, root, "silver", name) for name in (BIO, RESULTS)}
    parts = []
    for name, other in ((BIO, RESULTS), (RESULTS, BIO)):
        own = table_records(records, name)
        landed = F.count_if(F.col("line_no") != 1)
        counts = {"files": own.agg(F.count_distinct("file")), "landed": own.agg(landed), "malformed": malformed_records(own).agg(F.count("*"))}
        counts |= {"silver": layers[name].agg(F.count("*")), "unmatched": unmatched(layers[name], layers[other], "athlete_id").agg(F.count("*"))}
        parts += [rows.toDF("n").select(F.lit(name).alias("table_name"), F.lit(count).alias("count"), "n") for count, rows in counts.items()]
    found = reduce(DataFrame.union, parts).groupBy("table_name").pivot("count", ["files", "landed", "malformed", "silver", "unmatched"]).agg(F.sum("n"))
    copies, matched = F.col("landed") - F.col("silver"), F.col("silver") - F.col("unmatched")
    return found.select("table_name", "files", "landed", "malformed", copies.alias("copies"), "unmatched", matched.alias("matched"))


def incremental_lake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files loaded into silver in the order of their names, then gold brought up to date; what became of
    the records of every file."""
    records, root = table(spark, tables_dir, "landed_csv"), new_workspace(spark, "lake")
    loads = [increments.load_landed(spark, records, root, name) for name in (BIO, RESULTS)]
    if all(table_parts(spark, root, "silver", name) for name in (BIO, RESULTS)):
        lake.silver_to_gold(spark, root)
    return reduce(DataFrame.union, loads)


def preview_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty rows of the athlete bio table, printed at full width."""
    return preview(table(spark, tables_dir, BIO))


def orphan_event_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver results that no silver bio row matches: what the gold join drops."""
    results, bio = (normalize_strings(table(spark, tables_dir, name)) for name in (RESULTS, BIO))
    # Copies match alike, so only those of the orphans need to be dropped.
    return deduplicate(unmatched(results, bio, "athlete_id"))


def conflicting_bio_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete ids with more than one distinct silver bio row, and how many."""
    return repeated_keys(lake.silver(table(spark, tables_dir, BIO)), "athlete_id")


def conflicting_result_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result ids with more than one distinct silver result row, and how many."""
    return repeated_keys(lake.silver(table(spark, tables_dir, RESULTS)), "result_id")


def malformed_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV records whose field count differs from their file's header."""
    return malformed_records(table(spark, tables_dir, "landed_csv"))


# ---------------------------------------------------------------- stream dimension


def validated_athlete_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming dimension: bio rows whose height and weight both parse, converted."""
    return stream.stream_dimension(table(spark, tables_dir, BIO))


def _stored(spark: SparkSession, tables_dir: str, name: str, key: str) -> Table:
    """A source table as a database table, in order of its key, so that a range reads only its own part."""
    work = new_workspace(spark, "ranges")
    stored = Table.catalog(table_name(name, work), f"{work}/{name}")
    overwrite_table(table(spark, tables_dir, name).repartitionByRange(key).sortWithinPartitions(key), stored)
    return stored


def read_bio_by_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bio read from the database in ranges of equal width between stated bounds."""
    return read_by_ranges(spark, _stored(spark, tables_dir, BIO, "athlete_id"), "athlete_id", 1, 1_000_000, 10)


def plan_read_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both database tables read in ranges that hold about equally many rows, and what each range held."""
    parts = []
    for name, key in ((BIO, "athlete_id"), (RESULTS, "result_id")):
        ranges = read_even_ranges(spark, _stored(spark, tables_dir, name, key), key, 10)
        for number, rows in enumerate(ranges, 1):
            held = rows.agg(F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count("*").alias("rows"))
            parts.append(held.select(F.lit(name).alias("table_name"), F.lit(number).alias("range_no"), "*"))
    none = spark.createDataFrame([], "table_name string, range_no int, first_id bigint, last_id bigint, rows bigint")
    return reduce(DataFrame.union, parts, none)


def reconcile_stream_and_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics of both paths over the same database tables, group by group."""
    return reports.compare_paths(*[read_table(spark, _stored(spark, tables_dir, name, key)) for name, key in ((BIO, "athlete_id"), (RESULTS, "result_id"))])


def rejected_athlete_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio rows the streaming dimension drops, written to a quarantine table."""
    root = new_workspace(spark, "quarantine")
    write_layer(rejected(table(spark, tables_dir, BIO), MEASURES), root, "quarantine", BIO)
    return read_layer(spark, root, "quarantine", BIO)


def measure_parse_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the bio's height and weight text parses, counted per outcome: what the validated
    dimension keeps and why it drops the rest."""
    return parse_outcomes(table(spark, tables_dir, BIO), list(MEASURES))


# ---------------------------------------------------------------- messages


def _result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages_batch(spark, topic_of(tables_dir, "result_messages", RESULTS_TOPIC))


def decode_result_messages_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result messages decoded by JSON's own escaping rules, with each record's position."""
    messages = _result_messages(spark, tables_dir)
    return stream.decode_events(messages, rule="json", keep=("partition", "offset"))


def undecodable_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result records that decode to no athlete_id, written to a quarantine table."""
    messages = _result_messages(spark, tables_dir).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )
    decoded = stream.decode_events(messages, keep=("partition", "offset", "key", "value", "timestamp"))
    bad = decoded.where(F.col("athlete_id").isNull()).select("partition", "offset", "key", "value", "timestamp")
    root = new_workspace(spark, "quarantine")
    write_layer(bad, root, "quarantine", "result_messages")
    return read_layer(spark, root, "quarantine", "result_messages")


def unmatched_stream_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events with an athlete_id that no validated bio row has: the streaming join
    drops them for good."""
    events = stream.decode_events(_result_messages(spark, tables_dir), keep=("partition", "offset"))
    dim = stream.stream_dimension(table(spark, tables_dir, BIO))
    return unmatched(events.where(F.col("athlete_id").isNotNull()), dim, "athlete_id")


def retry_unmatched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose athlete had no valid bio on their day, and the day on which a change released them."""
    events = stream.decode_events(_result_messages(spark, tables_dir), keep=(*stream.POSITION, "timestamp"))
    valid = lambda rows: parses(rows, "height") & parses(rows, "weight")
    bio, changes = (table(spark, tables_dir, name) for name in (BIO, "athlete_bio_changes"))
    bio, changes = bio.select("athlete_id", valid(bio).alias("valid")), changes.select("athlete_id", "changed_on", valid(changes).alias("valid"))
    return versions.held_events(events, bio, changes, "athlete_id", "changed_on")


def late_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result records stamped earlier than a record before them in their topic partition,
    with the latest earlier time: the records a watermark on record time would treat as late."""
    messages = _result_messages(spark, tables_dir)
    return out_of_order(messages, ["topic", "partition"], "offset", "timestamp")


def redelivered_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result records whose key and value repeat an earlier record's (by record time, then
    partition and offset): deliveries the stream counts again."""
    messages = _result_messages(spark, tables_dir).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
        "partition",
        "offset",
    )
    return repeats(messages, ["key", "value"], ["timestamp", "partition", "offset"])


def publish_event_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result published as a keyed JSON message; returns the topic's messages as text."""
    topic = Topic.files(RESULTS_TOPIC, new_workspace(spark, "topic"))
    stream.publish_table(table(spark, tables_dir, RESULTS), topic)
    return as_text(read_messages_batch(spark, topic))


def _stat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_messages_batch(spark, topic_of(tables_dir, "stat_messages", STATS_TOPIC))
    return stream.decode_messages(messages, STATS_SCHEMA)


def current_stats_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the latest snapshot on the statistics topic, redeliveries collapsed."""
    return stream.latest_snapshot(_stat_history(spark, tables_dir)).dropDuplicates()


def distinct_stat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered statistics row once; undecodable records left out."""
    history = _stat_history(spark, tables_dir)
    return history.where(~all_null(history)).dropDuplicates()


def encode_gold_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold row as a keyless message with the whole row as JSON."""
    return encode_rows(_gold(spark, tables_dir))


def append_stats_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold rows, computed once, appended twice to a table that does not exist at first;
    returns the table read back."""
    work = new_workspace(spark, "database")
    write_layer(_gold(spark, tables_dir), work, "gold", lake.GOLD_TABLE)
    gold = read_layer(spark, work, "gold", lake.GOLD_TABLE)
    target = Table.catalog(table_name("aggregated_athlete_stats", work), f"{work}/table")
    append_table(gold, target)
    append_table(gold, target)
    return read_table(spark, target)


# ---------------------------------------------------------------- streams


def _empty_output(spark: SparkSession, schema, path: str) -> None:
    """Creates an empty Parquet folder, so reading back works when no micro-batch runs."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def _drain_to_files(spark: SparkSession, stream_df: DataFrame, work: str) -> DataFrame:
    out = f"{work}/rows"
    _empty_output(spark, stream_df.schema, out)
    drain(stream_df, fan_out(log_sink(), file_sink(out)), f"{work}/checkpoint")
    return spark.read.schema(stream_df.schema).parquet(out)


def drain_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads every record on the results topic, decodes it, prints it, then stops."""
    work = new_workspace(spark, "drain")
    messages = read_messages(spark, topic_of(tables_dir, "result_messages", RESULTS_TOPIC))
    return _drain_to_files(spark, stream.decode_events(messages), work)


def read_stat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the statistics topic from the start into typed rows, prints them, then stops."""
    work = new_workspace(spark, "drain")
    out = f"{work}/rows"
    _empty_output(spark, STATS_SCHEMA, out)
    stream.read_stats(
        spark,
        topic_of(tables_dir, "stat_messages", STATS_TOPIC),
        fan_out(log_sink(), file_sink(out)),
        f"{work}/checkpoint",
    )
    return spark.read.schema(STATS_SCHEMA).parquet(out)


def enriched_result_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded result stream joined to the validated bio, before aggregation."""
    work = new_workspace(spark, "enrich")
    source = topic_of(tables_dir, "result_messages", RESULTS_TOPIC)
    bio = table(spark, tables_dir, BIO)
    small = stream.dimension_fits_broadcast(bio)
    hot = None if small else stream.hot_athletes(spark, source, f"{work}/checkpoint")
    events = stream.decode_events(read_messages(spark, source), keep=stream.POSITION)
    enriched = stream.enriched_events(events, bio, hot_keys=hot, broadcast_dim=small).drop(*stream.POSITION)
    out = f"{work}/rows"
    _empty_output(spark, enriched.schema, out)
    drain(enriched, file_sink(out), f"{work}/checkpoint")
    return spark.read.schema(enriched.schema).parquet(out)


def run_stats_stream(
    spark: SparkSession,
    source: Topic,
    bio: DataFrame,
    work: str,
    rule: str = "strip",
    max_per_trigger: int | None = None,
    hot_keys: list | None = None,
    hot_share: float | None = 0.01,
    batch_id_column: str | None = None,
    hot_from: DataFrame | None = None,
    broadcast_limit: int = stream.BROADCAST_LIMIT,
) -> tuple[Topic, Table]:
    """Runs the statistics stream over everything on ``source`` and stops; the sinks and the
    checkpoint live under ``work``, so calling it again with the same folder resumes.
    A validated dimension of at most ``broadcast_limit`` bytes (measured over the join's
    columns) is broadcast;
    otherwise ``hot_keys`` are spread over several join tasks, or without them the athletes
    holding at least ``hot_share`` of the rows of ``hot_from`` (a bounded frame with an
    ``athlete_id`` column, such as the facts being published) or else of the events that the stream
    has seen (see ``hot_athletes``). ``batch_id_column`` records the micro-batch id of each snapshot in the
    table."""
    needed = [STREAM_STATS.on, *STREAM_STATS.dim_keys, *STREAM_STATS.measures]
    broadcast_dim = stream.dimension_fits_broadcast(bio, needed, broadcast_limit)
    hot = hot_keys
    if not broadcast_dim and hot is None and hot_share:
        if hot_from is not None:
            hot = heavy_keys(hot_from, STREAM_STATS.on, hot_share)
        else:
            hot = stream.hot_athletes(spark, source, f"{work}/checkpoint", hot_share, rule)
    stats_topic = Topic.files(STATS_TOPIC, f"{work}/stats_topic")
    stats_table = Table.catalog(table_name("aggregated_athlete_stats", work), f"{work}/stats_table")
    query = stream.stream_stats(
        spark,
        source,
        bio,
        stream.stats_sinks(stats_topic, stats_table, batch_id_column),
        f"{work}/checkpoint",
        rule=rule,
        max_per_trigger=max_per_trigger,
        available_now=True,
        hot_keys=None if broadcast_dim else hot,
        broadcast_dim=broadcast_dim,
    )
    query.awaitTermination()
    return stats_topic, stats_table


def final_snapshot(spark: SparkSession, stats_table: Table) -> DataFrame:
    """The last snapshot appended to the statistics table; no rows when no micro-batch has
    run yet (the table is created by the first one). A micro-batch that is retried after its
    rows were appended repeats them exactly; each is returned once."""
    if not stats_table.url and not spark.catalog.tableExists(stats_table.name):
        return spark.createDataFrame([], STATS_SCHEMA)
    return stream.latest_snapshot(read_table(spark, stats_table)).select(*STATS_COLUMNS).distinct()


def stream_athlete_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running means over the results topic joined to the validated bio; the final snapshot."""
    work = new_workspace(spark, "stream")
    source = topic_of(tables_dir, "result_messages", RESULTS_TOPIC)
    _, stats_table = run_stats_stream(spark, source, table(spark, tables_dir, BIO), work)
    return final_snapshot(spark, stats_table)


def stream_athlete_stats_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming statistics with messages decoded by JSON's escaping rules."""
    work = new_workspace(spark, "stream")
    source = topic_of(tables_dir, "result_messages", RESULTS_TOPIC)
    _, stats_table = run_stats_stream(spark, source, table(spark, tables_dir, BIO), work, rule="json")
    return final_snapshot(spark, stats_table)


def stream_dimension_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running means while the bio changes: every event counts with its athlete's rows as they
    stood on its day, whenever it is read; the final snapshot."""
    work = new_workspace(spark, "stream")
    source = topic_of(tables_dir, "result_messages", RESULTS_TOPIC)
    bio = with_history(table(spark, tables_dir, BIO), table(spark, tables_dir, "athlete_bio_changes"), "athlete_id", "changed_on")
    _, stats_table = run_stats_stream(spark, source, bio, work)
    return final_snapshot(spark, stats_table)


def athlete_stats_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job end to end: publish the results to the results topic, then keep
    running means sent to both sinks; returns the final snapshot."""
    work = new_workspace(spark, "stream")
    results_topic = Topic.files(RESULTS_TOPIC, f"{work}/results_topic")
    facts = table(spark, tables_dir, RESULTS)
    stream.publish_table(facts, results_topic)
    # If the join needs spreading, the published facts tell which athletes are heavy: one pruned
    # scan of their key column instead of decoding the topic.
    _, stats_table = run_stats_stream(spark, results_topic, table(spark, tables_dir, BIO), work, hot_from=facts)
    return final_snapshot(spark, stats_table)


def deliver_stats_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A recovery drill: the daily statistics are delivered to both sinks while the job fails twice between
    the two writes and is started again; returns what each sink holds in the end."""
    to = delivery.delivery_in(new_workspace(spark, "delivery"))
    bio, drill = table(spark, tables_dir, BIO), delivery.failing_at(1, 4)
    path = f"{tables_dir.rstrip('/')}/result_messages.parquet"
    delivery.until_done(lambda: delivery.deliver_stats(spark, path, bio, to, drill), 3)
    held = {"topic": delivery.topic_rows(spark, to.topic), "table": delivery.table_rows(spark, to.table)}
    none = spark.createDataFrame([], delivery.SNAPSHOT_SCHEMA)
    rows = reduce(DataFrame.unionByName, [(none if rows is None else rows).withColumn("sink", F.lit(name)) for name, rows in held.items()])
    return delivery.by_day(spark, rows, _result_messages(spark, tables_dir)).select("sink", "day", *STATS_COLUMNS[:-1])


def resume_stream_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics stream stopped within its second micro-batch, started again from its checkpoint, and
    once more when nothing is left to read; the final snapshot."""
    to = delivery.delivery_in(new_workspace(spark, "resume"))
    bio, stop = table(spark, tables_dir, BIO), delivery.failing_at(1)
    path = f"{tables_dir.rstrip('/')}/result_messages.parquet"
    last = _result_messages(spark, tables_dir).agg(F.max("offset")).first()[0] or 0
    run = lambda: delivery.deliver_stats(spark, path, bio, to, stop, "offset", last // 3 + 1)
    delivery.until_done(run, 2)
    run()
    return delivery.current_stats(spark, to).select(*STATS_COLUMNS)


def stat_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot that the statistics stream appended to its table, one for each UTC day of the topic's
    records, with the micro-batch that made it."""
    to = delivery.delivery_in(new_workspace(spark, "delivery"))
    delivery.deliver_stats(spark, f"{tables_dir.rstrip('/')}/result_messages.parquet", table(spark, tables_dir, BIO), to)
    rows = delivery.table_rows(spark, to.table)
    rows = spark.createDataFrame([], delivery.SNAPSHOT_SCHEMA) if rows is None else rows
    return delivery.by_day(spark, rows, _result_messages(spark, tables_dir)).select("day", *STATS_COLUMNS, delivery.BATCH)


def daily_medal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medals per UTC day and athlete's country, counted from the results topic; a result that the
    topic delivers several times counts once."""
    work = new_workspace(spark, "medals")
    source = topic_of(tables_dir, "result_messages", RESULTS_TOPIC)
    ledger = reports.record_medals(spark, source, f"{work}/ledger", f"{work}/checkpoint")
    return reports.medals_by_day(ledger, table(spark, tables_dir, BIO))
