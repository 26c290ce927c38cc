"""Streaming jobs: word counts per micro-batch and running, the scoring relays,
attrition scoring and running company happiness.

Each job runs a Structured Streaming query from a topic table (or a table folder)
into a Parquet file sink with a checkpoint under the run folder, until it has caught
up with the available input, and returns what the sink committed. A rerun with the
same ``out_dir`` continues from the saved position and adds only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrox import tables
from ferrox.functions import payloads, records
from ferrox.operators import engagement, scoring
from ferrox.plans import attrition
from ferrox.plans.topics import messages_table
from ferrox.session import run_dir
from ferrox.sources.topics import TopicTable, publish
from ferrox.streaming import totals, transforms
from ferrox.streaming.alerts import AlertTable, events
from ferrox.streaming.latest import LatestRecords
from ferrox.streaming.ingest import lines_as_messages, offset_lift
from ferrox.streaming.runner import (BATCH_INTERVAL, SinkPaths, finish, read_output, run_until_caught_up, sink_paths,
                                     write_stream)

LINES_TOPIC = "lorem_ipsum"
RELAY_IN_TOPIC = "virginicasetosa"
RELAY_OUT_TOPIC = "versicolor"
RECORDS_TOPIC = "attrition_records"

WORD_COUNTS = {"n": "sum"}
VOTE_TOTALS = {"votes": "sum", "happiness": "sum", "received": "max"}


def _model(spark: SparkSession, tables_dir: str, name: str) -> scoring.LinearModel:
    return scoring.load_linear_model(tables.load(spark, tables_dir, "model_coefficients"), name)


def _deliveries(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Each message of ``topic`` once, however often it was delivered, as a stream."""
    return transforms.drop_redeliveries(messages_table(spark, tables_dir).stream(topics=[topic], splits=True))


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The rows of a table as they are added to it."""
    path = tables.table_path(tables_dir, name)
    return tables.stream(spark, path, spark.readStream.schema(spark.read.parquet(path).schema))


# Word counts -------------------------------------------------------------------------------


def stream_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      interval: str | None = BATCH_INTERVAL) -> DataFrame:
    """Word counts within each micro-batch of the lines topic; every delivery counts,
    and counts start from zero in each batch. Each batch writes its counts, and a retried
    batch replaces its own."""
    out_dir = out_dir or run_dir(spark, "stream_word_count")
    words = transforms.word_tokens(messages_table(spark, tables_dir).stream(topics=[LINES_TOPIC]))
    paths = sink_paths(out_dir, "batch_counts")
    counts = totals.batch_totals(words.withColumn("n", F.lit(1).cast("long")), ["word"], WORD_COUNTS)
    run_until_caught_up(counts, paths, interval=interval)
    return read_output(spark, paths, "batch_id long, word string, n long")


def word_count_running_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              interval: str | None = None) -> DataFrame:
    """Running word totals over the lines topic, each delivery counted once. Every
    micro-batch adds its counts to the totals, which go on after a restart."""
    out_dir = out_dir or run_dir(spark, "word_count_running_stream")
    words = transforms.word_tokens(_deliveries(spark, tables_dir, LINES_TOPIC))
    paths = sink_paths(out_dir, "word_counts")
    counts = totals.batch_totals(words.withColumn("n", F.lit(1).cast("long")), ["word"], WORD_COUNTS)
    run_until_caught_up(counts, paths, interval=interval)
    return totals.totals_so_far(read_output(spark, paths, "word string, n long, batch_id long"), ["word"], WORD_COUNTS)


# Relays ---------------------------------------------------------------------------------


def relay_topic(source: TopicTable, target: TopicTable, model: scoring.LinearModel, in_topic: str = RELAY_IN_TOPIC,
                out_topic: str = RELAY_OUT_TOPIC, interval: str | None = None,
                keep_position: bool = False) -> list[StreamingQuery]:
    """Start relaying ``in_topic`` of one topic table to ``out_topic`` of another.

    Scored lines become messages that readers of ``target`` see as any others, with new
    offsets above those it holds; with ``keep_position`` their key is the source's partition and
    offset. Lines that cannot be scored go, with their reason, to the Parquet folder
    ``<target>-rejected``. With an ``interval`` the two queries run until they are stopped, else
    until they have taken what there is. A later start continues after the last message relayed.
    """
    def scored() -> DataFrame:
        return transforms.relay_scored(transforms.drop_redeliveries(source.stream([in_topic], splits=True)), model,
                                       out_topic)

    position = F.concat_ws(":", "in_partition", "in_offset") if keep_position else F.lit(None)
    # Rejected lines have no value. They go after the numbering: Spark would move a filter below the
    # scoring and parse each line for both. So their offsets stay unused.
    relayed = lines_as_messages(scored().select(
        F.col("value").cast("string").alias("value"), position.cast("binary").alias("key")), out_topic,
        offset_lift(target, out_topic)).where(F.col("value").isNotNull())
    rejected = scored().where(F.col("status") == "rejected").select("in_partition", "in_offset", "payload", "reason")
    positions = f"{target.path}-positions/{in_topic}-{out_topic}"
    return [write_stream(relayed, SinkPaths(target.streamed_path, f"{positions}/relayed"), interval=interval,
                         partition_by=["topic", "partition"]),
            write_stream(rejected, SinkPaths(f"{target.path}-rejected", f"{positions}/rejected"), interval=interval)]


def _relayed(spark: SparkSession, tables_dir: str, out_dir: str, **options) -> DataFrame:
    """Relay the flower lines to the topic table ``<out_dir>/topics`` and read the new topic."""
    target = TopicTable(spark, f"{out_dir}/topics")
    for query in relay_topic(messages_table(spark, tables_dir), target, _model(spark, tables_dir, "flower_species"), **options):
        finish(query)
    return target.read(topics=RELAY_OUT_TOPIC)


def relay_between_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         interval: str | None = None) -> DataFrame:
    """Relay scored flower lines from one topic table to another, and what a subscriber reads."""
    relayed = _relayed(spark, tables_dir, out_dir or run_dir(spark, "relay_between_topics"), interval=interval)
    return relayed.select("topic", F.col("value").cast("string").alias("value"))


def flower_score_relay(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       interval: str | None = None) -> DataFrame:
    """Relay flower lines: parse, score and publish ``line + ' ' + label`` to the versicolor
    topic of ``<out_dir>/topics``; invalid lines go to ``<out_dir>/topics-rejected``. Returns the
    published messages with the position of the line that each came from."""
    relayed = _relayed(spark, tables_dir, out_dir or run_dir(spark, "flower_score_relay"), interval=interval,
                       keep_position=True)
    position, value = F.split(F.col("key").cast("string"), ":"), F.col("value").cast("string")
    label = F.substring_index(value, " ", -1)
    return relayed.select(position[0].cast("int").alias("partition"), position[1].cast("long").alias("offset"),
                          F.substring(value, F.lit(1), F.length(value) - F.length(label) - 1).alias("payload"),
                          label.alias("label"), value.alias("value"))


def relay_route_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       interval: str | None = None) -> DataFrame:
    """Score flower lines as they arrive and publish each, as the JSON array of its
    first two numbers, to the topic and partition of its predicted class."""
    out_dir = out_dir or run_dir(spark, "relay_route_stream")
    model = _model(spark, tables_dir, "flower_species")
    source = _deliveries(spark, tables_dir, RELAY_IN_TOPIC)
    paths = sink_paths(out_dir, "routed")
    last = messages_table(spark, tables_dir).read([RELAY_IN_TOPIC]).agg(F.max("partition")).first()[0] or 0
    run_until_caught_up(transforms.relay_routed(source, model, last + 1), paths, interval=interval,
                        partition_by=["topic", "partition"])
    return read_output(spark, paths, "in_partition int, in_offset long, predicted string, topic string, "
                                     "partition int, x double, y double")


def relay_output_delivery(spark: SparkSession, tables_dir: str, topic: str = LINES_TOPIC,
                          out_dir: str | None = None, interval: str | None = None) -> DataFrame:
    """Deliver a topic's payloads as text lines, one per delivery with a value.

    One query writes (partition, offset, line) to a Parquet sink; a second query
    streams that sink into a plain text sink, so both resume without repeats."""
    out_dir = out_dir or run_dir(spark, "relay_output_delivery")
    source = _deliveries(spark, tables_dir, topic)
    lines = source.where(F.col("value").isNotNull()).select(
        "partition", "offset", payloads.strip_one_newline(payloads.utf8_text(F.col("value"))).alias("line"))
    paths = sink_paths(out_dir, "delivered")
    run_until_caught_up(lines, paths, interval=interval)
    schema = "partition int, offset bigint, line string"
    text_paths = sink_paths(out_dir, "lines_text")
    run_until_caught_up(spark.readStream.schema(schema).parquet(paths.output).select("line"), text_paths,
                        interval=interval, fmt="text")
    return read_output(spark, paths, schema)


# Attrition and votes --------------------------------------------------------------------------


def attrition_stream_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             interval: str | None = BATCH_INTERVAL) -> DataFrame:
    """Decode and score attrition records as they arrive; undecodable or incomplete
    records go to ``status=rejected`` with their partition, offset and reason."""
    records.take_last_of_repeated_keys(spark)
    out_dir = out_dir or run_dir(spark, "attrition_stream_scoring")
    model = _model(spark, tables_dir, "employee_attrition")
    source = _deliveries(spark, tables_dir, RECORDS_TOPIC)
    paths = sink_paths(out_dir, "scored")
    run_until_caught_up(transforms.attrition_scored(source, model), paths, interval=interval,
                        partition_by=["status"])
    schema = "partition int, offset long, employee_id long, label string, margin double, status string"
    return read_output(spark, paths, schema).where("status = 'scored'").select(
        "partition", "offset", "employee_id", "label", "margin")


def attrition_live_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None, instalments: int = 3,
                           interval: str = BATCH_INTERVAL) -> DataFrame:
    """Score employee records while they are still being published. The scoring query runs on
    its trigger until it is told to stop; records without happiness go, with partition, offset
    and reason, to the quarantine ``<out_dir>/scored/status=rejected``."""
    records.take_last_of_repeated_keys(spark)
    out_dir = out_dir or run_dir(spark, "attrition_live_scoring")
    part = F.pmod(F.xxhash64("employee_id"), F.lit(instalments)).alias("part")
    attrition.record_payload(attrition.features_table(spark, tables_dir)).select("*", part).write.parquet(f"{out_dir}/records")
    published, topic = spark.read.parquet(f"{out_dir}/records"), TopicTable(spark, f"{out_dir}/topics")
    paths = sink_paths(out_dir, "scored")
    publish_part = lambda i: publish(topic, published.where(F.col("part") == i), RECORDS_TOPIC, key_col="employee_id")
    publish_part(0)
    messages = transforms.drop_redeliveries(topic.stream([RECORDS_TOPIC], splits=True, from_streams=False))
    query = write_stream(transforms.attrition_scored(messages, attrition.attrition_model(spark, tables_dir)), paths,
                         interval=interval, partition_by=["status"])
    try:
        for i in range(1, instalments):
            publish_part(i)
    finally:
        finish(query)
    schema = "employee_id long, margin double, label string, status string"
    return read_output(spark, paths, schema).where("status = 'scored'").select("employee_id", "margin", "label")


def attrition_records_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             interval: str | None = None) -> DataFrame:
    """Keep a table of each employee's latest attrition record from the records topic, where a
    message without a value deletes the record. Rejected messages are in the table's log."""
    records.take_last_of_repeated_keys(spark)
    table = LatestRecords(spark, f"{out_dir or run_dir(spark, 'attrition_records_upsert')}/latest")
    table.update(messages_table(spark, tables_dir).stream([RECORDS_TOPIC]), interval)
    return table.read()


def attrition_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, interval: str | None = None) -> DataFrame:
    """Keep a table of the moments at which an employee's score turned to leaving, as votes,
    comments and likes arrive. A rerun with the same ``out_dir`` takes only what is new."""
    table = AlertTable(spark, f"{out_dir or run_dir(spark, 'attrition_alerts')}/alerts",
                       attrition.attrition_model(spark, tables_dir), attrition.LEAVES)
    arriving = events(*(_table_stream(spark, tables_dir, name) for name in ("happiness_votes", "employee_comments", "comment_reactions")))
    table.update(tables.load(spark, tables_dir, "employees"), arriving, interval)
    return table.read()


def company_happiness_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             interval: str | None = None) -> DataFrame:
    """Per company running vote counts, mean happiness and latest receipt time as votes
    arrive. Each micro-batch adds what its votes change; a vote_id already seen, in this or
    an earlier batch, is ignored. Copies go within each part of a file first, so a
    vote sent very often does not reach one task that often."""
    out_dir = out_dir or run_dir(spark, "company_happiness_stream")
    source = _table_stream(spark, tables_dir, "happiness_votes")
    valid = source.where(F.col("happiness").between(engagement.HAPPINESS_MIN, engagement.HAPPINESS_MAX)).select(
        "vote_id", "company_code", "happiness", "received_at",
        F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("split"))
    once = valid.dropDuplicates(["split", "vote_id"]).drop("split").dropDuplicates(["vote_id"])
    measures = once.select("company_code", F.lit(1).cast("long").alias("votes"), F.col("happiness").cast("long"),
                           F.unix_micros("received_at").alias("received"))
    paths = sink_paths(out_dir, "company_totals")
    run_until_caught_up(totals.batch_totals(measures, ["company_code"], VOTE_TOTALS), paths, interval=interval)
    written = read_output(spark, paths, "company_code string, votes long, happiness long, received long, batch_id long")
    return totals.totals_so_far(written, ["company_code"], VOTE_TOTALS).select(
        "company_code", "votes", (F.col("happiness") / F.col("votes")).alias("mean_happiness"),
        F.timestamp_micros("received").alias("last_received_at"))
