"""Topic tables (offsets, pruning, previous values) and the shape of physical plans."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ferrox.operators import sequences
from ferrox.plans import flowers, topics
from ferrox.session import shared_dir
from ferrox.sources.files import text_scan_lines
from ferrox.sources.topics import ENVELOPE_SCHEMA, TopicTable, publish, publish_partitioned
from tests.conftest import assert_same_rows


def fresh(spark, name):
    return f"{shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_publish_assigns_unique_increasing_offsets_and_appends_twice(spark):
    table = TopicTable(spark, fresh(spark, "pub"))
    rows = spark.range(1000).select(F.col("id").cast("string").alias("value"))
    first = publish(table, rows, "lines")
    second = publish(table, rows, "lines")
    assert first.count() == 1000 and second.count() == 1000
    everything = table.read(topics=["lines"])
    assert everything.count() == 2000
    assert everything.select("partition", "offset").distinct().count() == 2000
    assert second.agg(F.min("offset")).first()[0] > first.agg(F.max("offset")).first()[0]


def test_partitioned_publish_follows_input_order(spark):
    table = TopicTable(spark, fresh(spark, "part"))
    ts = dt.datetime(2026, 1, 1)
    # made-up messages: two target partitions, incoming offsets out of order
    data = [("t", i % 2, 1000 - i, ts, None, bytearray(str(1000 - i).encode())) for i in range(500)]
    written = publish_partitioned(table, spark.createDataFrame(data, ENVELOPE_SCHEMA), order_by="offset")
    for p in (0, 1):
        rows = written.where(F.col("partition") == p).orderBy("offset").collect()
        incoming = [int(bytes(r.value).decode()) for r in rows]
        assert incoming == sorted(incoming)


def test_assigned_partition_is_pruned(spark):
    table = TopicTable(spark, fresh(spark, "prune"))
    publish(table, spark.range(100).select(F.col("id").cast("string").alias("value")), "a", partitions=1)
    plan = plan_text(table.read(topics=["a"], partitions=[0]))
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "(topic#" in filters and " = a)" in filters and "(partition#" in filters and " = 0)" in filters


def test_previous_value_across_ranges_matches_window(spark):
    rows = [(k, o, float((o * 7919) % 101)) for k in ("x", "y") for o in range(0, 3000, 3)]
    df = spark.createDataFrame(rows, "k string, o long, v double")
    got = sequences.with_previous(df, ["k"], "o", "v", "prev", block_size=64)
    expect = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert got.select("k", "o", "v", "prev").exceptAll(expect).count() == 0
    assert got.count() == df.count()


def test_text_files_read_with_line_numbers(spark):
    folder = fresh(spark, "text")
    os.makedirs(folder)
    # made-up files: a carriage return, an empty line and no final newline
    with open(f"{folder}/a.txt", "w", newline="") as f:
        f.write("one two\r\n\n  three\nlast")
    with open(f"{folder}/b.txt", "w", newline="") as f:
        f.write("x\n")
    got = [(r.source_file, r.line_no, r.line) for r in text_scan_lines(spark, folder).orderBy("source_file", "line_no").collect()]
    assert got == [("a.txt", 1, "one two\r"), ("a.txt", 2, ""), ("a.txt", 3, "  three"), ("a.txt", 4, "last"),
                   ("b.txt", 1, "x")]


def test_scoring_and_routing_need_no_shuffle_or_python(spark, small_tables):
    routed = flowers.route_by_class(spark, small_tables)
    scored = flowers.classify_batch(spark, small_tables)
    for df in (routed, scored):
        plan = plan_text(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = plan_text(flowers.spread_partitions(spark, small_tables))
    assert "ReadSchema: struct<sample_id:bigint,class:string>" in plan
    assert "PushedFilters: [IsNotNull(class), EqualTo(class,Iris-versicolor)]" in plan


def test_kafka_options_match_topic_reads():
    from ferrox.sources.topics import kafka_reader_options

    sub = kafka_reader_options("b:9092", topics=["a", "b"])
    assert sub["subscribe"] == "a,b" and sub["startingOffsets"] == "earliest"
    assigned = kafka_reader_options("b:9092", assign={"virginicasetosa": [1]}, starting_offsets="latest")
    assert assigned["assign"] == '{"virginicasetosa": [1]}' and "subscribe" not in assigned


def test_messages_for_a_broker(spark, odd_tables):
    assert_same_rows(topics.broker_publish(spark, odd_tables), odd_tables,
                     'SELECT topic, "partition", "key", "value" FROM topic_messages')
    with pytest.raises(Exception):  # nobody listens at this address
        topics.broker_publish(spark, odd_tables, "localhost:1")
