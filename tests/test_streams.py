"""Streaming queries: per-batch resets, restarts, and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from ferrox.operators.scoring import LinearModel
from ferrox.plans import relay, streams, text
from ferrox.session import shared_dir
from ferrox.sources.topics import ENVELOPE_SCHEMA, TopicTable
from ferrox.streaming import totals, transforms
from ferrox.streaming.runner import read_output, run_until_caught_up, sink_paths
from tests.conftest import normalized


def fresh(spark, name):
    return f"{shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def messages(spark, rows):
    """Envelope rows (topic, partition, offset, payload text); made up for the test."""
    ts = dt.datetime(2026, 1, 1)
    data = [(t, p, o, ts, None, None if v is None else bytearray(v.encode())) for t, p, o, v in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def test_counts_start_from_zero_in_every_batch(spark):
    base = fresh(spark, "batches")
    table = TopicTable(spark, f"{base}/topic")
    # two arrivals: batch 0 is "a a", batch 1 is "a"
    messages(spark, [("lines", 0, 0, '"a a\\n"')]).write.partitionBy("topic", "partition").parquet(table.path)
    messages(spark, [("lines", 0, 1, '"a\\n"')]).write.mode("append").partitionBy("topic", "partition").parquet(table.path)
    words = transforms.word_tokens(table.stream(topics=["lines"], max_files_per_trigger=1))
    paths = sink_paths(base, "counts")
    run_until_caught_up(totals.batch_totals(words.withColumn("n", F.lit(1)), ["word"], {"n": "sum"}), paths)
    got = read_output(spark, paths).orderBy("batch_id").collect()
    assert [(r.batch_id, r.word, r.n) for r in got] == [(0, "a", 2), (1, "a", 1)]


def test_running_totals_go_on_after_a_restart(spark):
    base, how = fresh(spark, "running"), {"n": "sum", "top": "max"}
    paths, schema = sink_paths(base, "totals"), "k string, n long, top long"
    arrivals = [[("a", 1, 5), ("a", 2, 3), ("b", 1, None), (None, 4, 1)], [("a", 10, 4), ("b", 1, -7)], [("c", 1, 1)]]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/in")
        run_until_caught_up(totals.batch_totals(spark.readStream.schema(schema).parquet(f"{base}/in"), ["k"], how), paths)
    written = read_output(spark, paths)
    assert normalized(totals.totals_so_far(written, ["k"], how).collect()) == normalized(
        [("a", 13, 5), ("b", 2, -7), ("c", 1, 1), (None, 4, 1)])
    # a batch writes its own keys and no others
    assert normalized(written.groupBy("batch_id").count().collect()) == [(0, 3), (1, 2), (2, 1)]


def test_tasks_add_up_more_rows_than_they_hold(spark, monkeypatch):
    monkeypatch.setattr(totals, "HELD_ROWS", 10)
    rows = spark.range(5000).selectExpr("cast(id % 700 as string) AS k", "id AS n")
    got = totals.batch_totals(rows, ["k"], {"n": "sum"}).drop("batch_id")
    assert normalized(got.collect()) == normalized(rows.groupBy("k").agg(F.sum("n")).collect())


def test_tasks_add_up_rows_that_follow_totals(spark, monkeypatch):
    monkeypatch.setattr(totals, "HELD_ROWS", 10)
    rows = spark.range(0, 5000, 1, 2).selectExpr("cast(id % 700 as string) AS k", "1L AS n")
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = totals.batch_totals(rows, ["k"], {"n": "sum"}).drop("batch_id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert normalized(got) == normalized(rows.groupBy("k").agg(F.sum("n")).collect())


def test_company_happiness_equals_batch(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        votes = spark.read.parquet(f"{folder}/happiness_votes.parquet").where("happiness between 1 and 4").dropDuplicates(["vote_id"])
        want = votes.groupBy("company_code").agg(F.count("*"), F.avg("happiness"), F.max("received_at"))
        assert normalized(streams.company_happiness_stream(spark, folder).collect()) == normalized(want.collect())


def test_restart_continues_without_loss_or_repeats(spark):
    from ferrox.plans.topics import consume

    base = fresh(spark, "resume")
    table = TopicTable(spark, f"{base}/topic")
    first = [("t", i % 3, i, f"m{i}") for i in range(6000)]
    later = [("t", i % 3, i, f"m{i}") for i in range(6000, 10000)]
    messages(spark, first).write.partitionBy("topic", "partition").parquet(table.path)
    consume(table, ["t"], "g", f"{base}/groups", f"{base}/out")
    messages(spark, later).write.mode("append").partitionBy("topic", "partition").parquet(table.path)
    consume(table, ["t"], "g", f"{base}/groups", f"{base}/out")
    result = consume(table, ["t"], "g", f"{base}/groups", f"{base}/out")
    assert result.count() == 10_000
    assert result.select("offset").distinct().count() == 10_000


def test_relay_stream_equals_batch(spark, small_tables):
    streamed = streams.flower_score_relay(spark, small_tables)
    batch = relay.append_prediction(spark, small_tables).dropDuplicates(["partition", "offset"])
    assert normalized(streamed.select("partition", "offset", "value").collect()) == normalized(batch.collect())


def test_route_stream_routes_every_valid_message_once(spark, small_tables):
    routed = streams.relay_route_stream(spark, small_tables)
    valid = relay.delimited_to_features(spark, small_tables).where("valid").dropDuplicates(["partition", "offset"])
    assert routed.count() == valid.count()
    assert routed.select("in_partition", "in_offset").distinct().count() == routed.count()
    by_class = {r.predicted: (r.topic, r.partition) for r in routed.where("predicted != 'Iris-versicolor'").collect()}
    assert by_class.get("Iris-virginica", ("virginicasetosa", 0)) == ("virginicasetosa", 0)
    assert by_class.get("Iris-setosa", ("virginicasetosa", 1)) == ("virginicasetosa", 1)


def test_route_stream_reads_a_table_of_several_files(spark, small_tables):
    folders = in_folders(spark, small_tables, "route", "topic_messages", "model_coefficients")
    want = streams.relay_route_stream(spark, small_tables).collect()
    assert want and normalized(streams.relay_route_stream(spark, folders).collect()) == normalized(want)


def test_route_stream_without_valid_lines_is_empty(spark, small_tables):
    base = in_folders(spark, small_tables, "no-lines", "model_coefficients")
    messages(spark, [("virginicasetosa", 0, 0, "5.1,3.5")]).write.parquet(f"{base}/topic_messages.parquet")
    routed = streams.relay_route_stream(spark, base)
    assert routed.columns == ["in_partition", "in_offset", "predicted", "topic", "partition", "x", "y"]
    assert routed.collect() == []


def test_word_count_streams_match_batch_counts(spark, small_tables):
    per_batch = streams.stream_word_count(spark, small_tables, interval=None)
    summed = per_batch.groupBy("word").agg(F.sum("n").alias("n"))
    lines = TopicTable.dump(spark, f"{small_tables}/topic_messages.parquet").read(topics=["lorem_ipsum"])
    batch = transforms.word_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    assert normalized(summed.collect()) == normalized(batch.collect())
    running = streams.word_count_running_stream(spark, small_tables)
    once = transforms.word_tokens(transforms.drop_redeliveries(lines)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    assert normalized(running.collect()) == normalized(once.collect())


def test_attrition_stream_equals_batch(spark, small_tables):
    from ferrox.plans.streams import _model

    streamed = streams.attrition_stream_scoring(spark, small_tables, interval=None)
    source = TopicTable.dump(spark, f"{small_tables}/topic_messages.parquet").read(topics=["attrition_records"])
    batch = transforms.attrition_scored(transforms.drop_redeliveries(source), _model(spark, small_tables, "employee_attrition"))
    batch = batch.where("status = 'scored'").select("partition", "offset", "employee_id", "label", "margin")
    assert normalized(streamed.collect()) == normalized(batch.collect())


def in_folders(spark, tables_dir, name, *tables):
    """A copy of ``tables`` in which each is a folder of several files."""
    base = fresh(spark, name)
    for table in tables:
        spark.read.parquet(f"{tables_dir}/{table}.parquet").repartition(3).write.parquet(f"{base}/{table}.parquet")
    return base


def test_attrition_stream_reads_a_table_of_several_files(spark, small_tables):
    folders = in_folders(spark, small_tables, "attrition", "topic_messages", "model_coefficients")
    want = streams.attrition_stream_scoring(spark, small_tables, interval=None).collect()
    assert want and normalized(streams.attrition_stream_scoring(spark, folders, interval=None).collect()) == normalized(want)


def test_happiness_stream_reads_a_table_of_several_files(spark, small_tables):
    folders = in_folders(spark, small_tables, "votes", "happiness_votes")
    want = streams.company_happiness_stream(spark, small_tables).collect()
    assert want and normalized(streams.company_happiness_stream(spark, folders).collect()) == normalized(want)


def test_attrition_stream_without_records_is_empty(spark, small_tables):
    base = in_folders(spark, small_tables, "no-records", "model_coefficients")
    messages(spark, [("other", 0, 0, "x")]).write.parquet(f"{base}/topic_messages.parquet")
    assert streams.attrition_stream_scoring(spark, base, interval=None).collect() == []


def test_landing_files_are_ingested_once(spark):
    from ferrox.streaming.ingest import ingest_lines

    base = fresh(spark, "ingest")
    landing = f"{base}/landing"
    os.makedirs(landing)
    table = TopicTable(spark, f"{base}/topic")
    with open(f"{landing}/one.txt", "w") as f:
        f.write("a b\n\nc\r\n")
    ingest_lines(spark, landing, table, "raw", f"{base}/ck")
    with open(f"{landing}/two.txt", "w") as f:
        f.write("d\n")
    ingest_lines(spark, landing, table, "raw", f"{base}/ck")
    ingest_lines(spark, landing, table, "raw", f"{base}/ck")
    got = table.read(topics=["raw"])
    assert sorted(r.line for r in got.select(F.col("value").cast("string").alias("line")).collect()) == \
        sorted(["a b", "", "c\r", "d"])
    assert got.select("partition", "offset").distinct().count() == 4


def test_text_lines_publish_keeps_file_order(spark, small_tables):
    out = fresh(spark, "publish")
    text.text_lines_publish(spark, small_tables, out_dir=out)
    written = TopicTable(spark, f"{out}/topics").read()
    decoded = written.select("offset", F.get_json_object(F.col("value").cast("string"), "$").alias("line"))
    assert decoded.count() == spark.read.parquet(f"{small_tables}/text_lines.parquet").count()
    assert written.select("offset").distinct().count() == written.count()



def test_drain_rerun_writes_nothing_new(spark, small_tables):
    from ferrox.plans import topics

    out = fresh(spark, "drain")
    first = topics.topic_drain(spark, small_tables, out_dir=out).count()
    again = topics.topic_drain(spark, small_tables, out_dir=out).count()
    total = spark.read.parquet(f"{small_tables}/topic_messages.parquet").count()
    assert first == again == total


def test_batch_and_stream_writers_share_a_topic_table(spark):
    from ferrox.plans.topics import consume
    from ferrox.sources.topics import publish
    from ferrox.streaming.ingest import ingest_lines

    for order in (("ingest", "publish"), ("publish", "ingest")):
        base = fresh(spark, "shared")
        os.makedirs(f"{base}/landing")
        with open(f"{base}/landing/one.txt", "w") as f:
            f.write("a\nb\n")
        table = TopicTable(spark, f"{base}/topic")
        for writer in order:
            if writer == "ingest":
                ingest_lines(spark, f"{base}/landing", table, "t", f"{base}/ck")
            else:
                assert publish(table, spark.range(10).selectExpr("string(id) AS value"), "t").count() == 10
        expected = sorted(["a", "b", *map(str, range(10))])
        for read in (table.read(topics=["t"]), consume(table, ["t"], "g", f"{base}/groups", f"{base}/out")):
            assert sorted(bytes(r.value).decode() for r in read.collect()) == expected
        assert table.read().select("partition", "offset").distinct().count() == 12


def test_copies_in_later_batches_and_within_one_are_dropped(spark):
    base = fresh(spark, "copies")
    table = TopicTable(spark, f"{base}/topic")
    for offsets in ([1] * 500 + [2], [1, 2, 3]):
        messages(spark, [("t", 0, o, f"m{o}") for o in offsets]).repartition(4).write.mode("append").partitionBy(
            "topic", "partition").parquet(table.path)
        paths = sink_paths(base, "once")
        run_until_caught_up(transforms.drop_redeliveries(table.stream(["t"], splits=True)), paths)
    assert sorted(r.offset for r in read_output(spark, paths, ENVELOPE_SCHEMA).collect()) == [1, 2, 3]


def test_copies_of_one_offset_are_written_by_several_tasks(spark):
    base = fresh(spark, "spread")
    copies = spark.range(0, 20_000, 1, 8).selectExpr(
        "'t' AS topic", "0 AS partition", "7L AS offset", "timestamp'2026-01-01' AS timestamp",
        "CAST(NULL AS BINARY) AS key", "CAST('x' AS BINARY) AS value")
    ordered = TopicTable(spark, f"{base}/ordered")
    assert ordered.append(copies, order_by="offset").select("offset").distinct().count() == 20_000
    assert len([f for f in os.listdir(f"{ordered.path}/topic=t/partition=0") if f.endswith(".parquet")]) > 1


def test_relay_between_named_topics(spark):
    model = LinearModel("made up", ("short", "long"), ("petal_length", "sepal_length"),
                        ((0.0, 0.0), (1.0, 0.0)), (2.5, 0.0))
    base = fresh(spark, "relay")
    source, target = TopicTable(spark, f"{base}/in"), TopicTable(spark, f"{base}/out")

    def arrive(rows):
        messages(spark, rows).write.mode("append").partitionBy("topic", "partition").parquet(source.path)
        for query in streams.relay_topic(source, target, model, "measured", "labelled"):
            query.awaitTermination()

    arrive([("measured", 0, 0, "5.1,3.5,1.4,0.2"), ("measured", 1, 0, "5.1,3.5"), ("other", 0, 0, "1,1,1,1")])
    arrive([("measured", 0, 1, "1.0,3.0,4.7,1.4"), ("measured", 0, 0, "5.1,3.5,1.4,0.2")])
    relayed = target.read(topics="labelled").orderBy("offset").collect()
    assert [bytes(r.value).decode() for r in relayed] == ["5.1,3.5,1.4,0.2 short", "1.0,3.0,4.7,1.4 long"]
    assert [r.payload for r in spark.read.parquet(f"{target.path}-rejected").collect()] == ["5.1,3.5"]


def test_the_relay_parses_each_line_once(spark, capsys):
    model = LinearModel("made up", ("short", "long"), ("petal_length",), ((0.0,), (1.0,)), (2.5, 0.0))
    base = fresh(spark, "parse")
    source, target = TopicTable(spark, f"{base}/in"), TopicTable(spark, f"{base}/out")
    lines = ["1,1,1,1", "1,1,x,1", None, "", "1,1,3,1", "1,1,3,1"]
    messages(spark, [("measured", 0, min(i, 4), line) for i, line in enumerate(lines)]).coalesce(1).write.partitionBy(
        "topic", "partition").parquet(source.path)
    relayed, rejected = streams.relay_topic(source, target, model, "measured", "labelled", keep_position=True)
    for query in (relayed, rejected):
        query.awaitTermination()
    found = target.read(topics="labelled").collect()
    assert sorted((bytes(r.key), bytes(r.value)) for r in found) == [(b"0:0", b"1,1,1,1 short"), (b"0:4", b"1,1,3,1 long")]
    assert len({(r.partition, r.offset) for r in found}) == 2
    assert sorted(r.in_offset for r in spark.read.parquet(f"{target.path}-rejected").collect()) == [1, 2, 3]
    capsys.readouterr()
    relayed.explain()
    plan = capsys.readouterr().out
    assert plan.count("RLIKE") == 1 and "MapInArrow" in plan
