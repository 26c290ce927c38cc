"""Streaming transformations shared by the stream jobs.

Each function maps a streaming DataFrame to another and works unchanged on a batch
DataFrame, which is how the jobs' results are checked against batch computations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrox.functions import payloads, records, tokens
from ferrox.operators import routing, scoring, validation

DELIVERY_KEY = ["topic", "partition", "offset"]


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of each (topic, partition, offset).

    On a stream the operator remembers the keys it has seen in its state store, so a
    copy arriving in a later micro-batch is dropped too; the keys are small, and on a
    cluster the RocksDB state store keeps them on local disk rather than in memory.

    Where a column ``split`` tells which part of a file a message came from, copies are
    first removed within each part. A message delivered very often then reaches the task
    that holds its key once a part, not once a delivery.
    """
    if "split" in messages.columns:
        messages = messages.dropDuplicates(["split", *DELIVERY_KEY]).drop("split")
    return messages.dropDuplicates(DELIVERY_KEY)


def lorem_text(value: Column) -> Column:
    """A word-count payload as text: a JSON string literal gives its content, other text
    is taken as it is; then one trailing newline is removed."""
    return payloads.strip_one_lf(payloads.decode_text_payload(payloads.utf8_text(value)))


def batch_stamp() -> Column:
    """The micro-batch's timestamp: one value shared by every row of a micro-batch."""
    return F.current_timestamp()


def word_tokens(messages: DataFrame) -> DataFrame:
    """One row per space-separated token of each non-null payload."""
    present = messages.where(F.col("value").isNotNull())
    return present.select(F.explode(tokens.space_tokens(lorem_text(F.col("value")))).alias("word"))


# The numbers of a measurement line, in the order in which they are written.
LINE_FIELDS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def parse_measurements(messages: DataFrame, width: int = 4) -> DataFrame:
    """Add payload (text without trailing line ends), reason (why it is invalid, or
    null) and features (the numbers when valid)."""
    text = payloads.strip_line_ends(payloads.utf8_text(F.col("value")))
    _, _, values = payloads.delimited_numbers(F.col("payload"), width)
    return (messages.withColumn("payload", text)
            .withColumn("reason", validation.delimited_reason(F.col("value"), width))
            .withColumn("features", values))


def score_features(df: DataFrame, model: scoring.LinearModel, fields: tuple[str, ...]) -> DataFrame:
    """Classify rows by the array column ``features``, which holds the payload's ``fields``
    in turn; the model finds its inputs there by name."""
    feats = {name: F.get(F.col("features"), fields.index(name)) for name in model.feature_names}
    return scoring.classify(df, model, feats, margins_col="margins", label_col="label")


def relay_scored(messages: DataFrame, model: scoring.LinearModel, out_topic: str) -> DataFrame:
    """Parse and score relay input lines; valid rows get the outgoing message
    ``payload + ' ' + label`` for ``out_topic`` (same partition and offset as the input,
    so the relay keeps order and needs no shuffle), invalid rows keep their reason."""
    scored = score_features(parse_measurements(messages), model, LINE_FIELDS)
    ok = F.col("features").isNotNull()  # so that relayed lines need no reason worked out
    return scored.select(
        F.when(ok, F.lit("relayed")).otherwise(F.lit("rejected")).alias("status"),
        F.col("partition").alias("in_partition"), F.col("offset").alias("in_offset"),
        "payload", "label", "reason",
        F.when(ok, F.lit(out_topic)).alias("topic"), F.when(ok, F.col("partition")).alias("partition"),
        F.when(ok, F.col("offset")).alias("offset"), batch_stamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.when(ok, F.encode(F.concat(F.col("payload"), F.lit(" "), F.col("label")), "UTF-8")).alias("value"))


def relay_routed(messages: DataFrame, model: scoring.LinearModel, in_partitions: int) -> DataFrame:
    """Parse, score and route relay input lines by predicted class; each routed message
    carries the JSON array of its first two numbers. The outgoing offset interleaves
    the input partitions (``in_offset * in_partitions + in_partition``), so it is
    unique in any destination partition without a shuffle; ``in_partitions`` is the input
    topic's number of partitions."""
    scored = score_features(parse_measurements(messages), model, LINE_FIELDS)
    valid = scored.where(F.col("reason").isNull())
    topic, partition = routing.route_columns(F.col("label"), F.concat_ws(":", F.col("partition"), F.col("offset")))
    x, y = F.get(F.col("features"), 0), F.get(F.col("features"), 1)
    return valid.select(
        F.col("partition").alias("in_partition"), F.col("offset").alias("in_offset"),
        F.col("label").alias("predicted"), topic.alias("topic"), partition.alias("partition"),
        (F.col("offset") * F.lit(in_partitions) + F.col("partition")).alias("offset"),
        batch_stamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        F.encode(payloads.json_array_of([x, y]), "UTF-8").alias("value"), x.alias("x"), y.alias("y")
    ).where(F.col("topic").isNotNull())


def attrition_scored(messages: DataFrame, model: scoring.LinearModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode attrition records (object or four-number array), score accepted ones and
    keep rejects with their reason; columns named in ``keep`` are carried through."""
    form, reason, numbers = validation.record_form(F.col("value"))
    v = records.parse_json(payloads.utf8_text(F.col("value")))
    from_object = F.when(form == F.lit("object"), records.field_as(v, "$.employee_id", "bigint"))
    from_key = payloads.utf8_text(F.col("key")).try_cast("bigint")
    decoded = messages.select(
        "partition", "offset", *keep, form.alias("form"), reason.alias("reason"), numbers.alias("features"),
        F.coalesce(from_object, from_key).alias("employee_id"))
    finite = scoring.all_finite([F.get(F.col("features"), i) for i in range(len(model.feature_names))])
    decoded = decoded.withColumn(
        "reason", F.when(F.col("reason").isNull() & ~finite, F.lit("not_finite")).otherwise(F.col("reason")))
    scored = score_features(decoded, model, validation.RECORD_FIELDS)
    ok = F.col("reason").isNull()
    return scored.select(
        F.when(ok, F.lit("scored")).otherwise(F.lit("rejected")).alias("status"),
        "partition", "offset", *keep, "employee_id", F.when(ok, F.col("label")).alias("label"),
        F.when(ok, scoring.class_margin(model, "leaves", F.col("margins"))).alias("margin"), "form", "reason")
