"""Routing records to topic partitions by class, and recovering the class from the origin."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Route:
    """Records of class ``label`` go to ``topic``; ``partition`` None spreads them."""

    label: str
    topic: str
    partition: int | None
    tag: str


# The flower routing table: predicted species -> destination topic, partition and the
# colour tag a consumer gives points read from there.
SPECIES_ROUTES = (
    Route("Iris-virginica", "virginicasetosa", 0, "r"),
    Route("Iris-setosa", "virginicasetosa", 1, "b"),
    Route("Iris-versicolor", "versicolor", None, "g"),
)

# Number of partitions a spread class is divided over.
SPREAD_PARTITIONS = 2
SPREAD_SEED = 17


def spread_partition(key: Column, n: int = SPREAD_PARTITIONS, seed: int = SPREAD_SEED) -> Column:
    """A partition in 0..n-1 fixed by ``key``: the same on every run, for every copy of a
    row and under any division of the input, and uniform over the partitions.

    The rule is the first 32 bits of ``md5("<seed>:<key>")`` modulo n, which any SQL
    engine with md5 can restate.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(bucket, F.lit(n)).cast("int")


def route_columns(label: Column, key: Column, routes=SPECIES_ROUTES,
                  n: int = SPREAD_PARTITIONS) -> tuple[Column, Column]:
    """(topic, partition) columns for ``label``; both null when no route matches."""
    topic = None
    partition = None
    for r in routes:
        p = F.lit(r.partition) if r.partition is not None else spread_partition(key, n)
        cond = label == F.lit(r.label)
        topic = F.when(cond, F.lit(r.topic)) if topic is None else topic.when(cond, F.lit(r.topic))
        partition = F.when(cond, p) if partition is None else partition.when(cond, p)
    return topic, partition.cast("int")


def route_by_class(df: DataFrame, label_col: str, key_col: str, routes=SPECIES_ROUTES,
                   n: int = SPREAD_PARTITIONS) -> DataFrame:
    """Add ``topic`` and ``partition`` by the class in ``label_col`` and drop rows that no
    route matches (null classes included). Repeated rows are kept."""
    topic, partition = route_columns(F.col(label_col), F.col(key_col), routes, n)
    return (df.withColumn("topic", topic).withColumn("partition", partition)
              .where(F.col("topic").isNotNull()))


def origin_tag(topic: Column, partition: Column, routes=SPECIES_ROUTES) -> Column:
    """The class tag of a message from its topic and partition; a spread route matches any
    partition of its topic. Null for any other origin."""
    tag = None
    for r in routes:
        cond = topic == F.lit(r.topic)
        if r.partition is not None:
            cond = cond & (partition == F.lit(r.partition))
        tag = F.when(cond, F.lit(r.tag)) if tag is None else tag.when(cond, F.lit(r.tag))
    return tag


def tag_by_origin(messages: DataFrame, routes=SPECIES_ROUTES) -> DataFrame:
    """Add ``tag`` to every message, null when its origin matches no route."""
    return messages.withColumn("tag", origin_tag(F.col("topic"), F.col("partition"), routes))
