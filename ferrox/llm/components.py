"""Connected components of links between rows, with links kept distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is named by its
    smallest node. Links of a node to itself are ignored.

    Each turn hangs the neighbours of every node below their smallest common one, first
    the larger neighbours, then the smaller ones, until nothing changes. This takes few
    turns even for long chains, and the number of links doesn't grow. Each turn is
    written to the shared ``folder``, so lineage stays short.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/links-{turn}")
        links = spark.read.parquet(f"{folder}/links-{turn}")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct()
        turn += 1
