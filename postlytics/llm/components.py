"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``: long) to the smallest node it is linked to.

    Returns ``node``, ``root``; roots themselves are left out, and so are nodes without links.
    Each step reconnects neighbours to the smallest one around them, first away from a node and
    then towards it, until the links form stars; the number of steps grows with the logarithm
    of the longest chain. Links stay distributed; only their count and checksum reach the driver.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a != b").distinct())
    before = None
    while True:
        links = stored(_towards_smallest(_away_from_smallest(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _away_from_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node's surroundings."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = (both.groupBy("a").agg(F.min("b").alias("m"))
                .select(F.col("a").alias("centre"), F.least("a", "m").alias("m")))
    return (both.filter("b > a").join(smallest, F.col("a") == F.col("centre"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "centre")
    moved = (links.join(smallest, F.col("a") == F.col("centre"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b"))
    own = smallest.select(F.col("centre").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).distinct()
