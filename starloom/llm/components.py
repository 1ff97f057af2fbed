"""Connected components of a graph given as links, by alternating steps that
hang every node under its smallest known neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node of ``links`` (two columns of one comparable type) that has a link to
    another node. The roots themselves are not listed.

    Links are kept as (high, low) pairs. One round first moves each link's low
    end to that node's own smallest neighbour, then ties all low ends of a node
    to the smallest of them. The number of rounds follows the logarithm of the
    longest chain. Each round is written to the shared folder, so a lost
    executor costs one round at most.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = stage(pairs.distinct(), "links")
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or now[0] == 0:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
        pairs = stage(_tie_low_ends(_lower(pairs)), "links")


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("smallest"))


def _lower(pairs: DataFrame) -> DataFrame:
    below = _smallest(pairs).withColumnRenamed("high", "low")
    return pairs.join(below, "low", "left").select("high", F.coalesce("smallest", "low").alias("low"))


def _tie_low_ends(pairs: DataFrame) -> DataFrame:
    tied = pairs.join(_smallest(pairs), "high").select(F.explode(F.array(
        F.struct("high", F.col("smallest").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))).alias("pair"))
    return tied.select("pair.*").where("high != low").distinct()
