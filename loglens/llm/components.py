"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.workspace import checkpoint_root


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _closer(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Tie neighbours to the smallest node next to them.

    For every node, its larger neighbours (or with ``keep_smaller`` the node itself and its smaller
    neighbours) are linked to the smallest of the node and those neighbours.
    """
    if keep_smaller:
        pairs = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    else:
        pairs = links.select("high", "low").unionAll(links.select("low", "high")).toDF("node", "other")
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = pairs.join(least, "node").where(
        F.col("other") != F.col("least") if keep_smaller else F.col("other") > F.col("node"))
    moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low"))
    if keep_smaller:
        moved = moved.unionAll(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links; ``root`` is the smallest node it can reach.

    ``links`` has two columns of comparable ids, in any order and direction; links with a null end
    and links of a node to itself say nothing. The number of joins grows with the logarithm of the
    number of nodes. A node with very many links costs one row per link, which joins can split.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = kept(links.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before, now = None, _state(links)
    while now != before:
        links = kept(_closer(_closer(links, keep_smaller=False), keep_smaller=True))
        before, now = now, _state(links)
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionAll(links.select("low", "low")).distinct()
