"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import stored


def _point_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every node, the larger or the smaller ones, to the
    least node of the neighbourhood."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if larger:
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a``, ``b``, two longs)
    that is not the smallest of its component; ``component`` is the smallest.

    Large-star and small-star steps in turn until every node points straight
    at the smallest. A node with very many links costs one partial minimum per
    task. Each round is written out, so no lineage builds up.
    """
    links = stored(links.filter("a <> b").distinct(), "links")
    mark = _fingerprint(links)
    while mark[0]:
        links = stored(_point_to_least(_point_to_least(links, larger=True), larger=False), "links")
        before, mark = mark, _fingerprint(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
