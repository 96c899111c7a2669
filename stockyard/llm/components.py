"""Connected components of a link table, by alternating star contractions.

Every round links each node's larger neighbours to its smallest one (large
star), then each node and its smaller neighbours to the smallest of them (small
star). Groups only ever meet in a minimum, so a hub costs one partial aggregate
per task, and the number of rounds grows with the logarithm of the longest
chain. Each round is written to the checkpoint folder, which cuts the lineage
and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import shared_root


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(low.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node named in ``links``.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, rows holding a NULL are ignored. The component is
    its smallest node. An empty table gives an empty result.
    """
    shared_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    state = (
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    seen = state.agg(mark).first()
    while seen[0][0]:
        state = _stars(state).checkpoint()
        now = state.agg(mark).first()
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("b").alias("a"), "b").distinct()
    return state.unionByName(roots).toDF("node", "component")
