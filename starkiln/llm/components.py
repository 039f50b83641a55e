"""Connected components of a link table, by alternating star steps.

Each step is a grouped minimum and a join, so a node with very many links is
reduced before the shuffle and no group is ever held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.session import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (node, smaller)."""
    both = links.unionByName(links.select(F.col("smaller").alias("node"), F.col("node").alias("smaller")))
    centre = both.groupBy("node").agg(F.min("smaller").alias("m")).select("node", F.least("node", "m").alias("m"))
    # Every larger neighbour links to the least node of the neighbourhood.
    large = both.join(centre, "node").where("smaller > node").select(F.col("smaller").alias("node"), F.col("m").alias("smaller")).distinct()
    least = large.groupBy("node").agg(F.min("smaller").alias("m"))
    small = large.join(least, "node").where("smaller <> m").select(F.col("smaller").alias("node"), F.col("m").alias("smaller"))
    return small.unionByName(least.select("node", F.col("m").alias("smaller"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one comparable type; links of a node to
    itself, repeats and nulls are ignored. Returns ``node`` and ``smallest``
    for all nodes but the smallest ones. Every step is checkpointed.
    """
    checkpoint_root(spark)
    a, b = links.columns
    found = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller")).distinct().checkpoint()
    state = None
    while True:
        # Stars whose centres are nobody's leaf are finished; equal counts and sums mean that a step changed nothing.
        now = found.agg(F.count("*"), F.sum(F.xxhash64("node", "smaller").cast("decimal(38,0)"))).first()
        if now == state:
            return found.select("node", F.col("smaller").alias("smallest"))
        state, found = now, _stars(found).checkpoint()
