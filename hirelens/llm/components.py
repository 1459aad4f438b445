"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import stored


def _relink(stars: DataFrame) -> DataFrame:
    """Point every leaf of each hub at the hub's smallest neighbour.

    Both sides of the join are stored tables, so a hub with very many leaves is split over tasks.
    """
    least = stored(stars.groupBy("hub").agg(F.min("leaf").alias("low")), "least")
    return (stars.join(least, "hub")
            .select("hub", "leaf", F.least("hub", "low").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (src, dst); component_id is its smallest id.

    Self links, repeated links and either direction are fine; a link with a null end is ignored.
    Ids without any link to another id are not returned.
    """
    edges = stored(links.where("src <> dst")
                   .select(F.greatest("src", "dst").alias("hub"), F.least("src", "dst").alias("leaf"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("leaf", "hub"))
        large = stored(_relink(both).where("leaf > hub").select(F.col("leaf").alias("hub"),
                                                                F.col("low").alias("leaf"))
                       .where("hub <> leaf").distinct(), "large_star")
        small = _relink(large)
        edges = stored(small.select(F.col("leaf").alias("hub"), F.col("low").alias("leaf"))
                       .union(small.select("hub", "low"))
                       .where("hub <> leaf").distinct(), "small_star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hub", "leaf").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("hub").alias("id"), F.col("leaf").alias("component_id"))
            .union(edges.select("leaf", "leaf")).distinct())
