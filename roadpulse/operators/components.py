"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.sources.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of `edges` (a, b) with the smallest vertex that it can reach.

    Each round hangs all neighbours of a vertex below its smallest neighbour, first the
    larger ones, then the smaller ones, which turns every component into a star within a
    number of rounds that grows with the logarithm of its size. Rounds end when nothing
    changes. No round holds a vertex's neighbours together, so hubs do no harm. Loops and
    repeated edges are fine; null ends are ignored. Vertices are of any type that sorts. Returns (id, component), one row for
    each vertex; an empty graph gives no rows.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (
            larger.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
            .distinct()
        )
        links = stored(smaller, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
