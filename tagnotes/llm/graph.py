"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagnotes.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Columns id and component (the smallest id reachable) for every id that has a link.

    ``links`` has two id columns in any order; repeated links and links to itself do no harm. Each
    round first hangs every larger neighbour of an id under that id's smallest neighbour, then
    every smaller one, until all ids hang directly under the smallest of their component. The
    number of rounds grows with the logarithm of the longest path, and the table never grows.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).distinct(),
        "links",
    )
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
        both = edges.union(edges.select("component", "id")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where(F.col("u") != F.col("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(
            smaller.where(F.col("u") != F.col("v")).union(least).distinct().toDF("id", "component"), "links"
        )
