"""Connected components of a link table by alternating star contractions.

Every step is a grouped minimum and an equi-join, so a node with very many
links is combined before the shuffle and can be split by skew handling. Each
round's links are written to shared storage; no links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import Stage


def components(links: DataFrame, stage: Stage, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Repeated links, links in both directions and links of a node with itself
    are fine; rows with a null end are ignored. A node without links to other
    nodes has no row.
    """
    links = _downward(links)
    before, rounds = None, 0
    while True:
        links = stage.save(links, f"{name}_{rounds}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, rounds = now, rounds + 1
        links = _small_star(_large_star(links))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if it is smaller."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    inner = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return inner.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
