"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Each pass hangs all neighbours of a node below the smallest of them, first
    the larger neighbours and then the smaller ones, until every component is a
    star. A pass needs aggregations and joins only, so no component is gathered
    in one place, and the number of passes grows with the logarithm of a
    component's diameter. Links with a null end are left out.
    """
    pairs = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    edges = save(
        pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = save(small.union(low).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
