"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def _as_links(pairs: DataFrame) -> DataFrame:
    """Each link once, as (high, low)."""
    return pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(
        "high > low").distinct()


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return _as_links(both.join(least, "node").where("other > node").select(
        F.col("other").alias("a"), F.least("node", "least").alias("b")))


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    met = links.join(least, "high")
    return _as_links(met.select(F.col("low").alias("a"), F.col("least").alias("b")).unionByName(
        least.select(F.col("high").alias("a"), F.col("least").alias("b"))))


def components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node in `pairs` (columns a and b).

    component is the smallest node reachable.  Each round rewires all links towards
    smaller nodes until every component is a star around its smallest node.  That
    takes few rounds even for long chains, links never outnumber the input's, and
    only their count and a checksum reach the driver.  An empty input has no rows.
    """
    links = stored(_as_links(pairs), "components")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        links = stored(_hook_smaller(_hook_larger(links)), "components")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
