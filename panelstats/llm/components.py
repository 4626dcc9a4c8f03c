"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and component.

    `links` has the columns a and b. In each round a node takes the smallest
    component among its neighbours' and then that component's own component,
    so that long chains shorten by half at least. Only aggregates and joins by
    node are used; nothing of the graph goes to the Spark driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.where("a != b").distinct(), "components_links")
    state = materialize(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components"
    )
    while True:
        seen = edges.join(state, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("seen"))
        nearer = state.join(seen, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "seen").alias("component")
        )
        further = state.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        new = materialize(
            nearer.join(further, "component").select("node", "old", F.least("component", "beyond").alias("component")), "components"
        )
        changed = new.where("component != old").limit(1).count()
        state = new.select("node", "component")
        if not changed:
            return state
