"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.storage import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it can reach) for all nodes of ``links`` (``a``, ``b``).

    Each round every node takes the smallest label around it and then that
    label's own label, so chains shorten by half or more.
    """
    both = checkpointed(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        least = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = checkpointed(least.join(jump, "via", "left").select("node", "old", F.least("via", F.coalesce("next", "via")).alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
