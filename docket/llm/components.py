"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The smallest id reachable from each linked id, as ``id`` and ``component``.

    ``links`` has the ids ``a`` and ``b``. Each round points every node at the
    smallest label among its neighbours and then at that label's own label, so
    the number of rounds grows with the logarithm of a chain's length. An id
    with very many links is summed up per task before it is shuffled.
    """
    both = work.save(links.select(F.col("a").alias("id"), F.col("b").alias("other"))
                     .unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("other"))), f"{name}-links")
    labels = work.save(both.groupBy("id").agg(F.min("other").alias("component"))
                       .select("id", F.least("id", "component").alias("component")),
                       f"{name}-labels-0")
    number = 0
    while True:
        number += 1
        seen = both.join(labels.withColumnRenamed("id", "other"), "other").select("id", "component")
        lowest = seen.unionByName(labels).groupBy("id").agg(F.min("component").alias("component"))
        roots = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        jumped = work.save(lowest.join(roots, "component", "left")
                           .select("id", F.least("component", F.coalesce("root", "component")).alias("component")),
                           f"{name}-labels-{number}")
        settled = jumped.exceptAll(labels).isEmpty()
        labels = jumped
        if settled:
            return labels
