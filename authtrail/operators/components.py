"""Connected components of a link table, by label spreading and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a and b): node and label, its component's smallest node.

    Every round gives a node the smallest label among its neighbours and then
    the label of that label, so long chains shrink by doubling. Links to itself
    are allowed and give a node a component of its own. Each round is one join
    and one aggregation that combines before the shuffle; nothing is collected.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = cut_lineage(both.toDF("node", "other"), "links")
    labels = cut_lineage(
        edges.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("label")),
        "labels",
    )
    while True:
        heard = (
            edges.join(labels.withColumnRenamed("node", "other"), "other")
            .select("node", "label")
            .union(labels)
            .groupBy("node")
            .agg(F.min("label").alias("near"))
        )
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        new = heard.join(jump, "near").join(labels, "node")
        new = cut_lineage(new.select("node", F.least("near", "far").alias("new"), "label"), "labels")
        changed = not new.where("new <> label").isEmpty()
        labels = new.select("node", F.col("new").alias("label"))
        if not changed:
            return labels
