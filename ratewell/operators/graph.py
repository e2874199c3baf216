"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of a two-column edge list.

    Each step hands the smallest label among a node's neighbours to that node and to its present label, then
    follows labels one hop. Long chains therefore settle in a logarithmic number of steps.
    """
    pairs = edges.toDF("node", "other")
    both_ways = F.expr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    links = checkpoint(pairs.select(both_ways))
    labels = links.groupBy("node").agg(F.min(F.least("node", "other")).alias("label"))
    while True:
        # Coming from a checkpoint and not an aggregate, the join can be split where one label dominates.
        labels = checkpoint(labels)
        ahead = labels.selectExpr("node AS label", "label AS further")
        labels = checkpoint(
            labels.join(ahead, "label").selectExpr("node", "further AS label")
        )
        offers = checkpoint(
            links.join(labels, "node")
            .join(labels.selectExpr("node AS other", "label AS offer"), "other")
            .filter(F.col("offer") < F.col("label"))
            .select(F.explode(F.array("node", "label")).alias("node"), "offer")
        )
        if offers.isEmpty():
            return labels.withColumnRenamed("label", "component")
        labels = labels.union(offers).groupBy("node").agg(F.min("label").alias("label"))
