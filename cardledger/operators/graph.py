"""Connected components of an undirected graph given as an edge table.

Min-label propagation with pointer jumping, entirely in DataFrames: each
round lowers every node's label to the smallest label among itself and its
neighbours, then replaces each label by the label of the node it names.
Labels are always members of the node's component and never grow, so at the
fixed point every component carries its smallest member. The labels are
checkpointed to the shared checkpoint folder every round, so the lineage
stays one round deep however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node of its component) for every node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` of the
    same type. Isolated nodes are their own component.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        via_edges = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        lowered = labels.unionByName(via_edges).groupBy("node").agg(F.min("label").alias("label"))
        # One row per label: a giant component is looked up once, not once per node.
        parent = lowered.join(lowered.select(F.col("label").alias("node")).distinct(), "node").select(
            F.col("node").alias("label"), F.col("label").alias("_jump")
        )
        jumped = lowered.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint(eager=True)
        moved = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old"))
        labels = jumped
        if moved.isEmpty():
            return labels.withColumnRenamed("label", "component")
