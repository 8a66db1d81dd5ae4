"""Connected components of an undirected graph held as DataFrames.

Labels start as the node itself.  In every round each edge offers the smaller
label of its ends to the other end and to the node that the other end's label
names, so whole trees are hooked onto smaller ones; then every node jumps to
its label's label.  Long chains thus take rounds in proportion to the logarithm
of their length.  Rounds end when no label changes.  Each round's labels are
written to the session's checkpoint folder and read back, so lineage stays one
round deep and a lost executor only recomputes one round.  Only whether labels
changed reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.config import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (any direction, repeats allowed).  Returns ``node, component``.
    Build edges as stars (each member linked to one representative of a
    shared attribute) rather than all pairs, so their number stays linear.
    """
    sym = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                  & (F.col("src") != F.col("dst")))
           .distinct())
    sym = materialize(sym, "components-edges")
    labels = (nodes.select("node").where(F.col("node").isNotNull()).distinct()
              .select("node", F.col("node").alias("label")))
    labels = materialize(labels, "components-labels")
    while True:
        own = labels.select(F.col("node").alias("src"), F.col("label").alias("own"))
        other = labels.select(F.col("node").alias("dst"), F.col("label").alias("other"))
        smaller = sym.join(own, "src").join(other, "dst").where(F.col("other") < F.col("own"))
        best = (smaller.select(F.explode(F.array("src", "own")).alias("to"), "other")
                .groupBy("to").agg(F.min("other").alias("offer")))
        stepped = (labels.join(best, labels["node"] == best["to"], "left")
                   .select("node", F.col("label").alias("old"), F.least("label", "offer").alias("label")))
        hop = stepped.select(F.col("node").alias("via"), F.col("label").alias("vl"))
        jumped = (stepped.join(hop, stepped["label"] == hop["via"], "left")
                  .select("node", "old", F.least("label", "vl").alias("label")))
        jumped = materialize(jumped, "components-labels")
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
