"""Connected components of an undirected edge list, on DataFrames.

Each vertex starts with its own id as label; every round a vertex takes the
smallest label among itself and its neighbours, then jumps to its label's
label. Rounds cut lineage in the shared checkpoint folder, so a lost executor
recomputes one round, not the whole history. Labels converge to the smallest
vertex id of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; ``component`` is the smallest id in
    its component. ``vertices`` has column ``id``; ``edges`` has ``src``, ``dst``.
    Rounds go on until no label changes: labels only fall, so they end."""
    both = (edges.select("src", "dst")
            .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst"))
            .distinct())
    both = cut_lineage(both)
    labels = cut_lineage(vertices.select("id").distinct().withColumn("label", F.col("id")))
    while True:
        offered = (both.join(labels.withColumnRenamed("id", "src"), "src")
                   .select(F.col("dst").alias("id"), "label"))
        best = labels.union(offered).groupBy("id").agg(F.min("label").alias("label"))
        hop = best.select(F.col("id").alias("_hop"), F.col("label").alias("_hop_label"))
        jumped = (best.join(hop, best["label"] == hop["_hop"], "left")
                  .select("id", F.least(F.col("label"), F.coalesce(F.col("_hop_label"), F.col("label")))
                          .alias("label")))
        jumped = cut_lineage(jumped)
        previous = labels.select("id", F.col("label").alias("_old"))
        changed = (jumped.join(previous, "id").where(F.col("label") != F.col("_old"))
                   .limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
