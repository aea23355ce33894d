"""Product identity groups: ids linked, directly or through others, by a shared name.

Connected components of the bipartite graph of ids and names, found by
alternating minimum-label propagation: each name takes the smallest label of
its ids, each id the smallest label of its names, and then each id jumps to
its label's label (a label is itself an id of the same group), which halves
the remaining distance along a chain so long chains settle in logarithmically
many rounds.  Every round is grouped aggregates and joins on the distinct
(name, id) edges, never a pairing of the ids that share a name, so a name
used by a third of all ids costs one partial aggregate, not a quadratic
blow-up.  Labels are checkpointed every round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def identity_groups(obs: DataFrame) -> DataFrame:
    """One row per product id: the smallest id of its group and the group size."""
    from pricelens.session import checkpoint_root

    checkpoint_root(obs.sparkSession)
    edges = obs.select("product_name", "product_id").distinct().checkpoint()
    labels = edges.select("product_id").distinct().withColumn("label", F.col("product_id")).checkpoint()
    while True:  # labels only ever fall, so this ends
        name_label = edges.join(labels, "product_id").groupBy("product_name").agg(F.min("label").alias("nl"))
        proposed = edges.join(name_label, "product_name").groupBy("product_id").agg(F.min("nl").alias("new"))
        stepped = labels.join(proposed, "product_id", "left").select(
            "product_id", "label", F.least("label", F.coalesce("new", "label")).alias("step")
        )
        jump = stepped.select(F.col("product_id").alias("step"), F.col("step").alias("jumped"))
        updated = (
            stepped.join(jump, "step", "left")
            .select("product_id", "label", F.least("step", F.coalesce("jumped", "step")).alias("new"))
            .checkpoint()
        )
        changed = updated.filter(F.col("new") < F.col("label")).limit(1).count()
        labels = updated.select("product_id", F.col("new").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("product_id", F.col("label").alias("group_id"), "group_size")
