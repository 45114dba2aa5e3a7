"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.sources.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `node` in a (`left`, `right`) edge list to a representative node that identifies its `component`.

    Each round contracts every node into the node with the smallest hash among itself and its neighbors. Rehashing
    every round eliminates a constant fraction of the nodes regardless of graph topology, so the number of rounds
    is logarithmic. Nodes with only self-loops are excluded.
    """
    edges = workspace.keep(_normalize_edges(edges), "edges")
    round_mappings = []
    while not edges.isEmpty():
        neighbors = edges.select(
            F.stack(F.lit(2), "left", "right", "right", "left").alias(
                "node", "neighbor"
            )
        )
        candidates = neighbors.select(
            "node", F.explode(F.array("node", "neighbor")).alias("choice")
        )
        representative = F.min_by(
            "choice", F.xxhash64("choice", F.lit(len(round_mappings)))
        )
        node_mapping = workspace.keep(
            candidates.groupBy("node").agg(representative.alias("component")), "leaders"
        )
        round_mappings.append(node_mapping)
        edges = workspace.keep(
            _normalize_edges(
                relabel(relabel(edges, "left", node_mapping), "right", node_mapping)
            ),
            "edges",
        )
    labels = edges.toDF("node", "component")
    for node_mapping in reversed(round_mappings):
        labels = relabel(node_mapping, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unmatched nodes unchanged."""
    labels = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return canonical_edges.where(F.col("left") != F.col("right")).distinct()
