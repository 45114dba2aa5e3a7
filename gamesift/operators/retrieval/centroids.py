"""Train a centroid index and route entries and questions to its cells.

A tree has one row per cell: the `space` it partitions, its `region`, the `cell` ID and its centroid in `center`.
The first three are hashes. A space with no rows is treated as a single cell whose ID is the hash of the space.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamesift.operators.frames import broadcast_if_small
from gamesift.operators.retrieval.cells import (
    CentroidTree,
    MetricTransform,
    IndexPairs,
    fit_centroids,
)
from gamesift.operators.retrieval.kernels import to_lists, to_matrix
from gamesift.operators.retrieval.search import TILE_ROWS, VALUES_PER_TILE
from gamesift.sources.scratch import Workspace

TREE_SCHEMA = "space bigint, region bigint, cell bigint, center array<double>"
MAX_CHILDREN = 1024
# Approximate limits on the hash-based training sample: entries per centroid, and total vector components.
SAMPLES_PER_CENTROID = 64
MAX_SAMPLE_VALUES = 1 << 23


def build_centroid_tree(
    entries_df: DataFrame,
    cell_size: int,
    transform: MetricTransform,
    workspace: Workspace,
) -> DataFrame:
    """Cluster each `space` into regions, then each region into cells of about `cell_size` entries."""
    num_cells = F.col("entries") / cell_size
    regions_df = _children(
        entries_df, F.sqrt(num_cells), transform, workspace
    ).withColumn("region", F.col("space"))
    assigned_df = entries_df.drop("space").join(
        assign_entries_to_cells(entries_df, regions_df, transform), "entry_id"
    )
    assigned_df = workspace.keep(
        assigned_df.withColumnRenamed("cell", "space"), "regions"
    )
    tree_df = _children(assigned_df, num_cells, transform, workspace).withColumnRenamed(
        "space", "region"
    )
    return tree_df.join(
        regions_df.select("space", F.col("cell").alias("region")), "region"
    )


def assign_entries_to_cells(
    entries_df: DataFrame, tree_df: DataFrame, transform: MetricTransform
) -> DataFrame:
    """Assign each `entry_id` to its nearest `cell`."""

    def select_cells(tree: CentroidTree, tile: pa.Table) -> IndexPairs:
        return tree.nearest(transform.points(to_matrix(tile["embedding"])), 1)

    return _route_to_cells(
        entries_df.select("entry_id", "space", "embedding"), tree_df, select_cells
    )


def find_nearest_cells(
    questions_df: DataFrame, tree_df: DataFrame, transform: MetricTransform, k: int
) -> DataFrame:
    """Return a (`question_id`, `cell`) row for each of a question's k nearest cells."""

    def select_cells(tree: CentroidTree, tile: pa.Table) -> IndexPairs:
        return tree.nearest(
            transform.points(to_matrix(tile["embedding"]), are_questions=True), k
        )

    return _route_to_cells(
        questions_df.select("question_id", "space", "embedding"), tree_df, select_cells
    )


def find_cells_within_radius(
    questions_df: DataFrame,
    tree_df: DataFrame,
    transform: MetricTransform,
    radius_fraction: float,
) -> DataFrame:
    """Pair each `question_id` with every `cell` likely to contain an entry scoring at least the question's `floor`.

    Such entries lie in a ball around the question. In high dimensions, nearly all of a ball's volume is close to any
    hyperplane through its center, so only cells with a boundary within `radius_fraction` of the radius matter.
    """

    def select_cells(tree: CentroidTree, tile: pa.Table) -> IndexPairs:
        vectors = to_matrix(tile["embedding"])
        radii = transform.radii(vectors, np.asarray(tile["floor"]))
        return tree.within(
            transform.points(vectors, are_questions=True), radius_fraction * radii
        )

    return _route_to_cells(
        questions_df.select("question_id", "space", "embedding", "floor"),
        tree_df,
        select_cells,
    )


def _children(
    entries_df: DataFrame,
    num_clusters: Column,
    transform: MetricTransform,
    workspace: Workspace,
) -> DataFrame:
    """Fit about `num_clusters` clusters per `space` and return the `cell` and `center` of each."""

    def fit(sample: pa.Table) -> pa.Table:
        points = transform.points(to_matrix(sample.sort_by("entry_id")["embedding"]))
        centroids = fit_centroids(points, sample["children"][0].as_py())
        cluster_ids = np.arange(len(centroids))
        centroid_lists = to_lists(
            centroids.ravel(), np.full_like(cluster_ids, centroids.shape[1])
        )
        return pa.table(
            {
                "space": sample["space"].take(0 * cluster_ids),
                "number": cluster_ids,
                "center": centroid_lists,
            }
        )

    sizes_df = entries_df.groupBy("space").agg(
        F.count("*").alias("entries"), F.min(F.xxhash64("entry_id")).alias("least")
    )
    sizes_df = workspace.keep(
        sizes_df.withColumn(
            "children", F.least(F.ceil(num_clusters), F.lit(MAX_CHILDREN))
        ),
        "sizes",
    )
    sample_size = F.least(
        F.col("children") * SAMPLES_PER_CENTROID,
        MAX_SAMPLE_VALUES / F.size("embedding"),
    )
    # Always include the entry with the smallest hash so that the sample is never empty.
    is_sampled = (F.pmod(F.xxhash64("entry_id", "space"), "entries") < sample_size) | (
        F.xxhash64("entry_id") == sizes_df.least
    )
    sample_df = entries_df.join(broadcast_if_small(sizes_df), "space").where(is_sampled)
    centroids_df = sample_df.groupBy("space").applyInArrow(
        fit, "space bigint, number bigint, center array<double>"
    )
    return workspace.keep(
        centroids_df.select(
            "space", F.xxhash64("space", "number").alias("cell"), "center"
        ),
        "centers",
    )


def _route_to_cells(
    df: DataFrame,
    tree_df: DataFrame,
    select_cells: Callable[[CentroidTree, pa.Table], IndexPairs],
) -> DataFrame:
    """Pair each ID in the first column with its selected cells. A space's tree is replicated to each of its tiles."""
    id_col = df.columns[0]
    num_tiles = F.ceil(
        F.greatest(
            F.count("*") / TILE_ROWS, F.sum(F.size("embedding")) / VALUES_PER_TILE
        )
    )
    tile_counts_df = broadcast_if_small(
        df.groupBy("space").agg(num_tiles.alias("tiles"))
    )

    def route_tile(tile: pa.Table, centroids: pa.Table) -> pa.Table:
        if not len(centroids) or not len(tile):
            return pa.table({id_col: tile[id_col], "cell": tile["space"]})
        centroids = centroids.sort_by("cell")
        rows, cells = select_cells(
            CentroidTree(
                np.asarray(centroids["region"]), to_matrix(centroids["center"])
            ),
            tile,
        )
        return pa.table(
            {id_col: tile[id_col].take(rows), "cell": centroids["cell"].take(cells)}
        )

    tiled_df = df.join(tile_counts_df, "space").withColumn(
        "tiles", F.pmod(F.xxhash64(id_col), "tiles")
    )
    replicated_tree_df = tree_df.join(tile_counts_df, "space").withColumn(
        "tiles", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    left, right = (
        side.toDF(*side.columns).groupBy("space", "tiles")
        for side in (tiled_df, replicated_tree_df)
    )
    return left.cogroup(right).applyInArrow(
        route_tile, StructType([df.schema[id_col]]).add("cell", "long")
    )
