"""A persistent vector index that probes only a few cells per question and supports incremental updates.

Entries have an `entry_id`, an `index_space`, an `embedding` and any metadata; questions have a `question_id`, an
`index_space` and an `embedding`. Rows are ignored if their namespace is null, or if their vector has the wrong
dimension, contains nulls or is all zeros.

Entries are hash-partitioned by cell, which bounds the number of directories. The centroids are stored in an extra
partition of the same table and the settings in its schema metadata, so every update is atomic.
"""

import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.logic import exact_column
from gamesift.operators.frames import create_literal_df, count_rows_by_value, union_all
from gamesift.operators.merging import diff_snapshots
from gamesift.operators.ranking import top_k_per_group
from gamesift.operators.retrieval import centroids
from gamesift.operators.retrieval.cells import MetricTransform
from gamesift.operators.retrieval.search import (
    METRICS,
    exact_search,
    is_valid_embedding,
    rows_per_tile,
    vector_norm,
)
from gamesift.sources.scratch import Workspace, materialize
from gamesift.sources.tables import Layout, Partitions, Table

TREE_PARTITION = -1
LAYOUT = Layout("part", f"if(region IS NULL, pmod(cell, 4096), {TREE_PARTITION})")
INTERNAL_COLUMNS = ("space", "region", "cell", "center", "digest")
# A cell is split once it exceeds its target entry count by this factor.
CELL_OVERFLOW_FACTOR = 3
INITIAL_PROBES = 3
# A 'dot' index is rebuilt when an entry's norm exceeds the maximum norm at build time by this factor.
NORM_HEADROOM = 1.1


@dataclass(frozen=True)
class IndexSettings:
    """Configuration of a vector index.

    `size` is the vector dimension, `cell_entries` the target number of entries per cell, and `longest` the upper bound
    on vector norms, computed when a 'dot' index is built.
    """

    size: int
    metric: str = "cosine"
    cell_entries: int = 128
    longest: float = 1.0

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"unknown metric {self.metric!r}; choose from {METRICS}")
        if self.size < 1 or self.cell_entries < 1:
            raise ValueError("size and cell_entries must be positive")

    @property
    def geometry(self) -> MetricTransform:
        return MetricTransform(self.metric, self.longest)

    @property
    def usual_reach(self) -> float:
        """The default search radius factor: two standard deviations of one component of a random unit vector.

        Clamped to [0.3, 1]. The lower bound reflects the low intrinsic dimension of high-dimensional embeddings.
        """
        return min(max(2 / math.sqrt(self.size), 0.3), 1)


class VectorIndex:
    """An approximate nearest-neighbor index stored at a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(spark, path, LAYOUT)

    @property
    def settings(self) -> IndexSettings:
        return IndexSettings(**self.table.current().schema["embedding"].metadata)

    def entries(self, partitions: Partitions = None) -> DataFrame:
        return self.table.read(partitions).where(F.isnull("region"))

    def build(self, entries: DataFrame, settings: IndexSettings) -> dict[str, int]:
        """Rebuild the index from `entries`, whose ids must be unique, and report all indexed entries as 'added'."""
        with Workspace(self.spark, "index") as workspace:
            prepared_df = workspace.keep(_prepare_entries(entries, settings), "entries")
            if settings.metric == "dot":
                settings = replace(
                    settings, longest=_longest(prepared_df) * NORM_HEADROOM
                )
            empty_tree = create_literal_df(self.spark, [], centroids.TREE_SCHEMA)
            self._store(
                prepared_df.withColumn("cell", F.col("space")),
                empty_tree,
                None,
                settings,
                workspace,
            )
            return {"added": prepared_df.count(), "updated": 0, "deleted": 0}

    def sync(self, entries: DataFrame) -> dict[str, int]:
        """Sync the index to `entries` and return the number 'added', 'updated' (in any column) and 'deleted'.

        Only changed entries are assigned to cells, and only their old and new partitions are rewritten.
        """
        settings, join_keys = self.settings, ["entry_id"]
        with Workspace(self.spark, "index") as workspace:
            source_df = _prepare_entries(entries, settings)
            target_df = self.entries().select(*join_keys, "digest", "cell")
            diff_df = diff_snapshots(
                target_df, source_df.select(*join_keys, "digest"), join_keys, ["digest"]
            )
            changes = workspace.keep(
                diff_df.where("change != 'unchanged'").select(
                    *join_keys, "change", "old.cell"
                ),
                "changes",
            )
            change_counts = count_rows_by_value(changes, "change")
            upserts = workspace.keep(
                source_df.join(changes, join_keys, "left_semi"), "entries"
            )
            if settings.metric == "dot" and _longest(upserts) > settings.longest:
                self.build(entries, settings)
            elif change_counts:
                assigned_df = centroids.assign_entries_to_cells(
                    upserts, self._tree(), settings.geometry
                )
                assigned_df = workspace.keep(
                    upserts.join(assigned_df, join_keys), "filed"
                )
                partitions = self._parts_of(
                    assigned_df.select("cell").union(changes.select("cell").dropna())
                )
                merged_df = union_all(
                    [
                        self.entries(partitions).join(changes, join_keys, "left_anti"),
                        assigned_df,
                    ]
                )
                self._store(merged_df, self._tree(), partitions, settings, workspace)
        change_types = {"added": "added", "updated": "updated", "deleted": "removed"}
        return {
            name: change_counts.get(change_type, 0)
            for name, change_type in change_types.items()
        }

    def search(
        self,
        questions: DataFrame,
        k: int = 8,
        min_score: float = -math.inf,
        where: Column | None = None,
        radius_factor: float | None = None,
    ) -> DataFrame:
        """Approximate `exact_search` over the entries that satisfy `where`. The returned scores are exact.

        Each question's nearest cells are probed first. Its k-th best score there, or `min_score` if it has fewer
        matches, sets the search radius, and the remaining cells within that radius are probed next. A selective filter
        therefore widens the search automatically. A larger `radius_factor` improves recall but reads more data; see
        `centroids.find_cells_within_radius`.
        """
        settings = self.settings
        tree = self._tree()
        join_keys = ["question_id"]

        def probe_cells(cells: DataFrame) -> DataFrame:
            probes = workspace.keep(valid_questions.join(cells, join_keys), "probes")
            candidates = self.entries(self._parts_of(probes))
            tile_rows = rows_per_tile(settings.size)
            return exact_search(
                probes,
                candidates,
                k,
                min_score,
                settings.metric,
                "cell",
                where,
                tile_rows,
            )

        with Workspace(self.spark, "index") as workspace:
            valid_questions = workspace.keep(
                _with_namespace_hash(questions, settings).select(
                    *join_keys, "space", "embedding"
                ),
                "questions",
            )
            nearest_cells = workspace.keep(
                centroids.find_nearest_cells(
                    valid_questions, tree, settings.geometry, INITIAL_PROBES
                ),
                "near",
            )
            matches = workspace.keep(probe_cells(nearest_cells), "found")
            thresholds = valid_questions.join(
                matches.where(F.col("match_rank") == k), join_keys, "left"
            )
            thresholds = thresholds.withColumn(
                "floor", F.coalesce("score", F.lit(min_score))
            )
            cells_in_radius = centroids.find_cells_within_radius(
                thresholds,
                tree,
                settings.geometry,
                radius_factor or settings.usual_reach,
            )
            matches = matches.union(
                probe_cells(
                    cells_in_radius.join(
                        nearest_cells, [*join_keys, "cell"], "left_anti"
                    )
                )
            )
            return materialize(
                top_k_per_group(
                    matches, join_keys, [F.desc("score"), "entry_id"], k, "match_rank"
                ),
                "matches",
            )

    def _tree(self) -> DataFrame:
        return self.table.read([TREE_PARTITION]).select(
            "space", "region", "cell", "center"
        )

    def _parts_of(self, cells: DataFrame) -> list[int]:
        return self.table.partitions_of(
            cells.select("cell", F.lit(None).alias("region"))
        )

    def _store(
        self,
        entries: DataFrame,
        tree: DataFrame,
        partitions: list[int] | None,
        settings: IndexSettings,
        workspace: Workspace,
    ) -> None:
        """Split each oversized cell into a subtree, then overwrite the given partitions, or all of them if None."""
        cell_counts = entries.groupBy("space", "cell").count()
        oversized_cells = workspace.keep(
            cell_counts.where(
                F.col("count") > CELL_OVERFLOW_FACTOR * settings.cell_entries
            ),
            "full",
        )
        if oversized_cells.isEmpty():
            dfs = [entries, tree.limit(0)]
        else:
            entries_to_reassign = entries.join(oversized_cells, "cell", "left_semi")
            cell_vectors = entries_to_reassign.select(
                "entry_id", "embedding", F.col("cell").alias("space")
            )
            subtrees = workspace.keep(
                centroids.build_centroid_tree(
                    cell_vectors, settings.cell_entries, settings.geometry, workspace
                ),
                "grown",
            )
            dfs = [
                entries.join(oversized_cells, "cell", "left_anti"),
                entries_to_reassign.drop("cell").join(
                    centroids.assign_entries_to_cells(
                        cell_vectors, subtrees, settings.geometry
                    ),
                    "entry_id",
                ),
                tree.join(oversized_cells, "cell", "left_anti"),
                subtrees.withColumnRenamed("space", "split").join(
                    oversized_cells.toDF("space", "split", "count"), "split"
                ),
            ]
            if partitions is not None:
                extra_partitions = {*self._parts_of(subtrees), TREE_PARTITION} - {
                    *partitions
                }
                dfs = [*dfs, self.entries(extra_partitions)]
                partitions = [*partitions, *extra_partitions]
        output_df = union_all(dfs).select(
            *map(exact_column, dict.fromkeys([*entries.columns, *tree.columns]))
        )
        self.table.replace(
            output_df.withMetadata("embedding", asdict(settings)), partitions
        )


def approximate_search(
    questions: DataFrame,
    entries: DataFrame,
    size: int,
    k: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Find approximate nearest neighbors by cosine similarity across all namespaces, using a temporary index."""
    shared_namespace = F.lit("").alias("index_space")
    # Larger cells reduce question replication; smaller cells reduce the number of comparisons.
    settings = IndexSettings(
        size, cell_entries=max(math.isqrt(entries.count()), IndexSettings.cell_entries)
    )
    with Workspace(entries.sparkSession, "index") as workspace:
        index = VectorIndex(entries.sparkSession, workspace.new_path("index"))
        index.build(entries.select("entry_id", "embedding", shared_namespace), settings)
        return index.search(
            questions.select("question_id", "embedding", shared_namespace), k, min_score
        )


def _with_namespace_hash(df: DataFrame, settings: IndexSettings) -> DataFrame:
    valid_df = df.where(F.isnotnull("index_space") & is_valid_embedding(settings.size))
    return valid_df.withColumn("space", F.xxhash64("index_space"))


def _prepare_entries(entries: DataFrame, settings: IndexSettings) -> DataFrame:
    if conflicting_columns := set(INTERNAL_COLUMNS) & set(entries.columns):
        raise ValueError(
            f"the index needs the column names {sorted(conflicting_columns)} for itself"
        )
    digest = F.xxhash64(
        "embedding",
        F.to_json(
            F.struct(*map(exact_column, sorted(entries.drop("embedding").columns)))
        ),
    )
    return _with_namespace_hash(entries.withColumn("digest", digest), settings)


def _longest(entries: DataFrame) -> float:
    return entries.agg(F.max(vector_norm())).first()[0] or 0.0
