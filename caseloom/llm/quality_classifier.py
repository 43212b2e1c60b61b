"""Score document quality with gradient-boosted trees trained on text statistics.

Spark ML trains the trees from histograms: each feature is bucketed into quantile bins, tasks sum
the gradients of their rows per bin, and a shuffle merges the sums to choose each split. The trees
are then flattened into arrays for vectorized batch inference, which traverses all trees for all
documents one level at a time.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from caseloom.llm.batches import to_list_array, map_chunks, sanitized_text
from caseloom.llm.text_statistics import (
    MEASURES,
    compute_text_counts,
    build_measure_vectors,
)
from caseloom.session import materialize, new_scratch_dir, scratch_scope
from caseloom.sources.stored import publish_values, read_values

_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters. Training uses up to ``max_training_rows`` labeled rows, by lowest ID hash."""

    n_trees: int = 30
    max_depth: int = 4
    learning_rate: float = 0.2
    max_bins: int = 64
    min_leaf_rows: int = 5
    max_training_rows: int = 500_000
    seed: int = 42


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble stored as parallel arrays of nodes.

    At node ``n``, traversal continues to ``children[n, vector[features[n]] > thresholds[n]]``. Both
    children of a leaf point to itself, and the ``values`` of the leaves reached sum to the log odds.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def constant(cls, log_odds: float) -> "FlatTrees":
        return cls(*map(np.array, ([0], [0], [0.0], [[0, 0]], [log_odds])))

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> "FlatTrees":
        """Flatten the saved model's node table, in which leaves have child IDs of -1."""
        with scratch_scope(spark):
            model.save(model_dir := new_scratch_dir(spark, "trees"))
            model_data = spark.read.parquet(f"{model_dir}/data").toDF("tree", "node")
            node_table = model_data.selectExpr(
                "tree",
                "node.*",
                "greatest(node.split.featureIndex, 0) AS feature",
                "coalesce(get(node.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            )
            nodes = node_table.toArrow().sort_by(
                [("tree", "ascending"), ("id", "ascending")]
            )
        tree_ids = nodes["tree"].to_numpy()
        roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
        local_child_ids = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
        node_indices = np.arange(len(nodes))[:, None]
        children = np.where(
            local_child_ids < 0, node_indices, roots[tree_ids, None] + local_child_ids
        )
        # Spark's margin is half the log odds.
        values = (
            2 * np.array(model.treeWeights)[tree_ids] * nodes["prediction"].to_numpy()
        )
        return cls(
            roots,
            nodes["feature"].to_numpy(),
            nodes["threshold"].to_numpy(),
            children,
            values,
        )

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(vectors), 1))
        while (self.children[nodes, 0] != nodes).any():
            feature_values = np.take_along_axis(vectors, self.features[nodes], axis=1)
            nodes = self.children[
                nodes, (feature_values > self.thresholds[nodes]).astype(np.intp)
            ]
        return (1 + np.tanh(self.values[nodes].sum(axis=1) / 2)) / 2

    def save(self, spark: SparkSession, path: str) -> None:
        publish_values(
            spark, path, {name: array.tolist() for name, array in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FlatTrees":
        model_data = read_values(spark, path)
        return cls(*(np.array(model_data[field.name]) for field in fields(cls)))


def compute_feature_vectors(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``vector`` of ``MEASURES`` for each row, computed from the text only."""

    def extract_features(chunk: pa.RecordBatch) -> dict:
        vectors = build_measure_vectors(compute_text_counts(chunk["text"]))
        return {"doc_id": chunk["doc_id"], "vector": to_list_array(vectors)}

    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    return map_chunks(texts, extract_features, "doc_id long, vector array<double>")


def fit(
    features: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
) -> FlatTrees:
    """Train on the documents in ``features`` that have a ``quality`` of 0 or 1 in ``labels``.

    Other labels and null IDs are ignored. Rows are deduplicated, and conflicting labels resolve to
    0. If either class is missing, the model predicts the Laplace-smoothed positive rate for every
    document, which is 0.5 when there are no labeled rows.
    """
    spark = features.sparkSession
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    with scratch_scope(spark):
        examples = _bounded_sample(
            features.join(valid_labels, "doc_id").distinct(), settings
        )
        n_positive, n_negative = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (n_positive and n_negative):
            return FlatTrees.constant(np.log((n_positive + 1) / (n_negative + 1)))
        # Bins are computed by sampling, so fix the partitioning and row order for reproducibility.
        n_partitions = 1 + (n_positive + n_negative) // _ROWS_PER_TASK
        training_data = examples.repartition(
            n_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "vector")
        model = GBTClassifier(
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed,
        ).fit(
            training_data.withColumn("features", array_to_vector("vector")).coalesce(
                n_partitions
            )
        )
    return FlatTrees.of(spark, model)


def _bounded_sample(examples: DataFrame, settings: TreeSettings) -> DataFrame:
    """Downsample by ID hash: prefilter map-side to just over the row limit, then sort and limit."""
    examples = materialize(
        examples.withColumn("draw", xxhash64("doc_id", lit(settings.seed)))
    )
    n_rows = examples.count()
    max_rows = settings.max_training_rows
    if n_rows <= max_rows:
        return examples
    candidates = examples.filter(
        col("draw") / 2.0**64 + 0.5 <= (1.1 * max_rows + 1000) / n_rows
    )
    return materialize(candidates.orderBy("draw").limit(max_rows))


def score(features: DataFrame, trees: FlatTrees) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of label 1) for each row, including empty texts."""

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        vectors = chunk["vector"].flatten().to_numpy().reshape(-1, len(MEASURES))
        return {"doc_id": chunk["doc_id"], "score": trees.probabilities(vectors)}

    return map_chunks(features, score_chunk, "doc_id long, score double", payload=None)
