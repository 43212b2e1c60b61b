"""Random forests and gradient-boosted trees, trained, saved and scored with Spark ML.

Both select split thresholds from ``max_bins`` quantiles of each feature.
"""

import math
from abc import ABC, abstractmethod
from collections import ChainMap, Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product
from threading import BoundedSemaphore
from time import perf_counter
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, array, col, expr, lit

from caseloom.models.training_set import TrainingSet
from caseloom.models.tree_tops import forest_tops
from caseloom.models.trials import Trial
from caseloom.operators.features import count_classes, model_input_sql, get_class_weight
from caseloom.operators.splits import N_FOLDS
from caseloom.session import materialize, run_concurrently, scratch_scope
from caseloom.sources.stored import read_json, write_json
from caseloom.vocabulary import N_CLASSES, PROBABILITY_COLUMNS, SEED

MAX_TREE_DEPTH = 30
# Forests are trained in parts (sub-models) of this many trees. This bounds memory per fit, and in
# a hyperparameter search a smaller forest's parts are exactly a prefix of a larger one's.
TREES_PER_PART = 100
# Trees up to this depth are small enough to serialize with every task during training. Deeper
# trees cache node IDs per row instead, which nearly triples the data a task stores and reads.
DEEPEST_SENT = 10
# Training a part uses up to 1.5 KB per row: its bootstrap count and node ID for every tree.
FOREST_ROWS_PER_TASK = 100_000
# Two large fits saturate all cores. More would only evict each other's cached rows.
MAX_CONCURRENT_LARGE_FITS = 2
# Each pass over the data splits as many nodes as can fit their histograms in this budget.
HISTOGRAM_MEMORY_MB = 256
# Truncating a forest sends all its nodes through tasks. Above this size, refit at the lower depth.
MOST_NODES_TO_CUT = 2_000_000

SubModel = RandomForestClassificationModel | GBTClassificationModel

_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2}
_COLUMN_PARAMS = {
    "featuresCol": "_inputs",
    "labelCol": "_target",
    "weightCol": "_weight",
}
# Declare the number of classes, since some may be absent from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES}}
_UNDER_HALF = math.nextafter(0.5, 0)
_large_fit_semaphore = BoundedSemaphore(MAX_CONCURRENT_LARGE_FITS)


def _assemble_vector(features: Sequence[str], *extra_exprs: str) -> Column:
    return array_to_vector(
        expr(f"array({', '.join([*map(model_input_sql, features), *extra_exprs])})")
    )


def _weighted(training: TrainingSet) -> DataFrame:
    weight = get_class_weight(col("label"), training.class_weights)
    return training.rows.withColumn("_weight", weight)


def _count_forest_tasks(rows: DataFrame) -> int:
    return math.ceil(rows.count() / FOREST_ROWS_PER_TASK)


@contextmanager
def _repartition_for_forest(training: TrainingSet) -> Iterator[TrainingSet]:
    """Repartition data too large for one task into even, locally sorted partitions.

    Stored rows are so compact that Spark would read millions into one task. Similar rows reach the
    same nodes, so sorting keeps those histograms in the CPU cache; ordering by low-cardinality
    features first gives long runs of similar rows. Every fit scans the data three times, so it is
    persisted until the context exits; a scratch table would not preserve the partitioning.
    """
    rows, features = training.rows, training.features
    n_tasks = _count_forest_tasks(rows)
    if n_tasks <= 1:
        yield training
        return
    cardinalities = rows.select(*map(approx_count_distinct, features)).first()
    sort_columns = [name for _, name in sorted(zip(cardinalities, features))]
    selected_df = rows.select(
        [name for name in rows.columns if name in (*features, "label")]
    )
    partitioned_df = (
        selected_df.repartition(n_tasks)
        .sortWithinPartitions(*sort_columns, "label")
        .persist()
    )
    try:
        yield replace(training, rows=partitioned_df)
    finally:
        partitioned_df.unpersist()


def _limit_concurrent_fits(rows: DataFrame) -> AbstractContextManager:
    """Return a semaphore for fits with more tasks than their share of cores, else a no-op."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_large = _count_forest_tasks(rows) > math.ceil(
        n_cores / MAX_CONCURRENT_LARGE_FITS
    )
    return _large_fit_semaphore if is_large else nullcontext()


def _with_shares(
    part: SubModel, rows: DataFrame, inputs: Column, name: str
) -> DataFrame:
    """Score ``inputs`` with a Spark model and add only its probabilities, as an array column."""
    part.setProbabilityCol("_shares").setRawPredictionCol("").setPredictionCol("")
    scored_df = part.transform(rows.withColumn("_inputs", inputs))
    return scored_df.withColumn(name, vector_to_array("_shares")).drop(
        "_inputs", "_shares"
    )


@dataclass(frozen=True)
class _VoteAggregator:
    """Averages probability array columns (soft voting), weighting each by its voter count."""

    n_voters: Mapping[str, int]

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        total = sum(self.n_voters.values())
        probabilities = (
            sum(col(name)[k] * n for name, n in self.n_voters.items()) / total
            for k in range(N_CLASSES)
        )
        return rows.withColumns(dict(zip(PROBABILITY_COLUMNS, probabilities))).drop(
            *self.n_voters
        )


@dataclass(frozen=True)
class TreeModel(ABC):
    """One or more fitted Spark ML models and their feature names."""

    PART_TYPE: ClassVar[type[SubModel]]

    features: list[str]
    parts: list[SubModel]

    @staticmethod
    @abstractmethod
    def with_votes(
        part: SubModel, features: Sequence[str], rows: DataFrame, name: str
    ) -> DataFrame:
        """Add a sub-model's severity probabilities as an array column."""

    @staticmethod
    @abstractmethod
    def n_voters(part: SubModel) -> int:
        """Return a sub-model's weight in the ensemble."""

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a probability column for each severity."""
        weights = {
            f"_votes{index}": self.n_voters(part)
            for index, part in enumerate(self.parts)
        }
        for name, part in zip(weights, self.parts):
            rows = self.with_votes(part, self.features, rows, name)
        return _VoteAggregator(weights).with_probabilities(rows)

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based importances, all 0 if no split uses a feature."""
        by_part = [
            part.featureImportances.toArray()[: len(self.features)]
            for part in self.parts
        ]
        gains = np.dot([part.getNumTrees for part in self.parts], by_part)
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        names = [f"trees{index}" for index in range(len(self.parts))]
        for name, part in zip(names, self.parts):
            part.write().session(spark).save(f"{folder}/{name}")
        write_json(
            spark, f"{folder}/parts.json", {"features": self.features, "parts": names}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = read_json(spark, f"{folder}/parts.json")
        reader = cls.PART_TYPE.read().session(spark)
        return cls(
            metadata["features"],
            [reader.load(f"{folder}/{name}") for name in metadata["parts"]],
        )


class Forest(TreeModel):
    PART_TYPE = RandomForestClassificationModel

    @staticmethod
    def with_votes(
        part: SubModel, features: Sequence[str], rows: DataFrame, name: str
    ) -> DataFrame:
        return _with_shares(part, rows, _assemble_vector(features), name)

    @staticmethod
    def n_voters(part: SubModel) -> int:
        return part.getNumTrees


class BoostedTrees(TreeModel):
    """An ordinal classifier built on one binary model of P(severity > level | severity >= level).

    Spark's GBT supports only binary labels. Severities are ordered, so with the level as an extra
    feature one model gives all three probabilities, in a third of the passes of one-vs-rest.
    """

    PART_TYPE = GBTClassificationModel

    @staticmethod
    def with_votes(
        part: SubModel, features: Sequence[str], rows: DataFrame, name: str
    ) -> DataFrame:
        level_columns = [f"_at_level{level}" for level in range(N_CLASSES - 1)]
        prob_at_least, probabilities = lit(1.0), []
        for level, level_column in enumerate(level_columns):
            rows = _with_shares(
                part, rows, _assemble_vector(features, f"{level}D"), level_column
            )
            probabilities.append(prob_at_least * col(level_column)[0])
            prob_at_least *= col(level_column)[1]
        return rows.withColumn(name, array(*probabilities, prob_at_least)).drop(
            *level_columns
        )

    @staticmethod
    def n_voters(part: SubModel) -> int:
        return 1


class TreeSettings(ABC):
    MODEL_TYPE: ClassVar[type[TreeModel]]

    @abstractmethod
    def parts(self, n_features: int) -> tuple[Self, ...]:
        """Return the settings for each sub-model. Equal settings produce identical trees."""

    @abstractmethod
    def fit_part(self, training: TrainingSet) -> SubModel:
        """Fit one sub-model. Expects settings from ``parts`` and data from ``laid_out``."""

    def source_among(self, parts: Iterable["TreeSettings"]) -> Self:
        """Return the part this one's trees can be derived from: itself or one of ``parts``."""
        return self

    def fit_for(
        self, parts: Sequence[Self], training: TrainingSet
    ) -> dict[Self, SubModel]:
        """Return fitted models for the ``parts`` that have this one as their source."""
        return {self: self.fit_part(training)}

    @staticmethod
    def laid_out(training: TrainingSet) -> AbstractContextManager[TrainingSet]:
        """Prepare the training data for this model type, for reuse across fits."""
        return nullcontext(training)

    def fit(self, training: TrainingSet) -> TreeModel:
        with self.laid_out(training) as prepared:
            jobs = [
                partial(part.fit_part, prepared)
                for part in self.parts(len(training.features))
            ]
            models = run_concurrently(training.rows.sparkSession, jobs)
        return self.MODEL_TYPE(list(training.features), models)


@dataclass(frozen=True)
class ForestSettings(TreeSettings):
    """Random forest hyperparameters.

    ``max_depth=0`` uses Spark's maximum. ``max_features`` is sqrt, log2 or a count as a string.

    Spark has no minimum size for a split node, only for its two children. Leaves must therefore
    hold at least half of ``min_samples_split``, rounded up, which satisfies both limits.
    """

    MODEL_TYPE = Forest

    n_estimators: int = 100
    max_depth: int = 0
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_features: str = "sqrt"
    max_bins: int = 32
    seed: int = SEED

    def parts(self, n_features: int) -> tuple[Self, ...]:
        subset_fn = _FEATURES_PER_SPLIT.get(self.max_features)
        min_leaf_size = max(
            self.min_samples_leaf, math.ceil(self.min_samples_split / 2)
        )
        return tuple(
            replace(
                self,
                n_estimators=min(TREES_PER_PART, self.n_estimators - offset),
                min_samples_split=2 * min_leaf_size,
                min_samples_leaf=min_leaf_size,
                max_features=(
                    str(math.ceil(subset_fn(n_features)) or 1)
                    if subset_fn
                    else self.max_features
                ),
                seed=self.seed + offset,
            )
            for offset in range(0, self.n_estimators, TREES_PER_PART)
        )

    @property
    def depth(self) -> int:
        return self.max_depth or MAX_TREE_DEPTH

    def _is_top_of_deeper_parts(self) -> bool:
        """Return whether truncating a deeper part with the same seed always gives these trees.

        This holds if every level takes a single pass, since nodes then sample features in the same
        order. For each candidate bin, a node stores one count per class plus a row count.
        """
        if not self.max_features.isdigit():
            return False
        max_nodes_per_level = self.n_estimators * 2 ** (self.depth - 1)
        bytes_per_node = 8 * (N_CLASSES + 1) * int(self.max_features) * self.max_bins
        return max_nodes_per_level * bytes_per_node <= HISTOGRAM_MEMORY_MB * 2**20

    def source_among(self, parts: Iterable[TreeSettings]) -> Self:
        compatible = (
            part for part in parts if replace(part, max_depth=self.max_depth) == self
        )
        deeper = [part for part in compatible if part.depth > self.depth]
        if deeper and self._is_top_of_deeper_parts():
            return min(deeper, key=lambda part: part.depth).source_among(deeper)
        return self

    def fit_for(
        self, parts: Sequence[Self], training: TrainingSet
    ) -> dict[Self, SubModel]:
        model = self.fit_part(training)
        shallower = [part for part in parts if part != self]
        if shallower and model.totalNumNodes > MOST_NODES_TO_CUT:
            next_deepest = max(shallower, key=lambda part: part.depth)
            return {self: model, **next_deepest.fit_for(shallower, training)}
        truncated = forest_tops(
            training.rows.sparkSession, model, [part.depth for part in shallower]
        )
        return {self: model, **dict(zip(shallower, truncated))}

    @staticmethod
    def laid_out(training: TrainingSet) -> AbstractContextManager[TrainingSet]:
        return _repartition_for_forest(training)

    def fit_part(self, training: TrainingSet) -> SubModel:
        train_df = _weighted(training).select(
            _assemble_vector(training.features).alias("_inputs"),
            col("label").alias("_target", metadata=_LABEL_METADATA),
            "_weight",
        )
        classifier = RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_samples_leaf,
            featureSubsetStrategy=self.max_features,
            maxBins=self.max_bins,
            seed=self.seed,
            maxMemoryInMB=HISTOGRAM_MEMORY_MB,
            cacheNodeIds=self.depth > DEEPEST_SENT,
            **_COLUMN_PARAMS,
        )
        with _limit_concurrent_fits(training.rows):
            return classifier.fit(train_df)


@dataclass(frozen=True)
class BoostingSettings(TreeSettings):
    """Gradient boosting hyperparameters.

    ``min_child_weight`` is the minimum total row weight in a leaf, and ``gamma`` is the minimum
    split gain (reduction in weighted squared error). Spark's threshold is per unit of weight, so
    ``gamma`` is divided by the minimum weight of a splittable node. ``colsample_bytree`` is the
    fraction of features to sample, and is applied per split.
    """

    MODEL_TYPE = BoostedTrees

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    min_child_weight: int = 1
    gamma: float = 0.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    max_bins: int = 32
    seed: int = SEED

    def parts(self, n_features: int) -> tuple[Self, ...]:
        return (self,)

    def fit_part(self, training: TrainingSet) -> SubModel:
        rows = _weighted(training)
        max_level = N_CLASSES - 2
        levels = expr(f"explode(sequence(0, least(label, {max_level})))")
        train_df = rows.withColumn("level", levels).select(
            _assemble_vector(training.features, "double(level)").alias("_inputs"),
            expr("int(label > level) AS _target"),
            "_weight",
        )
        by_class = enumerate(zip(count_classes(rows, "label"), training.class_weights))
        total_weight = sum(
            (min(k, max_level) + 1) * n * weight for k, (n, weight) in by_class
        )
        return GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth or MAX_TREE_DEPTH,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=min(
                self.min_child_weight / total_weight, _UNDER_HALF
            ),
            minInfoGain=self.gamma / (2 * max(self.min_child_weight, 1)),
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample_bytree)),
            maxBins=self.max_bins,
            seed=self.seed,
            **_COLUMN_PARAMS,
        ).fit(train_df)


def fit(training: TrainingSet, settings: TreeSettings) -> TreeModel:
    return settings.fit(training)


def validate(
    training: TrainingSet, candidates: Sequence[TreeSettings], folds: str
) -> list[list[Trial]]:
    """Cross-validate the candidates concurrently and return trials by candidate and fold.

    Candidates whose first parts share a fit are evaluated together. Each part is built once, scores
    the holdout fold once and is released, so a candidate's parts are never in memory together. A
    fit's timings are divided among the candidates that use it. Each fold's training data is
    prepared once for all its fits.
    """
    spark = training.rows.sparkSession
    features = list(training.features)
    fold_ids = range(N_FOLDS[folds])
    configs = [candidate.parts(len(features)) for candidate in candidates]
    first_parts = [config[0] for config in configs]
    configs_by_source = defaultdict(Counter)
    for config in configs:
        configs_by_source[config[0].source_among(first_parts)][config] += 1

    def evaluate_fold(
        config_counts: Counter, fold: int, train_set: TrainingSet
    ) -> dict:
        with scratch_scope(spark):
            trials = _build_shared_trials(
                config_counts, train_set, training.rows.filter(f"{folds} = {fold}")
            )
        return {(config, fold): trial for config, trial in trials.items()}

    with ExitStack() as stack:
        prepared = {}
        for settings_cls, fold in product(set(map(type, configs_by_source)), fold_ids):
            train_set = replace(
                training, rows=training.rows.filter(f"{folds} != {fold}")
            )
            prepared[settings_cls, fold] = stack.enter_context(
                settings_cls.laid_out(train_set)
            )
        jobs = [
            partial(
                evaluate_fold,
                configs_by_source[source],
                fold,
                prepared[type(source), fold],
            )
            for source, fold in product(configs_by_source, fold_ids)
        ]
        results = ChainMap(*run_concurrently(spark, jobs))
    return [[results[config, fold] for fold in fold_ids] for config in configs]


def _build_shared_trials(
    config_counts: Counter, training: TrainingSet, holdout_df: DataFrame
) -> dict:
    """Return a trial per config (a sequence of parts), reusing fits across configs.

    ``config_counts`` holds the number of candidates with each config. Every scoring task
    deserializes its own copy of the trees, so the holdout is coalesced to amortize that cost.
    """
    part_counts = Counter(chain.from_iterable(config_counts.elements()))
    n_tasks = max(_count_forest_tasks(holdout_df), 1)
    vote_columns = {part: f"_votes{index}" for index, part in enumerate(part_counts)}
    parts_by_source = defaultdict(list)
    for part in part_counts:
        parts_by_source[part.source_among(part_counts)].append(part)

    column_weights, timings = {}, {}
    for source, parts in parts_by_source.items():
        model_cls = source.MODEL_TYPE
        fit_start = perf_counter()
        models = source.fit_for(parts, training)
        fit_end = perf_counter()
        holdout_df = holdout_df.coalesce(n_tasks)
        for part in parts:
            holdout_df = model_cls.with_votes(
                models[part], training.features, holdout_df, vote_columns[part]
            )
            column_weights[part] = vote_columns[part], model_cls.n_voters(models[part])
        holdout_df = materialize(holdout_df)
        elapsed = np.array([fit_end - fit_start, perf_counter() - fit_end])
        timings |= dict.fromkeys(
            parts, elapsed / sum(part_counts[part] for part in parts)
        )
        del models

    trials = {}
    for config, n_candidates in config_counts.items():
        build_aggregator = partial(
            _VoteAggregator, dict(column_weights[part] for part in config)
        )
        trial = Trial.run(build_aggregator, holdout_df).shared_by(n_candidates)
        fit_seconds, predict_seconds = sum(timings[part] for part in config).tolist()
        trials[config] = Trial(
            trial.confusion, fit_seconds, predict_seconds + trial.score_seconds
        )
    return trials
