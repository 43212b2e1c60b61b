"""Model retraining with gated promotion, and quarterly walk-forward backtesting."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, current_timestamp, lit

from caseloom.functions.confusion import ConfusionMetrics
from caseloom.functions.predictions import predicted_class
from caseloom.models.evaluation import score_labelled
from caseloom.models.families import RANDOM_FOREST, ModelFamily
from caseloom.models.promotion import Experiment
from caseloom.models.registry import (
    SeverityModel,
    has_promoted_model,
    production_path,
    publish_model,
)
from caseloom.operators import metrics, reports
from caseloom.operators.splits import split_by_ids
from caseloom.session import materialize, run_concurrently, create_small_df
from caseloom.sources.stored import AppendTable
from caseloom.vocabulary import N_CLASSES, PROBABILITY_COLUMNS

_ROLES = ("incumbent", "candidate")
_BACKTEST_SCHEMA = (
    "quarter string, model_name string, n_train bigint, n_test bigint, confusion array<bigint>, "
    "f1_macro double, auc_roc double"
)


def retrain_and_promote(
    incumbent: SeverityModel,
    cases: DataFrame,
    test_ids: DataFrame,
    min_f1: float,
    model_dir: str,
) -> DataFrame:
    """Fit a random forest; promote it if its macro F1 reaches ``min_f1`` and beats the incumbent's.

    Both models are evaluated on the cases in ``test_ids``. After the decision takes effect, one row
    per model is appended to the ``decisions`` table in ``model_dir``. Those two rows are returned.
    """
    spark = cases.sparkSession
    experiment = Experiment.of(split_by_ids(cases, test_ids))
    candidate = experiment.fit(RANDOM_FOREST)
    comparison = _compare_models(experiment.test_cases, incumbent, candidate)
    f1_by_role = dict(comparison.select("role", "f1_macro").collect())
    should_promote = (
        f1_by_role["candidate"] >= min_f1
        and f1_by_role["candidate"] > f1_by_role["incumbent"]
    )

    if should_promote or not has_promoted_model(spark, model_dir):
        publish_model(
            spark,
            candidate if should_promote else incumbent,
            production_path(model_dir),
        )
    decision_df = comparison.withColumns(
        {
            "passes_gate": col("f1_macro") >= min_f1,
            "in_production": col("role")
            == ("candidate" if should_promote else "incumbent"),
            "gate": lit(float(min_f1)),
            "decided_at": current_timestamp(),
        }
    )
    appended_df = AppendTable(spark, f"{model_dir}/decisions").append(
        decision_df.coalesce(1)
    )
    return appended_df.drop("gate", "decided_at")


def _compare_models(test_cases: DataFrame, *models: SeverityModel) -> DataFrame:
    """Compute metrics per role from the 3x3x3 contingency table of label and both predictions."""
    incumbent_df, candidate_df = (
        score_labelled(model, test_cases).select(
            "report_id", "label", predicted_class().alias(role)
        )
        for role, model in zip(_ROLES, models)
    )
    counts = (
        incumbent_df.join(candidate_df, ["report_id", "label"])
        .groupBy("label", *_ROLES)
        .count()
        .collect()
    )
    rows = []
    for role, other in zip(_ROLES, reversed(_ROLES)):
        confusion = [0] * N_CLASSES**2
        for row in counts:
            confusion[row.label * N_CLASSES + row[role]] += row["count"]
        n_only_correct = sum(
            row["count"] for row in counts if row[role] == row.label != row[other]
        )
        rows.append((role, sum(confusion), confusion, n_only_correct))
    schema = "role string, n_test bigint, confusion array<bigint>, n_only_right bigint"
    f1_macro = bround(ConfusionMetrics().f1_macro, 4).alias("f1_macro")
    confusion_df = create_small_df(test_cases.sparkSession, rows, schema)
    return confusion_df.select("role", "n_test", "confusion", f1_macro, "n_only_right")


def backtest(
    tables: Mapping[str, DataFrame], families: Sequence[ModelFamily]
) -> DataFrame:
    """Backtest each family per quarter: train on prior cases and test on newly labelled ones.

    Snapshots are built incrementally from the previous snapshot and the current quarter's rows,
    so no source row is read twice.
    """
    spark = tables["demo"].sparkSession
    snapshots: dict[str, DataFrame] = {}
    for quarter in reports.list_filed_quarters(tables):
        quarter_tables = {
            name: df.filter(col("quarter") == quarter) for name, df in tables.items()
        }
        facts = reduce(
            DataFrame.unionByName,
            list(snapshots.values())[-1:],
            reports.union_report_facts(quarter_tables),
        )
        snapshots[quarter] = materialize(reports.summarise_facts(facts))

    def backtest_quarter(prev_quarter: str, quarter: str) -> list[DataFrame]:
        prev_df, current_df = (
            reports.select_case_columns(reports.filter_labelled(snapshots[q]))
            for q in (prev_quarter, quarter)
        )
        new_df = current_df.join(prev_df, "report_id", "left_anti")
        if prev_df.isEmpty() or new_df.isEmpty():
            return []
        train_df = prev_df.withColumn("is_test", lit(False))
        experiment = Experiment.of(
            train_df.unionByName(new_df.withColumn("is_test", lit(True)))
        )
        n_train = lit(sum(experiment.training.class_counts)).cast("bigint")
        return [
            score_labelled(model, experiment.test_cases)
            .select(
                "label", *PROBABILITY_COLUMNS, lit(quarter), lit(model.name), n_train
            )
            .toDF("label", *PROBABILITY_COLUMNS, *group_cols)
            for model in run_concurrently(
                spark, [partial(experiment.fit, f) for f in families]
            )
        ]

    group_cols = ["quarter", "model_name", "n_train"]
    results = run_concurrently(
        spark, [partial(backtest_quarter, *pair) for pair in pairwise(snapshots)]
    )
    score_dfs = [df for quarter_dfs in results for df in quarter_dfs]
    if not score_dfs:
        return create_small_df(spark, [], _BACKTEST_SCHEMA)
    metrics_df = metrics.compute_headline_metrics(
        materialize(reduce(DataFrame.union, score_dfs)), group_cols
    )
    n_test = ConfusionMetrics().total.alias("n_test")
    return metrics_df.select(*group_cols, n_test, "confusion", "f1_macro", "auc_roc")
