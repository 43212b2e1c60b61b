"""Rank features by their mutual information with severity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from caseloom.functions.literals import sql_double
from caseloom.operators.distribution import Distribution
from caseloom.operators.features import count_classes
from caseloom.session import create_small_df
from caseloom.vocabulary import FEATURES, MEASURES

N_BINS = 10


def rank_by_mutual_information(
    df: DataFrame,
    label: str,
    features: Sequence[str] = FEATURES,
    keep: int | None = None,
) -> DataFrame:
    """Return the top ``keep`` features, with ``mi_score`` in nats and a 1-based ``rank``.

    Scores are computed exactly from a bin-by-class contingency table. Measures are binned at their
    deciles, with ties in the same bin. Other features get one bin per value, including null.
    """
    class_counts = count_classes(df, label)
    n_rows = sum(class_counts)
    bin_exprs = {name: name for name in features} | build_decile_bin_exprs(
        df, features, n_rows
    )

    bin_counts_df = (
        df.selectExpr(
            label, *(f"double({bin_exprs[name]}) AS {name}" for name in features)
        )
        .unpivot(label, None, "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            F.count("*").alias("n"),
            *(
                expr(f"count_if({label} = {k}) AS n{k}")
                for k in range(len(class_counts))
            ),
        )
    )
    terms = [
        f"if(n{k} > 0, n{k} / {n_rows} * ln((n{k} / n) / {sql_double(count / n_rows)}), 0D)"
        for k, count in enumerate(class_counts)
        if count
    ]
    scores_df = bin_counts_df.groupBy("feature").agg(
        expr(f"greatest(sum({' + '.join(terms) or '0D'}), 0D) AS mi_score")
    )
    scores = dict.fromkeys(features, 0.0) | dict(scores_df.collect())
    ranked = sorted(features, key=lambda name: (-round(scores[name], 9), name))
    top_features = [
        (name, scores[name], rank) for rank, name in enumerate(ranked[:keep], start=1)
    ]
    return create_small_df(
        df.sparkSession, top_features, "feature string, mi_score double, rank int"
    )


def build_decile_bin_exprs(
    df: DataFrame, features: Sequence[str], n_rows: int
) -> dict[str, str]:
    """Return a SQL expression for each measure's decile bin.

    The bin is ``floor(N_BINS * s / n)``, where ``s`` of the ``n`` rows have a smaller value. A
    value is in bin ``k`` or above exactly when it exceeds the one at rank ``ceil(k * n / N_BINS)``.
    """
    measures = [name for name in features if name in MEASURES]
    if not measures:
        return {}
    distribution = Distribution(df, measures)
    ranks = [-(-k * n_rows // N_BINS) for k in range(1, N_BINS)]
    edges = distribution.values_at(
        {
            name: [r for r in ranks if 0 < r <= distribution.n_values(name)]
            for name in measures
        }
    )
    return {
        name: " + ".join(
            [f"{name} * 0", *(f"int({name} > {sql_double(e)})" for e in edges[name])]
        )
        for name in measures
    }
