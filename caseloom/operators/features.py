"""Feature engineering, and the training statistics it depends on.

Fitted values enter the query plan as literals. Applying them is a projection with no join, and
works the same on training cases, test cases, notes and streams.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, when

from caseloom.functions.codes import lookup, index_of, severity_code
from caseloom.functions.literals import sql_double
from caseloom.operators.cleaning import clip_measures
from caseloom.operators.distribution import Distribution
from caseloom.vocabulary import (
    FEATURES,
    GENDERS,
    MEASURE_BOUNDS,
    MEASURES,
    N_CLASSES,
    ROUTES,
    UNKNOWN,
)

# Case columns that the features are derived from.
CASE_INPUTS = (
    *MEASURES,
    "gender",
    "route",
    "num_concomitant_drugs",
    "symptom_count",
    "has_comorbidity",
    "has_prior_reaction",
)

# Upper bounds of age groups 0 to 3. Lower bounds are exclusive, so age 0 is in none of them.
AGE_GROUP_UPPER_BOUNDS = (18, 40, 65, 120)
OTHER_AGE_GROUP = len(AGE_GROUP_UPPER_BOUNDS)
ELDERLY_AGE_THRESHOLD = 65


@dataclass(frozen=True)
class FillValues:
    """Training medians used to impute missing measures. None leaves nulls unchanged."""

    age: float | None = None
    weight_kg: float | None = None
    dosage_mg: float | None = None
    high_dose_threshold: float | None = None

    @classmethod
    def from_medians(cls, medians: Mapping[str, float | None]) -> "FillValues":
        return cls(**medians, high_dose_threshold=medians.get("dosage_mg"))

    @classmethod
    def fit(cls, training_cases: DataFrame) -> "FillValues":
        """Compute the exact medians of the clipped measures."""
        return cls.from_medians(
            Distribution(clip_measures(training_cases), MEASURES).medians()
        )


def age_group(age: Column) -> Column:
    group = when(age <= 0, OTHER_AGE_GROUP)
    for index, upper_bound in enumerate(AGE_GROUP_UPPER_BOUNDS):
        group = group.when(age <= upper_bound, index)
    return group.otherwise(OTHER_AGE_GROUP)


def _clip_and_impute(cases: DataFrame, fill_values: FillValues) -> DataFrame:
    return clip_measures(cases).withColumns(
        {name: coalesce(name, lit(getattr(fill_values, name))) for name in MEASURES}
    )


def with_features(cases: DataFrame, fill_values: FillValues | None) -> DataFrame:
    """Clip and impute the measures, then add derived columns to complete the twelve features."""
    if fill_values is None:
        raise ValueError(
            "Features need fill values: fit them on the training cases first"
        )
    return _clip_and_impute(cases, fill_values).withColumns(
        {
            "gender_encoded": index_of(col("gender"), GENDERS, GENDERS.index(UNKNOWN)),
            "route_encoded": index_of(col("route"), ROUTES, ROUTES.index(UNKNOWN)),
            "age_group": age_group(col("age")),
            "high_dose_flag": _exceeds("dosage_mg", fill_values.high_dose_threshold),
            "elderly_flag": _exceeds("age", ELDERLY_AGE_THRESHOLD),
        }
    )


def _exceeds(column: str, threshold: float | None) -> Column:
    return when(col(column) > lit(threshold), 1).otherwise(0)


def build_feature_table(
    cases: DataFrame, fill_values: FillValues | None, *extra_columns: str
) -> DataFrame:
    """Return ``report_id``, ``extra_columns``, the twelve features and ``severity_encoded``."""
    target = severity_code(col("severity")).alias("severity_encoded")
    return with_features(cases, fill_values).select(
        "report_id", *extra_columns, *FEATURES, target
    )


def model_input_sql(name: str) -> str:
    """Return the SQL expression for a model input, using 0 for nulls and unknown features."""
    return f"coalesce(double({name}), 0D)" if name in FEATURES else "0D"


@dataclass(frozen=True)
class Scaling:
    """Each feature's training mean and population standard deviation; None if it had no values."""

    centers: dict[str, float | None]
    spreads: dict[str, float | None]
    constant: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit the scaler. A constant feature is centred on its exact value, with a scale of 1."""
        stats_template = "array(min({0}), max({0}), avg({0}), stddev_pop({0}))"
        stats = train_df.selectExpr(*map(stats_template.format, features)).first()
        means, stddevs, constant_features = {}, {}, []
        for name, (min_value, max_value, mean, stddev) in zip(features, stats):
            if min_value is not None and min_value == max_value:
                constant_features.append(name)
                mean, stddev = min_value, 1.0
            means[name], stddevs[name] = mean, stddev
        return cls(means, stddevs, constant_features)

    def apply(self, df: DataFrame) -> DataFrame:
        def standardize(name: str) -> Column:
            mean = self.centers[name]
            stddev = self.spreads[name]
            if mean is None:
                return expr("double(NULL)")
            return expr(f"({name} - {sql_double(mean)}) / {sql_double(stddev or 1)}")

        return df.withColumns({name: standardize(name) for name in self.centers})


def count_classes(df: DataFrame, label: str) -> list[int]:
    """Return the row count for each severity code."""
    return list(
        df.selectExpr(*(f"count_if({label} = {k})" for k in range(N_CLASSES))).first()
    )


def compute_class_weights(class_counts: Sequence[int]) -> list[float]:
    """Return balanced weights: observed classes get equal totals that sum to the row count."""
    n_rows = sum(class_counts)
    n_classes = sum(count > 0 for count in class_counts)
    return [n_rows / (n_classes * count) if count else 0.0 for count in class_counts]


def get_class_weight(label: Column, class_weights: Sequence[float]) -> Column:
    return lookup(label, dict(enumerate(class_weights)))


def profile_cleaning(
    cases: DataFrame, fill_values: FillValues, group_column: str
) -> DataFrame:
    """Return imputed and clipped counts and post-cleaning statistics per group and measure.

    ``cases`` must not already be clipped.
    """
    raw_df = cases.withColumns({f"raw_{name}": col(name) for name in MEASURES})
    profile_exprs = (f"""struct(
            '{name}' AS feature,
            count(*) AS n_cases,
            count_if(raw_{name} IS NULL) AS n_missing,
            count_if(raw_{name} < {low}) AS n_below,
            count_if(raw_{name} > {high}) AS n_above,
            avg({name}) AS mean_after,
            stddev_pop({name}) AS std_after
        )""" for name, (low, high) in MEASURE_BOUNDS.items())
    return (
        _clip_and_impute(raw_df, fill_values)
        .groupBy(group_column)
        .agg(array(*map(expr, profile_exprs)).alias("profiles"))
        .select(group_column, inline("profiles"))
    )


def approximate_medians(training_cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each measure's median in one scan, with relative rank error <= 1 / ``accuracy``."""
    median_exprs = (f"""struct(
            '{name}' AS feature,
            count({name}) AS n_values,
            percentile_approx({name}, 0.5, {accuracy}) AS approx_median
        )""" for name in MEASURES)
    medians_df = training_cases.agg(array(*map(expr, median_exprs)).alias("medians"))
    return medians_df.select(inline("medians"))
