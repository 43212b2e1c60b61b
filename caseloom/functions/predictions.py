"""Derive the predicted class, confidence and review flag from the probability columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

from caseloom.functions.codes import severity_name
from caseloom.functions.numbers import round_half_even
from caseloom.vocabulary import (
    MILD,
    MODERATE,
    PROBABILITY_COLUMNS,
    REVIEW_THRESHOLD,
    SEVERE,
)

# Output name of each probability column.
PROBABILITY_ALIASES = dict(
    zip(PROBABILITY_COLUMNS, ("prob_mild", "prob_moderate", "prob_severe"))
)


def has_valid_probabilities() -> Column:
    """Check that all three probabilities are in [0, 1], which also rules out null and NaN."""
    return reduce(and_, (col(name).between(0.0, 1.0) for name in PROBABILITY_COLUMNS))


def has_valid_label() -> Column:
    return col("label").between(MILD, SEVERE)


def confidence() -> Column:
    return greatest(*PROBABILITY_COLUMNS)


def predicted_class() -> Column:
    """Return the most probable severity code, breaking ties in favor of the lower severity."""
    mild, moderate, severe = map(col, PROBABILITY_COLUMNS)
    return (
        when(mild >= greatest(moderate, severe), MILD)
        .when(moderate >= severe, MODERATE)
        .otherwise(SEVERE)
    )


def needs_review(threshold: float = REVIEW_THRESHOLD) -> Column:
    """Flag predictions whose unrounded confidence is strictly below ``threshold``."""
    return confidence() < threshold


def prediction_columns(threshold: float = REVIEW_THRESHOLD) -> list[Column]:
    """Return the case scoring columns, with probabilities rounded half to even to 4 decimals."""
    predicted = predicted_class()
    return [
        predicted.alias("prediction_encoded"),
        severity_name(predicted).alias("prediction_label"),
        round_half_even(confidence(), 4).alias("confidence"),
        *(
            round_half_even(col(name), 4).alias(alias)
            for name, alias in PROBABILITY_ALIASES.items()
        ),
        needs_review(threshold).alias("needs_review"),
    ]


def percent_prediction_columns(threshold: float = REVIEW_THRESHOLD) -> list[Column]:
    """Return the note scoring columns, with probabilities as percentages rounded to 1 decimal."""
    return [
        severity_name(predicted_class()).alias("prediction"),
        round_half_even(confidence() * 100, 1).alias("confidence"),
        *(
            round_half_even(col(name) * 100, 1).alias(alias)
            for name, alias in PROBABILITY_ALIASES.items()
        ),
        needs_review(threshold).alias("needs_review"),
    ]
