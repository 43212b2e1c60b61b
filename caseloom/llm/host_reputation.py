"""Empirical-Bayes estimates of each host's bad-page rate.

The model is hierarchical: a host's rate is drawn from a beta distribution centred on its registered
domain's rate, a domain's on its public suffix's, and a suffix's on the global rate. Each level's
prior strength is estimated from the data by the method of moments. Evidence is then propagated up
the tree and priors back down, matching the first two moments at each step. As a result, a host with
many labelled pages stays near its observed rate, one with few is shrunk towards related hosts, and
no single large host dominates a suffix.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    cbrt,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    split,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from caseloom.functions.literals import sql_double
from caseloom.operators.joins import look_up
from caseloom.session import materialize, materialize_with_cleanup

LEVELS = ("host", "domain", "suffix", "everything")

# Second-level labels under which domains are registered, by country-code TLD. For full coverage,
# pass ``read_suffix_list`` of the Public Suffix List as ``ReputationSettings.long_suffixes``.
_SECOND_LEVEL_LABELS = {
    "ar": "com edu gob net org",
    "au": "com edu gov net org",
    "br": "com edu gov net org",
    "cn": "com edu gov net org",
    "in": "ac co gov net org",
    "jp": "ac co go ne or",
    "kr": "ac co go ne or",
    "mx": "com edu gob net org",
    "nz": "ac co govt net org",
    "tr": "com edu gov net org",
    "uk": "ac co gov net org",
    "za": "ac co gov net org",
}
MULTI_LABEL_SUFFIXES = tuple(
    f"{label}.{country}"
    for country, labels in _SECOND_LEVEL_LABELS.items()
    for label in labels.split()
)

# Prior strength, in pages. The default applies when no parent has children to compare.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0


@dataclass(frozen=True)
class ReputationSettings:
    """A host is flagged if its bad-page rate exceeds ``max_bad_rate`` at this ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES


def read_suffix_list(path: str) -> tuple[str, ...]:
    """Read a local Public Suffix List file and return its rules in both Unicode and Punycode."""

    def to_punycode(label: re.Match) -> str:
        return (
            label[0]
            if label[0].isascii()
            else f"xn--{label[0].encode('punycode').decode()}"
        )

    lines = map(str.split, Path(path).read_text(encoding="utf-8").splitlines())
    rules = [words[0] for words in lines if words and not words[0].startswith("//")]
    return tuple(
        sorted({*rules, *(re.sub("[^.!]+", to_punycode, rule) for rule in rules)})
    )


def _count_suffix_labels(rules: Sequence[str]) -> Column:
    """Count the labels in the public suffix of ``host`` by longest matching rule, defaulting to 1.

    A wildcard like ``*.ck`` also includes the label before ``ck``, and an exception like
    ``!www.ck`` takes precedence over all other rules.
    """
    suffix_groups = defaultdict(list)
    for rule in rules:
        is_exception = rule.startswith("!")
        suffix = rule.lstrip("!*.")
        size = rule.count(".") + 1 - is_exception
        suffix_groups[is_exception, size, suffix.count(".") + 1].append(suffix)
    suffix_size = lit(1)
    for (_, size, n_labels), suffixes in sorted(suffix_groups.items()):
        is_match = substring_index("host", ".", -n_labels).isin(suffixes)
        suffix_size = when(is_match, size).otherwise(suffix_size)
    return suffix_size


def _with_domain_hierarchy(hosts: DataFrame, suffix_rules: Sequence[str]) -> DataFrame:
    """Add the other ``LEVELS`` columns. An IP address is its own domain, under a shared suffix."""
    labels = split("host", r"\.")

    def join_last_labels(n: Column) -> Column:
        return array_join(F.slice(labels, -least(n, F.size(labels)), n), ".")

    suffix_size = col("suffix_size")
    is_ip_address = col("host").rlike(r"^(\[.*\]|[0-9.]+)$")
    ancestors = {
        "domain": when(is_ip_address, col("host")).otherwise(
            join_last_labels(suffix_size + 1)
        ),
        "suffix": when(is_ip_address, "(address)").otherwise(
            join_last_labels(suffix_size)
        ),
        "everything": lit(""),
    }
    with_suffix_size = hosts.withColumn(
        "suffix_size", _count_suffix_labels(suffix_rules)
    )
    return with_suffix_size.withColumns(ancestors).drop("suffix_size")


def estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength from the overdispersion of rates among sibling nodes.

    Uses Kleinman's estimator. A child's weight saturates as its page count grows, so a very large
    child has little more influence than its siblings.
    """
    weighted = children.filter("n_labelled > 0").selectExpr(
        parent_col,
        "n_labelled AS n",
        "n_bad / n_labelled AS rate",
        f"n_labelled / (n_labelled + {sql_double(DEFAULT_STRENGTH)}) AS w",
    )
    aggregates = (
        "count(*) AS n_children",
        "sum(w * rate) / sum(w) AS mean",
        "sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS squares",
        "sum(w / n) - sum(w * w / n) / sum(w) AS by_chance",
        "sum(w) - sum(w * w) / sum(w) AS at_most",
    )
    parent_stats = (
        weighted.groupBy(parent_col)
        .agg(*map(expr, aggregates))
        .filter("n_children > 1")
    )
    excess, scale = parent_stats.selectExpr(
        "sum(squares - mean * (1 - mean) * by_chance)",
        "sum(mean * (1 - mean) * (at_most - by_chance))",
    ).first()
    if not scale or scale < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def _weight_sql(strength: float) -> str:
    """Return SQL for a child's per-page weight in its parent, which decreases with page count."""
    return f"(1 / (1 + greatest(bad + good - 1, 0) / {sql_double(strength + 1)}))"


def _compute_posteriors(counts: DataFrame) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta`` to each host in ``counts``."""
    nodes = counts.selectExpr(
        "*", "double(n_bad) AS bad", "double(n_labelled - n_bad) AS good"
    )
    fitted_levels = []
    for parent_idx, (level, parent_col) in enumerate(pairwise(LEVELS), 1):
        nodes = materialize(nodes)
        strength = estimate_prior_strength(nodes, parent_col)
        fitted_levels.append((nodes, level, parent_col, strength))
        nodes = nodes.groupBy(*LEVELS[parent_idx:]).agg(
            *(F.sum(name).alias(name) for name in ("n_labelled", "n_bad")),
            *(
                expr(f"sum({n} * {_weight_sql(strength)}) AS {n}")
                for n in ("bad", "good")
            ),
        )

    posteriors = nodes.selectExpr("everything", "1 + bad AS alpha", "1 + good AS beta")
    for nodes, level, parent_col, strength in reversed(fitted_levels):
        parents = materialize(posteriors.select(parent_col, "alpha", "beta"))
        # A child's prior is its parent's posterior excluding the child's own pages, widened by the
        # variance between siblings.
        weight = _weight_sql(strength)
        strength_sql = sql_double(strength)
        leave_one_out = {
            "alpha": f"alpha - bad * {weight}",
            "beta": f"beta - good * {weight}",
        }
        discount = f"{strength_sql} / ({strength_sql} + alpha + beta + 1)"
        posterior_update = {
            "alpha": f"alpha * {discount} + bad",
            "beta": f"beta * {discount} + good",
        }
        posteriors = look_up(nodes, parents, parent_col, level)
        for step in (leave_one_out, posterior_update):
            posteriors = posteriors.withColumns(
                {name: expr(sql) for name, sql in step.items()}
            )
    return posteriors


def posterior_lower_bound(confidence: float) -> Column:
    """Return the one-sided lower credible bound of Beta(``alpha``, ``beta``) at ``confidence``.

    The odds are a ratio of two gamma variables, whose cube roots are close to normal (Paulson's
    approximation). The result is within a few hundredths of the exact quantile even with few pages.
    """
    z = NormalDist().inv_cdf(confidence)
    shapes = [greatest(name, lit(1 / 9)) for name in ("alpha", "beta")]
    bad_mean, good_mean = (cbrt(shape) * (1 - 1 / (9 * shape)) for shape in shapes)
    bad_variance, good_variance = (1 / (9 * cbrt(shape)) for shape in shapes)
    numerator = greatest(bad_mean * bad_mean - z**2 * bad_variance, lit(0.0))
    sqrt_term = sqrt(numerator * good_variance + good_mean * good_mean * bad_variance)
    odds = F.pow(
        coalesce(try_divide(numerator, bad_mean * good_mean + z * sqrt_term), lit(0.0)),
        3,
    )
    return odds / (1 + odds)


def compute_host_reputation(
    outcomes: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Return one row per ``host`` in ``outcomes``, where ``is_bad`` is null for unlabelled pages.

    Each row has ``domain``, ``n_labelled``, ``n_bad``, the posterior mean ``bad_rate``, its lower
    bound ``bad_rate_low``, and ``is_bad_host``. Pages with a null or empty host are ignored.
    """
    by_host = outcomes.filter("host != ''").groupBy("host")
    counts = by_host.agg(
        count("is_bad").alias("n_labelled"), count_if("is_bad").alias("n_bad")
    )
    lower_bound = posterior_lower_bound(settings.confidence)
    return materialize_with_cleanup(
        outcomes.sparkSession,
        lambda: _compute_posteriors(
            _with_domain_hierarchy(counts, settings.long_suffixes)
        ).select(
            "host",
            "domain",
            "n_labelled",
            "n_bad",
            expr("alpha / (alpha + beta) AS bad_rate"),
            lower_bound.alias("bad_rate_low"),
            (lower_bound > settings.max_bad_rate).alias("is_bad_host"),
        ),
    )
