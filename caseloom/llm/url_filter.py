"""Allow or block URLs by the longest matching rule, falling back to host reputation."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    endswith,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    startswith,
    substr,
    substring_index,
    translate,
    when,
)

from caseloom.functions.literals import constant_array
from caseloom.llm.host_reputation import ReputationSettings, compute_host_reputation
from caseloom.operators.joins import look_up

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _normalize_host(host: Column) -> Column:
    """Strip userinfo, port and trailing dot so they cannot be used to bypass host reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest matching rule, breaking ties by block rules first and then by name."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )

    def matches_url(rule: Column) -> Column:
        rule_host = substring_index(rule, "/", 1)
        host_matches = endswith(concat(lit("."), "host"), concat(lit("."), rule_host))
        return host_matches & startswith("path", substr(rule, length(rule_host) + 1))

    return get(
        F.filter(constant_array(sorted_rules).cast("array<string>"), matches_url), 0
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str],
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per page.

    ``labels`` has ``url`` and ``is_bad`` for any set of labelled pages. Rows with a null in either
    are ignored, and URLs are deduplicated, counting as bad if any of their rows is. ``rules`` maps
    a lowercase host and a path prefix, such as ``example.org/en/``, to a verdict. A rule matches
    its host and all subdomains when the URL path starts with that prefix. A URL that is null or
    lacks ``://`` has an empty host and path, has no reputation, and is allowed.
    """
    if invalid_rules := [
        rule for rule in rules if "/" not in rule or rules[rule] not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"A rule is host/path and either {ALLOW} or {BLOCK}: {invalid_rules}"
        )
    url = col("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed_urls = parsed_urls.withColumn("machine", _normalize_host(col("host")))

    url_labels = labels.groupBy("url").agg(bool_or("is_bad").alias("is_bad"))
    labelled_hosts = url_labels.select(
        _normalize_host(url_host(url)).alias("host"), "is_bad"
    )
    unlabelled_hosts = parsed_urls.select("machine", lit(None).cast("boolean"))
    reputation = compute_host_reputation(
        labelled_hosts.union(unlabelled_hosts), settings
    )

    block_rules = constant_array([r for r in rules if rules[r] == BLOCK]).cast(
        "array<string>"
    )
    is_blocked = coalesce(array_contains(block_rules, col("rule")), "is_bad_host")
    return (
        look_up(
            parsed_urls,
            reputation.withColumnRenamed("host", "machine"),
            "machine",
            "page_id",
        )
        .withColumn("rule", _match_longest_rule(rules))
        .withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "domain",
            "bad_rate",
            "bad_rate_low",
        )
    )
