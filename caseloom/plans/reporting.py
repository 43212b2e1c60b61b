"""Job metrics, collected while the output is written to avoid a second scan."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from caseloom.vocabulary import SEVERITIES

log = logging.getLogger("caseloom.jobs")

# Aggregates that count cases by their ``severity`` column.
CASES_PER_SEVERITY = {
    f"n_{name.lower()}": f"count_if(severity = '{name}')" for name in SEVERITIES
}


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to ``rows``; the observation holds their values after the write."""
    observation = Observation()
    metric_exprs = (expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return rows.observe(observation, *metric_exprs), observation


def log_job_counts(job_name: str, counts: dict[str, object]) -> None:
    """Log a job's counts and attach them to the log record as its ``counts`` attribute."""
    message = ", ".join(f"{name}={value}" for name, value in counts.items())
    log.info("%s: %s", job_name, message, extra={"counts": counts})
