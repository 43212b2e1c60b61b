"""Run a job: ``python -m caseloom JOB INPUT_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from caseloom.plans import (
    cases,
    deliveries,
    features,
    load_checks,
    notes,
    score_log,
    scoring,
    severity,
    streams,
    training,
    tuning_log,
)
from caseloom.session import build_session
from caseloom.sources.stored import publish_table

_JOB_MODULES = (
    deliveries,
    cases,
    load_checks,
    severity,
    features,
    training,
    scoring,
    score_log,
    tuning_log,
    notes,
    streams,
)
_OPTION_HELP = {
    "output_dir": "where the job stores its results",
    "model_dir": "the folder of trained models",
    "threshold": "confidence below which a prediction goes to human review",
    "tolerance": "the largest error allowed",
    "families": "prefixes of the file names",
    "quarters": "the quarters to load",
    "keep": "how many features to keep",
    "top": "how many to list",
    "seed": "seed of the pseudo-random choice",
    "grid": 'JSON with the values to try, such as {"C": [0.1, 1]}',
    "grids": "JSON with a grid per model name, to search less than the full grids",
    "gate": "the least macro F1 that a new model must reach",
    "cases_dir": "a stored case table to use instead of the report tables",
    "replies_dir": "stored service calls, whose replies count beside those of the input",
    "answers_from": "recorded, to replay the input's replies, or service",
    "per_commit": "how many notes to ask about between two commits",
    "min_reports": "how many reports a pair needs",
    "months": "the months to log, such as 2026-01",
}


def jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    default = parameter.default
    if isinstance(default, Mapping):
        kwargs = {"type": json.loads}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help=help_text, **kwargs)


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
    option_help: Mapping[str, str] = _OPTION_HELP,
    program: str = "caseloom",
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and a flag for each parameter in ``option_help``."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on an input folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input", help="the folder of input tables, or of raw files"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in option_help:
                _add_option(subparser, parameter, option_help[parameter.name])
        subparser.add_argument(
            "--result-dir", help="also store the table that the job returns"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many of its rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job, input_dir, result_dir, n_rows = map(
        options.pop, ("job", "input", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseloom").setLevel(logging.INFO)

    result_df = job(build_session(), input_dir, **options)
    if result_dir:
        result_df = publish_table(result_df, result_dir)
    result_df.show(n_rows, truncate=40)
