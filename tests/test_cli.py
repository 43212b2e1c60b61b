import pytest

from caseloom import cli
from caseloom.models.families import FULL_GRIDS
from caseloom.sources.stored import read_published
from tests.support import collect_by_key


def test_runs_job_with_options_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "review_rate",
            awkward_dir,
            "--threshold",
            "0.9",
            "--result-dir",
            str(tmp_path),
        ]
    )
    assert "review_pct" in capsys.readouterr().out
    assert (
        collect_by_key(read_published(spark, str(tmp_path)), "model_name")["sure"][
            "n_review"
        ]
        == 1
    )


def test_grids_default_to_full_and_accept_json_override():
    parse = cli.build_parser().parse_args
    assert parse(["train_end_to_end", "in"]).grids == FULL_GRIDS
    assert parse(["tune_random_forest", "in", "--grid", '{"seed": [1]}']).grid == {
        "seed": [1]
    }


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in cli.jobs())
