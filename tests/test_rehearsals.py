import inspect

import pytest

from caseloom import cli
from caseloom.models.families import FULL_GRIDS
from caseloom.plans import rehearsals, training


def test_subgrids_are_subsets_of_full_grids():
    for model, full_grid in FULL_GRIDS.items():
        subgrid = rehearsals.SUBGRIDS[model]
        assert list(subgrid) == list(full_grid) and all(
            set(subgrid[name]) <= set(full_grid[name]) for name in full_grid
        )


@pytest.mark.parametrize("model", ["logistic_regression", "random_forest"])
def test_non_boosting_families_use_full_grid(model):
    assert rehearsals.SUBGRIDS[model] == FULL_GRIDS[model]


@pytest.mark.parametrize("name", cli.jobs([rehearsals]))
def test_subgrid_job_differs_from_training_job_only_in_grids(monkeypatch, name):
    subgrid_job = getattr(rehearsals, name)
    training_signature = inspect.signature(getattr(training, name))
    monkeypatch.setattr(training, name, training_signature.bind)
    kwargs = {
        parameter: object() for parameter in inspect.signature(subgrid_job).parameters
    }
    assert subgrid_job(**kwargs).arguments == kwargs | {"grids": rehearsals.SUBGRIDS}
    assert training_signature.parameters["grids"].default == FULL_GRIDS
