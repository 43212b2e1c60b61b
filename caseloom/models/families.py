"""The three model families, with their default hyperparameters and search grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from caseloom.models import linear, trees
from caseloom.models.training_set import TrainingSet
from caseloom.models.trials import Trial

Classifier = linear.LinearModel | trees.TreeModel
Settings = Mapping[str, object]
Grid = Mapping[str, Sequence]


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its hyperparameters and its fit and cross-validation functions.

    For the final model, tuned values override ``defaults`` and ``forced`` overrides both.
    """

    name: str
    settings_type: type
    fitter: Callable[..., Classifier]
    validator: Callable[..., list[list[Trial]]]
    defaults: Settings
    full_grid: Grid
    forced: Settings = field(default_factory=dict)

    def final_settings(self, tuned: Settings) -> dict[str, object]:
        return {**self.defaults, **tuned, **self.forced}

    def fit(self, training: TrainingSet, settings: Settings) -> Classifier:
        return self.fitter(training, self.settings_type(**settings))

    def validate(
        self, training: TrainingSet, candidates: Sequence[Settings], folds: str
    ) -> list[list[Trial]]:
        """Cross-validate on the ``folds`` column and return trials indexed by candidate and fold."""
        return self.validator(
            training, [self.settings_type(**params) for params in candidates], folds
        )


LOGISTIC_REGRESSION = ModelFamily(
    name="logistic_regression",
    settings_type=linear.LinearSettings,
    fitter=linear.fit,
    validator=linear.validate,
    defaults={"C": 1.0, "max_iter": 1000},
    full_grid={"C": (0.01, 0.1, 1.0, 10.0), "max_iter": (1000, 3000, 5000)},
)

RANDOM_FOREST = ModelFamily(
    name="random_forest",
    settings_type=trees.ForestSettings,
    fitter=trees.fit,
    validator=trees.validate,
    defaults={
        "n_estimators": 200,
        "max_depth": 10,
        "min_samples_split": 5,
        "min_samples_leaf": 2,
    },
    full_grid={
        "n_estimators": (100, 200, 300),
        "max_depth": (8, 10, 15, 0),
        "min_samples_leaf": (1, 5, 10),
        "max_features": ("sqrt", "log2"),
    },
)

TREE_BOOSTING = ModelFamily(
    name="tree_boosting",
    settings_type=trees.BoostingSettings,
    fitter=trees.fit,
    validator=trees.validate,
    defaults={
        "n_estimators": 300,
        "max_depth": 6,
        "learning_rate": 0.05,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
    },
    full_grid={
        "n_estimators": (300, 500),
        "max_depth": (4, 6, 8),
        "learning_rate": (0.01, 0.05),
        "min_child_weight": (1, 5, 10),
        "gamma": (0.0, 0.5, 1.0),
        "subsample": (0.8, 0.9),
    },
    forced={"min_child_weight": 5},
)

FAMILIES = (LOGISTIC_REGRESSION, RANDOM_FOREST, TREE_BOOSTING)
FULL_GRIDS = {family.name: family.full_grid for family in FAMILIES}


def resolve_families(grids: Mapping[str, Grid]) -> list[ModelFamily]:
    """Return the families named in ``grids``. Raise if it is empty or has an unknown name."""
    selected = [family for family in FAMILIES if family.name in grids]
    if not grids or len(selected) != len(grids):
        raise ValueError(
            f"Give grids for some of {[family.name for family in FAMILIES]}"
        )
    return selected
