import numpy as np
import pytest

from caseloom.models import linear
from caseloom.models.elimination import eliminate_features
from caseloom.models.linear import LinearSettings
from caseloom.operators.splits import TUNING_FOLD
from caseloom.plans import features_sql, training
from caseloom.vocabulary import FEATURES, PROBABILITY_COLUMNS
from tests import synthetic
from tests.support import collect_by_key, run_sql


def softmax(logits, axis):
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def fit_reference_model(inputs, labels, strength=1.0, class_weights=(1, 1, 1)):
    """Fit a multinomial logistic regression using Newton's method.

    Return the standardised coefficients and a function that predicts class probabilities.
    """
    mean = inputs.mean(axis=0)
    scale = np.where(np.ptp(inputs, axis=0), inputs.std(axis=0), 1)

    def build_design_matrix(rows):
        return np.column_stack([(rows - mean) / scale, np.ones(len(rows))])

    x = build_design_matrix(inputs)
    classes = np.unique(labels)
    sample_weight = np.array(class_weights)[labels]
    penalty = np.tile(
        np.append(np.full(inputs.shape[1], 1 / strength), 0), len(classes)
    )
    w = np.zeros((len(classes), x.shape[1]))
    for _ in range(30):
        p = softmax(x @ w.T, axis=1)
        gradient = (
            ((p - (labels[:, None] == classes)).T * sample_weight) @ x
        ).ravel() + penalty * w.ravel()
        curvature = (
            p[:, :, None]
            * (np.eye(len(classes)) - p[:, None, :])
            * sample_weight[:, None, None]
        )
        hessian = np.einsum("nab,ni,nj->aibj", curvature, x, x).reshape(
            w.size, -1
        ) + np.diag(penalty)
        w -= np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0].reshape(w.shape)
    return (
        w[:, :-1],
        lambda rows: softmax(build_design_matrix(rows) @ w.T, axis=1)
        @ np.eye(3)[classes],
    )


def load_labelled_rows(data_dir, is_test):
    predicate = f"is_test = {is_test} AND severity_encoded IS NOT NULL"
    table = run_sql(
        f"FROM ({features_sql.LEAK_FREE_FEATURES}) WHERE {predicate}", data_dir
    )
    inputs = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return table["report_id"].to_pylist(), inputs, table["severity_encoded"].to_numpy()


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (training.train_logistic_regression, "sample_dir"),
        (training.train_cost_sensitive, "sample_dir"),
        (training.train_cost_sensitive, "awkward_dir"),
    ],
)
def test_predictions_match_reference_model(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    _, inputs, labels = load_labelled_rows(data_dir, is_test=False)
    balanced_weights = len(labels) / (3 * np.bincount(labels))
    weights = balanced_weights if job is training.train_cost_sensitive else (1, 1, 1)
    _, predict = fit_reference_model(inputs, labels, class_weights=weights)

    actual = collect_by_key(job(spark, data_dir), "report_id")
    test_ids, test_inputs, test_labels = load_labelled_rows(data_dir, is_test=True)
    assert set(actual) == set(test_ids)
    for report_id, label, p in zip(test_ids, test_labels, predict(test_inputs)):
        expected = [report_id, label, p.argmax(), *p]
        assert list(actual[report_id].values()) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("classes", [(0, 2, 2), (1, 1, 1)])
def test_class_missing_from_training_has_zero_probability(spark, classes):
    inputs, labels = synthetic.generate_cases(200)
    labels = np.array(classes)[labels]
    train_set = synthetic.build_training_set(spark, inputs, labels)
    scored_pdf = (
        linear.fit(train_set, LinearSettings(C=0.1))
        .with_probabilities(train_set.rows)
        .toPandas()
    )
    expected = fit_reference_model(inputs, labels, strength=0.1)[1](
        scored_pdf[list(synthetic.USED_FEATURES)].to_numpy()
    )
    actual = scored_pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert actual == pytest.approx(expected, abs=1e-5)
    assert (actual[expected == 0] == 0).all()


def test_cross_validation_uses_out_of_fold_predictions(spark):
    inputs, labels = synthetic.generate_cases(300)
    train_set = synthetic.build_training_set(spark, inputs, labels).balanced()
    candidates = [
        LinearSettings(0.01, 1000),
        LinearSettings(0.01, 500),
        LinearSettings(0.01, 1),
    ]
    trials = linear.validate(train_set, candidates, TUNING_FOLD)
    converged, lower_max_iter, unconverged = (
        [trial.confusion for trial in folds] for folds in trials
    )
    for fold, actual in enumerate(converged):
        in_fold = synthetic.assign_tuning_folds(300) == fold
        _, predict = fit_reference_model(
            inputs[~in_fold], labels[~in_fold], 0.01, train_set.class_weights
        )
        assert actual == synthetic.confusion(labels[in_fold], predict(inputs[in_fold]))
    assert lower_max_iter == converged != unconverged


def test_elimination_drops_features_with_smallest_coefficient_norm(spark, sample_dir):
    _, inputs, labels = load_labelled_rows(sample_dir, is_test=False)
    remaining = list(range(12))
    expected = dict.fromkeys(FEATURES, (True, 1))
    for ranking in (3, 2):
        coefficients, _ = fit_reference_model(inputs[:, remaining], labels)
        least_important = remaining.pop(np.square(coefficients).sum(axis=0).argmin())
        expected[FEATURES[least_important]] = (False, ranking)
    actual = collect_by_key(
        training.recursive_feature_elimination(spark, sample_dir), "feature"
    )
    assert {
        name: (row["selected"], row["ranking"]) for name, row in actual.items()
    } == expected


def test_elimination_drops_constant_features_in_reverse_name_order(spark):
    inputs, labels = synthetic.generate_cases(100)
    inputs[:, 1] = 0.1
    ranking = eliminate_features(
        synthetic.build_training_set(spark, inputs, labels), keep=3
    )
    assert (
        ranking["symptom_count"],
        ranking["has_prior_reaction"],
        ranking["age"],
    ) == (3, 2, 1)
