"""Model registry: save, publish and load self-contained models, including the production model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caseloom.models.families import Classifier
from caseloom.models.linear import LinearModel
from caseloom.models.trees import BoostedTrees, Forest
from caseloom.operators.features import FillValues, model_input_sql, with_features
from caseloom.sources import filesystem
from caseloom.sources.stored import VersionedFolder, read_json, write_json
from caseloom.sources.tables import read_table, table_path
from caseloom.vocabulary import MEASURES

MAX_LINEAR_INPUTS = 1000

_CLASSIFIERS = {cls.__name__: cls for cls in (LinearModel, Forest, BoostedTrees)}
_WEIGHT_COLUMNS = ("w_mild", "w_moderate", "w_severe")


@dataclass(frozen=True)
class SeverityModel:
    """A classifier bundled with its feature list, any scaling, and its imputation medians."""

    name: str
    fills: FillValues
    classifier: Classifier

    def score(self, cases: DataFrame) -> DataFrame:
        """Add the feature and class probability columns. Rows are scored independently."""
        return self.classifier.with_probabilities(with_features(cases, self.fills))

    def with_inputs(self, cases: DataFrame) -> DataFrame:
        """Add ``feature_values``, an array of the classifier's unscaled inputs in feature order."""
        inputs_sql = ", ".join(map(model_input_sql, self.classifier.features))
        inputs = expr(f"CAST(array({inputs_sql}) AS ARRAY<DOUBLE>)")
        return with_features(cases, self.fills).withColumn("feature_values", inputs)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.classifier.save(spark, folder)
        metadata = {
            "name": self.name,
            "classifier": type(self.classifier).__name__,
            "fills": asdict(self.fills),
        }
        write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SeverityModel":
        metadata = read_json(spark, f"{folder}/model.json")
        classifier = _CLASSIFIERS[metadata["classifier"]].load(spark, folder)
        return cls(metadata["name"], FillValues(**metadata["fills"]), classifier)


def publish_model(spark: SparkSession, model: SeverityModel, path: str) -> None:
    """Publish ``model`` to ``path``. The previous version stays active until the save completes."""
    with VersionedFolder(spark, path).new_version(model.name) as version:
        model.save(spark, version.path)


def load_model(spark: SparkSession, path: str) -> SeverityModel:
    versions = VersionedFolder(spark, path).versions()
    if not versions:
        raise FileNotFoundError(f"There is no saved model in {path}: train one first")
    return SeverityModel.load(spark, versions[-1].path)


def production_path(model_dir: str) -> str:
    """Return the path under ``model_dir`` where the promoted model is published."""
    return f"{model_dir}/production"


def has_promoted_model(spark: SparkSession, model_dir: str) -> bool:
    return bool(VersionedFolder(spark, production_path(model_dir)).versions())


def load_model_table(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Load an externally trained linear model from the ``production_model`` table."""
    path = table_path(data_dir, "production_model")
    rows = []
    if filesystem.exists(spark, path):
        rows = read_table(spark, data_dir, "production_model").take(
            MAX_LINEAR_INPUTS + 1
        )
    if not rows:
        raise FileNotFoundError(f"There is no saved model in {path}")
    if len(rows) > MAX_LINEAR_INPUTS:
        raise ValueError(
            f"{path} has over {MAX_LINEAR_INPUTS} rows, so it is not a saved model"
        )

    intercept_row = next((row for row in rows if row.feature == "intercept"), None)
    feature_rows = sorted(
        (row for row in rows if row is not intercept_row),
        key=lambda row: (row.feature_no, row.feature),
    )
    classifier = LinearModel(
        features=[row.feature for row in feature_rows],
        centers=[row.center for row in feature_rows],
        spreads=[row.spread for row in feature_rows],
        weights=[[row[column] for row in feature_rows] for column in _WEIGHT_COLUMNS],
        intercepts=[
            intercept_row[column] if intercept_row else 0.0
            for column in _WEIGHT_COLUMNS
        ],
    )
    medians = {
        row.feature: row.fill_value for row in feature_rows if row.feature in MEASURES
    }
    return SeverityModel(
        "production_model", FillValues.from_medians(medians), classifier
    )


def load_production_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> SeverityModel:
    """Load the promoted model from ``model_dir`` if given, else the model table in ``data_dir``."""
    if model_dir:
        return load_model(spark, production_path(model_dir))
    return load_model_table(spark, data_dir)
