"""Schemas and batch and streaming readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a folder of files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Columns used to build the case table, for each of the four report families.
REPORT_COLUMNS = {
    "demo": (
        "primaryid",
        "caseid",
        "age",
        "age_cod",
        "sex",
        "wt",
        "wt_cod",
        "occr_country",
    ),
    "drug": ("primaryid", "drugname", "dose_amt", "dose_unit", "route"),
    "reac": ("primaryid", "pt"),
    "outc": ("primaryid", "outc_cod"),
}
REPORT_FAMILIES = tuple(REPORT_COLUMNS)

MAX_FILES_PER_BATCH = 10_000

SCHEMAS = {
    "demo": (
        "primaryid bigint, caseid bigint, age string, age_cod string, sex string, wt string, "
        "wt_cod string, occr_country string, quarter string, line_no bigint"
    ),
    "drug": (
        "primaryid bigint, drugname string, dose_amt string, dose_unit string, route string, "
        "quarter string, line_no bigint"
    ),
    "reac": "primaryid bigint, pt string, quarter string, line_no bigint",
    "outc": "primaryid bigint, outc_cod string, quarter string, line_no bigint",
    "trial_cases": (
        "entry_id bigint, report_id bigint, age double, gender string, weight_kg double, "
        "drug_name string, dosage_mg double, route string, adverse_event string, "
        "time_to_onset_days double, num_concomitant_drugs int, symptom_count int, "
        "has_comorbidity int, has_prior_reaction int, severity string"
    ),
    "holdout_ids": "report_id bigint",
    "clinical_notes": "note_id bigint, received_at timestamp_ntz, note string",
    "llm_replies": (
        "reply_id bigint, note_id bigint, replied_at timestamp_ntz, http_status int, reply string"
    ),
    "score_log": (
        "score_id bigint, model_name string, report_id bigint, scored_at timestamp_ntz, "
        "label int, p_mild double, p_moderate double, p_severe double"
    ),
    "tuning_fits": (
        "fit_id bigint, search_id bigint, model_name string, params string, fold int, "
        "score double, fit_seconds double"
    ),
    "production_model": (
        "feature string, feature_no int, fill_value double, center double, spread double, "
        "w_mild double, w_moderate double, w_severe double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def column_names(name: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[name].split(",")]


def require_columns(df: DataFrame, required: Iterable[str], source_name: str) -> None:
    present = set(df.columns)
    missing = [column for column in required if column not in present]
    if missing:
        raise ValueError(f"{source_name} lacks the needed columns {missing}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns declared in the table's schema. Raises ValueError if any are missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, column_names(name), f"Table {name}")
    return df.selectExpr(*column_names(name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age; by default Spark skips files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    return create_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(pattern)
