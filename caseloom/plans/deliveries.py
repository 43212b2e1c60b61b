"""Jobs on a folder of raw extract files, such as ``DEMO25Q1.txt``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    when,
)

from caseloom.functions.delimited import parse_id
from caseloom.operators import histories, reports
from caseloom.plans.case_store import store_cases
from caseloom.plans.reporting import log, log_job_counts, observe_metrics
from caseloom.session import resolve_output_dir, scratch_scope
from caseloom.sources import extract_files, filesystem
from caseloom.sources.extract_files import FILE_COLUMNS, Delivery
from caseloom.sources.stored import publish_table

HISTORY_COLUMNS = {"INDI": ("primaryid", "indi_pt"), "RPSR": ("primaryid", "rpsr_cod")}


def _read_family(spark: SparkSession, input_dir: str, family: str) -> DataFrame:
    delivery = Delivery.open(spark, input_dir, [family])
    delivery.require_columns(FILE_COLUMNS)
    return delivery.records(family, FILE_COLUMNS[family])


def scan_demo_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all demographics files, parsing each according to its own header."""
    return _read_family(spark, input_dir, "DEMO")


def scan_drug_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the drug files, the largest file family, to a table of the required columns."""
    with scratch_scope(spark):
        records, counts = observe_metrics(
            _read_family(spark, input_dir, "DRUG"), n_rows="count(*)"
        )
        published = publish_table(records, resolve_output_dir(spark, output_dir))
    log_job_counts("scan_drug_files", counts.get)
    return published


def scan_other_families(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = ("INDI", "RPSR"),
) -> DataFrame:
    """Write file families with no fixed schema as string tables, merging their files' columns.

    Each family is written in wide format. The result is their union in long format, with one row
    per line and column.
    """
    base_dir = resolve_output_dir(spark, output_dir)

    def publish_and_unpivot(delivery: Delivery, family: str) -> DataFrame:
        names = delivery.column_names(family)
        wide_df = publish_table(
            delivery.records(family, names, typed_ids=False), f"{base_dir}/{family}"
        )
        # Header names can contain arbitrary text, so reference the columns by position.
        aliases = [f"field{k}" for k in range(len(names))]
        value_map = map_from_arrays(lit(names), array(*aliases)).cast(
            "map<string, string>"
        )
        return wide_df.toDF("file_name", "line_no", *aliases).select(
            "file_name",
            "line_no",
            lit(family).alias("family"),
            explode(value_map).alias("column_name", "value"),
        )

    with scratch_scope(spark):
        source = Delivery.open(spark, input_dir, families)
        long_df = reduce(
            DataFrame.unionByName,
            (publish_and_unpivot(source, family) for family in families),
        )
    return long_df.select("file_name", "line_no", "column_name", "family", "value")


def ingest_quarter_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the case table directly from the raw files, ordered by file name.

    The output table also includes each case's ``clinical_note``. A rerun overwrites the table.
    """
    with scratch_scope(spark):
        delivery = Delivery.open(spark, input_dir, list(FILE_COLUMNS))
        delivery.require_columns(FILE_COLUMNS)
        tables, line_metrics = {}, {}
        for name, columns in FILE_COLUMNS.items():
            records = delivery.ordered_records(name, columns)
            tables[name.lower()], line_metrics[name] = observe_metrics(
                records, n="count(*)"
            )
        summaries = reports.summarise_reports(tables, part="file_name")
        cases, counts = store_cases(
            summaries, resolve_output_dir(spark, output_dir), by_quarter=False
        )
    data_row_counts = {
        f"n_{name.lower()}_rows": metrics.get["n"] - len(delivery.file_names(name))
        for name, metrics in line_metrics.items()
    }
    log_job_counts("ingest_quarter_files", data_row_counts | counts)
    return cases.drop("clinical_note")


def case_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each case's indications and report sources, with a derived comorbidity flag."""
    required = {name: FILE_COLUMNS[name] for name in ("DEMO", "OUTC")} | HISTORY_COLUMNS
    delivery = Delivery.open(spark, input_dir, list(required))
    delivery.require_columns(required)
    projections = {name: HISTORY_COLUMNS.get(name, ["primaryid"]) for name in required}
    return histories.build_case_histories(
        **{
            name.lower(): delivery.ordered_records(name, cols)
            for name, cols in projections.items()
        }
    )


def audit_extract_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each file's missing columns and malformed line counts without failing the job.

    Files outside the four families are listed by name only. Malformed lines are written out with a
    reason: ``short`` or ``long`` for fewer or more fields than the header, and ``bad_id`` for an
    unparseable report id.
    """
    files = filesystem.file_names(spark, input_dir)
    for family in extract_files.find_missing_families(files, list(FILE_COLUMNS)):
        log.warning("audit_extract_files: there is no %s file in %s", family, input_dir)
    delivery = Delivery.open(spark, input_dir, list(FILE_COLUMNS), allow_missing=True)

    checks = {
        "short": expr("size(fields) < n_columns"),
        "long": expr("size(fields) > n_columns"),
        "bad_id": parse_id(extract_files.field_text(0)).isNull(),
    }
    reasons = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    lines = extract_files.select_data_lines(
        delivery.lines(["primaryid"]).withColumn("reasons", reasons),
        col("reasons"),
        expr("IF(size(reasons) > 0, line, NULL) AS line"),
    )
    malformed = lines.select(
        "file_name", "line_no", explode("reasons").alias("reason"), "line"
    )
    publish_table(malformed, resolve_output_dir(spark, output_dir))

    counts = lines.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        *(
            count_if(array_contains("reasons", name)).alias(f"n_{name}")
            for name in checks
        ),
    )
    audited = (
        delivery.headers.join(counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            extract_files.file_family_column(list(FILE_COLUMNS)).alias("family"),
            size("header").alias("n_columns"),
            extract_files.missing_columns(FILE_COLUMNS).alias("missing_columns"),
            "n_rows",
            *(f"n_{name}" for name in checks),
        )
    )
    return extract_files.create_file_names_df(spark, files).join(
        audited, "file_name", "left"
    )
