"""Data quality checks for a load: row count reconciliation and unrecognised values."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
)

from caseloom.functions import codes
from caseloom.functions.numbers import parse_decimal

# 2^15 sketch registers give a relative standard error of 0.6 %.
_SKETCH_BITS = 15


def _make_code_validator(valid_codes: Iterable[str]) -> Callable[[Column], Column]:
    return lambda text: text.isin(list(valid_codes))


def _make_normalized_code_validator(
    valid_codes: Iterable[str],
) -> Callable[[Column], Column]:
    return lambda text: codes.normalize_code(text).isin(list(valid_codes))


def _is_decimal(text: Column) -> Column:
    return parse_decimal(text).isNotNull()


# Validators by family and column. Each checks whether the loader recognises a value.
_FIELD_VALIDATORS = {
    "demo": {
        "age": _is_decimal,
        "age_cod": _make_normalized_code_validator(codes.YEARS_PER_UNIT),
        "sex": _make_code_validator(codes.SEX_TO_GENDER),
        "wt": _is_decimal,
        "wt_cod": _make_normalized_code_validator(codes.KILOGRAMS_PER_UNIT),
    },
    "drug": {
        "dose_amt": _is_decimal,
        "dose_unit": _make_normalized_code_validator(["MG"]),
        "route": _make_normalized_code_validator(codes.CODE_TO_ROUTE),
    },
    "outc": {"outc_cod": _make_code_validator(codes.OUTCOME_TO_SEVERITY)},
}


def _union_report_ids(families: Mapping[str, DataFrame]) -> DataFrame:
    id_dfs = (
        df.select(lit(family).alias("family"), "primaryid", "quarter")
        for family, df in families.items()
    )
    return reduce(DataFrame.unionByName, id_dfs)


def reconcile_load_counts(families: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per family reconciling its row, report and case counts."""

    def build_report_aggs(family: str) -> list[Column]:
        # Comparing hashes of the quarters keeps the aggregate fixed-width, so it needs no sort.
        quarter_hash = f"if(family = '{family}', xxhash64(quarter), NULL)"
        return [
            expr(f"count_if(family = '{family}') AS {family}"),
            expr(
                f"min({quarter_hash}) < max({quarter_hash}) AS {family}_spans_quarters"
            ),
        ]

    def build_family_totals(family: str) -> Column:
        in_family = f"primaryid IS NOT NULL AND {family} > 0"
        return expr(f"""struct(
                '{family}' AS family,
                coalesce(sum({family}), 0) AS n_rows,
                coalesce(sum({family}) FILTER (WHERE primaryid IS NULL), 0) AS n_null_id,
                count_if({in_family}) AS n_reports,
                coalesce(sum({family} - 1) FILTER (WHERE {in_family}), 0) AS n_collapsed,
                count_if({in_family} AND {family}_spans_quarters) AS n_multi_quarter,
                count_if({in_family} AND demo = 0) AS n_without_demo,
                count_if({in_family} AND demo > 0 AND outc = 0) AS n_unlabelled,
                count_if({in_family} AND demo > 0 AND outc > 0) AS n_cases
            )""")

    per_report = (
        _union_report_ids(families)
        .groupBy("primaryid")
        .agg(*(column for family in families for column in build_report_aggs(family)))
    )
    totals = per_report.agg(array(*map(build_family_totals, families)).alias("totals"))
    return totals.select(inline("totals"))


def count_unrecognised_values(families: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each code or number that the loader defaults, ignores or nulls."""

    def unpivot_unrecognised(family: str) -> DataFrame:
        unrecognised = families[family].select(
            "primaryid",
            "quarter",
            *(
                when(~is_recognised(col(field)), col(field)).alias(field)
                for field, is_recognised in _FIELD_VALIDATORS[family].items()
            ),
        )
        stack_args = ", ".join(
            f"'{field}', {field}" for field in _FIELD_VALIDATORS[family]
        )
        return unrecognised.selectExpr(
            "primaryid",
            "quarter",
            f"stack({len(_FIELD_VALIDATORS[family])}, {stack_args}) AS (field, value)",
        )

    return (
        reduce(DataFrame.unionByName, map(unpivot_unrecognised, _FIELD_VALIDATORS))
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("primaryid").alias("n_reports"),
            F.min("quarter").alias("first_quarter"),
        )
    )


def estimate_distinct_reports(families: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate quarterly and cumulative distinct report counts per family with HyperLogLog.

    IDs are never shuffled: tasks emit one sketch per quarter, and the window merges only sketches.
    """
    cumulative_sketch = hll_union_agg("ids").over(
        Window.partitionBy("family").orderBy("quarter")
    )
    return (
        _union_report_ids(families)
        .groupBy("family", "quarter")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("primaryid", _SKETCH_BITS).alias("ids"),
        )
        .select(
            "family",
            "quarter",
            "n_rows",
            hll_sketch_estimate("ids").alias("approx_reports"),
            hll_sketch_estimate(cumulative_sketch).alias("approx_reports_so_far"),
        )
    )
