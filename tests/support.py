"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from caseloom.session import create_small_df
from caseloom.sources.tables import SCHEMAS, table_path

# Make Spark plan small inputs like large ones, with multiple partitions and shuffle joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_rows(data_dir: Path | str, table_name: str, rows: Sequence[Sequence]) -> None:
    """Append rows to an input table as one Parquet file. Values must be in schema order."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables found in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> str:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sorted_tables = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[..., Column],
    inputs: Sequence,
    dtype: str = "string",
) -> list:
    """Apply a column function to each input, given as a single argument or a tuple of arguments."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    names = [f"argument{i}" for i in range(len(rows[0]))]
    input_df = create_small_df(
        spark, rows, ", ".join(f"{name} {dtype}" for name in names)
    )
    # Force code generation; otherwise Spark would interpret the expression during planning.
    codegen_df = input_df.coalesce(1)
    return collect_column(
        codegen_df.select(function(*map(col, names)).alias("result")), "result"
    )


def pairwise_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Compute the exact AUC by comparing every positive-negative pair."""
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-wise Python UDFs."""
    plan = get_physical_plan(rows)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@contextmanager
def on_every_write(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``inspect`` on every DataFrame before it is written, including scratch tables."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, rows: DataFrame) -> None:
        inspect(rows)
        original_init(writer, rows)

    with mock.patch.object(DataFrameWriter, "__init__", patched_init):
        yield


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield the block's ``read``, ``shuffled`` and ``written`` row counts, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    row_counts = {}

    def get_stages_by_id() -> dict:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return {
            (stage := stages.apply(i)).stageId(): stage
            for i in range(min(stages.size(), 400))
        }

    last_stage_id = max(get_stages_by_id(), default=-1)
    yield row_counts
    new_stages = [
        stage
        for stage_id, stage in get_stages_by_id().items()
        if stage_id > last_stage_id
    ]
    row_counts["read"] = sum(stage.inputRecords() for stage in new_stages)
    row_counts["shuffled"] = sum(stage.shuffleWriteRecords() for stage in new_stages)
    row_counts["written"] = sum(stage.outputRecords() for stage in new_stages)


def collect_by_key(rows: DataFrame, *keys: str) -> dict:
    """Collect rows as dicts indexed by the key columns, asserting that each key is unique."""
    records = rows.toArrow().to_pylist()
    by_key = {
        tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in records
    }
    assert len(by_key) == len(records)
    return by_key


def collect_column(rows: DataFrame, name: str) -> list:
    return rows.select(name).toArrow()[0].to_pylist()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[SparkSession]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
