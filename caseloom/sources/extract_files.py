"""Reader for a delivery: a folder of Latin-1, ``$``-delimited files, each with its own header.

A family is the set of files matching ``FAMILY*.txt``. Executors first read only the header of each
file, so invalid headers are detected before any other read or write. Each family is then read in
one splittable text scan that parses lines and projects the requested fields. Lines are never
shuffled or copied, so the reader scales to both very large files and large file counts.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    struct,
    when,
)

from caseloom.functions import delimited
from caseloom.functions.planning import pushdown_barrier
from caseloom.operators.joins import is_broadcastable, look_up
from caseloom.session import materialize, create_small_df
from caseloom.sources import filesystem
from caseloom.sources.tables import REPORT_COLUMNS

# Required columns for each of the four file families used to build the case table.
FILE_COLUMNS = {family.upper(): columns for family, columns in REPORT_COLUMNS.items()}
ID_COLUMNS = ("primaryid", "caseid")

# The file name is percent-encoded except for plus signs, so escape those before decoding.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

_BLOCK_KEYS = ["file_name", "block_start"]
_MAX_NAMES_IN_MESSAGE = 50
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": str(2**42),
    "spark.sql.files.openCostInBytes": str(2**42),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def is_family_file(file_name: str, family: str) -> bool:
    return file_name.startswith(family) and file_name.endswith(".txt")


def find_missing_families(
    file_names: Sequence[str], families: Sequence[str]
) -> list[str]:
    return [
        family
        for family in families
        if not any(is_family_file(n, family) for n in file_names)
    ]


def create_file_names_df(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    return create_small_df(spark, [(name,) for name in file_names], "file_name string")


def _describe_files(names: Sequence[str]) -> str:
    preview = ", ".join(names[:_MAX_NAMES_IN_MESSAGE]) or "none"
    n_omitted = len(names) - _MAX_NAMES_IN_MESSAGE
    return f"{preview} and {n_omitted} more" if n_omitted > 0 else preview


def _scan_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Return one row per ``line``. ``position`` is consecutive within each file block."""
    if not file_names:
        return create_small_df(
            spark, [], "file_name string, block_start long, position long, line string"
        )
    escaped_names = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in file_names)
    lines = spark.read.text(
        [f"{folder}/{name}" for name in escaped_names], lineSep="\n"
    )
    text = decode(col("value").cast("binary"), "ISO-8859-1")
    return lines.select(
        expr(FILE_NAME_EXPR),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("position"),
        regexp_replace(text, r"\r\z", "").alias("line"),
    )


def _read_first_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> dict[str, str]:
    """Return the first line of each non-empty file, keyed by file name.

    Each task reads one file and is stopped by a limit after its first row. An observation upstream
    of the limit collects that row from every task.
    """
    header_session = spark.newSession()
    target_conf = spark.conf.getAll | _ONE_FILE_PER_TASK
    for name, value in target_conf.items() - header_session.conf.getAll.items():
        header_session.conf.set(name, value)
    observation = Observation()
    lines = _scan_lines(header_session, folder, file_names)
    rows_agg = collect_list(
        struct("block_start", "position", "file_name", "line")
    ).alias("rows")
    if not lines.observe(observation, rows_agg).limit(1).count():
        return {}
    return {
        row.file_name: row.line for row in sorted(observation.get["rows"], reverse=True)
    }


class Delivery:
    """A set of extract files in one folder that can be read by column name.

    ``headers`` holds each file's ``file_name`` and ``header`` (an array of column names).
    """

    def __init__(self, spark: SparkSession, folder: str, file_names: Sequence[str]):
        self._spark = spark
        self._folder = folder
        self._file_names = file_names
        first_lines = dict.fromkeys(file_names) | _read_first_lines(
            spark, folder, file_names
        )
        lines = create_small_df(
            spark, list(first_lines.items()), "file_name string, header string"
        )
        self.headers = lines.withColumn("header", delimited.parse_header(col("header")))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        families: Sequence[str],
        allow_missing: bool = False,
    ) -> "Delivery":
        """Open the files of the given families.

        Raises if the folder is missing or, unless ``allow_missing`` is set, a family has no files.
        """
        all_files = filesystem.file_names(spark, folder)
        missing = ", ".join(
            f"{family}*.txt" for family in find_missing_families(all_files, families)
        )
        if missing and not allow_missing:
            raise FileNotFoundError(
                f"No file matches {missing} in {folder}. Files found: {_describe_files(all_files)}"
            )
        names = [
            name
            for name in all_files
            if any(is_family_file(name, family) for family in families)
        ]
        return cls(spark, folder, names)

    def require_columns(self, required: Mapping[str, Sequence[str]]) -> None:
        """Raise ValueError if any file is missing a column required for its family."""
        invalid_files = (
            self.headers.select("file_name", missing_columns(required).alias("missing"))
            .filter("size(missing) > 0")
            .orderBy("file_name")
            .take(_MAX_NAMES_IN_MESSAGE)
        )
        if invalid_files:
            details = "; ".join(
                f"{row.file_name} lacks {row.missing}" for row in invalid_files
            )
            raise ValueError(f"Extract files lack needed columns: {details}")

    def file_names(self, family: str = "") -> list[str]:
        return [name for name in self._file_names if name.startswith(family)]

    def column_names(self, family: str) -> list[str]:
        """Return the sorted union of column names across the family's files."""
        headers = self.headers.filter(_matches_family(family))
        return sorted(
            row[0] for row in headers.select(explode("header")).distinct().collect()
        )

    def lines(self, columns: Sequence[str], family: str = "") -> DataFrame:
        """Split each ``line`` into ``fields``. Use ``field_text`` to extract ``columns``."""
        field_indices = array(*(array_position("header", name) - 1 for name in columns))
        layouts = self.headers.filter(_matches_family(family)).select(
            "file_name",
            size("header").alias("n_columns"),
            field_indices.cast("array<int>").alias("places"),
        )
        raw_lines = _scan_lines(self._spark, self._folder, self.file_names(family))
        fields = pushdown_barrier(delimited.split_fields(col("line")))
        return look_up(raw_lines, layouts, "file_name", "line").withColumn(
            "fields", fields
        )

    def ordered_records(self, family: str, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` from the non-empty lines without materializing them.

        ``line_no`` is only a sort key within each ``file_name``. Header lines are included and have
        a null ``primaryid``, like any line whose ID cannot be parsed.
        """
        sort_key = struct("block_start", "position").alias("line_no")
        lines = self.lines(columns, family).filter("line != ''")
        return _select_named_fields(
            lines.select("file_name", sort_key, *_field_texts(columns)), columns, True
        )

    def records(
        self, family: str, columns: Sequence[str], typed_ids: bool = True
    ) -> DataFrame:
        """Return ``file_name``, ``line_no`` and ``columns``. Missing fields or columns are null."""
        raw_df = select_data_lines(self.lines(columns, family), *_field_texts(columns))
        return _select_named_fields(raw_df, columns, typed_ids)


def select_data_lines(lines: DataFrame, *columns: Column) -> DataFrame:
    """Select ``file_name``, ``line_no`` and ``columns`` from ``Delivery.lines``.

    Headers and empty lines are dropped. Line numbers depend on the row counts of all preceding
    blocks, and a second scan may split the files differently. The scan is therefore materialized,
    keeping only ``columns`` from each line's content.
    """
    staged_df = materialize(
        lines.select(*_BLOCK_KEYS, "position", expr("line != '' AS has_text"), *columns)
    )
    block_stats = staged_df.groupBy(_BLOCK_KEYS).agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offset = (cumulative_count - expr("n + first - 1")).alias("shift")
    offsets = materialize(block_stats.select(*_BLOCK_KEYS, offset))
    # Join by block rather than by file to avoid key skew if the lines have to be shuffled.
    return (
        staged_df.filter("has_text")
        .join(broadcast(offsets) if is_broadcastable(offsets) else offsets, _BLOCK_KEYS)
        .selectExpr(
            "file_name", "position + shift AS line_no", *lines.select(*columns).columns
        )
        .filter("line_no > 1")
    )


def field_text(index: int) -> Column:
    """Return the raw text of ``columns[index]`` in the output of ``Delivery.lines(columns)``."""
    return expr(f"get(fields, get(places, {index}))")


def _field_texts(columns: Sequence[str]) -> list[Column]:
    """Alias fields by index until the final select, since header names can be arbitrary text."""
    return [field_text(i).alias(f"_{i}") for i in range(len(columns))]


def _select_named_fields(
    raw_df: DataFrame, columns: Sequence[str], typed_ids: bool
) -> DataFrame:
    def parse_field(index: int, name: str) -> Column:
        text = col(f"_{index}")
        if typed_ids and name in ID_COLUMNS:
            return delimited.parse_id(text).alias(name)
        output_name = f"{name}_filed" if name in ("file_name", "line_no") else name
        return delimited.null_if_missing(text, name).alias(output_name)

    return raw_df.select(
        "file_name", "line_no", *(parse_field(i, n) for i, n in enumerate(columns))
    )


def _matches_family(family: str) -> Column:
    return col("file_name").startswith(family)


def file_family_column(families: Sequence[str]) -> Column:
    """Derive the file family from the ``file_name`` column."""
    return coalesce(*(when(_matches_family(family), family) for family in families))


def missing_columns(required: Mapping[str, Sequence[str]]) -> Column:
    """Return the sorted columns required for the file's family but missing from its ``header``."""
    family = file_family_column(list(required))
    expected = (
        when(family == name, lit(sorted(columns))) for name, columns in required.items()
    )
    return array_except(coalesce(*expected), "header")
