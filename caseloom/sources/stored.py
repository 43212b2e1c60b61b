"""Versioned storage with atomic commits, safe against interrupted or repeated runs.

Each write goes to a new numbered subfolder and is committed by creating an empty marker file of the
same name in ``_committed``. Readers never see partial writes, and a rerun supersedes a result by
adding a newer version. This module never deletes data; retention is left to the folder's owner.
Concurrent writers to the same folder are not supported.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from caseloom.operators.joins import filter_by_keys
from caseloom.sources import filesystem

_LAYOUT_FILE = "_layout.json"
_DOCUMENT_FILE = "values.json"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder that is updated only through atomically committed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._markers = f"{path}/_committed"

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = filesystem.list_entry_names(self.spark, self._markers)
        return [self._version(name) for name in names if not name.startswith(".")]

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return versions[-1]

    @contextmanager
    def new_version(self, label: str = "full") -> Iterator[Version]:
        """Yield the next version to write to, and commit it if the block exits without error."""
        number = max((version.number for version in self.versions()), default=0) + 1
        name = f"v{number:08d}-{uuid.uuid4().hex[:8]}-{quote(label, safe='')}"
        yield self._version(name)
        filesystem.write_bytes(self.spark, f"{self._markers}/{name}", b"")

    def _version(self, name: str) -> Version:
        number, _, label = name.removeprefix("v").split("-", 2)
        return Version(int(number), unquote(label), f"{self.path}/{name}")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    filesystem.write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(filesystem.read_bytes(spark, path))


def write_rows(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new table with a schema sidecar file, so the schema is preserved even if empty."""
    writer = df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(path)
    layout = {"format": file_format, "schema": df.schema.jsonValue()}
    write_json(df.sparkSession, f"{path}/{_LAYOUT_FILE}", layout)


def read_rows(spark: SparkSession, *paths: str) -> DataFrame:
    """Read tables written by ``write_rows``. All paths must share the same schema."""
    layout = read_json(spark, f"{paths[-1]}/{_LAYOUT_FILE}")
    schema = StructType.fromJson(layout["schema"])
    reader = spark.read.format(layout["format"]).options(
        **_FORMAT_OPTIONS[layout["format"]]
    )
    return reader.schema(schema).load(list(paths)).to(schema.toNullable())


def publish_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` as the latest full version of ``path`` and return the stored rows."""
    with VersionedFolder(df.sparkSession, path).new_version() as version:
        write_rows(df, version.path, file_format, partition_by)
    return read_rows(df.sparkSession, version.path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return read_rows(spark, VersionedFolder(spark, path).latest().path)


def publish_values(spark: SparkSession, path: str, values: dict) -> None:
    """Like ``publish_table``, but for a small dict of values such as fitted medians."""
    with VersionedFolder(spark, path).new_version() as version:
        write_json(spark, f"{version.path}/{_DOCUMENT_FILE}", values)


def read_values(spark: SparkSession, path: str) -> dict:
    return read_json(
        spark, f"{VersionedFolder(spark, path).latest().path}/{_DOCUMENT_FILE}"
    )


class BatchedTable(VersionedFolder, ABC):
    """A table stored as incremental batches, one per version."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table. Raises if no batch has been committed yet."""

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return (
            self.read()
            if self.versions()
            else self.spark.createDataFrame([], schema).limit(0)
        )


class AppendTable(BatchedTable):
    """An append-only table written in atomic batches."""

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` unless a batch with this ``label`` exists, and return the stored batch."""
        version = next(
            (version for version in self.versions() if version.label == label), None
        )
        if version is None:
            with self.new_version("rows" if label is None else label) as version:
                write_rows(df, version.path)
        return read_rows(self.spark, version.path)

    def read(self) -> DataFrame:
        versions = self.versions() or [self.latest()]
        return read_rows(self.spark, *(version.path for version in versions))


class KeyedTable(BatchedTable):
    """A merge-on-read table with one row per key, updated by labelled batches of upserts.

    Each upsert writes only its own rows, and reads resolve the latest row per key. When there are
    more than ``compact_after`` live versions, the newest are compacted into one. Compaction starts
    at the oldest version that is no larger than all newer versions combined, so small batches never
    trigger a rewrite of the bulk of the table.
    """

    _MERGED_FROM = "merged from "

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.compact_after = compact_after

    def labels(self) -> list[str]:
        return [version.label for version in self._batches()]

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must be unique by key. The operation is idempotent."""
        self._write(df, label)
        live_versions = self._live_versions()
        if len(live_versions) > self.compact_after:
            sizes = [
                filesystem.size_in_bytes(self.spark, version.path)
                for version in live_versions
            ]
            start_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            if to_compact := live_versions[next(start_indices, len(live_versions)) :]:
                self._write(
                    self._newest_rows(to_compact),
                    f"{self._MERGED_FROM}{to_compact[0].number}",
                )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to the keys in ``only`` before any shuffle."""
        return self._newest_rows(self._live_versions(), only)

    def read_since(self, label: str) -> DataFrame:
        """Return the latest row for each key changed in batch ``label`` or any later batch."""
        return self._newest_rows(self._batches()[self.labels().index(label) :])

    def superseded_versions(self) -> list[Version]:
        """Return the versions superseded by compaction, whose folders the owner may delete."""
        live_versions = set(self._live_versions())
        return [version for version in self.versions() if version not in live_versions]

    def _newest_rows(
        self, versions: Sequence[Version], only: DataFrame | None = None
    ) -> DataFrame:
        def read_versions(*selected_versions: Version) -> DataFrame:
            df = read_rows(self.spark, *(version.path for version in selected_versions))
            return df if only is None else filter_by_keys(df, only.select(self.key))

        base_version, *update_versions = versions
        base_df = read_versions(base_version).drop("_version")
        if not update_versions:
            return base_df
        updates_df = read_versions(*update_versions)
        latest_df = updates_df.groupBy(self.key).agg(
            max_by(struct(*base_df.columns), "_version").alias("row")
        )
        # The base holds most of the data; the anti join avoids shuffling it if updates are small.
        return latest_df.select("row.*").unionByName(
            base_df.join(updates_df, self.key, "left_anti")
        )

    def _write(self, df: DataFrame, label: str) -> None:
        with self.new_version(label) as version:
            write_rows(df.withColumn("_version", lit(version.number)), version.path)

    def _batches(self) -> list[Version]:
        return [v for v in self.versions() if not v.label.startswith(self._MERGED_FROM)]

    def _live_versions(self) -> list[Version]:
        live_versions: list[Version] = []
        for version in self.versions() or [self.latest()]:
            if version.label.startswith(self._MERGED_FROM):
                first_compacted = int(version.label.removeprefix(self._MERGED_FROM))
                live_versions = [v for v in live_versions if v.number < first_compacted]
            live_versions.append(version)
        return live_versions
