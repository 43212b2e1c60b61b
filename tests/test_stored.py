from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from caseloom import session
from caseloom.session import create_small_df
from caseloom.sources import stored
from tests.support import assert_same_rows, collect_by_key, collect_column, rows_moved


def test_uncommitted_version_is_never_read(spark, tmp_path):
    stored.publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(KeyboardInterrupt):
        with stored.VersionedFolder(spark, str(tmp_path)).new_version() as version:
            stored.write_rows(spark.range(5), version.path)
            raise KeyboardInterrupt
    assert stored.read_published(spark, str(tmp_path)).count() == 3
    stored.publish_table(spark.range(7), str(tmp_path))
    assert stored.read_published(spark, str(tmp_path)).count() == 7


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    stored.publish_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_read_published_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        stored.read_published(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("rows", [[], [("2025", ' a,"b"\n', 0.1), ("007", None, None)]])
def test_published_tables_round_trip(spark, tmp_path, file_format, rows):
    df = create_small_df(spark, rows, "part string, text string, number double")
    published_df = stored.publish_table(
        df, str(tmp_path), file_format, partition_by=["part"]
    )
    assert published_df.dtypes == df.dtypes
    assert_same_rows(published_df.toArrow(), df.toArrow())


def test_append_is_idempotent_for_labelled_batches(spark, tmp_path):
    table = stored.AppendTable(spark, str(tmp_path))
    for start, label in enumerate(["25 Q1/*", "25-Q2", "25 Q1/*", None, None]):
        table.append(spark.range(start, start + 1, numPartitions=1), label)
    assert sorted(collect_column(table.read(), "id")) == [0, 1, 3, 4]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = stored.KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for batch in range(4):
        changes = {
            batch: "new",
            batch + 1: f"batch {batch}",
            0: None if batch % 2 else "even",
        }
        table.upsert(
            create_small_df(spark, list(changes.items()), "key int, value string"),
            str(batch),
        )
        expected |= changes
        assert {
            key: row["value"]
            for key, row in collect_by_key(table.read(), "key").items()
        } == expected
    assert table.labels() == ["0", "1", "2", "3"]
    assert len(table.versions()) == 5


def test_compaction_merges_small_batches_without_rewriting_large_base(spark, tmp_path):
    table = stored.KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    table.upsert(
        spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"), "history"
    )
    with rows_moved(spark) as row_counts:
        for batch in range(6):
            table.upsert(
                create_small_df(spark, [(batch % 2, batch)], "id long, value long"),
                str(batch),
            )
    assert row_counts["written"] < 20
    assert table.read().count() == 50_000
    assert sorted(map(tuple, table.read(only=spark.range(2)).collect())) == [
        (0, 4),
        (1, 5),
    ]
    assert [version.label for version in table.superseded_versions()][:3] == [
        "0",
        "1",
        "2",
    ]


def test_cleanup_removes_only_scratch_tables_created_in_scope(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    def build():
        scoped_dfs.extend(
            session.run_concurrently(spark, [lambda: session.materialize(existing_df)])
        )
        return scoped_dfs[0]

    existing_df = session.materialize(spark.range(3))
    scoped_dfs = []
    result_df = session.materialize_with_cleanup(spark, build)
    assert (
        exists_on_disk(existing_df),
        exists_on_disk(scoped_dfs[0]),
        result_df.count(),
    ) == (True, False, 3)


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session.get_shared_dir(spark)
    configured_spark = spark.newSession()
    configured_spark.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    configured_spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    [stored_file] = session.materialize(
        configured_spark.range(3, numPartitions=1)
    ).inputFiles()
    assert f"{tmp_path}/caseloom/" in stored_file


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
