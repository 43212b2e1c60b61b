"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from caseloom.plans import cases_sql, streams, streams_sql
from caseloom.sources.stored import KeyedTable
from caseloom.sources.tables import REPORT_FAMILIES, stream_table
from caseloom.streaming import reports
from tests.awkward_tables import TABLES, make_timestamp
from tests.support import (
    add_rows,
    assert_same_rows,
    collect_by_key,
    collect_column,
    rows_moved,
    run_sql,
)

STREAMS = {
    streams.stream_case_table: (REPORT_FAMILIES, cases_sql.CASE_TABLE),
    streams.stream_score_notes: (["clinical_notes"], streams_sql.NOTE_PREDICTIONS),
    streams.stream_reply_timeout: (
        ["clinical_notes", "llm_replies"],
        streams_sql.REPLY_DECISIONS,
    ),
    streams.stream_daily_review_rate: (["score_log"], streams_sql.DAILY_REVIEW_RATES),
    streams.stream_model_metrics: (["score_log"], streams_sql.WEEKLY_QUALITY),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_matches_batch_with_out_of_order_and_duplicate_rows_across_runs(
    uncoalesced, tmp_path, job
):
    streamed_tables, reference_sql = STREAMS[job]
    for name in set(TABLES) - set(streamed_tables):
        add_rows(tmp_path, name, TABLES[name])
    shuffled_rows = {
        name: random.Random(9).sample(TABLES[name], len(TABLES[name]))
        for name in streamed_tables
    }
    for run in range(3):
        for name, rows in shuffled_rows.items():
            add_rows(tmp_path, name, rows[run::3] + rows[:run])
        result_df = job(uncoalesced, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result_df.toArrow(), run_sql(reference_sql, tmp_path))


@pytest.mark.parametrize(
    "job", [streams.stream_daily_review_rate, streams.stream_reply_timeout]
)
def test_failure_between_write_and_commit_creates_no_duplicates(
    uncoalesced, tmp_path, monkeypatch, job
):
    streamed_tables, reference_sql = STREAMS[job]
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    for name in streamed_tables:
        add_rows(tmp_path, name, TABLES[name][::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(uncoalesced, str(tmp_path), str(tmp_path / "out"))
    for name in streamed_tables:
        add_rows(tmp_path, name, TABLES[name][1::2])
    result_df = job(uncoalesced, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result_df.toArrow(), run_sql(reference_sql, tmp_path))


def test_response_joins_to_note_regardless_of_arrival_order(spark, tmp_path):
    response = (200, '{"age": 1}')
    batches = [
        (
            [(1, make_timestamp(0), "text")],
            [(20, 2, make_timestamp(50, 30), *response)],
        ),
        ([], [(10, 1, make_timestamp(0, 30), *response)]),
        ([(2, make_timestamp(50), "text")], []),
    ]
    for notes, responses in batches:
        add_rows(tmp_path, "clinical_notes", notes)
        add_rows(tmp_path, "llm_replies", responses)
        result_df = streams.stream_reply_timeout(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "llm", 10, 30.0),
        (2, "llm", 20, 30.0),
    ]


@pytest.mark.parametrize(
    "job", [streams.stream_reply_timeout, streams.stream_score_notes]
)
def test_small_late_batch_does_not_shuffle_or_rewrite_history(
    uncoalesced, tmp_path, job
):
    add_rows(tmp_path, "production_model", TABLES["production_model"])
    for note_ids in (range(3000), [5000]):
        add_rows(
            tmp_path,
            "clinical_notes",
            [(n, make_timestamp(n % 30, 99), "text") for n in note_ids],
        )
        add_rows(
            tmp_path,
            "llm_replies",
            [(n, n, make_timestamp(n % 30, 99), 200, '{"a": 1}') for n in note_ids],
        )
        with rows_moved(uncoalesced) as row_counts:
            result_df = job(uncoalesced, str(tmp_path), str(tmp_path / "out"))
    assert result_df.filter("source = 'llm'").count() == 3001
    assert row_counts["shuffled"] < 100 and row_counts["written"] < 100
    assert job is streams.stream_score_notes or row_counts["read"] < 1000


def test_emits_one_immutable_alert_per_severe_report(uncoalesced, tmp_path):
    output_dir = str(tmp_path / "out")
    add_rows(tmp_path, "outc", [(1, "LT", "25Q4", 1), (5, "OT", "25Q4", 2)])
    alert_stream = reports.alert_on_severe(
        stream_table(uncoalesced, str(tmp_path), "outc"), output_dir
    )
    query = alert_stream.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_column(alert_stream.read_table(), "report_id") == [1]

    add_rows(tmp_path, "outc", TABLES["outc"])
    alerts = collect_by_key(
        streams.stream_severe_alerts(uncoalesced, str(tmp_path), output_dir),
        "report_id",
    )
    severe_reports = run_sql(
        f"FROM ({cases_sql.WORST_OUTCOMES}) WHERE severity = 'Severe'", tmp_path
    )
    assert set(alerts) == set(severe_reports["report_id"].to_pylist())
    assert tuple(alerts.pop(1).values()) == (1, "LT", "25Q4", 1)
    assert {tuple(alert.values()) for alert in alerts.values()} <= set(TABLES["outc"])
