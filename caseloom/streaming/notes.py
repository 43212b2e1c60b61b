"""Streaming jobs that triage clinical notes on arrival and match them to LLM replies."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    when,
)

from caseloom.functions.literals import constant_array
from caseloom.models.registry import SeverityModel
from caseloom.models.triage import triage_notes
from caseloom.operators import notes as extraction
from caseloom.operators.joins import prefilter_by_key_hash
from caseloom.session import materialize, scratch_scope
from caseloom.sources import filesystem
from caseloom.sources.chat_service import TIMEOUT_SECONDS
from caseloom.sources.stored import AppendTable, KeyedTable
from caseloom.streaming.job import StreamJob, deduplicate_stream

DECISION_SCHEMA = "note_id bigint, source string, reply_id bigint, wait_seconds double"

_MICROSECONDS_PER_SECOND = 1_000_000
_MICROSECONDS_PER_DAY = 86_400 * _MICROSECONDS_PER_SECOND
_SALT_BUCKETS = 16


def score_note_stream(
    notes: DataFrame, replies: DataFrame, model: SeverityModel, folder: str
) -> StreamJob:
    """Score each note in a stream once, parsing only the ``replies`` to each batch's notes."""
    spark = notes.sparkSession
    table = AppendTable(spark, f"{folder}/table")

    def score_notes(notes_df: DataFrame) -> DataFrame:
        parsed_replies = extraction.parse_first_valid_replies(
            prefilter_by_key_hash(replies, notes_df.select("note_id"))
        )
        predictions = triage_notes(
            model, extraction.extract_note_fields(notes_df, parsed_replies)
        )
        return predictions.drop("model_name", "extracted_fields")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            table.append(score_notes(materialize(batch_df)), str(batch_id))

    def read_predictions() -> DataFrame:
        if table.versions():
            return table.read()
        return score_notes(spark.createDataFrame([], notes.schema))

    new_notes = deduplicate_stream(extraction.drop_blank_notes(notes), "note_id")
    return StreamJob(
        spark,
        new_notes.writeStream.foreachBatch(process_batch),
        folder,
        read_predictions,
    )


def match_replies(
    notes: DataFrame,
    replies: DataFrame,
    folder: str,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> StreamJob:
    """Match each note to its first valid reply within the timeout, falling back to the rules.

    Matching uses event time, not arrival order. Each note gets a decision immediately, which is
    recomputed when a reply arrives. Event IDs and timestamps are stored in a table rather than in
    stream-stream join state, which would put all replies to a note in a single task. The table is
    partitioned by day, and each micro-batch reads only the partitions it needs.
    """
    spark = notes.sparkSession
    events_path = f"{folder}/arrivals"
    decisions = KeyedTable(spark, f"{folder}/table", ["note_id"])
    timeout_us = round(timeout_seconds * _MICROSECONDS_PER_SECOND)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            new_events = materialize(batch_df.distinct())
            # A retried batch appends duplicate rows, but they do not affect the decisions.
            events_by_day = new_events.withColumn("day", _to_epoch_day("at")).hint(
                "rebalance", "day"
            )
            events_by_day.write.partitionBy("day").mode("append").parquet(events_path)

            # Look back one timeout for notes a new reply can match, and ahead for their replies.
            day_range = sequence(
                _to_epoch_day(f"at - {timeout_us}"), _to_epoch_day(f"at + {timeout_us}")
            )
            days = [
                row[0]
                for row in new_events.select(explode(day_range)).distinct().collect()
            ]
            partitions = set(filesystem.list_entry_names(spark, events_path))
            paths = [
                f"{events_path}/day={day}" for day in days if f"day={day}" in partitions
            ]
            stored_events = spark.read.schema(new_events.schema).parquet(*paths)
            candidate_events = materialize(
                prefilter_by_key_hash(stored_events, new_events.select("note_id"))
            )

            # Skip notes whose timeout window overlaps an unread day: no new event can affect them.
            window_days = sequence(
                _to_epoch_day("at"), _to_epoch_day(f"at + {timeout_us}")
            )
            is_covered = size(array_except(window_days, constant_array(days))) == 0
            affected_notes = candidate_events.filter(isnull("reply_id") & is_covered)
            updates_df = _match_first_reply_within_timeout(
                affected_notes,
                candidate_events.filter("reply_id IS NOT NULL"),
                timeout_us,
            )
            decisions.upsert(updates_df, str(batch_id))

    note_events = extraction.drop_blank_notes(notes).select(
        "note_id", _to_epoch_micros("received_at")
    )
    valid_replies = extraction.filter_valid_replies(replies)
    reply_events = valid_replies.select(
        "note_id", "reply_id", _to_epoch_micros("replied_at")
    )
    events = note_events.unionByName(reply_events, allowMissingColumns=True)
    read_decisions = partial(decisions.read_or_empty, DECISION_SCHEMA)
    return StreamJob(
        spark, events.writeStream.foreachBatch(process_batch), folder, read_decisions
    )


def _to_epoch_day(micros_expr: str) -> Column:
    return expr(f"int(({micros_expr}) div {_MICROSECONDS_PER_DAY})")


def _to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds as ``at``, ignoring the session time zone."""
    since_epoch = expr(
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND)"
    )
    return (
        (since_epoch.cast("decimal(18, 6)") * _MICROSECONDS_PER_SECOND)
        .cast("bigint")
        .alias("at")
    )


def _match_first_reply_within_timeout(
    notes: DataFrame, replies: DataFrame, timeout_us: int
) -> DataFrame:
    """Return one decision per note, salting the join to avoid skew from notes with many replies."""
    salted_notes = notes.selectExpr(
        "note_id",
        "at AS received",
        f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt",
    )
    on_time_replies = (
        replies.withColumn("salt", pmod(F.hash("reply_id"), lit(_SALT_BUCKETS)))
        .join(salted_notes, ["note_id", "salt"])
        .filter(f"at - received BETWEEN 0 AND {timeout_us}")
        .selectExpr("note_id", "struct(at - received AS wait, reply_id) AS answer")
    )
    source = when(isnull("answer"), extraction.SOURCE_RULES).otherwise(
        extraction.SOURCE_LLM
    )
    return (
        on_time_replies.unionByName(notes.select("note_id"), allowMissingColumns=True)
        .groupBy("note_id")
        .agg(F.min("answer").alias("answer"))
        .select(
            "note_id",
            source.alias("source"),
            "answer.reply_id",
            (col("answer.wait") / _MICROSECONDS_PER_SECOND).alias("wait_seconds"),
        )
    )
