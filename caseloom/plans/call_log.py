"""Persistent log of LLM calls, with one reply or failure per note, committed in batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from caseloom.operators.notes import build_extraction_requests
from caseloom.plans.reporting import log, observe_metrics
from caseloom.session import new_scratch_dir, scratch_scope
from caseloom.sources.chat_service import (
    CALL_SCHEMA,
    ChatService,
    UnconfiguredChatService,
    Service,
)
from caseloom.sources.stored import KeyedTable

NOTES_PER_COMMIT = 100_000


def get_configured_service(spark: SparkSession) -> Service:
    """Return the service configured by ``spark.caseloom.chat.*``, or a stub that sends nothing."""
    service = ChatService.from_session(spark)
    if service is None:
        log.warning("spark.caseloom.chat.url is not set, so nothing is sent")
    return service or UnconfiguredChatService()


class CallLog:
    """Table of LLM calls with the ``llm_replies`` schema plus a ``failure`` column.

    ``reply_id`` is the bitwise complement of ``note_id``. Reply ids in the input data increase from
    0, so both kinds of reply can share a table without id collisions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, ["note_id"])

    def read(self) -> DataFrame:
        return self._table.read_or_empty(f"reply_id bigint, {CALL_SCHEMA}")

    def fetch(
        self,
        notes: DataFrame,
        service: Service,
        skip_condition: str,
        batch_size: int = NOTES_PER_COMMIT,
    ) -> dict[str, int]:
        """Send requests for notes with no logged call matching ``skip_condition``.

        Notes are hash-partitioned into batches of about ``batch_size``. Each batch is committed
        before the next starts, so resuming an interrupted run repeats at most one batch. Returns
        the request and failure counts.
        """
        pending = notes.join(self.read().filter(skip_condition), "note_id", "left_anti")
        n_batches = math.ceil(pending.count() / batch_size)
        totals = {"n_requests": 0, "n_failed": 0}
        if not n_batches:
            return totals
        with scratch_scope(self._spark):
            staging_dir = new_scratch_dir(self._spark, "notes")
            batched = pending.withColumn(
                "slice", pmod(xxhash64("note_id"), lit(n_batches))
            )
            batched.hint("rebalance", "slice").write.partitionBy("slice").parquet(
                staging_dir
            )
            batched = self._spark.read.schema(batched.schema).parquet(staging_dir)
            for batch_id in range(n_batches):
                requests = build_extraction_requests(
                    batched.filter(f"slice = {batch_id}"), "received_at"
                )
                calls = service.answer(requests).selectExpr("~note_id AS reply_id", "*")
                calls, counts = observe_metrics(
                    calls, n_requests="count(*)", n_failed="count(failure)"
                )
                self._table.upsert(calls, "calls")
                totals = {
                    name: total + counts.get[name] for name, total in totals.items()
                }
        return totals
