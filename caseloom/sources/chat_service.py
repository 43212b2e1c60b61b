"""Clients that fetch LLM replies from a chat-completions endpoint or replay recorded ones."""

import json
import ssl
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache, partial
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.operators.joins import prefilter_by_key_hash
from caseloom.session import ship_package

# The replies table schema without ``reply_id``, plus ``failure`` (null if the call succeeded).
CALL_SCHEMA = "note_id bigint, replied_at timestamp_ntz, http_status int, reply string, failure string"
NOT_CONFIGURED = "not_configured"
TIMEOUT = "timeout"
TIMEOUT_SECONDS = 30.0

_SETTING_PREFIX = "spark.caseloom.chat."


class Service(Protocol):
    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one CALL_SCHEMA row per request. Failures are recorded rather than raised."""


class UnconfiguredChatService:
    """Fallback used when no service is configured. Every request fails immediately."""

    def answer(self, requests: DataFrame) -> DataFrame:
        now = expr("convert_timezone('UTC', localtimestamp()) AS replied_at")
        failed_df = requests.select(
            "note_id", now, lit(NOT_CONFIGURED).alias("failure")
        )
        return failed_df.to(StructType.fromDDL(CALL_SCHEMA))


@dataclass(frozen=True)
class ReplayChatService:
    """Replays recorded replies to reproduce a run without calling the endpoint.

    Each request gets the earliest reply for its note, valid or not, unless it exceeded the timeout.
    """

    replies: DataFrame
    timeout_seconds: float = TIMEOUT_SECONDS

    def answer(self, requests: DataFrame) -> DataFrame:
        earliest = F.min(
            struct("replied_at", "reply_id", "http_status", "reply")
        ).alias("first")
        candidate_replies = prefilter_by_key_hash(
            self.replies, requests.select("note_id")
        )
        first_replies = candidate_replies.groupBy("note_id").agg(earliest)
        deadline = expr(f"received_at + INTERVAL '{self.timeout_seconds:f}' SECOND")
        is_late = col("first.replied_at") > deadline
        failure = (
            when(is_late, TIMEOUT)
            .when(isnull("first.http_status"), "connection_error")
            .when(col("first.http_status") >= 400, "http_error")
            .when(isnull("first.reply"), "unreadable_response")
        )
        return requests.join(first_replies, "note_id", "left").select(
            "note_id",
            least("first.replied_at", deadline).alias("replied_at"),
            when(~is_late, col("first.http_status")).alias("http_status"),
            when(~is_late, col("first.reply")).alias("reply"),
            failure.alias("failure"),
        )


@dataclass(frozen=True)
class ChatService:
    """HTTP chat client that makes at most ``n_tasks * calls_per_task`` concurrent requests.

    ``n_tasks`` defaults to one task per cluster core.
    """

    url: str
    model: str
    token: str | None = field(default=None, repr=False)
    ca_file: str | None = None
    timeout_seconds: float = TIMEOUT_SECONDS
    n_tasks: int | None = None
    calls_per_task: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ChatService | None":
        """Build a client from ``spark.caseloom.chat.*``, or return None if no URL is set."""

        def get_conf(name: str) -> str | None:
            return spark.conf.get(_SETTING_PREFIX + name, None)

        if not get_conf("url"):
            return None
        if not get_conf("model"):
            raise ValueError(
                f"{_SETTING_PREFIX}url is set, but {_SETTING_PREFIX}model is not"
            )
        return cls(
            url=get_conf("url"),
            model=get_conf("model"),
            token=get_conf("token"),
            ca_file=get_conf("caFile"),
            n_tasks=int(get_conf("tasks")) if get_conf("tasks") else None,
            calls_per_task=int(get_conf("callsPerTask") or cls.calls_per_task),
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Call the endpoint lazily. Materialize the result, as each action repeats the calls."""
        spark = requests.sparkSession
        schema = StructType.fromDDL(CALL_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.calls_per_task) as pool:
                for batch in batches:
                    results = pool.map(partial(_send_request, self), batch.to_pylist())
                    yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

        ship_package(spark)
        n_tasks = self.n_tasks or spark.sparkContext.defaultParallelism
        return requests.repartition(n_tasks, "note_id").mapInArrow(send_batches, schema)

    def post(self, body: bytes) -> tuple[int, bytes]:
        """POST a request body and return the response status and body."""
        endpoint = f"{self.url.rstrip('/')}/chat/completions"
        request = urllib.request.Request(
            endpoint, body, {"Content-Type": "application/json"}
        )
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(
                request,
                timeout=self.timeout_seconds,
                context=_tls_context(self.ca_file),
            ) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.read()


@cache
def _tls_context(ca_file: str | None) -> ssl.SSLContext:
    return ssl.create_default_context(cafile=ca_file)


def _send_request(service: ChatService, request: dict) -> dict:
    body = {
        "model": service.model,
        "messages": [
            {"role": "system", "content": request["system_message"]},
            {"role": "user", "content": request["prompt"]},
        ],
        "temperature": request["temperature"],
        "max_tokens": request["max_tokens"],
    }
    try:
        result = _parse_response(*service.post(json.dumps(body).encode()))
    except (OSError, HTTPException) as error:
        result = {"failure": _classify_failure(error)}
    now = datetime.now(UTC).replace(tzinfo=None)
    return {"note_id": request["note_id"], "replied_at": now} | result


def _parse_response(status: int, body: bytes) -> dict:
    if status >= 400:
        error_message = body.decode(errors="replace")
        return {"http_status": status, "reply": error_message, "failure": "http_error"}
    try:
        content = json.loads(body)["choices"][0]["message"]["content"]
        # Unpaired surrogates are valid in JSON but cannot be encoded as UTF-8.
        return {
            "http_status": status,
            "reply": content.encode(errors="replace").decode(),
        }
    except (ValueError, LookupError, TypeError, AttributeError):
        return {"http_status": status, "failure": "unreadable_response"}


def _classify_failure(error: Exception) -> str:
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    if isinstance(cause, TimeoutError):
        return TIMEOUT
    return "tls_error" if isinstance(cause, ssl.SSLError) else "connection_error"
