"""Derive a metadata record and a plain-text conversion record from each WARC response.

Both reference the response in ``WARC-Refers-To`` and keep its URI and date. The metadata record
also references the conversion in ``WARC-Concurrent-To``, and its JSON contains all WARC and HTTP
headers of the response, the digests, the title and the links. Responses are processed
independently, so no shuffle is needed. Record ids are derived deterministically from the response,
so a retried task writes identical bytes.
"""

import codecs
import json
import re
import uuid
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caseloom.llm.batches import map_chunks
from caseloom.llm.html_text import Page, parse_html
from caseloom.llm.warc_records import (
    Message,
    digest_matches,
    compute_digest,
    format_record,
)

# Payloads that decompress beyond this size are treated as zip bombs and reported as undecodable.
MAX_UNZIPPED_BYTES = 128 << 20

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]{1,15})(?:;[^\n]*+)?[ \r]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_DERIVATIVE_SCHEMA = (
    "source_id long, warc_type string, record_id string, refers_to string, target_uri string, "
    "source_block_digest string, source_payload_digest string, block_digest string, "
    "problem string, record binary"
)


class DerivativeRecord(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def _decode_chunked_body(http: Message) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often dechunk the body but keep the header; such a body is returned unchanged.
    """
    if "chunked" not in (http.get("Transfer-Encoding") or "").lower():
        return http.body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(http.body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(http.body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else http.body


def _decompress(payload: bytes, content_encoding: str) -> bytes | None:
    if content_encoding in ("", "identity"):
        return payload
    auto_wbits = zlib.MAX_WBITS | 32
    raw_wbits = -zlib.MAX_WBITS
    for wbits in (
        (auto_wbits, raw_wbits)
        if content_encoding in ("gzip", "x-gzip", "deflate")
        else ()
    ):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(payload, MAX_UNZIPPED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    return None


def _decode_text(content: bytes, content_type: str) -> str:
    """By its byte order mark, the charset in its header or near its start, or else as UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    for charset in bom_charsets + _CHARSET.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    ):
        try:
            return content.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _extract_page(http: Message, payload: bytes) -> tuple[Page | None, str | None]:
    """Extract text from the payload, returning ``(page, None)`` or ``(None, problem)``."""
    content_type = (http.get("Content-Type") or _HTML_TYPES[0]).lower()
    if not content_type.startswith(("text/", *_HTML_TYPES)):
        return None, "not_text"
    content = _decompress(payload, (http.get("Content-Encoding") or "").lower())
    if content is None:
        return None, "undecodable"
    text = _decode_text(content, content_type)
    return (
        parse_html(text)
        if content_type.startswith(_HTML_TYPES)
        else Page(None, text, [])
    ), None


def derive_records(content: bytes | None) -> list[DerivativeRecord]:
    """Return the ``build_derivatives`` rows for a single WARC record."""
    warc = Message.parse(content or b"")
    source_id = warc.get("WARC-Record-ID")
    uri = warc.get("WARC-Target-URI")
    length = warc.declared_length()
    if not warc.first_line.startswith("WARC/") or not source_id or length is None:
        return [
            DerivativeRecord(refers_to=source_id, target_uri=uri, problem="malformed")
        ]
    if (warc.get("WARC-Type") or "").lower() != "response":
        return []

    block = warc.body[:length]
    is_http = block.startswith(b"HTTP/")
    http = Message.parse(block) if is_http else Message("", [], block)
    payload = _decode_chunked_body(http)
    page, problem = _extract_page(http, payload) if is_http else (None, "not_http")
    block_digest = warc.get("WARC-Block-Digest") or compute_digest(block)
    payload_digest = warc.get("WARC-Payload-Digest") or compute_digest(payload)
    # Crawlers differ in whether they compute the payload digest before or after dechunking.
    payload_matches = digest_matches(payload_digest, payload)
    payload_matches = payload_matches or digest_matches(payload_digest, http.body)
    if len(block) < length:
        problem = "truncated"
    elif False in (digest_matches(block_digest, block), payload_matches):
        problem = "digest_mismatch"

    def build_record(
        warc_type: str, content_type: str, body: str, concurrent_to: str | None = None
    ) -> DerivativeRecord:
        encoded = body.encode(errors="replace")
        record_id = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"
        )
        digest = compute_digest(encoded)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc.get("WARC-Date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": digest,
            "Content-Type": content_type,
        }
        source_fields = source_id, uri, block_digest, payload_digest
        return DerivativeRecord(
            warc_type,
            record_id,
            *source_fields,
            digest,
            problem,
            format_record(headers, encoded),
        )

    metadata = {
        "warc_version": warc.first_line,
        "warc_headers": warc.fields,
        "http_status_line": http.first_line,
        "http_headers": http.fields,
        "block_digest": block_digest,
        "payload_digest": payload_digest,
        "payload_length": len(payload),
        "problem": problem,
    }
    if page is None:
        return [build_record("metadata", "application/json", json.dumps(metadata))]
    text_record = build_record("conversion", "text/plain; charset=utf-8", page.text)
    metadata |= {"title": page.title, "links": page.links}
    metadata_record = build_record(
        "metadata", "application/json", json.dumps(metadata), text_record.record_id
    )
    return [metadata_record, text_record]


def build_derivatives(records: DataFrame, id_column: str | None = None) -> DataFrame:
    """Return one ``DerivativeRecord`` row per derivative of the WARC records in column ``record``.

    ``source_id`` holds the integer from ``id_column``, if given. Every response produces a metadata
    record, plus a conversion record if its payload is text, even if empty. Source digests are read
    from the headers, or computed when missing. Other record types are skipped.

    ``problem`` is null, ``truncated`` or ``digest_mismatch`` (both are still converted), or
    ``not_http``, ``not_text`` or ``undecodable`` (metadata only). A null or unparseable record
    produces one row with the problem ``malformed`` and a null record.
    """

    def convert_chunk(chunk: pa.RecordBatch) -> list[tuple]:
        sources = zip(chunk["source_id"].to_pylist(), chunk["record"].to_pylist())
        return [
            (source_id, *row)
            for source_id, record in sources
            for row in derive_records(record)
        ]

    source_id = (
        (col(id_column) if id_column else lit(None)).cast("long").alias("source_id")
    )
    return map_chunks(
        records.select(source_id, "record"),
        convert_chunk,
        _DERIVATIVE_SCHEMA,
        payload="record",
    )
