"""Tests for WARC derivatives, using a synthetic crawl with some deliberately corrupted records."""

import base64
import gzip
import hashlib
import json
import random
import time
from email.parser import BytesHeaderParser

import pytest

from caseloom.llm import jobs, warc_derivatives
from caseloom.llm.html_text import parse_html
from caseloom.llm.warc_derivatives import build_derivatives, derive_records
from caseloom.llm.warc_records import read_warc
from caseloom.session import create_small_df
from caseloom.sources.stored import VersionedFolder
from tests.llm.corpus import records, with_conflicting_columns
from tests.support import collect_column, get_physical_plan

SAMPLE_HTML = (
    "<!DOCTYPE html><html><head><TITLE>Caf&eacute;\n menu</TITLE><style>p{}</style>"
    "<script>var end = '</p>';</script></head><body><!-- <p>hidden</p> -->"
    "<h1>Soup &amp; <b>bre</b>ad</h1><p title='a > b'>1 < 2,\n   "
    "<a HREF=/more?a=1&amp;b>très</a><br>"
    "<table><tr><td>x<td>y</table><img alt=\"\" src='s.png'>"
)
EXPECTED_TEXT = "Soup & bread\n1 < 2, très\nx y"


def compute_sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_response_record(body, *http_headers, kind="response", number=1, digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"warc-record-id: <urn:test:{number}>",
        "WARC-Date: 2026-02-03T04:05:06Z",
        f"WARC-Target-URI: https://site.invalid/{number}",
        f"WARC-Block-Digest: {digest or compute_sha1_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_and_validate_record(record):
    """Validate a record and return its headers and block, without using the code under test."""
    raw_headers, _, rest = record.removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
    headers = BytesHeaderParser().parsebytes(raw_headers)
    block = rest[:-4]
    assert rest.endswith(b"\r\n\r\n") and int(headers["Content-Length"]) == len(block)
    assert headers["WARC-Block-Digest"] == compute_sha1_digest(block)
    return headers, block.decode()


def test_derivatives_are_linked_and_preserve_source_headers_and_digests():
    source = build_response_record(
        SAMPLE_HTML.encode(), "Set-Cookie: a=1", "Set-Cookie: b=2;", "\tPath=/"
    )
    metadata, conversion = derive_records(source)
    (metadata_headers, metadata_body), (text_headers, text) = parse_and_validate_record(
        metadata.record
    ), parse_and_validate_record(conversion.record)
    for headers, kind in ((metadata_headers, "metadata"), (text_headers, "conversion")):
        assert (headers["WARC-Type"], headers["WARC-Refers-To"]) == (
            kind,
            "<urn:test:1>",
        )
        assert headers["WARC-Target-URI"] == "https://site.invalid/1"
        assert headers["WARC-Date"] == "2026-02-03T04:05:06Z"
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == text_headers["WARC-Record-ID"]
        != metadata.record_id
    )

    metadata_body = json.loads(metadata_body)
    assert (text, metadata_body["title"]) == (EXPECTED_TEXT, "Café menu")
    assert metadata_body["links"] == [["a", "/more?a=1&b"], ["img", "s.png"]]
    assert metadata_body["http_headers"] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; Path=/"],
    ]
    header_lines = source.partition(b"\r\n\r\n")[0].decode().split("\r\n")
    assert [
        metadata_body["warc_version"],
        *map(": ".join, metadata_body["warc_headers"]),
    ] == header_lines
    assert f"WARC-Block-Digest: {conversion.source_block_digest}" in header_lines
    assert (
        metadata_body["payload_digest"]
        == conversion.source_payload_digest
        == compute_sha1_digest(SAMPLE_HTML.encode())
    )


GZIPPED_BODY = gzip.compress(b"<p>zipped")
CHUNKED_BODY = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
    GZIPPED_BODY[:5],
    len(GZIPPED_BODY) - 5,
    GZIPPED_BODY[5:],
)
CASES = {
    "chunks": (
        build_response_record(
            CHUNKED_BODY, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        None,
        "zipped",
    ),
    "chunks undone": (
        build_response_record(b"plain", "Transfer-Encoding: chunked"),
        None,
        "plain",
    ),
    "header charset": (
        build_response_record(b"<i>\xe9 ", "Content-Type: text/plain; charset=latin1"),
        None,
        "<i>é ",
    ),
    "page charset": (
        build_response_record(b"<meta charset='koi8-r'>\xc4\xc1"),
        None,
        "да",
    ),
    "unknown charset": (
        build_response_record(b"a\xff", "Content-Type: text/html; charset=zip"),
        None,
        "a\ufffd",
    ),
    "byte order mark": (build_response_record("<p>é".encode("utf-16")), None, "é"),
    "empty": (build_response_record(b""), None, ""),
    "cut short": (build_response_record(b"abcdef")[:-7], "truncated", "abc"),
    "altered": (
        build_response_record(b"abc", digest="sha1:" + "0" * 40),
        "digest_mismatch",
        "abc",
    ),
    "other digest": (build_response_record(b"abc", digest="crc:1"), None, "abc"),
    "image": (
        build_response_record(b"\x89PNG", "Content-Type: image/png"),
        "not_text",
        None,
    ),
    "bad zip": (
        build_response_record(GZIPPED_BODY[:-9], "Content-Encoding: gzip"),
        "undecodable",
        None,
    ),
    "not a page": (
        build_response_record(b"", digest="crc:1").replace(b"HTTP/", b"dns: "),
        "not_http",
        None,
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_decodes_payloads_and_reports_problems(name):
    record, expected_problem, expected_text = CASES[name]
    metadata, *conversions = derive_records(record)
    assert (
        metadata.problem
        == json.loads(parse_and_validate_record(metadata.record)[1])["problem"]
        == expected_problem
    )
    assert [
        parse_and_validate_record(conversion.record)[1] for conversion in conversions
    ] == ([] if expected_text is None else [expected_text])


def test_rejects_payload_exceeding_decompression_limit(monkeypatch):
    monkeypatch.setattr(warc_derivatives, "MAX_UNZIPPED_BYTES", 4)
    [metadata] = derive_records(
        build_response_record(GZIPPED_BODY, "Content-Encoding: gzip")
    )
    assert metadata.problem == "undecodable"


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<script>", "<a href= ", "&a", "= "]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_html("<a" + piece * 200_000)
    parse_html(piece * 200_000)
    assert time.process_time() - start_time < 5


def test_build_derivatives_handles_edge_case_records(spark):
    normal_record = build_response_record(SAMPLE_HTML.encode())
    large_record = build_response_record(b"<p>word " * 600_000, number=2)
    rows = [
        (1, normal_record),
        (1, normal_record),
        (None, large_record),
        (3, None),
        (4, b""),
        (5, build_response_record(b"", kind="request")),
    ]
    crawl_df = with_conflicting_columns(
        create_small_df(spark, rows, "id long, record binary")
    )
    derivatives_df = build_derivatives(crawl_df, "id")
    actual = records(derivatives_df)
    assert [(row["source_id"], row["warc_type"], row["problem"]) for row in actual] == [
        *(
            (source_id, kind, None)
            for source_id in (1, 1, None)
            for kind in ("metadata", "conversion")
        ),
        (3, None, "malformed"),
        (4, None, "malformed"),
    ]
    assert (
        actual[:2] == actual[2:4]
        and parse_and_validate_record(actual[5]["record"])[1].count("word") == 600_000
    )
    assert "Exchange" not in get_physical_plan(derivatives_df)


def test_conversion_job_output_round_trips(spark, tmp_path):
    bodies = [
        SAMPLE_HTML.encode(),
        b"\r\n\r\nWARC/1.0\r\n\r\nnot a record",
        b"",
        b"lost",
    ]
    sources = [
        build_response_record(body, number=number) for number, body in enumerate(bodies)
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "a.warc").write_bytes(
        build_response_record(b"", kind="warcinfo") + b"junk\n".join(sources[:2])
    )
    (crawl_dir / "b.warc.gz").write_bytes(
        gzip.compress(sources[2]) + gzip.compress(sources[3])[:30]
    )

    index_rows = records(
        jobs.convert_web_archives(spark, str(crawl_dir), str(tmp_path / "out"))
    )
    assert sorted(str(row["problem"]) for row in index_rows) == ["None"] * 6 + [
        "malformed"
    ]
    output_path = VersionedFolder(spark, str(tmp_path / "out")).latest().path
    for i, kind in enumerate(["metadata", "conversion"]):
        actual = collect_column(read_warc(spark, f"{output_path}/{kind}"), "record")
        assert sorted(actual) == sorted(
            derive_records(source)[i].record for source in sources[:3]
        )


@pytest.mark.parametrize("max_whole_bytes", [0, 10_000, 1 << 30])
def test_streamed_and_whole_file_reads_return_same_records(
    spark, tmp_path, max_whole_bytes
):
    rng = random.Random(3)
    edge_case_bytes = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"WARC/1.0",
        b"\xff",
        b"\0",
        b"\xef\xbb\xbf",
    ]
    sizes_by_file = {
        "a.warc.gz": [*range(300), 400_000, 0],
        "b.warc.gz": [5],
        "c.warc": [9, 0],
    }
    expected = []
    for name, sizes in sizes_by_file.items():
        sources = [
            build_response_record(b"".join(rng.choices(edge_case_bytes, k=size)))
            for size in sizes
        ]
        encoded_records = (
            map(gzip.compress, sources) if name.endswith(".gz") else sources
        )
        (tmp_path / name).write_bytes(b"".join(encoded_records))
        expected += [(name, source) for source in sources]
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))

    actual = records(read_warc(spark, str(tmp_path), max_whole_bytes))
    assert sorted(
        (row["file"].split("/")[-1], row["record"]) for row in actual
    ) == sorted(expected)


def test_streamed_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(build_response_record(SAMPLE_HTML.encode()))[:-40]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE.*cut.warc.gz"):
        read_warc(spark, str(tmp_path), max_whole_bytes=0).count()
