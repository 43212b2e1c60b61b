"""Test licence detection by digest. The copyright holders and custom licence are fictional."""

import textwrap
from pathlib import Path

import pytest

from caseloom.llm import jobs
from caseloom.llm.license_catalogue import (
    DIGESTS,
    TEXTS,
    builtin_licenses,
    read_license_folder,
)
from caseloom.llm.licenses import (
    canonical_digest,
    compute_license_digests,
    scan_licenses,
)
from caseloom.operators import joins
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    records,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    collect_column,
    evaluate_column_function,
    get_physical_plan,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_reformatted_licenses_but_not_modified_terms(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    commented_mit = textwrap.indent(textwrap.fill(mit, 31), " * ").replace("\n", "\r\n")
    cases = [
        *((text, license_id) for license_id, text in TEXTS.items()),
        (
            f"The MIT Licence (MIT)\n\nCopyright (c) 2019 Zoë Example\n\n{mit.upper()}",
            "MIT",
        ),
        (
            f"/* © Example Ltd\r\n * COPYRIGHT 2001-2003 Other\r\n{commented_mit} */",
            "MIT",
        ),
        (
            mit.replace("sublicense", "sub-licence")
            .replace('"', "“")
            .replace(" and ", " & "),
            "MIT",
        ),
        (
            "(c) 1999 X\nAll rights reserved.\n"
            + bsd.replace("1.", "*").replace("2.", "(b)"),
            "BSD-3-Clause",
        ),
        (bsd.replace("COPYRIGHT\nHOLDER OR", "COPYRIGHT OWNER\nOR"), "BSD-3-Clause"),
        (TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (TEXTS["Apache-2.0"].replace("Version 2.0", "Version 3.0"), None),
        (mit.replace("free of charge", "for a fee"), None),
        (f"{mit}\nThe Software shall not be sold.", None),
        (mit[:-10], None),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    result_df = scan_licenses(docs_df, builtin_licenses(spark)).orderBy("doc_id")
    assert collect_column(result_df, "license_id") == [
        license_id for _, license_id in cases
    ]


def test_license_matches_with_missing_but_not_modified_appendix(spark, tmp_path):
    terms = "Use it kindly,\nand often.\n"
    end_marker = "END OF TERMS AND CONDITIONS\n"
    (tmp_path / "House-1.0.txt").write_text(f"{terms}{end_marker}How to apply it.")
    texts = [
        terms,
        terms + end_marker,
        f"{terms}{end_marker}How to apply it",
        f"{terms}{end_marker}Never sell it.",
        end_marker,
    ]
    licenses_df = read_license_folder(spark, str(tmp_path))
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)), licenses_df
    ).orderBy("doc_id")
    assert collect_column(result_df, "license_id") == ["House-1.0"] * 3 + [None] * 2


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_identifies_long_licenses_by_digest(spark, tmp_path):
    digests_df = compute_license_digests(
        read_license_folder(spark, str(SYSTEM_LICENSES))
    )
    assert {digest for digests in DIGESTS.values() for digest in digests} <= {
        *collect_column(digests_df, "digest")
    }

    apache, gpl = (
        (SYSTEM_LICENSES / name).read_text() for name in ("Apache-2.0", "GPL-3")
    )
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2021 Example Ltd"),
            "Apache-2.0",
        ),
        (
            apache.partition("APPENDIX: How")[0].replace("icense", "icence"),
            "Apache-2.0",
        ),
        (textwrap.indent(gpl, "# ").replace("https:", "http:"), "GPL-3.0-only"),
        (gpl.replace("You may convey verbatim", "You may not convey verbatim"), None),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.scan_document_licenses(spark, str(tmp_path)).orderBy("doc_id")
    assert collect_column(result_df, "license_id") == [
        license_id for _, license_id in cases
    ]


def test_digest_ignores_only_actual_copyright_lines(spark):
    texts = [
        "a",
        "Copyright <year> <owner>\na",
        "copyright notice must stay\na",
        "© " + "b" * 300,
    ]
    base_digest, digest_with_copyright, *other_digests = evaluate_column_function(
        spark, canonical_digest, texts
    )
    assert (
        base_digest == digest_with_copyright
        and len({base_digest, None, *other_digests}) == 4
    )


def test_edge_case_rows_match_no_license(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    results = records(scan_licenses(docs_df, builtin_licenses(spark)))
    assert len(results) == len(set(make_edge_case_rows()))
    assert {(row["license_id"], *row["notices"]) for row in results} == {(None,)}
    assert {row["doc_id"] for row in results if row["digest"] is None} == {
        0,
        1,
        2,
        None,
    }


def test_matches_custom_licenses_above_broadcast_threshold(
    uncoalesced, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    for license_id, text in {
        "House-1.0": "Use it\nkindly.",
        "Twin": "USE IT KINDLY",
        "Blank": "-",
    }.items():
        (tmp_path / f"{license_id}.txt").write_text(text)
    docs_df = create_documents_df(
        uncoalesced, [(1, "use it, kindly"), (2, "Prose.\nUse it kindly!"), (3, "")]
    )
    results = collect_by_key(
        scan_licenses(docs_df, read_license_folder(uncoalesced, str(tmp_path))),
        "doc_id",
    )
    matches = [
        (results[doc_id]["license_id"], results[doc_id]["notices"])
        for doc_id in (1, 2, 3)
    ]
    assert matches == [("House-1.0", ["House-1.0"]), (None, ["House-1.0"]), (None, [])]


def test_job_finds_all_notices_without_python_udfs(spark, training_dir):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    result_df = jobs.scan_document_licenses(spark, training_dir)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    expected = {
        row["doc_id"]: [
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in row["text"].split("\n")
        ]
        for row in read_parquet_rows(training_dir)
    }
    assert {
        doc_id: row["notices"]
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    } == expected
    assert sum(map(len, expected.values())) > 10
