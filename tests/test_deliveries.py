import os
import random
import shutil

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from caseloom.operators import joins
from caseloom.plans import cases_sql, deliveries, streams
from caseloom.sources import extract_files
from caseloom.sources.stored import read_published
from tests import plain_files
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    on_every_write,
    get_physical_plan,
    rows_moved,
    run_sql,
    settings,
)

# Synthetic extract files, deliberately malformed.
FILES = {
    "DEMO25Q1.txt": (
        b"primaryid$caseid$age$age_cod$sex$wt$wt_cod$occr_country$age\n"
        b"1$10$N/A$YR$M$150$LBS$NA$99\n"
        b"\n"
        b'"2"$ 20$"6""$"x"$"NA"$F\n'
        b"primaryid$caseid$age$age_cod$sex$wt$wt_cod$occr_country$age\n"
        b"1234567890123456789$30$5$YR$F$$$US$$surplus$\n"
        b'3$30$18$MON$F$$$"unclosed$US'
    ),
    "DEMO25Q2 (a+b) 100%.txt": (
        b'OCCR_COUNTRY$ wt_cod\xa0$"WT"$sex$age_cod$age$extra$caseid$primaryid\r\n'
        b"CI$KG$70$F$YR$68$x$11$1\r\n"
        b"\r\n"
        b"FR$KG$70$F$DEC$7$x$40$004\r\n"
    ),
    "DRUG25Q1.txt": (
        b"primaryid$drugname$dose_amt$dose_unit$route\n"
        b"1$$10$MG$null\n"
        b'1$\xc9MOL 2" PATCH$UNK$MG$ oral\x85\n'
        b'2$"US$ PACK"$5$MG$Topical\n'
    ),
    "REAC25Q1.txt": b"primaryid$pt\n1$Fi\xe8vre\n",
    "REAC25Q2.txt": b"pt$primaryid\n",
    "OUTC25Q1.txt": b"primaryid$outc_cod\n1$OT\n1$HO\n2$\n4$CA\n9$DE\npending$DE\n",
    "OUTC25Q1.txt.bak": b"primaryid$outc_cod\n3$DE\n",
    "outc_draft.txt": b"primaryid$outcome\n3$DE\n",
    "INDI25Q1.txt": b"primaryid$indi.pt$INDI.PT$ a b \nx1$Gout$ignored$NA\n",
    "INDI25Q2.txt": b"Seq$primaryid\n1$2\n1$2\n7\n",
    "RPSR25Q1.txt": b"primaryid$line_no$\n1$HP$x\n",
}


@pytest.fixture
def folder(tmp_path):
    delivery_dir = tmp_path / "delivery"
    (delivery_dir / "old").mkdir(parents=True)
    (delivery_dir / "old" / "DEMO24Q4.txt").write_bytes(b"not part of the delivery\n")
    for name, content in FILES.items():
        (delivery_dir / name).write_bytes(content)
    return delivery_dir


def assert_rows(actual_df, expected):
    assert_same_rows(actual_df.toArrow(), pa.Table.from_pylist(expected))


def test_parses_each_file_using_its_own_header(spark, folder):
    actual_df = deliveries.scan_demo_files(spark, str(folder))
    assert_rows(actual_df, plain_files.read_family(folder, "DEMO"))
    lines = collect_by_key(actual_df.filter("file_name = 'DEMO25Q1.txt'"), "line_no")
    assert (lines[2]["age"], lines[2]["occr_country"]) == (None, "NA")
    assert (lines[4]["primaryid"], lines[4]["caseid"], lines[4]["age"]) == (
        2,
        None,
        '6"$x"',
    )
    assert lines[7]["occr_country"] == "unclosed$US"


def test_scan_does_not_shuffle_lines(spark, folder):
    assert "hashpartitioning" not in get_physical_plan(
        deliveries.scan_demo_files(spark, str(folder))
    )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_parses_random_bytes_across_splits(
    uncoalesced, tmp_path, monkeypatch, reported, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(3)
    tokens = [
        b"$",
        b"$",
        b'"',
        b'""',
        b"12",
        b"NA",
        b"x",
        b" ",
        b"\xc9",
        b"\xff",
        b"\x85",
        b"\\",
    ]
    for name in ("DRUG1.txt", "DRUG2.txt"):
        lines = [
            b"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(1500)
        ]
        header = b"route$primaryid$drugname$dose_amt$dose_unit"
        (tmp_path / name).write_bytes(b"\n".join([header, *lines]))
    with settings(uncoalesced, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual_df = deliveries.scan_drug_files(uncoalesced, str(tmp_path))
    expected = plain_files.read_family(tmp_path, "DRUG")
    assert_rows(actual_df, expected)
    assert reported() == {"n_rows": len(expected)}


def test_strips_only_final_carriage_return(spark, tmp_path):
    (tmp_path / "INDI.txt").write_bytes(b"term\r\na\rb\r\r\n")
    actual_df = deliveries.scan_other_families(spark, str(tmp_path), families=["INDI"])
    assert collect_column(actual_df, "value") == ["a\rb\r"]


def test_schemaless_families_preserve_all_columns(spark, folder, tmp_path):
    actual_df = deliveries.scan_other_families(
        spark, str(folder), str(tmp_path / "out")
    )
    assert_rows(
        actual_df,
        plain_files.read_long_format(folder, "INDI")
        + plain_files.read_long_format(folder, "RPSR"),
    )
    wide_df = read_published(spark, str(tmp_path / "out" / "INDI"))
    assert wide_df.columns == [
        "file_name",
        "line_no",
        "a b",
        "indi.pt",
        "primaryid",
        "seq",
    ]


def test_ingestion_builds_case_table_and_overwrites_on_rerun(
    spark, folder, tmp_path, reported
):
    output_dir = str(tmp_path / "cases")
    actual_df = deliveries.ingest_quarter_files(spark, str(folder), output_dir)
    plain_files.write_report_tables(folder, tmp_path / "tables")
    expected = run_sql(cases_sql.CASE_TABLE, tmp_path / "tables").drop_columns(
        "quarter"
    )
    assert_same_rows(actual_df.toArrow(), expected)
    assert reported() == {
        "n_demo_rows": 7,
        "n_drug_rows": 3,
        "n_reac_rows": 1,
        "n_outc_rows": 6,
        "n_cases": 3,
        "n_duplicates_removed": 1,
        "n_mild": 1,
        "n_moderate": 1,
        "n_severe": 1,
    }

    (folder / "OUTC25Q1.txt").write_bytes(b"primaryid$outc_cod\n1$OT\n")
    deliveries.ingest_quarter_files(spark, str(folder), output_dir)
    notes = collect_column(read_published(spark, output_dir), "clinical_note")
    assert notes == ["unknown year old male patient reported fièvre"]


def test_missing_folder_or_family_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Folder not found"):
        deliveries.ingest_quarter_files(spark, str(tmp_path / "absent"))
    (tmp_path / "demo25Q1.txt").write_bytes(FILES["DEMO25Q1.txt"])
    with pytest.raises(
        FileNotFoundError, match=r"DEMO\*.txt.*Files found: demo25Q1.txt"
    ):
        deliveries.scan_demo_files(spark, str(tmp_path))


@pytest.mark.parametrize(
    "content", [b"primaryid$term\n1$x\n", b"\nprimaryid$pt\n", b""]
)
def test_missing_required_column_raises(spark, folder, content):
    (folder / "REAC25Q3.txt").write_bytes(content)
    with pytest.raises(ValueError, match="REAC25Q3.txt lacks .*'pt'"):
        deliveries.ingest_quarter_files(spark, str(folder))


def test_invalid_header_fails_before_reading_or_writing_data_rows(spark, folder):
    (folder / "REAC25Q3.txt").write_bytes(
        b"primaryid$term\n" + b"1$some reaction\n" * 1000
    )
    with rows_moved(spark) as row_counts, pytest.raises(
        ValueError, match="REAC25Q3.txt lacks"
    ):
        deliveries.ingest_quarter_files(spark, str(folder))
    assert (row_counts["read"], row_counts["written"]) == (7, 0)


def test_ingestion_and_scan_do_not_stage_raw_lines(spark, folder):
    written_columns = []
    with on_every_write(lambda df: written_columns.append(df.columns)):
        deliveries.ingest_quarter_files(spark, str(folder))
        assert [columns[-1] for columns in written_columns] == ["clinical_note"]
        deliveries.scan_drug_files(spark, str(folder))
    assert not any({"line", "fields"} & set(columns) for columns in written_columns)


def test_ingestion_preserves_line_order_across_splits(uncoalesced, folder):
    named_lines = b"".join(b"4$drug %d$$$\n" % number for number in range(900, 0, -1))
    (folder / "DRUG[2]{*}.txt").write_bytes(
        FILES["DRUG25Q1.txt"] + b"4$$$$\n" * 700 + named_lines
    )
    with settings(uncoalesced, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = collect_by_key(
            deliveries.ingest_quarter_files(uncoalesced, str(folder)), "report_id"
        )
    assert actual[4]["drug_name"] == "drug 900"


def test_case_history_matches_hand_computed_rows(spark, folder):
    with pytest.raises(ValueError, match="INDI25Q1.txt lacks .*indi_pt"):
        deliveries.case_history(spark, str(folder))
    history_files = {
        "INDI25Q1.txt": b"primaryid$indi_pt\n1$ Gout\xa0\n1$\xc9TAT\n2$ \n2$N/A\n3$x\n9$x\nx$x",
        "INDI25Q2.txt": b"INDI_PT$primaryid\r\ngout$1\r\nZoster$1\r\n",
        "RPSR25Q1.txt": b"primaryid$rpsr_cod\n2$hp\n2$ HP\n2$HP\n4$\n",
    }
    for name, content in history_files.items():
        (folder / name).write_bytes(content)
    assert sorted(
        map(tuple, deliveries.case_history(spark, str(folder)).collect())
    ) == [
        (1, ["gout", "zoster", "état"], [], 1),
        (2, [], ["HP", "hp"], 0),
        (4, [], [], 0),
    ]


def test_audit_reports_malformed_input_without_failing(spark, folder, tmp_path):
    (folder / "REAC_empty.txt").write_bytes(b"")
    (folder / "REAC_headless.txt").write_bytes(b"\n1$x\n")
    (folder / "DRUG_other.txt").write_bytes(b"id$route\n1$x\n")
    actual_df = deliveries.audit_extract_files(
        spark, str(folder), str(tmp_path / "damaged")
    )
    assert_rows(actual_df, plain_files.audit_files(folder))
    malformed_df = read_published(spark, str(tmp_path / "damaged")).filter(
        "file_name = 'DEMO25Q1.txt'"
    )
    expected_reasons = {
        (4, "short"),
        (5, "bad_id"),
        (6, "long"),
        (6, "bad_id"),
        (7, "short"),
    }
    assert set(collect_by_key(malformed_df, "line_no", "reason")) == expected_reasons


def test_audit_logs_missing_families(spark, tmp_path, caplog):
    (tmp_path / "cover.txt").write_bytes(b"Nothing enclosed.\n")
    assert_rows(
        deliveries.audit_extract_files(spark, str(tmp_path)),
        plain_files.audit_files(tmp_path),
    )
    assert all(
        f"no {family} file" in caplog.text for family in extract_files.FILE_COLUMNS
    )


def test_landing_files_are_ingested_exactly_once_across_restarts(
    spark, folder, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "stored")
    landing_dir.mkdir()
    assert streams.stream_land_files(spark, str(landing_dir), output_dir).isEmpty()
    names = sorted(FILES, reverse=True)
    for new_files, mtime in [(names[::2], 2e9), ([], 0), (names[1::2], 1e9)]:
        for name in new_files:
            os.utime(shutil.copy(folder / name, landing_dir), (mtime, mtime))
        actual_df = streams.stream_land_files(spark, str(landing_dir), output_dir)
    assert_rows(actual_df, plain_files.count_stored_rows(folder))


def test_stream_fails_on_missing_required_column(spark, tmp_path):
    (tmp_path / "OUTC1.txt").write_bytes(b"primaryid$outcome\n1$DE\n")
    with pytest.raises(StreamingQueryException, match="OUTC1.txt lacks"):
        streams.stream_land_files(spark, str(tmp_path))
