"""Pure-Python reference reader for extract files, used to validate the Spark reader."""

import csv
import re
from collections.abc import Sequence
from pathlib import Path

from caseloom.functions.delimited import MISSING_MARKERS
from caseloom.sources.extract_files import FILE_COLUMNS, ID_COLUMNS
from tests.support import add_rows


def parse_delimited_file(path: Path) -> tuple[list[str], dict[int, list[str]]]:
    """Return the header names and the fields of each non-empty data line, keyed by line number."""
    lines = [
        line.removesuffix("\r")
        for line in path.read_bytes().decode("latin-1").split("\n")
    ]
    fields = {
        n: next(csv.reader([line], delimiter="$"))
        for n, line in enumerate(lines, 1)
        if line
    }
    return [name.strip().lower() for name in fields.pop(1, [])], fields


def list_family_files(folder: Path, family: str) -> list[Path]:
    return sorted(path for path in folder.glob(f"{family}*.txt") if path.is_file())


def get_field_value(header: list[str], fields: list[str], name: str) -> str | None:
    index = header.index(name) if name in header else len(fields)
    value = fields[index] if index < len(fields) else ""
    return (
        None
        if value in MISSING_MARKERS and (name, value) != ("occr_country", "NA")
        else value
    )


def read_family(folder: Path, family: str, columns: Sequence[str] = ()) -> list[dict]:
    records, columns = [], columns or FILE_COLUMNS[family]
    for path in list_family_files(folder, family):
        header, lines = parse_delimited_file(path)
        for line_no, fields in lines.items():
            values = {name: get_field_value(header, fields, name) for name in columns}
            for name in set(values) & set(ID_COLUMNS):
                is_valid_id = re.fullmatch("[0-9]{1,18}", values[name] or "")
                values[name] = int(values[name]) if is_valid_id else None
            records.append({"file_name": path.name, "line_no": line_no, **values})
    return records


def read_long_format(folder: Path, family: str) -> list[dict]:
    parsed_files = {
        path.name: parse_delimited_file(path)
        for path in list_family_files(folder, family)
    }
    column_names = {name for header, _ in parsed_files.values() for name in header}
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "column_name": name,
            "family": family,
            "value": get_field_value(header, fields, name),
        }
        for file_name, (header, lines) in parsed_files.items()
        for line_no, fields in lines.items()
        for name in column_names
    ]


def audit_files(folder: Path) -> list[dict]:
    audit_columns = (
        "family",
        "n_columns",
        "missing_columns",
        "n_rows",
        "n_short",
        "n_long",
        "n_bad_id",
    )
    rows = {
        path.name: [None] * len(audit_columns)
        for path in folder.iterdir()
        if path.is_file()
    }
    for family, required_columns in FILE_COLUMNS.items():
        records = read_family(folder, family)
        for path in list_family_files(folder, family):
            header, lines = parse_delimited_file(path)
            rows[path.name] = [
                family,
                len(header),
                sorted(set(required_columns) - set(header)),
                len(lines),
                sum(len(fields) < len(header) for fields in lines.values()),
                sum(len(fields) > len(header) for fields in lines.values()),
                sum(
                    r["file_name"] == path.name and r["primaryid"] is None
                    for r in records
                ),
            ]
    non_crc_rows = {
        name: row for name, row in rows.items() if not name.endswith(".crc")
    }
    return [
        {"file_name": name, **dict(zip(audit_columns, row))}
        for name, row in non_crc_rows.items()
    ]


def count_stored_rows(folder: Path) -> list[dict]:
    counts = []
    for family in FILE_COLUMNS:
        records = read_family(folder, family)
        for name in {record["file_name"] for record in records}:
            ids = [
                record["primaryid"] for record in records if record["file_name"] == name
            ]
            counts.append(
                {
                    "file_name": name,
                    "family": family,
                    "n_rows": len(ids),
                    "n_null_id": ids.count(None),
                    "n_reports": len(set(ids) - {None}),
                }
            )
    return counts


def build_case_histories(folder: Path) -> list[dict]:
    demo_ids, outcome_ids = (
        {r["primaryid"] for r in read_family(folder, family)}
        for family in ("DEMO", "OUTC")
    )
    indications = read_family(folder, "INDI", ["primaryid", "indi_pt"])
    report_sources = read_family(folder, "RPSR", ["primaryid", "rpsr_cod"])

    def get_distinct_values(
        records: list[dict], column: str, report_id: int
    ) -> set[str]:
        return {
            (r[column] or "").strip() for r in records if r["primaryid"] == report_id
        } - {""}

    return [
        {
            "report_id": report_id,
            "indications": sorted(
                {
                    term.lower()
                    for term in get_distinct_values(indications, "indi_pt", report_id)
                }
            ),
            "report_sources": sorted(
                get_distinct_values(report_sources, "rpsr_cod", report_id)
            ),
            "has_comorbidity": int(
                bool(get_distinct_values(indications, "indi_pt", report_id))
            ),
        }
        for report_id in (demo_ids & outcome_ids) - {None}
    ]


def write_report_tables(folder: Path, data_dir: Path) -> None:
    """Write the extract files as report tables, using each file name as the quarter value."""
    for family, columns in FILE_COLUMNS.items():
        column_order = (*columns, "file_name", "line_no")
        records = read_family(folder, family)
        add_rows(
            data_dir,
            family.lower(),
            [[record[name] for name in column_order] for record in records],
        )
