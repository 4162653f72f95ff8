"""Simple, sequential reference implementations of the file jobs, used to verify Spark results."""

import csv
import hashlib
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from outlay.schema import DECLARATION_FILE, HEADER
from tests.support import collect_records, run_sql

REPORT_SORT_KEYS = {
    "entity_ranking": lambda row: row["rate_rank"],
    "function_ranking": lambda row: row["lowest_rate_rank"],
    "peer_comparison": lambda row: (row["function_name"], row["fiscal_year"]),
    "focus_functions": lambda row: row["function_code"],
    "subfunction_share": lambda row: (row["function_name"], -row["paid"]),
}


def read_stored_files(folder: Path, table: str) -> dict[str, bytes]:
    return {
        row["path"]: row["content"]
        for row in collect_records(pq.read_table(folder / f"{table}.parquet"))
    }


def read_source_archives(folder: Path) -> dict[str, bytes]:
    files = read_stored_files(folder, "zip_archives")
    return {path: files[path] for path in sorted(files) if path.endswith(".zip")}


def parse_year(path: str) -> int | None:
    parent = posixpath.basename(posixpath.dirname(path))
    return int(parent) if re.fullmatch("[0-9]{4}", parent) else None


def split_lines(text: str) -> list[str]:
    lines = re.split("\r?\n", text)
    return lines if lines[-1] else lines[:-1]


def open_archive(path: str, content: bytes) -> tuple[str, str | None, str | None]:
    """Return an archive's verdict, plus the member name and text if it is valid."""
    if parse_year(path) is None:
        return "bad_year", None, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            name
            for name in archive.namelist()
            if f"/{name}".lower().endswith("/finbra.csv")
        ]
        if len(members) != 1:
            return "several_members" if members else "no_member", None, None
        text = archive.read(members[0]).decode("latin-1")
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", None, None
    header = split_lines(text)[3:4]
    if header != [HEADER]:
        return "bad_header" if header else "too_short", None, None
    return "good", members[0], text


def is_valid(content: bytes) -> bool:
    text = content.decode(errors="ignore")
    return text.encode() == content and split_lines(text)[3:4] == [HEADER]


def extract(
    archives: Mapping[str, bytes], before: Mapping[str, bytes], overwrite: bool = False
) -> tuple[list[tuple], dict[str, bytes]]:
    """Simulate an extraction and return its manifest and the resulting landed files."""
    landed, manifest = dict(before), []
    for path, content in archives.items():
        target = parse_year(path) and posixpath.join(
            posixpath.dirname(path), DECLARATION_FILE
        )
        text = open_archive(path, content)[2]
        if not overwrite and is_valid(landed.get(target, b"")):
            status = "skipped"
        elif text is None:
            status = "rejected"
        else:
            status = "refreshed" if target in landed and not overwrite else "extracted"
            landed[target] = text.encode()
        manifest.append((path, parse_year(path), target, status))
    checksums = {
        path: hashlib.sha256(content).hexdigest() for path, content in landed.items()
    }
    return [(*entry, checksums.get(entry[2])) for entry in manifest], landed


def summarize_declaration(text: str) -> tuple[int, int, int, Decimal]:
    """Return a declaration's valid row, malformed line and entity counts, and its total amount."""
    lines = [line for line in split_lines(text)[4:] if line]
    parsed_rows = [
        next(csv.reader([line.replace("\r", " ")], delimiter=";")) for line in lines
    ]
    valid_rows = [
        row
        for line, row in zip(lines, parsed_rows)
        if len(row) == 8 and line.count('"') % 2 == 0
    ]
    amounts = [row[7].replace(".", "").replace(",", ".") for row in valid_rows]
    parsed_amounts = [
        Decimal(amount)
        for amount in amounts
        if re.fullmatch(r"-?\d{1,16}(\.\d\d?)?", amount)
    ]
    entities = {row[1] for row in valid_rows} - {""}
    return (
        len(valid_rows),
        len(lines) - len(valid_rows),
        len(entities),
        sum(parsed_amounts, Decimal(0)),
    )


def _format_report_field(name: str, value) -> str:
    if isinstance(value, float | Decimal):
        scale = 6 if name == "execution_rate" else 2
        rounded = np.round(value, scale) + 0.0 if isinstance(value, float) else value
        integer_part, fractional_part = f"{rounded:.{scale}f}".split(".")
        return f"{integer_part},{fractional_part.rstrip('0') or '0'}"
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text


def render_report_lines(folder: Path) -> list[tuple[str, int, str]]:
    """Run the five reports' SQL on the tables in a folder and return their numbered CSV lines."""
    numbered_lines = []
    for report, sort_key in REPORT_SORT_KEYS.items():
        table = run_sql(folder, report)
        rows = [
            (sort_key(row), ";".join(map(_format_report_field, row, row.values())))
            for row in collect_records(table)
        ]
        lines = [";".join(table.column_names), *(text for _, text in sorted(rows))]
        numbered_lines += [
            (report, line_no, text) for line_no, text in enumerate(lines, start=1)
        ]
    return numbered_lines
