"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted text and archives. Values are sampled
from short lists, so ties, duplicates, nulls, zeros and conflicts are common.
"""

import random
import zipfile
from decimal import Decimal
from pathlib import Path

from outlay import schema
from outlay.schema import COMMITTED_STAGE, HEADER, INTRA_TOTAL, MAIN_TOTAL, PAID_STAGE
from outlay.sources.dictionary import STANDARD_FUNCTIONS
from tests.support import (
    EDUCATION,
    HEALTH,
    PREAMBLE,
    make_declaration,
    make_file_rows,
    make_filing_rows,
    make_ledger_row,
    write_parquet,
    make_zip,
)

SCHEMAS = {
    "raw_ledger": schema.RAW_LEDGER_SCHEMA,
    "stored_ledger": schema.LEDGER_SCHEMA,
    "control_slips": schema.CONTROL_SLIPS_SCHEMA,
    "filing_lines": schema.FILING_LINES_SCHEMA,
    "function_names": schema.FUNCTION_NAMES_SCHEMA,
    "zip_archives": schema.FILES_SCHEMA,
    "landed_files": schema.FILES_SCHEMA,
    "branch_archives": schema.FILES_SCHEMA,
    "branch_landings": schema.FILES_SCHEMA,
}

VALID_LABELS = [
    HEALTH,
    EDUCATION,
    "01 - Legislativa",
    "01.031 - Ação Legislativa",
    "10.301 - Atenção Básica",
    "10.302 - Hospitais - Rede",
    "FU10 - Demais Subfunções",
    "12.361 - Ensino",
    MAIN_TOTAL,
]
EDGE_CASE_LABELS = [
    INTRA_TOTAL,
    None,
    "",
    "10 - ",
    "10 - saúde",
    "10 - Saúde ",
    "11 - Saúde",
    "10 - Saúde\n",
    "10 - Sa\rúde",
    "10 - Sa\x85de",
    "10 - Sa\ufffdde",
    '10.301 - Atenção; "anexo"',
    "1 - Saúde",
    "10-Saúde",
    "１０ - Saúde",
    "21 - Outra",
    "21.031 - Outra",
    "FU21 - Outra",
    "fu10 - Demais",
    "13 - \U0001f3ad Cultura",
    "13 - Ａrte",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "Prefeitura Municipal de ",
    ' Vila; "Nova" \\',
    "Duas\nLinhas",
    "#Alfa",
    "Gêmea",
]
AMOUNTS = [None, 0, 0.01, -50, 50, 80, 90, 100, 100, 100, 125.25, 200, 1234567.89]
EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    "Fim da página",
    ";;;;;;;",
    '"";"";"";"";"";"";"";""',
    '"A; ""B"" \\";"007";NA;1.2.3;Despesas Pagas;10 - Saúde;t;-1.234,5',
    ' A ;007;NA;-5;Despesas Pagas;21.001 - Outra;t;"12"',
    "A;007;NA;1,5;Despesas Pagas;21 - Outra;t;1,234",
    "A;007;NA;99999999999999999999;Despesas Pagas;10 - Saúde;t;10.000.000.000.000.000,00",
    "A;007;NA; 1;Despesas Pagas;Saúde;t;+1",
    "A\rB\x85;007;NA;1;Despesas Empenhadas;FU10 - Resto;t;,5",
    'A;007;NA;1;Despesas Pagas;"10 - Saúde;t;1',
    "A;007;NA;1;Despesas Pagas;10 - Saúde;t;1;extra",
    "A;007;NA;1;Despesas Pagas;10 - Saúde;t",
]


def _generate_declaration_rows(
    rng: random.Random, entity: str | None, year: int
) -> list[dict]:
    defaults = {
        "fiscal_year": year,
        "state": rng.choice(["AA", "AA", "NA", "B/B"]),
        "population": rng.choice([10, 100, 5_000, 5_001, 20_000, 600_000]),
    }
    edge_cases = {
        "institution": EDGE_CASE_NAMES,
        "state": [None, "", "ZZ"],
        "population": [None, 0, -3, 7],
    }
    rows = []
    for account in rng.sample(VALID_LABELS, 7) + rng.sample(EDGE_CASE_LABELS, 2):
        for _ in range(
            rng.choice([2, 4]) if entity == "0000007" else rng.choice([1, 1, 1, 2])
        ):
            overrides = {
                name: rng.choice(values)
                for name, values in edge_cases.items()
                if rng.random() < 0.1
            }
            stages = [
                COMMITTED_STAGE,
                PAID_STAGE,
                rng.choice([None, "despesas pagas", "Outra"]),
            ]
            for stage in stages:
                if rng.random() < 0.9:
                    rows.append(
                        make_ledger_row(
                            entity,
                            account,
                            stage,
                            rng.choice(AMOUNTS),
                            **defaults | overrides,
                        )
                    )
    return rows + rng.sample(rows, 2)


def raw_ledger(rng: random.Random) -> list[dict]:
    entities = [None, "", "7", *(f"{number:07}" for number in range(1, 25))]
    return [
        row
        for entity in entities
        for year in range(2019, 2027)
        if entity == "0000007" or rng.random() < (0.85 if 2020 <= year <= 2024 else 0.4)
        for row in _generate_declaration_rows(rng, entity, year)
    ]


def filing_lines(rng: random.Random) -> list[dict]:
    """Generate filing lines for a few entities and timestamps, some exactly on quarter starts."""
    rows = []
    for filing_id in rng.sample(range(1, 500), 60):
        entity = rng.choice(["0000001", "0000002", "0000003", "0000007", "0000099", ""])
        lines = _generate_declaration_rows(
            rng, entity, rng.choice([2023, 2024, 2024, 2025])
        )
        if rng.random() < 0.2:
            lines = [{**lines[0], "account": MAIN_TOTAL}]
        day = rng.choice([10.99, 90, 89.999, 120.5, 181, 300.01, 500])
        rows += make_filing_rows(
            filing_id, day, lines, day + rng.choice([0, 1, 1.001, 40])
        )
    rows += rng.sample(rows, 200)
    return rng.sample(rows, len(rows))


def stored_ledger(rng: random.Random) -> list[dict]:
    levels = [*schema.KNOWN_LEVELS[:3], "subfunction", "Function", "", None]
    text_values = [
        "01",
        "01",
        "01",
        "NA",
        None,
        None,
        "",
        " a, b ",
        'x"\\',
        "a\r\nb",
        "\ufffd",
        "\\N",
    ]
    return [
        {
            **row,
            **{name: rng.choice(text_values) for name in schema.HIERARCHY_SCHEMA.names},
            "account_level": rng.choice(levels),
            "fiscal_year": rng.choice([None, 2019, 2020, 2021, 2024]),
        }
        for row in rng.sample(raw_ledger(rng), 600)
    ]


def _make_edge_case_text(line_ending: str) -> str:
    return PREAMBLE.replace("\n", line_ending) + line_ending.join(EDGE_CASE_LINES)


def zip_archives() -> dict[str, bytes]:
    valid_csv = make_declaration().encode("latin-1")
    uncompressed_zip = make_zip(make_declaration(), zipfile.ZIP_STORED)
    return {
        "a/2024/1.zip": make_zip(make_declaration("0000001")),
        "a/2023/1.zip": b"not an archive",
        "a/2022/1.zip": b"",
        "b/2024/1.zip": make_zip(make_declaration())[:-10],
        "b/2024/2.zip": make_zip(make_declaration("0000002", "1,00")),
        "b/2024/3.zip": make_zip(make_declaration("0000002", "2,00")),
        "b/2024/4.zip": uncompressed_zip.replace(b"1.500,00", b"9.500,00"),
        "c d/prestação/2024/ação [1].zip": make_zip(
            {"x/y/FINBRA.CSV": _make_edge_case_text("\r\n").encode("latin-1")}
        ),
        "d/2025/1.zip": make_zip(_make_edge_case_text("\n") + "\n\n"),
        "e/2020/1.zip": make_zip(
            {"finbra.csv": valid_csv, "copy/Finbra.csv": valid_csv}
        ),
        "e/2021/1.zip": make_zip({"finbra.csv/": b"", "old_finbra.csv": valid_csv}),
        "e/2022/1.zip": make_zip({"finbra.csv": make_declaration().encode()}),
        "e/2023/1.zip": make_zip("one\ntwo\nthree\n"),
        "e/2024/1.zip": make_zip(PREAMBLE.rstrip()),
        "e/2025/1.zip": make_zip(PREAMBLE.rstrip() + "\r"),
        "f/2024/1.zip": make_zip(
            {"finbra.csv/": b"", "notes.txt": b"x", "finbra.csv": valid_csv}
        ),
        "f/2025/1.zip": make_zip(""),
        "f/24/1.zip": uncompressed_zip,
        "f/2024/late/1.zip": b"",
        "f/2024/2.ZIP": uncompressed_zip,
        "f/2024/3.zip.tmp": uncompressed_zip,
        "2021/1.zip": uncompressed_zip,
        "top.zip": uncompressed_zip,
        "_late/2024/_final.zip": make_zip(make_declaration("0000003")),
        ".hidden/2023/.1.zip": make_zip(make_declaration("0000003")),
        "x=1 %41 #+,*?{a}.zip/a:b/2022/sent 10:30.zip": make_zip(
            make_declaration("0000003")
        ),
    }


def landed_files() -> dict[str, bytes | str]:
    return {
        "a/2024/finbra.csv": "\ufeff" + make_declaration("0000001", "1.000,00"),
        "a/2023/finbra.csv": make_declaration("0000007"),
        "a/2022/finbra.csv": make_declaration().encode("latin-1"),
        "b/2024/finbra.csv": b"",
        "b/2024/finbra.csv.tmp": make_declaration("0000009"),
        "d/2025/finbra.csv": make_declaration().encode().decode("latin-1"),
        "g/2020/finbra.csv": "one\ntwo\nthree\n",
        "g/2021/finbra.csv": "\n\n\n\r\n",
        "g/2022/finbra.csv": PREAMBLE.rstrip(),
        "g/2023/finbra.csv": PREAMBLE.rstrip() + "\r",
        "g/2024/finbra.csv": _make_edge_case_text("\n") + "\r",
        "g/2025/finbra.csv": _make_edge_case_text("\r\n") + "\r\n",
        "h/2025/finbra.csv": (make_declaration() + "Saú").encode()[:-1],
        "h/2024/FINBRA.CSV": make_declaration(),
        "h/y2024/finbra.csv": make_declaration(),
        "finbra.csv": make_declaration(),
        "_late/2024/finbra.csv": make_declaration("0000003"),
        ".hidden/a:b/2021/finbra.csv": make_declaration("0000003"),
    }


def write_tables(folder: Path, seed: int = 1, empty: bool = False) -> Path:
    """Write all input tables to a folder. If ``empty`` is set, write their schemas with no rows."""
    rng = random.Random(seed)
    slips = [(1, 2020, 20), (2, 2020, 6), (3, 2021, 3), (4, 2030, 0)]
    tables = {
        "raw_ledger": raw_ledger(rng),
        "stored_ledger": stored_ledger(rng),
        "control_slips": [
            dict(zip(schema.CONTROL_SLIPS_SCHEMA.names, slip, strict=True))
            for slip in slips
        ],
        "filing_lines": filing_lines(rng),
        "function_names": [
            {"function_code": code, "function_name": name}
            for code, name in STANDARD_FUNCTIONS.items()
        ],
        "zip_archives": make_file_rows(zip_archives()),
        "landed_files": make_file_rows(landed_files()),
        "branch_archives": make_file_rows(zip_archives()),
        "branch_landings": make_file_rows(landed_files()),
    }
    tables["stored_ledger"][0]["amount"] = Decimal("-9999999999999999.99")
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", [] if empty else rows, SCHEMAS[name])
    return folder
