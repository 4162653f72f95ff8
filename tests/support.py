"""Test data builders and assertion helpers. All sample values are synthetic."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay import schema
from outlay.queries.sql import get_statement
from outlay.schema import COMMITTED_STAGE, HEADER, PAID_STAGE

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
HEALTH = "10 - Saúde"
EDUCATION = "12 - Educação"
PREAMBLE = f"Exercício\nEscopo\nTabela;;;\n{HEADER}\n"


def make_ledger_row(
    entity: str | None, account: str | None, stage: str | None, amount, **others
) -> dict:
    """Build a raw ledger row. ``others`` overrides defaults such as the fiscal year (2024)."""
    return {
        "fiscal_year": 2024,
        "institution": f"Prefeitura Municipal de {entity} - AA",
        "entity_id": entity,
        "state": "AA",
        "population": 10,
        "stage": stage,
        "account": account,
        "account_id": "tag",
        "amount": None if amount is None else Decimal(str(amount)),
        **others,
    }


def cell(entity: str, committed, paid, account: str = HEALTH, **others) -> list[dict]:
    """Build an account's committed and paid rows, skipping any stage whose amount is None."""
    amounts = {COMMITTED_STAGE: committed, PAID_STAGE: paid}
    return [
        make_ledger_row(entity, account, stage, amount, **others)
        for stage, amount in amounts.items()
        if amount is not None
    ]


def make_filing_rows(
    filing_id: int,
    day_offset: float,
    rows: Iterable[dict],
    received: float | None = None,
) -> list[dict]:
    """Convert ledger rows to filing lines, with filed and received times in days since 2025-01-01."""
    metadata = {
        "filing_id": filing_id,
        "filed_at": NEW_YEAR + timedelta(days=day_offset),
        "received_at": NEW_YEAR
        + timedelta(days=day_offset if received is None else received),
    }
    return [
        {"line_id": filing_id * 10_000 + index, **metadata, **row}
        for index, row in enumerate(rows)
    ]


def make_csv_line(entity: str, account: str, stage: str, amount: str) -> str:
    """Build one CSV data line for a declaration file."""
    entity_fields = f"Prefeitura Municipal de {entity} - AA;{entity};AA;1.000"
    return f"{entity_fields};{stage};{account};tag;{amount}\n"


def make_declaration(entity: str = "0000001", paid: str = "1.500,00") -> str:
    """Build the text of a small, valid declaration file."""
    committed = make_csv_line(entity, HEALTH, COMMITTED_STAGE, "2.000,00")
    return PREAMBLE + committed + make_csv_line(entity, HEALTH, PAID_STAGE, paid)


def make_zip(
    members: Mapping[str, bytes] | str, compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from the given members, or from declaration text encoded as Latin-1."""
    if isinstance(members, str):
        members = {schema.DECLARATION_FILE: members.encode("latin-1")}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_file_rows(
    files: Mapping[str, bytes | str], day_offset: float = 0
) -> list[dict]:
    """Build rows for a files table, encoding text content as UTF-8."""
    return [
        {
            "path": path,
            "modified_at": NEW_YEAR + timedelta(days=day_offset),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for path, content in files.items()
    ]


def write_files(root_dir: Path, files: Mapping[str, bytes | str]) -> str:
    """Write files under ``root_dir`` and return its path."""
    for row in make_file_rows(files):
        (root_dir / row["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / row["path"]).write_bytes(row["content"])
    return str(root_dir)


def write_parquet(path: Path, rows: Sequence[dict], spark_schema: StructType) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), path
    )
    return str(path)


def make_dataframe(
    spark: SparkSession,
    rows: Sequence[dict],
    spark_schema: StructType = schema.RAW_LEDGER_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from rows, using the raw ledger schema by default."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row[column] for column in columns or row) for row in collect_records(df)
    ]


def run_sql(data_dir: Path | str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(get_statement(query_name)).arrow())


def _sort_key(row: tuple) -> tuple:
    non_numeric = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, int | float | Decimal)
    ]
    numeric = [
        round(value, 6) for value in row if isinstance(value, int | float | Decimal)
    ]
    return [value is None for value in row], non_numeric, numeric


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    left, right = (
        sorted(values(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for one, other in zip(left, right, strict=False):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"{one} != {other}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(
    actual_df: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the named SQL query."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, query_name)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).split(", tz=")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(
        *(
            [tuple(row.values()) for row in collect_records(table)]
            for table in (actual, expected)
        )
    )
