"""Synthetic documents and pages, and pure-Python reference implementations of several operators."""

import random
import struct
import zlib
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations, product

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from outlay.runtime import literal_table

WORDS = [
    "".join(parts)
    for parts in product(["ka", "lo", "mi", "ru", "sé", "ten", "vo"], repeat=3)
]

# Column names that the operators use internally, or that Spark misparses unless escaped.
CLASHING_COLUMNS = (
    *(
        "key",
        "row",
        "rows",
        "times",
        "text_hash",
        "kept",
        "score",
        "content",
        "fingerprint",
        "ids",
    ),
    *("length", "node", "host", "verdict", "payload", "toxic", "a.b", "c `d`"),
)


def generate_text(seed: int, num_words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def replace_words(text: str, *indices: int, word: str = "changed") -> str:
    return " ".join(
        word if index in indices else original
        for index, original in enumerate(text.split())
    )


LONG_TEXT = generate_text(1, 30_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, generate_text(2), "b"),
    (4, generate_text(2), "b"),
    (4, generate_text(3), "b"),
    (5, generate_text(2), None),
    (None, generate_text(2), "a"),
    (None, generate_text(4), "a"),
    (None, None, None),
    (6, LONG_TEXT, "a"),
    (7, f"{LONG_TEXT} end", "c"),
    (8, "one", "c"),
    (9, "One  TWO", "c"),
    (10, "ÉΣ İ 😀\x00\u00a0x\u2003y\r\n<|endoftext|> it's e\u0301", ""),
    (-(2**63), generate_text(5), "a"),
    (2**63 - 1, generate_text(5), "b"),
]


def with_clashing_columns(
    df: DataFrame, column_names: Iterable[str] = CLASHING_COLUMNS
) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with clashing names."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    base_df = make_df(spark, padded_rows, "doc_id long, text string, source string")
    return with_clashing_columns(base_df, (*CLASHING_COLUMNS, "TEXT", "DOC_ID"))


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    base_df = make_df(spark, rows, "page_id long, url string, html string")
    return with_clashing_columns(base_df, (*CLASHING_COLUMNS, "URL", "PAGE_ID"))


def read_stored_rows(data_dir: str, table_name: str, *column_names: str) -> list[tuple]:
    columns = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(column_names)
    ).to_pydict()
    return list(zip(*columns.values(), strict=True))


def query_duckdb(data_dir: str, table_name: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).fetchall()


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def token_ids(path: str, text: str | None, end_id: int) -> list[int]:
    return [*_tokenizer(path).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))


def find_connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[set[int]]:
    """Return each item's connected component as a set of indices, by comparing all pairs."""
    components = [{index} for index in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if j not in components[i] and has_edge(items[i], items[j]):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    return components


def get_min_id(rows: Sequence[Sequence], indices: Iterable[int]) -> int | None:
    return min(
        (rows[index][0] for index in indices if rows[index][0] is not None),
        default=None,
    )
