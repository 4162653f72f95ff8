"""Constants and table schemas for spending declarations."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source declaration file format: file name, encoding, header and header line number.
DECLARATION_FILE = "finbra.csv"
DELIVERY_ENCODING = "ISO-8859-1"
HEADER = "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor"
HEADER_LINE = 4

# The two spending stages used to compute execution rates.
COMMITTED_STAGE = "Despesas Empenhadas"
PAID_STAGE = "Despesas Pagas"

# Account labels of a declaration's two total lines.
MAIN_TOTAL = "Despesas Exceto Intraorçamentárias"
INTRA_TOTAL = "Despesas Intraorçamentárias"
TOTAL_LABELS = (MAIN_TOTAL, INTRA_TOTAL)

# Account levels. Never sum amounts across levels: they overlap and would be double-counted.
TOTAL = "total"
FUNCTION = "function"
SUBFUNCTION = "subfunction"
RESIDUAL = "residual"
UNCLASSIFIED = "unclassified"
CHILD_LEVELS = (SUBFUNCTION, RESIDUAL)
CODED_LEVELS = (FUNCTION, *CHILD_LEVELS)
KNOWN_LEVELS = (TOTAL, *CODED_LEVELS)

TEXT = StringType()
INTEGER = LongType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)
MONEY = DecimalType(38, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


_BEFORE_HIERARCHY = columns(
    fiscal_year=INTEGER,
    institution=TEXT,
    entity_id=TEXT,
    state=TEXT,
    population=INTEGER,
    stage=TEXT,
    account=TEXT,
)
HIERARCHY_SCHEMA = columns(
    account_level=TEXT,
    account_code=TEXT,
    account_name=TEXT,
    function_code=TEXT,
    function_name=TEXT,
    subfunction_code=TEXT,
    subfunction_name=TEXT,
)
_AFTER_HIERARCHY = columns(account_id=TEXT, amount=AMOUNT)

RAW_LEDGER_SCHEMA = concat_schemas(_BEFORE_HIERARCHY, _AFTER_HIERARCHY)
LEDGER_SCHEMA = concat_schemas(_BEFORE_HIERARCHY, HIERARCHY_SCHEMA, _AFTER_HIERARCHY)
FILING_METADATA_SCHEMA = columns(
    line_id=INTEGER, filing_id=INTEGER, filed_at=TIMESTAMP, received_at=TIMESTAMP
)
FILING_LINES_SCHEMA = concat_schemas(FILING_METADATA_SCHEMA, RAW_LEDGER_SCHEMA)
FILES_SCHEMA = columns(path=TEXT, modified_at=TIMESTAMP, content=BinaryType())
CONTROL_SLIPS_SCHEMA = columns(
    slip_id=INTEGER, fiscal_year=INTEGER, announced_entities=INTEGER
)
FUNCTION_NAMES_SCHEMA = columns(function_code=TEXT, function_name=TEXT)

OPTIONAL_COLUMNS = (
    "account_code",
    "function_code",
    "function_name",
    "subfunction_code",
    "subfunction_name",
)
REQUIRED_COLUMNS = tuple(
    name for name in LEDGER_SCHEMA.names if name not in OPTIONAL_COLUMNS
)
TEXT_COLUMNS = tuple(field.name for field in LEDGER_SCHEMA if field.dataType == TEXT)
