"""Portuguese name mappings for ledger columns, account levels and report columns.

The library uses English names. Ledgers stored with Portuguese names are translated on read, and
reports can be published with Portuguese names for readers in Brazil.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from outlay.schema import FUNCTION, RESIDUAL, SUBFUNCTION, TOTAL, UNCLASSIFIED

# The sixteen ledger columns.
LEDGER_COLUMNS = {
    "fiscal_year": "ano",
    "institution": "Instituição",
    "entity_id": "Cod.IBGE",
    "state": "UF",
    "population": "População",
    "stage": "Coluna",
    "account": "Conta",
    "account_level": "tipo_conta",
    "account_code": "codigo_conta",
    "account_name": "nome_conta",
    "function_code": "codigo_funcao",
    "function_name": "nome_funcao",
    "subfunction_code": "codigo_subfuncao",
    "subfunction_name": "nome_subfuncao",
    "account_id": "Identificador da Conta",
    "amount": "Valor",
}

# The account levels.
LEVELS = {
    TOTAL: "total",
    FUNCTION: "função",
    SUBFUNCTION: "subfunção",
    RESIDUAL: "demais_subfunções",
    UNCLASSIFIED: "não_classificada",
}

# The columns of the five reports.
REPORT_COLUMNS = LEDGER_COLUMNS | {
    "entity_name": "capital",
    "population": "populacao",
    "entities": "capitais",
    "population_base": "populacao_base",
    "committed": "valor_empenhado",
    "paid": "valor_pago",
    "execution_rate": "taxa_execucao",
    "execution_pct": "taxa_execucao_percentual",
    "paid_per_capita": "valor_pago_per_capita",
    "rate_rank": "rank_taxa_execucao",
    "lowest_rate_rank": "rank_menor_taxa_execucao",
    "per_capita_rank": "rank_pago_per_capita",
    "cohort_size": "total_capitais",
    "peer_median_pct": "taxa_mediana_capitais_percentual",
    "rate_gap_points": "dif_taxa_vs_mediana_pontos",
    "peer_median_per_capita": "pago_pc_mediana_capitais",
    "per_capita_gap": "dif_pago_pc_vs_mediana",
    "function_paid": "valor_pago_funcao",
    "share_pct": "participacao_no_pago_funcao_percentual",
}


def _translate_levels(df: DataFrame, level_mapping: dict[str, str]) -> DataFrame:
    if ("account_level", "string") not in df.dtypes:
        return df
    level = col("account_level")
    translations = [when(level == old, new) for old, new in level_mapping.items()]
    return df.withColumn("account_level", coalesce(*translations, level))


def translate_ledger_to_english(ledger: DataFrame) -> DataFrame:
    """Translate a ledger if its year column has the Portuguese name; otherwise return it as is."""
    if LEDGER_COLUMNS["fiscal_year"] not in ledger.columns:
        return ledger
    column_mapping = {
        portuguese: english for english, portuguese in LEDGER_COLUMNS.items()
    }
    renamed_df = ledger.toDF(
        *[column_mapping.get(name, name) for name in ledger.columns]
    )
    return _translate_levels(
        renamed_df, {portuguese: english for english, portuguese in LEVELS.items()}
    )


def translate_report_to_portuguese(report: DataFrame) -> DataFrame:
    """Translate a report's header and account levels."""
    header = [REPORT_COLUMNS.get(name, name) for name in report.columns]
    return _translate_levels(report, LEVELS).toDF(*header)
