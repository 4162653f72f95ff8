"""Lookup table for the parent function name of a subfunction or residual code."""

from pyspark.sql import DataFrame, SparkSession

from outlay.runtime import literal_table
from outlay.schema import FUNCTION_NAMES_SCHEMA
from outlay.sources.tables import read_table

# Codes and names of Brazil's government functions, limited to those that municipalities declare.
STANDARD_FUNCTIONS = {
    "01": "Legislativa",
    "02": "Judiciária",
    "03": "Essencial à Justiça",
    "04": "Administração",
    "05": "Defesa Nacional",
    "06": "Segurança Pública",
    "07": "Relações Exteriores",
    "08": "Assistência Social",
    "09": "Previdência Social",
    "10": "Saúde",
    "11": "Trabalho",
    "12": "Educação",
    "13": "Cultura",
    "14": "Direitos da Cidadania",
    "15": "Urbanismo",
    "16": "Habitação",
    "17": "Saneamento",
    "18": "Gestão Ambiental",
    "19": "Ciência e Tecnologia",
    "20": "Agricultura",
    "22": "Indústria",
    "23": "Comércio e Serviços",
    "24": "Comunicações",
    "25": "Energia",
    "26": "Transporte",
    "27": "Desporto e Lazer",
    "28": "Encargos Especiais",
}


def load_function_dictionary(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the function lookup table from Parquet, or return the standard one if no path is given."""
    if path:
        return read_table(spark, path, FUNCTION_NAMES_SCHEMA)
    return literal_table(spark, STANDARD_FUNCTIONS.items(), FUNCTION_NAMES_SCHEMA)
