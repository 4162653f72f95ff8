"""Pipeline from raw documents to packed training sequences, built on ``outlay.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return rows of ``docs`` with their columns unchanged, regardless of column names.
Every stage treats null text as empty, never truncates text, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from outlay.llm.exact_dedup import drop_exact_duplicates
from outlay.llm.mixing import MixtureConfig, mix_sources
from outlay.llm.packing import pack_sequences
from outlay.llm.queries import BYTE_TOKENIZER, read_input_table, read_training_labels
from outlay.llm.simhash import drop_near_duplicates
from outlay.llm.tokenizing import vocabulary_path
from outlay.llm.toxicity import drop_toxic
from outlay.runtime import new_run_folder
from outlay.session import create_session
from outlay.sources.tables import write_table

# Cap at one epoch so that rebalancing the sources does not reintroduce duplicates.
MIXTURE = MixtureConfig(max_epochs=1.0, budget=0.8)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, training on the labels in ``sf_dir``.

    Scores depend only on the text, so duplicate rows are kept or dropped together. All rows are
    kept unless the documents include labelled examples of both classes.
    """
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash cluster, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the source mixture. Null is treated as a separate source."""
    return mix_sources(docs, vocabulary_path(BYTE_TOKENIZER), MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into sequences of at most 2,048 token ids."""
    return pack_sequences(docs, vocabulary_path(BYTE_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir`` and return the packed sequences.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor requires recomputing at most the current stage.
    """
    checkpoint_dir = new_run_folder(spark, "corpus")
    docs = read_input_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line, or through ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where the packed sequences are written as Parquet"
    )
    options = parser.parse_args()
    write_table(run(create_session(), options.tables), options.output)


if __name__ == "__main__":
    main()
