"""Queries that run each operator with its production settings on a folder of input tables.

Each query takes ``(spark, folder)``. The folder holds ``documents.parquet``, ``labels.parquet`` and
``pages.parquet``; vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from outlay.llm.exact_dedup import exact_duplicates
from outlay.llm.mixing import plan_mixture
from outlay.llm.packing import pack_documents
from outlay.llm.secret_scan import BASE_RULES, RANDOM_SECRET_KIND, scan_secrets
from outlay.llm.simhash import simhash_groups
from outlay.llm.token_files import read_token_files, write_token_files
from outlay.llm.tokenizing import vocabulary_path
from outlay.llm.toxicity import score_toxicity
from outlay.llm.url_filter import classify_urls, label_by_seed_words, mine_rules
from outlay.llm.warc import read_archives, write_archives
from outlay.runtime import new_run_folder
from outlay.sources.filesystem import escape_glob, require_exists

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

SITE_RULES_SQL = """
SELECT * FROM (VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
) AS site_rules(host, path, verdict)
"""


def read_input_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the input folder, with all its columns."""
    return spark.read.parquet(
        escape_glob(require_exists(spark, f"{folder}/{table_name}.parquet"))
    )


def is_held_out() -> Column:
    """Return a predicate matching the 20% of ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out evaluation set."""
    return read_input_table(spark, folder, "labels").filter(~is_held_out())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using site rules, falling back to rules mined from weak labels."""
    pages = read_input_table(spark, folder, "pages")
    return classify_urls(
        pages, spark.sql(SITE_RULES_SQL), mine_rules(label_by_seed_words(pages))
    )


LONGEST_SITE_RULE_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
FROM parts LEFT JOIN ({SITE_RULES_SQL}) AS rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept."""
    documents = read_input_table(spark, folder, "documents")
    return exact_duplicates(documents, keep="largest").drop("text_hash")


EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Plan each document's sample count and positions in a flattened, corpus-sized mixture."""
    documents = read_input_table(spark, folder, "documents")
    return plan_mixture(documents, vocabulary_path(BYTE_TOKENIZER)).drop("text_hash")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    documents = read_input_table(spark, folder, "documents")
    return pack_documents(documents, vocabulary_path(BYTE_TOKENIZER)).drop("text_hash")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    scanned_df = scan_secrets(
        read_input_table(spark, folder, "documents"), vocabulary_path(BYTE_RANKS)
    )
    base_spans = F.filter("spans", lambda span: span.kind != RANDOM_SECRET_KIND)
    return scanned_df.select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of three."""
    groups_df = simhash_groups(read_input_table(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.withColumn("fingerprint", fingerprint_hex).drop("text_hash")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return per-record metadata."""
    archive_folder = new_run_folder(spark, "warc")
    write_archives(read_input_table(spark, folder, "pages"), archive_folder)
    return read_archives(spark, archive_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and return per-document metadata."""
    token_folder = new_run_folder(spark, "tokens")
    documents = read_input_table(spark, folder, "documents")
    write_token_files(
        documents, token_folder, vocabulary_path(WORD_TOKENIZER), end_id=1
    )
    return (
        read_token_files(spark, token_folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with the examples and terms that explain each score."""
    scored_df = score_toxicity(
        read_input_table(spark, folder, "documents"),
        read_training_labels(spark, folder),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", predicted, "neighbours", "terms"
    )
