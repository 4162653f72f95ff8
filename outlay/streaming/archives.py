"""Streaming archive ingestion. Each folder's latest valid archive replaces its previous rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from outlay.functions.measures import money_sum
from outlay.functions.paths import parent_folder, folder_year
from outlay.runtime import (
    materialise_with_count,
    materialise,
    run_concurrently,
    union_by_name,
)
from outlay.schema import (
    TIMESTAMP,
    INTEGER,
    RAW_LEDGER_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)
from outlay.sources.archives import (
    GOOD,
    audit_archives,
    read_member_lines,
    filter_archives,
)
from outlay.sources.files import is_archive, list_folder
from outlay.sources.lines import parse_lines
from outlay.streaming.inputs import WATCHED_FOLDER
from outlay.streaming.job import StreamJob

_LATEST_ARCHIVES_SCHEMA = columns(folder=TEXT, modified_at=TIMESTAMP, source_path=TEXT)
_BAD_ARCHIVES_SCHEMA = columns(source_path=TEXT, verdict=TEXT)
_SEEN_FILES_SCHEMA = columns(path=TEXT, modified_at=TIMESTAMP, size_bytes=INTEGER)
_LINEAGE_SCHEMA = columns(folder=TEXT, source_path=TEXT, line_no=INTEGER)
_LINES_SCHEMA = concat_schemas(
    _LINEAGE_SCHEMA, RAW_LEDGER_SCHEMA, columns(line=TEXT, table=TEXT)
)
_ROWS, _QUARANTINE = "rows", "quarantine"


class ArchiveIngest(StreamJob):
    """Maintains the parsed rows of each folder's latest valid archive and quarantines bad data.

    The latest archive is chosen by modification time, regardless of arrival order, with ties broken
    by the greatest path. An invalid archive never replaces existing rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.holders = self.keyed_table("holders", _LATEST_ARCHIVES_SCHEMA, ["folder"])
        self.lines = self.keyed_table("lines", _LINES_SCHEMA, ["folder"], "table")
        self.bad_archives = self.keyed_table(
            "bad_archives", _BAD_ARCHIVES_SCHEMA, ["source_path"]
        )
        self.seen = self.keyed_table("seen", _SEEN_FILES_SCHEMA, ["path"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        process_batch = (
            self.apply_folder if WATCHED_FOLDER in stream.columns else self.apply
        )
        return stream.writeStream.foreachBatch(
            lambda batch, batch_id: process_batch(batch)
        )

    def apply_folder(self, poll_batch: DataFrame) -> None:
        """Load the folder's new and modified archives, marking them as seen only after loading."""
        for (folder,) in poll_batch.collect():
            archives = list_folder(self.spark, folder).filter(is_archive())
            incoming, incoming_count = materialise_with_count(
                archives.join(self.seen.read(), _SEEN_FILES_SCHEMA.names, "left_anti")
            )
            if incoming_count:
                self.apply(incoming)
                self.seen.replace(incoming)

    def apply(self, batch: DataFrame) -> None:
        """Load a batch of archives. A replay selects the same archives and repeats every write."""
        incoming = batch.select(col("path").alias("source_path"), "modified_at")
        audit = materialise(audit_archives(batch).join(incoming, "source_path"))
        latest_archives = materialise(
            self._winners(audit.filter(col("verdict") == GOOD))
        )
        is_malformed = col("is_malformed")
        lines = parse_lines(
            read_member_lines(filter_archives(batch, latest_archives), audited=True)
        ).withColumns(
            {
                "folder": parent_folder(col("path")),
                "source_path": col("path"),
                "line": when(is_malformed, col("line")),
                "table": when(is_malformed, _QUARANTINE).otherwise(_ROWS),
            }
        )
        writes = [
            lambda: self.lines.replace(lines, also_clear=latest_archives),
            lambda: self.bad_archives.replace(
                audit.filter(col("verdict") != GOOD), audit
            ),
            lambda: self.holders.replace(latest_archives),
        ]
        run_concurrently(self.spark, writes)

    def rows(self) -> DataFrame:
        """Return the latest archives' well-formed lines as raw ledger rows with lineage columns."""
        return self.lines.read().filter(col("table") == _ROWS).drop("line", "table")

    def malformed_lines(self) -> DataFrame:
        """Return the latest archives' malformed lines as raw text."""
        return (
            self.lines.read()
            .filter(col("table") == _QUARANTINE)
            .select(*_LINEAGE_SCHEMA.names, "line")
        )

    def read(self) -> DataFrame:
        """Return row, malformed line and entity counts and an amount checksum per latest archive."""
        counts = (
            union_by_name(self.holders.read(), self.lines.read())
            .groupBy("source_path")
            .agg(
                count_if(col("table") == _ROWS).alias("row_count"),
                count_if(col("table") == _QUARANTINE).alias("malformed_lines"),
                count_distinct("entity_id").alias("entities"),
                money_sum("amount").alias("amount_checksum"),
            )
        )
        path = col("source_path")
        folder_cols = [
            parent_folder(path).alias("folder"),
            folder_year(path).alias("fiscal_year"),
        ]
        return counts.select(*folder_cols, *counts.columns)

    def _winners(self, valid_archives: DataFrame) -> DataFrame:
        """Return the latest incoming archive per folder, unless the stored archive is newer."""
        folder = parent_folder(col("source_path"))
        incoming = valid_archives.withColumns({"folder": folder, "is_new": lit(True)})
        return (
            union_by_name(self.holders.read_keys(incoming), incoming)
            .groupBy("folder")
            .agg(F.max(struct("modified_at", "source_path", "is_new")).alias("newest"))
            .filter("newest.is_new")
            .select("folder", "newest.modified_at", "newest.source_path")
        )
