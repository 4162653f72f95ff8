"""Repair data entry errors that cause amounts to be split across groups or omitted from reports.

The *mode* of a column is its most frequent non-null value, with ties going to the smallest value.

* ``identity``: rows with an entity ID get the mode of their declaration's name, state and
  population.
* ``stage``: committed and paid stages that differ in ASCII case or leading or trailing spaces are
  normalised to the canonical spelling.
* ``account``: function labels get their name from the function lookup. Other coded labels get the
  most frequent label for their code across all years.

Each repair is computed from the original rows, and repairs are idempotent.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    translate,
    trim,
    when,
)

from outlay.functions.labels import SEPARATOR
from outlay.functions.logic import any_of, first_matching_condition
from outlay.lookup import Lookup
from outlay.operators.audits import DECLARATION_KEYS
from outlay.operators.classification import parse_coded_lines, build_function_lookup
from outlay.runtime import materialise, run_concurrently
from outlay.schema import COMMITTED_STAGE, FUNCTION, PAID_STAGE, RAW_LEDGER_SCHEMA

_IDENTITY_COLUMNS = ("institution", "state", "population")
_COLUMNS_BY_REPAIR = {
    "identity": _IDENTITY_COLUMNS,
    "stage": ("stage",),
    "account": ("account",),
}
_REPAIRABLE_COLUMNS = [name for names in _COLUMNS_BY_REPAIR.values() for name in names]


def _weighted_mode(name: str) -> Column:
    """Return an aggregate expression for the column's mode, weighted by ``count``."""
    return F.min(when(col(name).isNotNull(), struct(-col("count"), name)))[name]


def _build_identity_lookup(ledger: DataFrame) -> Lookup:
    """Build a lookup of identity column modes for declarations with conflicting values."""
    entity_rows = ledger.filter(col("entity_id").isNotNull())
    variant_counts = entity_rows.groupBy(*DECLARATION_KEYS, *_IDENTITY_COLUMNS).count()
    grouping_sets = [[*DECLARATION_KEYS, name] for name in _IDENTITY_COLUMNS]
    return Lookup(
        variant_counts.groupingSets(
            grouping_sets, *DECLARATION_KEYS, *_IDENTITY_COLUMNS
        )
        .agg(F.sum("count").alias("count"))
        .groupBy(*DECLARATION_KEYS)
        .agg(
            count("*").alias("values"),
            *(_weighted_mode(n).alias(f"new_{n}") for n in _IDENTITY_COLUMNS),
        )
        .filter(col("values") > len(_IDENTITY_COLUMNS))
    )


def _build_label_corrections(ledger: DataFrame, function_names: DataFrame) -> Lookup:
    """Build a lookup from each label that needs correcting to its ``new_account``."""
    label_counts = materialise(parse_coded_lines(ledger.groupBy("account").count()))
    label_modes = label_counts.groupBy("account_code").agg(
        _weighted_mode("account").alias("usual")
    )
    lookup_label = concat("function_code", lit(SEPARATOR), "listed_name")
    canonical_label = coalesce(
        when(col("account_level") == FUNCTION, lookup_label), "usual"
    )
    return Lookup(
        Lookup(label_modes)
        .attach(label_counts, ["account_code"])
        .join(build_function_lookup(function_names), "function_code", "left")
        .select("account", canonical_label.alias("new_account"))
        .filter(col("account") != col("new_account"))
    )


def _is_changed(name: str) -> Column:
    return ~col(name).eqNullSafe(col(f"new_{name}"))


def add_repair_columns(ledger: DataFrame, function_names: DataFrame) -> DataFrame:
    """Add a ``new_<column>`` with the repaired value for each repairable column.

    The lookups hold only declarations and labels that change, so the ledger is rarely shuffled.
    """
    raw_df = ledger.select(*RAW_LEDGER_SCHEMA.names)
    identity_lookup, label_lookup = run_concurrently(
        ledger.sparkSession,
        [
            lambda: _build_identity_lookup(raw_df),
            lambda: _build_label_corrections(raw_df, function_names),
        ],
    )
    normalised_stage = translate(trim("stage"), ascii_uppercase, ascii_lowercase)
    stage_conditions = {
        stage: normalised_stage == stage.lower()
        for stage in (COMMITTED_STAGE, PAID_STAGE)
    }
    return (
        label_lookup.attach(
            identity_lookup.attach(raw_df, DECLARATION_KEYS, "left"),
            ["account"],
            "left",
        )
        .withColumn("new_stage", first_matching_condition(stage_conditions))
        .withColumns(
            {
                f"new_{name}": coalesce(f"new_{name}", name)
                for name in _REPAIRABLE_COLUMNS
            }
        )
    )


def apply_repairs(repairs_df: DataFrame) -> DataFrame:
    """Convert :func:`add_repair_columns` output to a repaired raw ledger.

    An extra ``repairs`` column lists the repair types applied to each row.
    """
    applied_repairs = [
        when(any_of(map(_is_changed, names)), repair_type)
        for repair_type, names in _COLUMNS_BY_REPAIR.items()
    ]
    return (
        repairs_df.withColumn("repairs", concat_ws(",", *applied_repairs))
        .withColumns({name: col(f"new_{name}") for name in _REPAIRABLE_COLUMNS})
        .select(*RAW_LEDGER_SCHEMA.names, "repairs")
    )


def change_log(repairs_df: DataFrame) -> DataFrame:
    """Count changed rows by declaration, column, old value and new value.

    ``repairs_df`` is the output of :func:`add_repair_columns`.
    """

    def build_change_struct(name: str) -> Column:
        old, new = (col(col_name).cast("string") for col_name in (name, f"new_{name}"))
        fields = [
            lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        ]
        return when(_is_changed(name), struct(*fields))

    changes = repairs_df.filter(any_of(map(_is_changed, _REPAIRABLE_COLUMNS))).select(
        *DECLARATION_KEYS,
        inline(array_compact(array(*map(build_change_struct, _REPAIRABLE_COLUMNS)))),
    )
    return changes.groupBy(*changes.columns).agg(count("*").alias("row_count"))
