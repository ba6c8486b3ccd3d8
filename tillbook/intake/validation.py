"""Validation of intake rows against all row-level rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import parse_value
from tillbook.functions.rules import rule_name
from tillbook.intake import payloads, values
from tillbook.operators.constraints import Tables
from tillbook.operators.groups import join_aggregate, filter_by_batch_keys, union_all
from tillbook.schema import ID, INTAKE_TARGETS, Table
from tillbook.sources.scratch import materialize

# Rule types that a row can violate, most basic first.
RULE_KINDS = ("malformed", "required", "type", "range", "domain", "reference")

# Columns that trace a violation back to its source row.
LINEAGE_COLUMNS = ("seq", "batch_id", "target")


def parse_intake_rows(intake: DataFrame) -> DataFrame:
    """Parse and materialize deduplicated intake rows, sorted by target to enable data skipping."""
    return materialize(payloads.parse_payloads(intake.sortWithinPartitions("target")))


def find_row_violations(parsed_rows: DataFrame, tables: Tables) -> DataFrame:
    """Return ``LINEAGE_COLUMNS`` and ``rule`` for every value or foreign key violation."""
    return find_value_violations(parsed_rows).union(
        find_missing_references(parsed_rows, tables).select(*LINEAGE_COLUMNS, "rule")
    )


def find_value_violations(parsed_rows: DataFrame) -> DataFrame:
    """Return ``LINEAGE_COLUMNS`` and ``rule`` for violations that don't depend on stored data."""
    malformed_rule = F.lit(rule_name("malformed", "payload"))
    violation_dfs = [
        parsed_rows.filter(payloads.is_malformed()).withColumn("rule", malformed_rule),
        _find_invalid_values(parsed_rows),
        _find_range_violations(parsed_rows),
    ]
    return union_all(df.select(*LINEAGE_COLUMNS, "rule") for df in violation_dfs)


def find_missing_references(parsed_rows: DataFrame, tables: Tables) -> DataFrame:
    """Find foreign keys with no stored parent row.

    The result includes ``LINEAGE_COLUMNS``, ``rule``, ``parent`` and ``id``.
    """
    parent_names = sorted(
        {fk.references for table in INTAKE_TARGETS for fk in table.foreign_keys}
    )
    stored_ids = union_all(
        tables[name].select(F.lit(name).alias("parent"), "id") for name in parent_names
    )
    raw_refs = values.explode_payload_values(
        parsed_rows, lambda field: field.references
    )
    parsed_refs = values.filter_violations(
        raw_refs, "id", parse_value(F.col("text"), ID)
    )
    referenced_ids = materialize(
        parsed_refs.select(*LINEAGE_COLUMNS, "column_name", "parent", "id")
    )
    matched_ids = filter_by_batch_keys(stored_ids, referenced_ids, ["parent", "id"])
    missing_refs = join_aggregate(
        referenced_ids, matched_ids, ["parent", "id"], "left_anti"
    )
    return missing_refs.withColumn("rule", _column_rule_name("reference"))


def select_target_rows(
    table: Table, parsed_rows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the rows for ``table``: ``extra_columns``, then its typed columns with defaults."""
    return parsed_rows.filter(payloads.has_target(table)).select(
        *extra_columns, *payloads.typed_columns(table)
    )


def _find_invalid_values(parsed_rows: DataFrame) -> DataFrame:
    rule = (
        F.when(values.required_violation().isNotNull(), _column_rule_name("required"))
        .when(values.type_violation().isNotNull(), _column_rule_name("type"))
        .when(values.is_outside_domain(), _column_rule_name("domain"))
    )
    return values.filter_violations(
        values.explode_payload_values(parsed_rows), "rule", rule
    )


def _find_range_violations(parsed_rows: DataFrame) -> DataFrame:
    """Find values outside their declared bounds.

    Kept separate from ``_find_invalid_values``, whose generated method would otherwise be too large
    to JIT-compile.
    """
    rule = F.when(values.is_out_of_range(), _column_rule_name("range"))
    return values.filter_violations(
        values.explode_payload_values(parsed_rows, values.is_bounded), "rule", rule
    )


def _column_rule_name(kind: str) -> Column:
    return F.concat(F.lit(rule_name(kind, "")), "column_name")
