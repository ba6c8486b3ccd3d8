"""Load raw tables into a shop dataset, enforcing all declared constraints."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import rule_name
from tillbook.operators.constraints import (
    dataset_violations,
    intra_table_violations,
    foreign_key_violations,
    raise_on_violations,
    row_violations,
)
from tillbook.operators.groups import count_rows, first_per_group, union_all
from tillbook.operators.mutation import update_where
from tillbook.operators.ordered import number_rows
from tillbook.schema import CUSTOMERS, STORED_TABLES, DEPENDENCY_TIERS, Table
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.footers import read_distinct_schemas
from tillbook.sources.scratch import materialize


class SchemaMismatchError(ValueError):
    """Raised when a table's files lack a declared column or store it with a different type."""


def load_shop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all nine tables atomically and return a load summary for each.

    Invalid rows go to ``<table>_quarantine`` with their ``broken_rules``. Parents are loaded first,
    so quarantining a customer cascades to its orders and their lines. An invalid *optional* foreign
    key is set to null instead, and logged in ``<table>_cleared_links``.
    """
    source = Dataset.open(spark, data_dir)
    run_concurrently(spark, partial(require_declared_schema, source), STORED_TABLES)
    draft = source.draft(output_dir)
    for tier in DEPENDENCY_TIERS:
        run_concurrently(spark, partial(_load_table, source, draft), tier)
    return _build_load_summary(source, draft.publish())


def require_declared_schema(source: Dataset, table: Table) -> None:
    """Raise ``SchemaMismatchError`` if the table's files don't match its declared schema.

    Without this check, a missing column would silently be read as nulls.
    """
    folders = source.tables[table.name].folders
    for path, schema in read_distinct_schemas(source.spark, folders) if folders else ():
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        mismatches = [
            f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.type.simpleString()}"
            for field in table.fields
            if dtypes.get(field.name) != field.type.simpleString()
            and f"/{field.name}=" not in path
        ]
        if mismatches:
            raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")


def reload_tables(
    shop: Dataset, tables: Mapping[str, DataFrame], output_dir: str | None
) -> Dataset:
    """Replace ``tables``, truncate their other dependents, and publish one validated version."""
    draft = shop.draft(output_dir)
    draft.replace_all(tables)
    affected = set(tables)
    for table in STORED_TABLES:
        if table.name not in tables and affected & {
            fk.references for fk in table.foreign_keys
        }:
            draft.clear(table.name, table.schema)
            affected.add(table.name)
    reloaded = [table for table in STORED_TABLES if table.name in tables]
    raise_on_violations(dataset_violations(draft, reloaded), "the reload")
    return draft.publish()


def restart_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the oldest account per email, renumber from 1, and truncate dependent tables.

    Invalid accounts are dropped first. Returns the resulting row count of every table.
    """
    shop = Dataset.open(spark, data_dir)
    customers = shop["customers"]
    sort_keys = ["registered_at", "id"]
    valid = _drop_invalid_rows(customers, row_violations(CUSTOMERS, customers))
    deduplicated = first_per_group(valid, ["email"], sort_keys)
    accounts = number_rows(deduplicated, sort_keys, computed_from=customers)
    reloaded = reload_tables(shop, {"customers": accounts}, output_dir)
    return count_rows({table.name: reloaded[table.name] for table in STORED_TABLES})


def _load_table(source: Dataset, draft: Draft, table: Table) -> None:
    df = source[table.name]
    invalid_rows = materialize(_find_invalid_rows(table, df, draft))
    optional_fk_rules = {
        fk.name: rule_name("reference", fk.name)
        for fk in table.foreign_keys
        if not fk.required
    }
    is_repairable = F.forall(
        "broken_rules", lambda rule: rule.isin(*optional_fk_rules.values())
    )
    rejected = invalid_rows.filter(~is_repairable)
    repairable = invalid_rows.filter(is_repairable)

    loaded = _drop_invalid_rows(df, rejected)
    outputs = {
        f"{table.name}_quarantine": df.join(rejected, _row_id_join_condition()).drop(
            "row_id"
        )
    }
    if optional_fk_rules:
        outputs[f"{table.name}_cleared_links"] = repairable
        loaded = loaded.join(repairable, _row_id_join_condition(), "left")
        for fk, rule in optional_fk_rules.items():
            is_orphaned = F.array_contains("broken_rules", rule)
            loaded = update_where(loaded, is_orphaned, **{fk: F.lit(None)})
    draft.replace_all(outputs | {table.name: loaded})


def _find_invalid_rows(table: Table, df: DataFrame, loaded: Dataset) -> DataFrame:
    """Return ``row_id`` and ``broken_rules``. Foreign keys must reference rows being loaded."""
    table_violations = intra_table_violations(table, df)
    violations = [table_violations]
    for fk in table.foreign_keys:
        parent = (
            _drop_invalid_rows(df, table_violations)
            if fk.references == table.name
            else loaded[fk.references]
        )
        violations.append(foreign_key_violations(df, fk, parent))
    broken_rules = F.sort_array(F.collect_set("rule")).alias("broken_rules")
    return union_all(violations).groupBy("row_id").agg(broken_rules)


def _row_id_join_condition() -> Column:
    """Return a null-safe join condition, so rows with a null id still match their violations."""
    return F.col("id").eqNullSafe(F.col("row_id"))


def _drop_invalid_rows(df: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    return df.join(invalid_rows, _row_id_join_condition(), "left_anti")


def _build_load_summary(source: Dataset, loaded: Dataset) -> DataFrame:
    def get_row_counts(dataset: Dataset, suffix: str, column: str) -> DataFrame:
        names = [
            table.name for table in STORED_TABLES if table.name + suffix in dataset
        ]
        return count_rows({name: dataset[name + suffix] for name in names}, name=column)

    metrics = [
        get_row_counts(source, "", "rows_read"),
        get_row_counts(loaded, "", "rows_loaded"),
        get_row_counts(loaded, "_quarantine", "rows_quarantined"),
        get_row_counts(loaded, "_cleared_links", "links_cleared"),
    ]
    return reduce(
        lambda left, right: left.join(right, "table_name", "left"), metrics
    ).fillna(0)
