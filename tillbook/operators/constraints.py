"""Constraint validation for typed tables.

Violations are rows of ``(row_id, rule)``. Each check reads only the columns it needs, so validating
a wide table shuffles only key columns.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.bitsets import count_distinct_in_bucket, bitmap_bucket
from tillbook.functions.rules import (
    violates_any_rule,
    true_condition_names,
    row_rules,
    rule_name,
)
from tillbook.operators.groups import join_aggregate, union_all
from tillbook.operators.skew import salted_join
from tillbook.schema import Field, Table, UniqueKey
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset
from tillbook.sources.scratch import materialize

Tables = Dataset | Mapping[str, DataFrame]


class ConstraintViolation(ValueError):
    """Raised when a change would violate a declared constraint."""


def row_violations(table: Table, df: DataFrame) -> DataFrame:
    """Find violations of the required, length, range and domain rules in a single scan."""
    return _to_violations(
        df.filter(violates_any_rule(table)),
        F.explode(true_condition_names(row_rules(table))),
    )


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], row_id: str = "id"
) -> DataFrame:
    """Return rows sharing non-null values in ``columns``, adding ``first_id`` and ``copies``."""
    duplicate_keys = (
        df.groupBy(*columns)
        .agg(F.min(row_id).alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return join_aggregate(df, duplicate_keys, columns)


def unique_violations(key: UniqueKey, df: DataFrame) -> DataFrame:
    """Return a violation for every row with a duplicate key, except the lowest id per key."""
    duplicates = find_duplicate_rows(df, key.columns).filter(
        F.col("id") > F.col("first_id")
    )
    return _to_violations(duplicates, F.lit(rule_name("unique", key.name)))


def intra_table_violations(table: Table, df: DataFrame) -> DataFrame:
    """Find violations of single-table constraints. A duplicate id invalidates all its rows."""
    violations = [row_violations(table, df)]
    if _has_duplicate_ids(df):
        duplicate_ids = df.groupBy("id").count().filter(F.col("count") > 1)
        violations.append(
            _to_violations(duplicate_ids, F.lit(rule_name("unique", "id")))
        )
    if table.unique:
        violations.append(unique_violations(table.unique, df))
    return union_all(violations)


def missing_parent_keys(
    df: DataFrame, foreign_key: Field, parent: DataFrame
) -> DataFrame:
    """Return the distinct non-null foreign key values with no matching id in ``parent``."""
    referenced_keys = (
        df.select(foreign_key.name).filter(F.isnotnull(foreign_key.name)).distinct()
    )
    return referenced_keys.join(
        _parent_ids(parent, foreign_key), foreign_key.name, "left_anti"
    )


def find_orphan_rows(df: DataFrame, foreign_key: Field, parent: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key has no matching id in ``parent``.

    When parents have many child rows each, only the distinct keys are looked up. The missing keys
    are materialized so Spark knows their size and can avoid shuffling the child rows. Most orders
    have too few child rows to benefit, so those are joined directly, with hot order keys salted.
    """
    if foreign_key.references == "sales_orders":
        non_null_df = df.filter(F.isnotnull(foreign_key.name))
        return salted_join(
            non_null_df,
            _parent_ids(parent, foreign_key),
            foreign_key.name,
            "id",
            "left_anti",
        )
    return df.join(
        materialize(missing_parent_keys(df, foreign_key, parent)),
        foreign_key.name,
        "left_semi",
    )


def foreign_key_violations(
    df: DataFrame, foreign_key: Field, parent: DataFrame
) -> DataFrame:
    """Return a violation for each row found by ``find_orphan_rows``."""
    return _to_violations(
        find_orphan_rows(df, foreign_key, parent),
        F.lit(rule_name("reference", foreign_key.name)),
    )


def table_violations(table: Table, df: DataFrame, parents: Tables) -> DataFrame:
    """Return all violations of the constraints declared on ``table``."""
    fk_violations = [
        foreign_key_violations(df, fk, parents[fk.references])
        for fk in table.foreign_keys
    ]
    return union_all([intra_table_violations(table, df), *fk_violations])


def dataset_violations(dataset: Dataset, tables: Iterable[Table]) -> DataFrame:
    """Return ``(table_name, row_id, rule)`` for every violation in the given tables."""

    def validate_table(table: Table) -> DataFrame:
        violations = table_violations(table, dataset[table.name], dataset)
        return violations.select(F.lit(table.name).alias("table_name"), "*")

    return union_all(run_concurrently(dataset.spark, validate_table, tables))


def raise_on_violations(violations: DataFrame, operation: str) -> None:
    """Raise ``ConstraintViolation`` with a count per rule if there are any violations."""
    counts = violations.groupBy(violations.drop("row_id").columns).count().collect()
    if counts:
        details = sorted(f"{' '.join(rule)} ({count} rows)" for *rule, count in counts)
        raise ConstraintViolation(f"{operation} would break {', '.join(details)}")


def raise_or_warn(message: str, strict: bool) -> None:
    """Raise ``ConstraintViolation`` if ``strict``; otherwise warn so findings can be returned."""
    if strict:
        raise ConstraintViolation(message)
    logging.getLogger("tillbook").warning(message)


def _parent_ids(parent: DataFrame, foreign_key: Field) -> DataFrame:
    return parent.select(F.col("id").alias(foreign_key.name))


def _has_duplicate_ids(df: DataFrame) -> bool:
    """Check for duplicate ids. They are rare, and bitmaps are much cheaper than grouping by id."""
    duplicate_count = (F.count("id") - count_distinct_in_bucket("id")).alias("surplus")
    return (
        not df.groupBy(bitmap_bucket("id"))
        .agg(duplicate_count)
        .filter(F.col("surplus") > 0)
        .isEmpty()
    )


def _to_violations(df: DataFrame, rule: Column) -> DataFrame:
    return df.select(F.col("id").alias("row_id"), rule.alias("rule"))
