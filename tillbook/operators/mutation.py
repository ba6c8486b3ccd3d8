"""Inserts and updates on immutable tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import default_value, rule_name
from tillbook.operators.constraints import (
    foreign_key_violations,
    raise_on_violations,
    row_violations,
    unique_violations,
)
from tillbook.operators.groups import first_per_group, union_all
from tillbook.operators.ledger import (
    is_valid_stock,
    move_stock,
    opening_stock,
    with_stock_after,
)
from tillbook.operators.lookup import join_lookup
from tillbook.operators.ordered import number_rows
from tillbook.operators.screening import materialize_matches
from tillbook.schema import STOCK_MOVEMENTS, Table
from tillbook.sources.dataset import Draft
from tillbook.sources.partitions import lookup_rows, rewrite_partitions
from tillbook.sources.scratch import materialize


def update_where(
    rows: DataFrame, condition: Column, **assignments: Column
) -> DataFrame:
    """Update columns on the rows that match ``condition``.

    All expressions are evaluated against the original values. Column types are preserved, and a
    value that doesn't fit its type raises an error regardless of ANSI mode.
    """
    updated_cols = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return rows.withColumns(updated_cols).to(rows.schema.toNullable())


def update_from(
    rows: DataFrame, source: DataFrame, key: str, **assignments: Column
) -> DataFrame:
    """Update columns from a ``source`` with one row per ``key``. Unmatched rows are unchanged."""
    joined = rows.join(source.withColumn("_matched", F.lit(True)), key, "left")
    return update_where(joined, F.col("_matched"), **assignments).select(*rows.columns)


def update_rows(
    draft: Draft, table_name: str, source: DataFrame, **assignments: Column
) -> DataFrame:
    """Apply ``update_from`` to a stored table by ``id`` and return the rows that changed.

    If the table is partitioned by id, only partitions matching ``source`` are read, and only those
    containing a changed row are rewritten.
    """
    source = materialize(source)
    matched = lookup_rows(draft, table_name, source, ["id"])
    row_struct = F.struct(*matched.columns)
    updated = update_from(
        matched.withColumn("_before", row_struct), source, "id", **assignments
    )
    changed = materialize(
        updated.filter(F.col("_before") != row_struct).drop("_before")
    )

    def upsert_changed_rows(rows: DataFrame) -> DataFrame:
        return changed.unionByName(rows.join(changed, "id", "left_anti"))

    rewrite_partitions(draft, table_name, changed, upsert_changed_rows)
    return changed


def with_defaults(rows: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add missing columns with their default values. Explicit nulls are preserved."""
    missing_fields = [
        field for field in table.value_fields if field.name not in rows.columns
    ]
    return rows.withColumns(
        {field.name: default_value(field, F.lit(now)) for field in missing_fields}
    )


def get_max_id(rows: DataFrame) -> int:
    """Return the maximum id, after which new rows are numbered, or 0 for an empty table."""
    return rows.agg(F.max("id")).first()[0] or 0


def id_high_water_mark(draft: Draft, table_name: str) -> int:
    """Return a table's maximum id, recording it so that later Parquet scans can skip lower ids."""
    note_key = f"last_id_of_{table_name}"
    rows = draft[table_name]
    max_id = None
    if note_key in draft.notes:
        [max_id] = (
            rows.filter(F.col("id") >= draft.notes[note_key]).agg(F.max("id")).first()
        )
    draft.notes[note_key] = get_max_id(rows) if max_id is None else max_id
    return draft.notes[note_key]


def insert_rows(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    order: Sequence[str],
    now: datetime | None = None,
) -> DataFrame:
    """Append ``rows`` with defaults and new ids assigned in ``order``; return the inserted rows.

    If any row violates a constraint, ``ConstraintViolation`` is raised and nothing is appended.
    Ledger rows also update product stock, which must stay in range after every movement. Existing
    and parent rows are shuffled only if the new rows may conflict with or reference them.
    """
    existing = draft[table.name]
    filled = materialize(with_defaults(rows, table, now or datetime.now(UTC)))
    numbered = number_rows(filled, order, after=id_high_water_mark(draft, table.name))
    new_rows = materialize(numbered.select(*table.columns).to(table.schema))

    violations = [row_violations(table, new_rows)]
    for fk in table.foreign_keys:
        referenced_ids = materialize(
            new_rows.select(F.col(fk.name).alias("id")).distinct()
        )
        parent_ids = materialize_matches(
            draft[fk.references].select("id"), referenced_ids, ["id"]
        )
        if fk.references == table.name:
            parent_ids = parent_ids.union(new_rows.select("id"))
        violations.append(foreign_key_violations(new_rows, fk, parent_ids))
    if table.unique:
        candidates = _find_existing_rows(existing, table, new_rows).union(
            new_rows.select("id", *table.unique.columns)
        )
        violations.append(
            unique_violations(table.unique, candidates).join(
                _row_ids(new_rows), "row_id"
            )
        )
    if table is STOCK_MOVEMENTS:
        violations.append(_stock_violations(draft, new_rows))
    raise_on_violations(union_all(violations), f"inserting into {table.name}")
    if table is STOCK_MOVEMENTS:
        move_stock(draft, new_rows)
    return draft.append(table.name, new_rows)


def insert_missing_rows(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    order: Sequence[str],
    now: datetime | None = None,
) -> DataFrame:
    """Insert the first of the materialized ``rows`` for each unique key not yet in the table.

    Equivalent to ``ON CONFLICT DO NOTHING``. Returns each key with its row's ``id`` (the lowest if
    there are duplicates) and an ``is_new`` flag.
    """
    key = list(table.unique.columns)
    deduplicated = materialize(first_per_group(rows, key, order))
    existing = _find_existing_rows(draft[table.name], table, deduplicated)
    inserted = insert_rows(
        draft, table, deduplicated.join(existing, key, "left_anti"), order, now
    )
    existing_keys = existing.select(*key, "id", F.lit(False).alias("is_new"))
    return existing_keys.union(inserted.select(*key, "id", F.lit(True)))


def _find_existing_rows(
    existing: DataFrame, table: Table, new_rows: DataFrame
) -> DataFrame:
    """Return the lowest existing ``id`` for each unique key that also appears in ``new_rows``."""
    key = table.unique.columns
    new_keys = new_rows.select(
        *(F.col(name).cast(table.field(name).type) for name in key)
    )
    matches = materialize_matches(existing.select("id", *key), new_keys, key)
    return matches.groupBy(*key).agg(F.min("id").alias("id")).select("id", *key)


def _stock_violations(draft: Draft, movements: DataFrame) -> DataFrame:
    with_opening = materialize(
        join_lookup(movements, opening_stock(draft), "product_id", "id")
    )
    out_of_range = with_stock_after(with_opening, "id").filter(
        ~is_valid_stock("stock_after")
    )
    return _row_ids(out_of_range).withColumn("rule", F.lit(rule_name("range", "stock")))


def _row_ids(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("id").alias("row_id"))
