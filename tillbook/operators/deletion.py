"""Row deletion with the declared ``ON DELETE`` actions: restrict, cascade and set null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import true_condition_names, rule_name
from tillbook.operators.constraints import Tables, raise_on_violations
from tillbook.operators.groups import union_all
from tillbook.operators.mutation import update_from
from tillbook.schema import OnDelete, Table, get_referencing_fields
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class DeleteResult:
    """The result of a delete operation.

    ``requests`` has the ``id`` of each targeted row, a ``deleted`` flag, and one column per
    restricting table with its count of referencing rows. ``effects`` has ``table_name``,
    ``row_id``, ``deleted_id`` and ``action`` for each row that was deleted or had a foreign key set
    to null. ``tables`` holds the affected tables after the delete.
    """

    requests: DataFrame
    effects: DataFrame
    tables: dict[str, DataFrame]


def delete_rows(
    dataset: Tables, table: Table, condition: Column, skip_protected: bool = False
) -> DeleteResult:
    """Delete the rows of ``table`` that match ``condition`` and apply ``ON DELETE`` actions.

    If a row is referenced by a restricting foreign key, the whole delete fails with
    ``ConstraintViolation``; with ``skip_protected``, that row is skipped instead. Cascades are only
    one level deep, because no cascade target is itself referenced.
    """
    requests = _evaluate_delete_requests(dataset, table, condition)
    if not skip_protected:
        violations = requests.select(
            F.col("id").alias("row_id"), F.explode("protected_by")
        )
        raise_on_violations(violations, f"deleting from {table.name}")
    ids_to_delete = requests.filter("deleted").select("id")

    updated_tables = {
        table.name: dataset[table.name].join(ids_to_delete, "id", "left_anti")
    }
    effects = [_to_delete_effects(table, ids_to_delete, "id", "deleted")]
    for child, fk in get_referencing_fields(table):
        if fk.on_delete is OnDelete.RESTRICT:
            continue
        child_df = updated_tables.get(child.name, dataset[child.name])
        deleted_keys = ids_to_delete.toDF(fk.name)
        if fk.on_delete is OnDelete.CASCADE:
            action = "deleted"
            updated_tables[child.name] = child_df.join(
                deleted_keys, fk.name, "left_anti"
            ).select(*child_df.columns)
        else:
            action = "unlinked"
            updated_tables[child.name] = update_from(
                child_df, deleted_keys, fk.name, **{fk.name: F.lit(None)}
            )
        effects.append(
            _to_delete_effects(
                child,
                child_df.join(deleted_keys, fk.name, "left_semi"),
                fk.name,
                action,
            )
        )
    return DeleteResult(
        requests.drop("protected_by"), union_all(effects), updated_tables
    )


def _evaluate_delete_requests(
    dataset: Tables, table: Table, condition: Column
) -> DataFrame:
    requests = dataset[table.name].filter(condition).select("id")
    restrict_conditions = {}
    for child, fk in get_referencing_fields(table):
        if fk.on_delete is OnDelete.RESTRICT:
            reference_counts = (
                dataset[child.name].groupBy(fk.name).count().toDF("id", child.name)
            )
            requests = requests.join(reference_counts, "id", "left").fillna(
                0, child.name
            )
            restrict_conditions[rule_name("restrict", child.name)] = (
                F.col(child.name) > 0
            )
    return materialize(
        requests.withColumn(
            "protected_by", true_condition_names(restrict_conditions)
        ).withColumn("deleted", F.size("protected_by") == 0)
    )


def _to_delete_effects(
    table: Table, df: DataFrame, deleted_id_col: str, action: str
) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col("id").alias("row_id"),
        F.col(deleted_id_col).alias("deleted_id"),
        F.lit(action).alias("action"),
    )
