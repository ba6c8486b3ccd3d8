"""Validation of intake rows as statements that are accepted or rejected atomically.

A statement consists of the rows sharing a ``batch_id`` and ``target``. Statements apply in
ascending ``batch_id`` order, and each sees the stored rows and those *accepted* in earlier batches:
it may reference them by their new ids and must not duplicate their unique keys. A rejected batch
reserves no keys, so it can be corrected and resubmitted. Tables are processed by dependency tier,
parents before children.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import rule_name
from tillbook.intake.payloads import dispatch_by_target, payload_value, has_target
from tillbook.intake.validation import (
    LINEAGE_COLUMNS,
    find_missing_references,
    find_value_violations,
)
from tillbook.operators.claims import find_rejected_turns
from tillbook.operators.constraints import Tables, find_duplicate_rows
from tillbook.operators.gates import UNBOUNDED, conditional_running_sums
from tillbook.operators.groups import join_aggregate, filter_by_batch_keys, union_all
from tillbook.operators.ordered import RowNumber, RunningSum, ordered_groups
from tillbook.schema import CATEGORIES, INTAKE_TARGETS, DEPENDENCY_TIERS, Table
from tillbook.sources.scratch import materialize

STATEMENT_KEY = ["batch_id", "target"]

_UNIQUE_VALUE_KEY = ["target", "key"]
_TABLES_WITH_UNIQUE_KEY = [table for table in INTAKE_TARGETS if table.unique]


def evaluate_statements(
    parsed_rows: DataFrame, tables: Tables, closed_statements: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the violations (``LINEAGE_COLUMNS``, ``rule``) and the accepted rows with new ids.

    Rows of ``closed_statements``, which were already evaluated, violate ``late:batch_id``.
    """
    incoming_keys = materialize(_incoming_unique_keys(parsed_rows))
    missing_refs = materialize(find_missing_references(parsed_rows, tables))
    independent_violations = materialize(
        _find_independent_violations(
            parsed_rows, incoming_keys, tables, closed_statements
        )
    )
    stored_ids = union_all(
        tables[table.name].select(F.lit(table.name).alias("target"), "id")
        for table in INTAKE_TARGETS
    )
    max_ids = dict(stored_ids.groupBy("target").max("id").collect())

    accepted = None
    for tier in DEPENDENCY_TIERS:
        candidates = _exclude_statements(
            parsed_rows.filter(has_target(*tier)).drop("payload"),
            independent_violations,
        )
        if CATEGORIES in tier:
            unresolved = _find_category_forward_references(
                candidates, missing_refs, max_ids.get(CATEGORIES.name, 0)
            )
        else:
            unresolved = _find_unresolved_references(missing_refs, accepted)
        invalid_statements = independent_violations.select(*STATEMENT_KEY).union(
            unresolved.select(*STATEMENT_KEY)
        )
        eligible_keys = _exclude_statements(
            incoming_keys.filter(has_target(*tier)), invalid_statements
        )
        conflicting_statements = find_rejected_turns(
            eligible_keys.selectExpr("target AS scope", "batch_id AS turn", "key")
        )
        rejected = unresolved.select(*STATEMENT_KEY).union(
            conflicting_statements.select("turn", "scope")
        )
        tier_accepted = _with_new_ids(
            _exclude_statements(candidates, rejected), max_ids, parsed_rows
        )
        accepted = (
            tier_accepted if accepted is None else accepted.unionByName(tier_accepted)
        )

    accepted_keys = incoming_keys.join(accepted, "seq", "left_semi").selectExpr(
        *_UNIQUE_VALUE_KEY, "batch_id AS holder"
    )
    key_conflicts = incoming_keys.join(accepted_keys, _UNIQUE_VALUE_KEY).filter(
        "holder < batch_id"
    )
    violation_dfs = (
        df.select(*LINEAGE_COLUMNS, "rule")
        for df in (key_conflicts, _find_unresolved_references(missing_refs, accepted))
    )
    return (
        independent_violations.unionByName(materialize(union_all(violation_dfs))),
        accepted,
    )


def summarize_statements(
    parsed_rows: DataFrame, violations: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return each statement's row count, invalid row count, acceptance flag and first new id."""
    row_counts = parsed_rows.groupBy(*STATEMENT_KEY).agg(
        F.count("*").alias("row_count")
    )
    invalid_counts = violations.groupBy(*STATEMENT_KEY).agg(
        F.count_distinct("seq").alias("bad_rows")
    )
    first_ids = accepted.groupBy(*STATEMENT_KEY).agg(F.min("id").alias("first_id"))
    return (
        row_counts.join(invalid_counts, STATEMENT_KEY, "left")
        .join(first_ids, STATEMENT_KEY, "left")
        .select(
            *STATEMENT_KEY,
            "row_count",
            F.zeroifnull("bad_rows").alias("bad_rows"),
            F.col("bad_rows").isNull().alias("accepted"),
            "first_id",
        )
    )


def _find_independent_violations(
    parsed_rows: DataFrame,
    incoming_keys: DataFrame,
    tables: Tables,
    closed_statements: DataFrame | None,
) -> DataFrame:
    """Find violations that don't depend on whether other statements are accepted."""
    stored_keys = union_all(
        _stored_unique_keys(table, tables[table.name])
        for table in _TABLES_WITH_UNIQUE_KEY
    )
    conflicting_keys = filter_by_batch_keys(
        stored_keys, incoming_keys, _UNIQUE_VALUE_KEY
    ).distinct()
    violation_dfs = [
        find_value_violations(parsed_rows),
        join_aggregate(incoming_keys, conflicting_keys, _UNIQUE_VALUE_KEY, "left_semi"),
        find_duplicate_rows(
            incoming_keys, ["batch_id", *_UNIQUE_VALUE_KEY], row_id="seq"
        ),
    ]
    if closed_statements is not None:
        late_rows = parsed_rows.join(closed_statements, STATEMENT_KEY, "left_semi")
        violation_dfs.append(
            late_rows.withColumn("rule", F.lit(rule_name("late", "batch_id")))
        )
    return union_all(df.select(*LINEAGE_COLUMNS, "rule") for df in violation_dfs)


def _with_new_ids(
    df: DataFrame, max_ids: dict[str, int], parsed_rows: DataFrame
) -> DataFrame:
    ordered = ordered_groups(
        df, "target", ["batch_id", "seq"], computed_from=parsed_rows
    )
    new_id = F.col("id") + dispatch_by_target(
        lambda table: F.lit(max_ids.get(table.name, 0))
    )
    return materialize(ordered.add(id=RowNumber()).rows.withColumn("id", new_id))


def _find_unresolved_references(
    missing_refs: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Find references that don't resolve to a row accepted with a lower ``batch_id``."""
    new_parents = accepted.selectExpr(
        "target AS parent", "id", "batch_id AS created_in"
    )
    joined = missing_refs.join(new_parents, ["parent", "id"], "left")
    return joined.filter("created_in IS NULL OR created_in >= batch_id")


def _find_category_forward_references(
    candidates: DataFrame, missing_refs: DataFrame, max_id: int
) -> DataFrame:
    """Find category statements whose parent doesn't exist yet when they are applied.

    Referencing the n-th new category requires n previously accepted rows. A running sum identifies
    statements that fail even if all earlier ones are accepted. Each rejection leaves fewer rows for
    later statements, so only if there are such failures are the statements that reference a new
    parent checked for cascading rejections.
    """
    parent_ordinal = F.when(F.col("id") > max_id, F.try_subtract("id", F.lit(max_id)))
    required_count = F.max(F.coalesce(parent_ordinal, F.lit(2**63 - 1))).alias("needed")
    requirements = (
        missing_refs.filter(has_target(CATEGORIES))
        .groupBy(*STATEMENT_KEY)
        .agg(required_count)
    )
    row_counts = (
        candidates.filter(has_target(CATEGORIES))
        .groupBy(*STATEMENT_KEY)
        .agg(F.count("*").alias("size"))
    )
    running_counts = ordered_groups(materialize(row_counts), None, ["batch_id"]).add(
        end=RunningSum("size")
    )
    dependent = materialize(
        running_counts.rows.join(requirements, STATEMENT_KEY).withColumn(
            "spare", F.expr("end - size - needed")
        )
    )
    if (
        dependent.filter("spare >= 0").isEmpty()
        or dependent.filter("spare < 0").isEmpty()
    ):
        return dependent.filter("spare < 0")
    rejection_deltas = dependent.select(
        F.lit(0).cast("long").alias("account"),
        F.lit(0).cast("long").alias("opening"),
        F.col("batch_id").alias("seq"),
        F.col("size").alias("change"),
        F.greatest(F.col("spare") + 1, F.lit(0)).alias("low"),
        F.lit(UNBOUNDED).alias("high"),
    )
    rejected = (
        conditional_running_sums(materialize(rejection_deltas))
        .filter("after > before")
        .selectExpr("seq AS batch_id")
    )
    return materialize(rejected.withColumn("target", F.lit(CATEGORIES.name)))


def _exclude_statements(df: DataFrame, excluded: DataFrame) -> DataFrame:
    return join_aggregate(
        df, excluded.select(*STATEMENT_KEY).distinct(), STATEMENT_KEY, "left_anti"
    )


def _incoming_unique_keys(parsed_rows: DataFrame) -> DataFrame:
    def build_key(table: Table) -> Column:
        return _serialize_key(
            [payload_value(table.field(column)) for column in table.unique.columns]
        )

    def build_rule_name(table: Table) -> Column:
        return F.lit(rule_name("unique", table.unique.name))

    return parsed_rows.select(
        *LINEAGE_COLUMNS,
        dispatch_by_target(build_key, _TABLES_WITH_UNIQUE_KEY).alias("key"),
        dispatch_by_target(build_rule_name, _TABLES_WITH_UNIQUE_KEY).alias("rule"),
    ).filter(F.col("key").isNotNull())


def _stored_unique_keys(table: Table, df: DataFrame) -> DataFrame:
    key = _serialize_key([F.col(column) for column in table.unique.columns])
    return df.select(F.lit(table.name).alias("target"), key.alias("key"))


def _serialize_key(parts: list[Column]) -> Column:
    """Serialize a single string key or a composite numeric key as one string.

    The result is null if any part is null, since null keys never compare equal.
    """
    delimited = [token for part in parts for token in (F.lit(" "), part.cast("string"))]
    return F.concat(*delimited[1:])
