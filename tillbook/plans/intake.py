"""Ingest raw intake rows into the shop's tables, by batch append or insert-if-absent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import violates_any_rule
from tillbook.intake.payloads import has_target, parse_payloads
from tillbook.intake.statements import (
    STATEMENT_KEY,
    evaluate_statements,
    summarize_statements,
)
from tillbook.intake.validation import select_target_rows, parse_intake_rows
from tillbook.operators.groups import join_aggregate
from tillbook.operators.lookup import join_lookup
from tillbook.operators.mutation import insert_missing_rows
from tillbook.schema import CUSTOMERS, INTAKE_ROWS, INTAKE_TARGETS, Table
from tillbook.sources.dataset import Dataset
from tillbook.sources.scratch import materialize

STATEMENTS_TABLE = "intake_statements"
PROCESSED_ROWS_TABLE = "intake_decided_rows"
REJECTED_ROWS_TABLE = "intake_rejected"


def append_intake_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rows of valid statements with defaults and new ids, and return statement outcomes.

    Rows of a rejected statement are written to ``intake_rejected`` with the rules each violated.
    Outcomes are stored in ``intake_statements``, and a rerun skips rows already processed. A row
    that arrives after its statement was processed is rejected as ``late:batch_id``.
    """
    shop = Dataset.open(spark, data_dir)
    parsed = parse_intake_rows(get_pending_intake(shop))
    violations, accepted = evaluate_statements(
        parsed, shop, shop[STATEMENTS_TABLE] if STATEMENTS_TABLE in shop else None
    )

    draft = shop.draft(output_dir)
    new_rows = {
        table.name: select_target_rows(table, accepted, "id")
        for table in INTAKE_TARGETS
    }
    new_rows[REJECTED_ROWS_TABLE] = _get_rejected_rows(parsed, violations)
    new_rows[PROCESSED_ROWS_TABLE] = parsed.select("seq")
    new_rows[STATEMENTS_TABLE] = summarize_statements(parsed, violations, accepted)
    outcomes = draft.append_all(new_rows)[STATEMENTS_TABLE]
    draft.publish()
    return outcomes


def register_offered_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Get or create an account per valid sign-up; return its ``customer_id`` and whether it is new.

    An existing email keeps its account, and a new email gets one created from its first sign-up.
    Batch boundaries are ignored, and reruns create no further accounts.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    signups = typed_offers(CUSTOMERS, draft["intake_rows"].distinct())
    valid = signups.filter(~violates_any_rule(CUSTOMERS)).select(
        "seq", *CUSTOMERS.columns[1:]
    )
    accounts = materialize(insert_missing_rows(draft, CUSTOMERS, valid, ["seq"]))
    draft.publish()
    registered = join_lookup(valid.select("seq", "email"), accounts, "email", "seq")
    return registered.withColumnRenamed("id", "customer_id")


def get_pending_intake(shop: Dataset) -> DataFrame:
    """Return the distinct intake rows that no job has accepted or rejected yet."""
    intake = shop["intake_rows"].distinct()
    return (
        intake.join(shop[PROCESSED_ROWS_TABLE], "seq", "left_anti")
        if PROCESSED_ROWS_TABLE in shop
        else intake
    )


def typed_offers(table: Table, intake: DataFrame) -> DataFrame:
    """Materialize the intake rows for ``table``, parsed into its columns with ``seq`` as the id."""
    parsed = parse_payloads(intake.filter(has_target(table))).withColumn(
        "id", F.col("seq")
    )
    return materialize(select_target_rows(table, parsed, *INTAKE_ROWS.columns, "id"))


def _get_rejected_rows(parsed: DataFrame, violations: DataFrame) -> DataFrame:
    rules = violations.groupBy("seq").agg(
        F.sort_array(F.collect_set("rule")).alias("broken_rules")
    )
    return (
        join_aggregate(
            parsed,
            violations.select(*STATEMENT_KEY).distinct(),
            STATEMENT_KEY,
            "left_semi",
        )
        .join(rules, "seq", "left")
        .select(
            *INTAKE_ROWS.columns,
            F.coalesce("broken_rules", F.array()).alias("broken_rules")
        )
    )
