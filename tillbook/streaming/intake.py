"""Streaming job that validates intake rows and routes them to staging or quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.intake.validation import (
    RULE_KINDS,
    select_target_rows,
    parse_intake_rows,
    find_row_violations,
)
from tillbook.operators.constraints import Tables
from tillbook.operators.groups import union_all
from tillbook.schema import INTAKE_ROWS, INTAKE_TARGETS, Table
from tillbook.sources.dataset import Draft
from tillbook.sources.scratch import materialize
from tillbook.streaming.runner import TriggerConfig, StreamJob

QUARANTINE_TABLE = "intake_quarantine"

# Including the target in the join key lets each staging table read only its own validation results.
_ROW_KEY_COLUMNS = ["seq", "target"]


def get_staging_table_name(table: Table) -> str:
    """Return the name of the staging table for valid rows that target ``table``."""
    return f"staged_{table.name}"


def classify_invalid_rows(intake_df: DataFrame, shop: Tables) -> DataFrame:
    """Return ``(seq, target, verdict)`` per invalid row, using its most basic violation kind."""
    rule_kinds = F.lit(list(RULE_KINDS))
    priority = F.array_position(rule_kinds, F.substring_index("rule", ":", 1)).cast(
        "int"
    )
    verdict = F.element_at(rule_kinds, F.min(priority)).alias("verdict")
    return find_row_violations(intake_df, shop).groupBy(*_ROW_KEY_COLUMNS).agg(verdict)


def stream_intake_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stage valid rows, quarantine invalid rows and return every row's validation result.

    Staged rows are cast to the target types, with defaults applied. Rows are validated
    independently, without uniqueness or batch-level checks, and may arrive in any order.
    """
    job = StreamJob("intake_quarantine", spark, data_dir, output_dir, pace)
    staging_schemas = {
        get_staging_table_name(
            table
        ): f"seq long, {StructType(table.schema.fields[1:]).toDDL()}"
        for table in INTAKE_TARGETS
    }
    job.start_output(
        staging_schemas
        | {QUARANTINE_TABLE: f"{INTAKE_ROWS.schema.toDDL()}, verdict string"}
    )

    def apply_batch(batch_df: DataFrame, output: Draft) -> None:
        intake_df = parse_intake_rows(batch_df)
        invalid_df = materialize(
            classify_invalid_rows(intake_df, job.at_rest(batch_df))
        )
        valid_df = intake_df.join(invalid_df, _ROW_KEY_COLUMNS, "left_anti")
        staged_dfs = {
            get_staging_table_name(table): select_target_rows(table, valid_df, "seq")
            for table in INTAKE_TARGETS
        }
        quarantined_df = intake_df.join(invalid_df, _ROW_KEY_COLUMNS).select(
            *INTAKE_ROWS.columns, "verdict"
        )
        output.append_all(staged_dfs | {QUARANTINE_TABLE: quarantined_df})

    output = job.run(
        lambda: job.read("intake_rows").dropDuplicates(["seq"]), apply_batch
    )
    valid_dfs = [
        output[get_staging_table_name(table)].withColumn("target", F.lit(table.name))
        for table in INTAKE_TARGETS
    ]
    valid_results = union_all(
        df.select("seq", "target", F.lit("ok").alias("verdict")) for df in valid_dfs
    )
    return valid_results.unionByName(
        output[QUARANTINE_TABLE].select(*valid_results.columns)
    )
