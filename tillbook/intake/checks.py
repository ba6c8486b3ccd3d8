"""Data quality reports for the incoming feeds, one per rule type.

Malformed rows are skipped. Redelivered rows are deduplicated in the results rather than in the
feed, so payloads are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.intake import payloads, values
from tillbook.operators.groups import union_all
from tillbook.schema import MOVEMENT_FEED, ORDER_UPDATES, PRODUCTS, Field, Table
from tillbook.sources.dataset import read_table, read_tables


def find_missing_values(intake: DataFrame) -> DataFrame:
    """Find required columns that are explicitly null, or are omitted and have no default."""
    return _find_violations(
        intake, lambda field: field.required, "problem", values.required_violation()
    )


def run_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intake rows that would leave a required column null."""
    return find_missing_values(read_table(spark, data_dir, "intake_rows"))


def find_type_violations(intake: DataFrame) -> DataFrame:
    """Find values that can't be parsed as their column's type or exceed its maximum length."""
    return _find_violations(
        intake, lambda field: True, "problem", values.type_violation()
    )


def run_unfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intake values that don't conform to their column's type."""
    return find_type_violations(read_table(spark, data_dir, "intake_rows"))


def find_out_of_range_values(intake: DataFrame) -> DataFrame:
    """Find parseable numbers outside their declared bounds. Money is rounded to cents first."""
    invalid_number = F.when(values.is_out_of_range(), values.number())
    return _find_violations(intake, values.is_bounded, "bad_value", invalid_number)


def run_out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numeric intake values outside their declared ranges."""
    return find_out_of_range_values(read_table(spark, data_dir, "intake_rows"))


def find_out_of_domain_values(
    intake: DataFrame, updates: DataFrame, movements: DataFrame
) -> DataFrame:
    """Find statuses, methods and kinds in any feed that don't exactly match an allowed value."""
    invalid_text = F.when(values.is_outside_domain(), F.col("text"))
    violations_by_feed = {
        "intake_rows": _find_violations(
            intake, lambda field: field.domain, "bad_value", invalid_text
        ),
        "order_updates": _find_domain_violations(
            updates, ORDER_UPDATES.field("status")
        ),
        "movement_feed": _find_domain_violations(
            movements, MOVEMENT_FEED.field("kind")
        ),
    }
    return union_all(
        df.select(F.lit(feed).alias("feed"), "seq", "column_name", "bad_value")
        for feed, df in violations_by_feed.items()
    )


def run_out_of_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-domain values in all three feeds."""
    return find_out_of_domain_values(
        *read_tables(spark, data_dir, "intake_rows", "order_updates", "movement_feed")
    )


def cast_intake_rows(intake: DataFrame, table: Table) -> DataFrame:
    """Cast the rows for ``table`` to its schema without validation, counting applied defaults."""
    fields_with_default = [field for field in table.fields if field.default is not None]
    defaults_used = sum(
        (payloads.is_omitted(field).cast("int") for field in fields_with_default),
        F.lit(0),
    )
    return (
        payloads.parse_payloads(intake)
        .filter(payloads.has_target(table) & ~payloads.is_malformed())
        .select(
            "seq", *payloads.typed_columns(table), defaults_used.alias("defaults_used")
        )
        .distinct()
    )


def run_typed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming products as they would be stored, with defaults for omitted columns."""
    return cast_intake_rows(read_table(spark, data_dir, "intake_rows"), PRODUCTS)


def _find_violations(
    intake: DataFrame, field_filter: values.FieldPredicate, name: str, violation: Column
) -> DataFrame:
    """Return one row per non-null ``violation`` in the selected fields, in the column ``name``."""
    payload_values = values.explode_payload_values(
        payloads.parse_payloads(intake), field_filter
    )
    return (
        values.filter_violations(payload_values, name, violation)
        .select("seq", F.col("target").alias("table_name"), "column_name", name)
        .distinct()
    )


def _find_domain_violations(feed: DataFrame, field: Field) -> DataFrame:
    value = F.col(field.name)
    return (
        feed.filter(~value.isin(*field.domain))
        .select("seq", F.lit(field.name).alias("column_name"), value.alias("bad_value"))
        .distinct()
    )
