"""Parsing of intake payloads into their target table schemas.

A payload is a JSON object mapping column names to strings or null. A missing key is an *omitted*
column and takes its default; an explicit null doesn't. The expressions in this module apply to the
output of ``parse_payloads``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import evaluate_once, parse_object, parse_value
from tillbook.functions.rules import default_value
from tillbook.schema import INTAKE_TARGETS, Field, Table

PARSED_PAYLOAD = "given"


def parse_payloads(intake: DataFrame) -> DataFrame:
    """Add the ``PARSED_PAYLOAD`` map column, null for an unknown target or a malformed payload."""
    parsed_payload = F.when(has_target(*INTAKE_TARGETS), parse_object(F.col("payload")))
    return intake.withColumn(PARSED_PAYLOAD, evaluate_once(parsed_payload))


def has_target(*tables: Table) -> Column:
    """Return whether a row's target is one of ``tables``."""
    return F.col("target").isin([table.name for table in tables])


def is_malformed() -> Column:
    return F.col(PARSED_PAYLOAD).isNull()


def is_omitted(field: Field) -> Column:
    return ~F.map_contains_key(PARSED_PAYLOAD, field.name)


def payload_value(field: Field) -> Column:
    """Return the value parsed as the field's type; null if it is omitted, null or unparseable."""
    return parse_value(F.col(PARSED_PAYLOAD)[field.name], field.type)


def typed_columns(table: Table) -> list[Column]:
    """Return the typed columns of ``table`` with defaults applied, excluding the id."""
    return [_value_or_default(field).alias(field.name) for field in table.value_fields]


def dispatch_by_target(
    build_expr: Callable[[Table], Column], targets: Sequence[Table] = INTAKE_TARGETS
) -> Column:
    """Build one expression per target table and evaluate the matching one for each row."""
    return F.coalesce(
        *(F.when(has_target(table), build_expr(table)) for table in targets)
    )


def _value_or_default(field: Field) -> Column:
    if field.default is None:
        return payload_value(field)
    default = default_value(field, F.col("received_at"))
    return F.when(is_omitted(field), default).otherwise(payload_value(field))
