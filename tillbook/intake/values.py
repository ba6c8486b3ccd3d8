"""Validation checks on payloads exploded to one row per value, joined to their column's rules.

The rules are stored in a small lookup table that is joined to the payloads. Each check is therefore
one small expression covering all targets and columns, which Spark compiles into a tight loop.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT
from tillbook.functions.parsing import evaluate_once, parse_value
from tillbook.intake.payloads import PARSED_PAYLOAD, has_target, is_malformed
from tillbook.schema import INTAKE_TARGETS, Field, Table
from tillbook.sources.literal import create_literal_df

FieldPredicate = Callable[[Field], object]

_FIELDS = [(table, field) for table in INTAKE_TARGETS for field in table.value_fields]
_RULES_SCHEMA = """
    target string, column_name string, type string, required boolean, has_default boolean,
    max_length int, minimum int, maximum int, domain array<string>, parent string
"""


def explode_payload_values(
    parsed_rows: DataFrame, field_filter: FieldPredicate = lambda field: True
) -> DataFrame:
    """Explode well-formed rows into one row per selected target field, with its raw ``text``."""
    fields = [(table, field) for table, field in _FIELDS if field_filter(field)]
    rules = create_literal_df(
        parsed_rows.sparkSession,
        [_build_rule_row(*pair) for pair in fields],
        _RULES_SCHEMA,
    )
    targets = dict.fromkeys(table for table, _ in fields)
    # Safe to broadcast: the rules table has one row per declared column.
    return (
        parsed_rows.filter(has_target(*targets) & ~is_malformed())
        .join(F.broadcast(rules), "target")
        .withColumn("text", F.col(PARSED_PAYLOAD)[F.col("column_name")])
    )


def filter_violations(
    payload_values: DataFrame, output_column: str, violation: Column
) -> DataFrame:
    """Add ``violation`` as ``output_column`` and keep the rows where it isn't null."""
    return payload_values.withColumn(output_column, evaluate_once(violation)).filter(
        F.col(output_column).isNotNull()
    )


def required_violation() -> Column:
    """Return ``omitted`` or ``null`` when a required column would have no value."""
    is_present = F.array_contains(F.map_keys(PARSED_PAYLOAD), F.col("column_name"))
    reason = F.when(is_present, "null").when(~F.col("has_default"), "omitted")
    return F.when(F.col("required") & F.col("text").isNull(), reason)


def type_violation() -> Column:
    """Return ``unreadable`` or ``too_long`` when the text doesn't conform to its column's type."""
    is_unparseable = F.col("text").isNotNull() & _parse_by_type(F.isnull)
    is_too_long = F.col("max_length") < F.length("text")
    return F.when(is_unparseable, "unreadable").when(is_too_long, "too_long")


def is_bounded(field: Field) -> bool:
    return field.minimum is not None or field.maximum is not None


def number() -> Column:
    """Return a bounded column's value cast to ``AMOUNT``, or null if it is unparseable."""
    return _parse_by_type(lambda value: value.cast(AMOUNT), is_bounded)


def is_out_of_range() -> Column:
    value = number()
    return (F.col("minimum") > value) | (F.col("maximum") < value)


def is_outside_domain() -> Column:
    return ~F.array_contains("domain", F.col("text"))


def _parse_by_type(
    convert: Callable[[Column], Column],
    field_filter: FieldPredicate = lambda field: True,
) -> Column:
    """Parse the text as its column's type, then apply ``convert`` to get a common result type."""
    text, column_type = F.col("text"), F.col("type")
    dtypes = dict.fromkeys(field.type for _, field in _FIELDS if field_filter(field))
    return F.coalesce(
        *(
            F.when(
                column_type == dtype.simpleString(), convert(parse_value(text, dtype))
            )
            for dtype in dtypes
        )
    )


def _build_rule_row(table: Table, field: Field) -> tuple:
    return (
        table.name,
        field.name,
        field.type.simpleString(),
        field.required,
        field.default is not None,
        field.max_length,
        field.minimum,
        field.maximum,
        list(field.domain) or None,
        field.references,
    )
