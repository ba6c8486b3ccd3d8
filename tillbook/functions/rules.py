"""Row-level validation rules from the schema. As in SQL, nulls pass all rules except ``required``."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import gt, lt, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import Default, Field, Table


def row_rules(table: Table) -> dict[str, Column]:
    """Map each rule name to a condition that is true when a typed row of ``table`` violates it."""
    return {
        rule_name(rule_type, field.name): is_violated
        for field in table.fields
        for rule_type, is_violated in _field_rules(field)
    }


def violates_any_rule(table: Table) -> Column:
    """Return whether a row violates any of ``row_rules``. Never null, so it is safe to negate."""
    return reduce(or_, row_rules(table).values()).eqNullSafe(True)


def cast_to_domain(value: Column, allowed_values: Sequence[str]) -> Column:
    """Emulate a SQL enum cast: nulls pass through and values not in ``allowed_values`` raise."""
    message = F.concat(F.lit(f"not one of {', '.join(allowed_values)}: "), value)
    return F.when(~value.isin(*allowed_values), F.raise_error(message)).otherwise(value)


def default_value(field: Field, insertion_time: Column) -> Column:
    """Return the default value for an omitted column, or null if it has none."""
    default = (
        insertion_time
        if field.default is Default.INSERTION_TIME
        else F.lit(field.default)
    )
    return default.cast(field.type)


def rule_name(rule_type: str, target: str) -> str:
    """Format the rule name used in reports and quarantine tables, such as ``range:price``."""
    return f"{rule_type}:{target}"


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the true conditions' names. Avoids ``array_compact``, which lacks codegen."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names).cast("array<string>"), "")


def _field_rules(field: Field) -> Iterator[tuple[str, Column]]:
    value = F.col(field.name)
    if field.required:
        yield "required", value.isNull()
    if field.max_length:
        yield "length", F.length(value) > field.max_length
    bounds = ((lt, field.minimum), (gt, field.maximum))
    if out_of_range := [
        compare(value, bound) for compare, bound in bounds if bound is not None
    ]:
        yield "range", reduce(or_, out_of_range)
    if field.domain:
        yield "domain", ~value.isin(*field.domain)
