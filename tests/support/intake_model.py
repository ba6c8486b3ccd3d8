"""Pure-Python reference implementation of intake validation, one row and statement at a time."""

import json
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from tests.support.shops import Record, read_stored_records
from tillbook.schema import INTAKE_TARGETS, Default, Field

TARGETS = {table.name: table for table in INTAKE_TARGETS}
INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
VERDICTS = {
    "required": {"omitted", "null"},
    "type": {"unreadable", "too_long"},
    "range": {"range"},
    "domain": {"domain"},
    "reference": {"reference"},
}


@dataclass
class IntakeRecord:
    seq: int
    batch_id: int
    target: str
    given: dict | None
    values: Record = field(default_factory=dict)
    problems: dict[str, str] = field(default_factory=dict)

    @property
    def verdict(self) -> str:
        if self.given is None:
            return "malformed"
        violations = set(self.problems.values())
        return next(
            (verdict for verdict, kinds in VERDICTS.items() if kinds & violations), "ok"
        )


def validate_rows(data_dir: str) -> list[IntakeRecord]:
    ids_by_table = {
        name: {row["id"] for row in read_stored_records(data_dir, name)}
        for name in TARGETS
    }
    records = []
    for row in {
        row["seq"]: row for row in read_stored_records(data_dir, "intake_rows")
    }.values():
        payload = (
            _parse_json_object(row["payload"]) if row["target"] in TARGETS else None
        )
        record = IntakeRecord(row["seq"], row["batch_id"], row["target"], payload)
        for column in () if payload is None else TARGETS[record.target].value_fields:
            if column.name in payload:
                value = read_value(payload[column.name], column)
            else:
                uses_insertion_time = column.default is Default.INSERTION_TIME
                value = row["received_at"] if uses_insertion_time else column.default
            record.values[column.name] = value
            if violation := _find_violation(column, payload, value, ids_by_table):
                record.problems[column.name] = violation
        records.append(record)
    return records


def validate_statements(data_dir: str) -> tuple[list[tuple], dict[str, list[Record]]]:
    """Return each statement's outcome and the tables with accepted statements' rows appended."""
    tables = {name: read_stored_records(data_dir, name) for name in TARGETS}
    existing_keys = {
        name: {_key(name, row) for row in rows} for name, rows in tables.items()
    }
    max_ids = {
        name: max((row["id"] for row in rows), default=0)
        for name, rows in tables.items()
    }
    records = sorted(
        validate_rows(data_dir), key=lambda row: (row.batch_id, row.target, row.seq)
    )
    outcomes, inserted_in_batch = [], {}
    for (batch_id, target), rows in groupby(
        records, lambda row: (row.batch_id, row.target)
    ):
        rows = list(rows)
        for row in rows:
            for column in [
                name for name, kind in row.problems.items() if kind == "reference"
            ]:
                parent_table = TARGETS[target].field(column).references
                if (
                    inserted_in_batch.get((parent_table, row.values[column]), batch_id)
                    < batch_id
                ):
                    del row.problems[column]
        keys = [None if row.given is None else _key(target, row.values) for row in rows]
        key_counts = Counter(key for key in keys if key)
        duplicate_keys = {
            key
            for key, count in key_counts.items()
            if count > 1 or key in existing_keys[target]
        }
        invalid_count = sum(
            row.verdict != "ok" or key in duplicate_keys for row, key in zip(rows, keys)
        )
        first_id = None if invalid_count else max_ids[target] + 1
        outcomes.append(
            (batch_id, target, len(rows), invalid_count, not invalid_count, first_id)
        )
        for row, key in () if invalid_count else zip(rows, keys):
            max_ids[target] += 1
            tables[target].append({"id": max_ids[target], **row.values})
            existing_keys[target].add(key)
            inserted_in_batch[target, max_ids[target]] = batch_id
    return outcomes, tables


def read_value(text: str | None, column: Field) -> object:
    """Parse ``text`` as the column's type, returning ``None`` if it is null or invalid."""
    dtype = column.type.simpleString()
    if text is None or dtype == "string":
        return text
    if dtype == "boolean":
        return {"true": True, "false": False}.get(text)
    if dtype in INTEGER_BITS and re.fullmatch(r"-?\d+", text, re.ASCII):
        limit = 2 ** (INTEGER_BITS[dtype] - 1)
        return int(text) if -limit <= int(text) < limit else None
    if dtype.startswith("decimal") and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount if abs(amount) < 10**8 else None
    if dtype == "timestamp" and re.fullmatch(
        r"[\d-]{10}T[\d:]{8}(Z|[+-]\d\d:\d\d)", text, re.ASCII
    ):
        try:
            return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            return None
    return None


def _parse_json_object(payload: str | None) -> dict | None:
    try:
        parsed = json.loads(payload or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _find_violation(
    column: Field, payload: dict, value: object, ids_by_table: dict[str, set]
) -> str | None:
    if value is None:
        if payload.get(column.name) is not None:
            return "unreadable"
        return (
            ("null" if column.name in payload else "omitted")
            if column.required
            else None
        )
    if column.max_length and len(value) > column.max_length:
        return "too_long"
    if column.minimum is not None and not column.minimum <= value <= (
        column.maximum or value
    ):
        return "range"
    if column.domain and value not in column.domain:
        return "domain"
    return (
        "reference"
        if column.references and value not in ids_by_table[column.references]
        else None
    )


def _key(target: str, values: Record) -> tuple | None:
    constraint = TARGETS[target].unique
    key = tuple(values[name] for name in constraint.columns) if constraint else (None,)
    return None if None in key else key
