"""Strict parsing of JSON objects and typed values from strings. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from tillbook.functions.calendar import add_micros

# Valid formats for each type. Casts alone would also accept whitespace, exponents and "yes".
_INTEGER = r"-?[0-9]+"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_BOOLEAN = r"true|false"
_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE}:[0-5][0-9](Z|[+-]{_HOUR_MINUTE})"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MICROS_PER_MINUTE = 60_000_000


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map of strings; return null for any other input.

    ``from_json`` ignores trailing content after the object. To detect it, the text is wrapped in an
    array followed by a checksum sentinel, which is the second element only if nothing trails it.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), checksum, F.lit('"}]'))
    elements = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["end"] == checksum, F.get(parsed, 0))

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is used.
    return F.transform(F.array(elements), extract_if_valid)[0]


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Monetary amounts round to cents, half away from zero."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return _when_matches(text, _INTEGER, text.try_cast(data_type))
        case DecimalType():
            return _when_matches(text, _DECIMAL, text.try_cast(data_type))
        case BooleanType():
            return _when_matches(text, _BOOLEAN, text == "true")
        case TimestampType():
            return _when_matches(text, _TIMESTAMP, _parse_timestamp(text))
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer can't inline it into filters."""
    return F.explode(F.array(expr))


def _when_matches(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value)


def _parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, applying its offset manually because casts reject offsets over 18 hours."""
    local_as_utc = F.concat(text.substr(1, 19), F.lit("Z")).try_cast("timestamp_ltz")
    hours = text.substr(20, 3).try_cast("long")
    minutes = F.concat(text.substr(20, 1), text.substr(24, 2)).try_cast("long")
    offset_minutes = F.when(text.endswith("Z"), 0).otherwise(hours * 60 + minutes)
    return add_micros(local_as_utc, offset_minutes * -_MICROS_PER_MINUTE)
