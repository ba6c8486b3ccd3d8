"""Read and write operational database dumps in ``COPY ... (FORMAT csv, HEADER)`` format.

A dump is a folder with one ``<Spanish table name>.csv`` file or folder of part files per table.
Free-text columns may contain line breaks, so files of such tables aren't splittable and each is
read by a single task. Dump large tables in multiple parts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook.schema import TEXT, Table
from tillbook.sources.spanish import get_spanish_fields, get_spanish_name

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# An empty field is null and "" is an empty string. Spark reads both as null unless nullValue is
# overridden, so use a character that can't occur in the database's text columns.
_NO_NULL_MARKER = "\0"


def write_dump(table: Table, spanish_df: DataFrame, dump_dir: str) -> None:
    """Write a table to a dump. Fails without overwriting if the table already exists."""
    spanish_df.write.options(**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS).csv(
        _dump_path(table, dump_dir)
    )


def read_dump(spark: SparkSession, table: Table, dump_dir: str) -> DataFrame:
    """Read a dumped table with its declared types. Fails on a malformed header, row or value."""
    fields = get_spanish_fields(table)
    has_free_text = any(
        field.type == TEXT and not field.domain for field in table.fields
    )
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        _dump_path(table, dump_dir),
        schema=", ".join(f"{name} string" for _, name in fields),
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=has_free_text,
        nullValue=_NO_NULL_MARKER,
    )
    return raw_df.select(*(_strict_cast(name, field.type) for field, name in fields))


def _dump_path(table: Table, dump_dir: str) -> str:
    return f"{dump_dir}/{get_spanish_name(table)}.csv"


def _strict_cast(name: str, data_type: DataType) -> Column:
    """Cast a column. Invalid values raise an error naming the column, regardless of ANSI mode."""
    raw_value = F.col(name)
    error_message = F.concat(
        F.lit(f"{name} is no {data_type.simpleString()}: "), raw_value
    )
    value = F.coalesce(raw_value.try_cast(data_type), F.raise_error(error_message))
    return F.when(raw_value.isNotNull(), value).alias(name)
