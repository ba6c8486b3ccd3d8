"""Migrate a shop dataset from and to its operational database using CSV dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import raise_or_warn
from tillbook.operators.groups import count_rows
from tillbook.quality.copies import compare_copies
from tillbook.schema import STORED_TABLES
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.dump import read_dump, write_dump
from tillbook.sources.scratch import materialize, resolve_output_folder
from tillbook.sources.spanish import from_spanish, to_spanish


def import_dump(
    spark: SparkSession, dump_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a CSV dump of the database as a dataset, and return each table's row count.

    All nine tables are published atomically, so none is if any can't be read. Constraints are not
    checked, so that audits can see the original data; ``load_shop`` enforces them.
    """
    tables = {
        table.name: from_spanish(table, read_dump(spark, table, dump_dir))
        for table in STORED_TABLES
    }
    draft = Draft.empty(spark, output_dir)
    draft.replace_all(tables)
    shop = draft.publish()
    return count_rows({name: shop[name] for name in tables})


def export_dump(
    spark: SparkSession,
    data_dir: str,
    dump_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the dataset as a CSV dump for the database, and verify each table by reading it back.

    Returns each table's ``rows_read``, ``rows_written`` and whether its copy is ``intact``.
    """
    shop, dump_dir = Dataset.open(spark, data_dir), resolve_output_folder(
        spark, dump_dir
    )
    tables = {
        table.name: to_spanish(table, shop[table.name]) for table in STORED_TABLES
    }
    run_concurrently(
        spark,
        lambda table: write_dump(table, tables[table.name], dump_dir),
        STORED_TABLES,
    )
    copies = {table.name: read_dump(spark, table, dump_dir) for table in STORED_TABLES}
    comparison = materialize(compare_copies(tables, copies))
    if mismatch := comparison.filter(~F.col("intact")).first():
        raise_or_warn(
            f"{mismatch.table_name} doesn't read back from {dump_dir} as it was", strict
        )
    return comparison
