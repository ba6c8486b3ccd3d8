from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.shops import utc_timestamp, make_records, write_shop
from tillbook import Dataset
from tillbook.operators.constraints import ConstraintViolation
from tillbook.plans.migrate import export_dump, import_dump
from tillbook.quality.copies import compare_copies
from tillbook.schema import STORED_TABLES
from tillbook.sources.spanish import SPANISH_TABLES
from tillbook.sql import load_query

# Synthetic review comments that a misconfigured CSV dialect would corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    '"a',
    'a"',
    "a,b",
    "\\",
    '\\"',
    "\\.",
    "\\N",
    "#a",
    " a ",
]
EDGE_CASE_TEXTS += [
    "\n",
    "\r",
    "a\r\nb",
    "a\rb",
    "\t",
    "\ufeffa",
    "\u2028",
    "null",
    "😀",
]


def write_csv_dump(dump_dir: Path, **csv_bodies: str) -> str:
    """Write a CSV dump in the database's export format. Omitted tables get only a header."""
    for name, columns in SPANISH_TABLES.values():
        text = f"{columns.replace(' ', ',')}\n{csv_bodies.get(name, '')}"
        (dump_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(dump_dir)


def test_export_import_round_trip_is_lossless(spark, awkward_dir, tmp_path, output_dir):
    dump_dir = str(tmp_path / "dump")
    summary = export_dump(spark, awkward_dir, dump_dir)
    assert_matches_sql(summary, awkward_dir, load_query("plans", "export_dump"))
    assert collect_multiset(
        import_dump(spark, dump_dir, output_dir)
    ) == collect_multiset(summary, "table_name", "rows_read")

    original = Dataset.open(spark, awkward_dir)
    imported = Dataset.open(spark, output_dir)
    for table in STORED_TABLES:
        assert collect_multiset(imported[table.name]) == collect_multiset(
            original[table.name]
        )


def test_export_reports_only_text_unsupported_by_database(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        reviews=make_records("id comment", *enumerate(EDGE_CASE_TEXTS)),
        customers=make_records("id country", (1, "\0")),
    )
    assert collect_tuples(
        export_dump(spark, data_dir).filter("NOT intact"), "table_name"
    ) == [("customers",)]
    with pytest.raises(ConstraintViolation, match="customers"):
        export_dump(spark, data_dir, strict=True)


def test_import_parses_database_value_formats(spark, tmp_path, output_dir):
    csv_body = '7,"","two\nlines",1,10.50,4.00,3,f,2024-03-10 02:30:00.25-05\n'
    import_dump(spark, write_csv_dump(tmp_path, productos=csv_body), output_dir)
    assert collect_tuples(Dataset.open(spark, output_dir)["products"]) == [
        (
            7,
            "",
            "two\nlines",
            1,
            Decimal("10.50"),
            4,
            3,
            False,
            utc_timestamp("2024-03-10 07:30:00.25"),
        )
    ]


@pytest.mark.parametrize(
    "line", ["1,1,1,many,5.00", "1,1,1"], ids=["bad value", "short row"]
)
def test_malformed_dump_publishes_nothing(spark, tmp_path, output_dir, line):
    # The malformed lines are synthetic.
    with pytest.raises(Exception, match="cantidad is no int: many|FAILED_READ_FILE"):
        import_dump(spark, write_csv_dump(tmp_path, detalle_pedidos=line), output_dir)
    assert Dataset.open(spark, output_dir).version == 0


def test_copy_is_intact_only_if_rows_and_duplicate_counts_match(spark):
    source = spark.range(5)
    copies = {
        "same": source.repartition(3),
        "doubled": source.union(source),
        "other": spark.range(1, 6),
    }
    assert collect_multiset(
        compare_copies(dict.fromkeys(copies, source), copies)
    ) == collect_multiset(
        [("same", 5, 5, True), ("doubled", 5, 10, False), ("other", 5, 5, False)]
    )
