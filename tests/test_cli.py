import pytest

from tests.support.compare import collect_tuples
from tests.support.shops import (
    utc_timestamp,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.cli import main


def test_seeded_data_passes_checks_with_matching_order_count(spark, output_dir, capsys):
    assert (
        main(["seed", output_dir, "--orders", "900", "--now", "2024-06-01"], spark) == 0
    )
    categories_df = Dataset.open(spark, output_dir)["categories"]
    assert set(collect_tuples(categories_df, "created_at")) == {
        (utc_timestamp("2024-06-01"),)
    }

    assert main(["test", output_dir], spark) == 1
    assert main(["test", output_dir, "--sales-orders", "900"], spark) == 0
    assert capsys.readouterr().out.endswith("PASSED\n")


def test_report_saves_to_parquet(spark, example_dir, output_dir):
    assert (
        main(["report", "monthly-revenue", example_dir, "--save", output_dir], spark)
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 4


def test_lookup_prints_matching_rows(spark, example_dir, capsys):
    assert main(["lookup", "customer-orders", "5", example_dir], spark) == 0
    assert "shipped" in capsys.readouterr().out


def test_sql_resolves_english_and_spanish_names(spark, example_dir, capsys):
    query = "SELECT status || '=' || estado FROM sales_orders JOIN pedidos USING (id)"
    assert main(["sql", query, example_dir, "--spanish"], spark) == 0
    assert "shipped=enviado" in capsys.readouterr().out


def test_stream_publishes_output_table(spark, example_dir, output_dir):
    assert main(["stream", "monthly-revenue", example_dir, output_dir], spark) == 0
    assert Dataset.open(spark, output_dir)["monthly_revenue"].count() == 4


@pytest.mark.parametrize("command", ["reconcile-stock", "recompute-totals"])
def test_rejected_update_returns_nonzero_exit_code(
    spark, example_dir, tmp_path, output_dir, command
):
    invalid_tables = {
        "stock_movements": make_records("id kind quantity", (1, "out", 3)),
        "order_lines": make_records("id quantity", (1, -3)),
    }
    invalid_dir = write_shop(
        tmp_path / "faulty", **make_example_shop() | invalid_tables
    )
    assert main([command, example_dir, output_dir], spark) == 0
    assert main([command, invalid_dir, output_dir], spark) == 1
