"""Resumable end-to-end pipeline, from raw tables to integrity test results.

A stage that fails validation changes no data, reports the invalid rows, and blocks no other stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.groups import union_all
from tillbook.operators.ledger import MAX_STOCK
from tillbook.operators.mutation import update_from
from tillbook.plans.orders import store_line_totals
from tillbook.plans.publish import cluster_tables, write_standard_reports
from tillbook.plans.stages import run_stages
from tillbook.plans.stock import OVERDRAWN_PRODUCTS_TABLE, STOCK_OVERFLOW_TABLE
from tillbook.quality.integrity import integrity_tests
from tillbook.reports.inventory import compute_ledger_balances
from tillbook.reports.sales import products_with_join_key
from tillbook.schema import STORED_TABLES
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.literal import create_literal_df
from tillbook.sources.scratch import materialize, resolve_output_folder

STAGE_LOG = "finished_stages"
TEST_RESULTS = "integrity_results"


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Run the six stages and return one summary metric per stage.

    If ``output_dir`` contains a run over the same input files, its completed stages are skipped
    unless ``resume`` is false.
    """
    source = Dataset.open(spark, data_dir)
    output = Dataset.published(spark, resolve_output_folder(spark, output_dir))
    if source.root == output.root:
        raise ValueError(
            "the end-to-end run needs an output folder apart from its input"
        )
    run_id = (
        f"{source.root} {source.fingerprint([table.name for table in STORED_TABLES])}"
    )
    stages = [
        partial(_run_logged_stage, stage_no, name)
        for stage_no, name in enumerate(STAGES, start=1)
    ]
    return run_stages(run_id, source, output, stages, resume)[STAGE_LOG].orderBy(
        "stage_no"
    )


def _run_logged_stage(stage_no: int, name: str, draft: Draft) -> None:
    entry = (stage_no, name, STAGES[name](draft))
    write = draft.replace if stage_no == 1 else draft.append
    write(
        STAGE_LOG,
        create_literal_df(
            draft.spark, [entry], "stage_no int, stage string, figure long"
        ),
    )


def _load_tables(draft: Draft) -> int:
    """Copy the nine tables unchanged and return their total row count."""
    draft.replace_all({table.name: draft[table.name] for table in STORED_TABLES})
    return union_all(draft[table.name].select() for table in STORED_TABLES).count()


def _recompute_order_totals(draft: Draft) -> int:
    """Set order totals to their line sums unless any overflows. Return the stale total count."""
    _, changes = store_line_totals(draft)
    return changes.count()


def _write_reports(draft: Draft) -> int:
    """Write the standard reports and return the number of months with sales."""
    write_standard_reports(shop=draft, draft=draft)
    return draft["monthly_revenue"].count()


def _reconcile_stock(draft: Draft) -> int:
    """Set stock to the ledger balances if all are in range. Return the negative balance count."""
    balances = materialize(compute_ledger_balances(draft["stock_movements"]))
    matched = balances.join(
        products_with_join_key(draft["products"]), "product_id", "left_semi"
    )
    net = F.col("ledger_net")
    overflows = matched.filter(net > MAX_STOCK).toDF("product_id", "stock")
    draft.replace_all(
        {
            OVERDRAWN_PRODUCTS_TABLE: matched.filter(net < 0),
            STOCK_OVERFLOW_TABLE: overflows,
        }
    )
    overdrawn_count = draft[OVERDRAWN_PRODUCTS_TABLE].count()
    if overdrawn_count == 0 and draft[STOCK_OVERFLOW_TABLE].isEmpty():
        stock_updates = balances.withColumnRenamed("product_id", "id")
        draft.replace(
            "products", update_from(draft["products"], stock_updates, "id", stock=net)
        )
    return overdrawn_count


def _optimize_layout(draft: Draft) -> int:
    """Cluster the tables for lookups and return the resulting order line count."""
    cluster_tables(draft)
    return draft["order_lines"].count()


def _run_integrity_tests(draft: Draft) -> int:
    """Run the integrity tests, save the results, and return the number of mismatched totals."""
    results = draft.replace(TEST_RESULTS, integrity_tests(draft))
    return results.filter(F.col("check_name") == "total_mismatches").first().observed


STAGES = {
    "load": _load_tables,
    "totals": _recompute_order_totals,
    "reports": _write_reports,
    "stock": _reconcile_stock,
    "layout": _optimize_layout,
    "tests": _run_integrity_tests,
}
