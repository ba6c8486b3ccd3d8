"""Jobs that publish downstream tables: standard reports, a wide export and clustered tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import amount_sum
from tillbook.operators.groups import union_all
from tillbook.quality.copies import verify_copies
from tillbook.quality.statistics import key_statistics
from tillbook.reports.catalog import category_tree
from tillbook.reports.customers import customers_above_country_avg
from tillbook.reports.products import product_ranking
from tillbook.reports.revenue import monthly_revenue
from tillbook.reports.sales import sales_facts
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset, Draft, read_tables
from tillbook.sources.layout import LOOKUP_LAYOUTS, PartitionedLayout

# Report name -> (report function, input tables, column summed for the control total).
STANDARD_REPORTS = {
    "category_tree": (category_tree, ["categories"], "level"),
    "product_ranking": (
        product_ranking,
        ["products", "categories", "order_lines"],
        "revenue",
    ),
    "monthly_revenue": (monthly_revenue, ["sales_orders", "order_lines"], "revenue"),
    "customers_above_country_avg": (
        customers_above_country_avg,
        ["customers", "sales_orders"],
        "total_spend",
    ),
}

KEY_STATISTICS_TABLE = "key_statistics"


def write_standard_reports(shop: Dataset, draft: Draft) -> None:
    """Write the four standard reports for ``shop`` to a draft, preserving their sort order."""

    def write_report(name: str) -> None:
        build_report, input_tables, _ = STANDARD_REPORTS[name]
        draft.replace(name, build_report(*(shop[table] for table in input_tables)))

    run_concurrently(draft.spark, write_report, STANDARD_REPORTS)


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the standard reports from a single shop snapshot and return control totals."""
    draft = Draft.continuing(spark, output_dir)
    write_standard_reports(Dataset.open(spark, data_dir), draft)
    published = draft.publish()
    return union_all(
        published[name]
        .agg(F.lit(name), F.count("*"), amount_sum(control_column))
        .toDF("report", "row_count", "control_sum")
        for name, (_, _, control_column) in STANDARD_REPORTS.items()
    )


def export_sales_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return ``sales_facts``: one wide row per order line, partitioned by month."""
    draft = Draft.continuing(spark, output_dir)
    input_tables = (
        "order_lines",
        "sales_orders",
        "customers",
        "products",
        "categories",
    )
    facts = sales_facts(*read_tables(spark, data_dir, *input_tables))
    draft.replace("sales_facts", facts, PartitionedLayout("month"))
    return draft.publish()["sales_facts"].select(*facts.columns)


def cluster_tables(draft: Draft) -> None:
    """Cluster a draft's tables for lookups, verify that no row changed, and profile their keys."""
    originals = {name: draft[name] for name in LOOKUP_LAYOUTS}
    run_concurrently(
        draft.spark,
        lambda name: draft.replace(name, originals[name], LOOKUP_LAYOUTS[name]),
        originals,
    )
    clustered = {name: draft[name] for name in originals}
    verify_copies(originals, clustered)
    keys = {
        name: clustered[name].select(*layout.columns)
        for name, layout in LOOKUP_LAYOUTS.items()
    }
    draft.replace(KEY_STATISTICS_TABLE, key_statistics(keys))


def write_clustered_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables clustered for lookups and return updated key statistics."""
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    cluster_tables(draft)
    return draft.publish()[KEY_STATISTICS_TABLE]
