"""Extract a small, self-contained test dataset from a large shop dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED
from tillbook.functions.rules import rule_name
from tillbook.operators.constraints import missing_parent_keys, raise_on_violations
from tillbook.operators.groups import filter_by_batch_keys, union_all
from tillbook.operators.hierarchy import with_ancestors
from tillbook.operators.sampling import sample_rows
from tillbook.schema import STORED_TABLES
from tillbook.sources.dataset import Dataset, Draft


def extract_test_shop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a random sample of customers with all related rows, and return the row ids by table.

    This includes their orders and reviews; those orders' lines, payments, audit rows and movements;
    all referenced products and their non-order movements; and those products' categories with their
    ancestors. Rows are copied unchanged, so a foreign key is orphaned only if it was in the source.
    """
    shop = Dataset.open(spark, data_dir)
    draft = Draft.empty(spark, output_dir)
    if draft.root == shop.root or not 0 <= share <= 1:
        raise ValueError(
            "an extract needs a share from 0 to 1 and a folder apart from the shop"
        )

    def get_child_rows(
        parent_table: str, fk_col: str, *child_tables: str
    ) -> dict[str, DataFrame]:
        parent_ids = draft[parent_table].select(F.col("id").alias(fk_col))
        return {
            name: shop[name].join(parent_ids, fk_col, "left_semi")
            for name in child_tables
        }

    draft.replace("customers", sample_rows(shop["customers"], ["id"], share, seed))
    draft.replace_all(
        get_child_rows("customers", "customer_id", "sales_orders", "reviews")
    )
    order_children = ("order_lines", "payments", "order_audit", "stock_movements")
    draft.replace_all(get_child_rows("sales_orders", "order_id", *order_children))

    product_children = ("order_lines", "reviews", "stock_movements")
    product_ids = union_all(
        draft[name].select(F.col("product_id").alias("id")) for name in product_children
    )
    products = draft.replace(
        "products", filter_by_batch_keys(shop["products"], product_ids, ["id"])
    )
    [movements] = get_child_rows("products", "product_id", "stock_movements").values()
    draft.append("stock_movements", movements.filter(F.isnull("order_id")))
    draft.replace(
        "categories", with_ancestors(shop["categories"], products.select("category_id"))
    )

    raise_on_violations(_newly_missing_parents(shop, draft), "the extract")
    extract = draft.publish()
    id_dfs = (
        extract[table.name].select(F.lit(table.name), "id") for table in STORED_TABLES
    )
    return union_all(df.toDF("table_name", "row_id") for df in id_dfs)


def _newly_missing_parents(shop: Dataset, extract: Dataset) -> DataFrame:
    """Return referenced parent keys that exist in the source but are missing from the extract."""
    return union_all(
        missing_parent_keys(extract[table.name], fk, extract[fk.references])
        .toDF("id")
        .join(shop[fk.references].select("id"), "id")
        .select(F.lit(table.name), "id", F.lit(rule_name("reference", fk.name)))
        .toDF("table_name", "row_id", "rule")
        for table in STORED_TABLES
        for fk in table.foreign_keys
    )
