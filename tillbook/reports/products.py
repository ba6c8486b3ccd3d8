"""Product sales performance reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_month
from tillbook.functions.money import (
    AMOUNT,
    amount_sum,
    from_cents,
    percent,
    ratio,
    to_cents,
)
from tillbook.functions.terms import revenue
from tillbook.operators.groups import top_n_per_group, with_group_aggregates
from tillbook.operators.hierarchy import rooted_nodes
from tillbook.operators.ordered import Lag, Rank, RunningSum, ordered_groups
from tillbook.operators.pairs import co_occurrences
from tillbook.reports.sales import (
    get_category_names,
    products_with_join_key,
    aggregate_lines_by_product,
    join_lines_to_orders,
    get_non_cancelled_lines,
)
from tillbook.sources.dataset import read_table, read_tables
from tillbook.sources.scratch import materialize


def product_ranking(
    products: DataFrame, categories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rank every sold product by revenue within its direct category.

    Lines are included regardless of order status. Ties share a rank and leave a gap. Categories
    are grouped by id because their names are not unique.
    """
    catalog = products_with_join_key(products).select(
        "product_id", "name", "category_id"
    )
    product_sales = aggregate_lines_by_product(lines).join(catalog, "product_id")
    by_revenue = ordered_groups(
        product_sales, "category_id", [-F.col("revenue")], computed_from=products
    )
    return (
        by_revenue.add(category_rank=Rank("product_id"))
        .rows.join(get_category_names(categories), "category_id")
        .select(
            "category_id",
            "category",
            "product_id",
            F.col("name").alias("product"),
            "units_sold",
            "revenue",
            F.col("category_rank").cast("int"),
        )
        .orderBy("category", "category_rank", "product_id")
    )


def run_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product rankings by revenue, to identify each category's top contributors."""
    return product_ranking(
        *read_tables(spark, data_dir, "products", "categories", "order_lines")
    )


def product_abc_classes(
    lines: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, based on cumulative revenue share.

    Products are taken in descending revenue order. Class A is the smallest set that reaches
    ``a_pct`` of total revenue, class B extends it to ``b_pct``, and the rest are class C.
    """
    product_sales = materialize(
        aggregate_lines_by_product(lines).filter(F.col("revenue") > 0)
    )
    total = F.lit(product_sales.agg(amount_sum("revenue")).first()[0])
    by_revenue = ordered_groups(product_sales, None, [-F.col("revenue"), "product_id"])
    running_revenue = from_cents(F.col("cents_so_far"))
    prior_revenue_x100 = (running_revenue - F.col("revenue")) * 100
    abc_class = (
        F.when(prior_revenue_x100 < total * a_pct, "A")
        .when(prior_revenue_x100 < total * b_pct, "B")
        .otherwise("C")
    )
    return by_revenue.add(
        cents_so_far=RunningSum(to_cents(F.col("revenue")))
    ).rows.select(
        "product_id",
        "revenue",
        percent(running_revenue, total).alias("cumulative_pct"),
        abc_class.alias("class"),
    )


def run_product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ABC classes, separating the top revenue contributors from the long tail."""
    return product_abc_classes(read_table(spark, data_dir, "order_lines"))


def top_products_per_root_month(
    categories: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` products by revenue per root category and month, including ties."""
    category_roots = rooted_nodes(categories.select("id", "parent_id"))
    product_roots = products_with_join_key(products).join(
        category_roots.select(F.col("id").alias("category_id"), "root_id"),
        "category_id",
    )
    monthly_sales = (
        get_non_cancelled_lines(lines, orders)
        .groupBy("product_id", utc_month("ordered_at").alias("month"))
        .agg(revenue().alias("revenue"))
        .join(product_roots.select("product_id", "root_id"), "product_id")
    )
    top_products = top_n_per_group(
        monthly_sales, ["root_id", "month"], "revenue", top_n, "revenue_rank"
    )
    return top_products.select(
        "root_id", "month", "product_id", "revenue", "revenue_rank"
    )


def run_top_products_per_root_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three products by revenue per root category and month."""
    return top_products_per_root_month(
        *read_tables(
            spark, data_dir, "categories", "products", "order_lines", "sales_orders"
        )
    )


def product_margins(
    products: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the gross margin at current cost for each sold product and its direct category."""
    cost_of_goods = (F.col("units_sold") * F.col("cost")).cast(AMOUNT)
    margins = (
        aggregate_lines_by_product(get_non_cancelled_lines(lines, orders))
        .join(products_with_join_key(products), "product_id")
        .select(
            "product_id", "category_id", "revenue", cost_of_goods.alias("cost_of_goods")
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost_of_goods")).cast(AMOUNT))
    )
    return with_group_aggregates(
        margins,
        ["category_id"],
        spread_by="product_id",
        category_margin=(F.sum, "margin"),
        category_revenue=(F.sum, "revenue"),
    ).select(
        *margins.columns,
        percent(F.col("margin"), F.col("revenue")).alias("margin_pct"),
        percent(F.col("category_margin"), F.col("category_revenue")).alias(
            "category_margin_pct"
        ),
    )


def run_product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross margins, to identify products that underperform their category."""
    return product_margins(
        *read_tables(spark, data_dir, "products", "order_lines", "sales_orders")
    )


def mean_rating() -> Column:
    """Return an aggregate expression for the mean rating, rounded once to two decimal places."""
    return ratio(F.sum("rating"), F.count("rating")).cast("decimal(7,2)")


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Compute star counts and mean rating per reviewed product, along with the overall mean."""
    star_counts = [
        F.count_if(F.col("rating") == n).alias(f"stars_{n}") for n in range(1, 6)
    ]
    return (
        reviews.groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count("comment").alias("comment_count"),
            *star_counts,
            mean_rating().alias("avg_rating"),
        )
        .withColumn("overall_avg_rating", reviews.agg(mean_rating()).scalar())
    )


def run_product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings per product, for comparison with the overall mean."""
    return product_rating_summary(read_table(spark, data_dir, "reviews"))


def products_bought_together(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders.

    A lift above 1 means the pair occurs more often than expected by chance.
    """
    baskets = (
        get_non_cancelled_lines(lines, orders)
        .select("order_id", "product_id")
        .toDF("group", "item")
    )
    lift_denominator = F.col("groups_a").cast("double") * F.col("groups_b")
    return co_occurrences(baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("groups_both").alias("orders_both"),
        F.col("groups_a").alias("orders_a"),
        F.col("groups_b").alias("orders_b"),
        (
            F.col("groups_both").cast("double") * F.col("all_groups") / lift_denominator
        ).alias("lift"),
    )


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that are bought together, as candidates for cross-selling."""
    return products_bought_together(
        *read_tables(spark, data_dir, "order_lines", "sales_orders")
    )


def product_price_history(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build each product's price history, one row per run of consecutive sales at one price."""
    sales = join_lines_to_orders(lines, orders).select(
        "product_id", "ordered_at", "line_id", "unit_price", "quantity"
    )
    price_changed = ~F.col("unit_price").eqNullSafe(F.col("previous_price"))
    return (
        ordered_groups(
            sales, "product_id", ["ordered_at", "line_id"], computed_from=lines
        )
        .add(previous_price=Lag("unit_price"))
        .add(run_no=RunningSum(price_changed.cast("int")))
        .rows.groupBy("product_id", "run_no", "unit_price")
        .agg(
            F.min("ordered_at").alias("first_sold_at"),
            F.max("ordered_at").alias("last_sold_at"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
        )
    )


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history of prices charged, reconstructed from the order lines."""
    return product_price_history(
        *read_tables(spark, data_dir, "order_lines", "sales_orders")
    )
