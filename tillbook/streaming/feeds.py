"""Streaming job that applies the order update and stock movement feeds to a shop dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.feeds import FEED_HANDLERS, feed_outcomes
from tillbook.plans.outcomes import OUTCOMES_SCHEMA, OUTCOMES_TABLE, get_feed_outcomes
from tillbook.plans.storage import partition_updated_tables
from tillbook.schema import Table
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Draft
from tillbook.sources.scratch import materialize
from tillbook.streaming.runner import TriggerConfig, StreamJob


def stream_shop_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply both feeds incrementally to a copy of the shop and return every row's outcome.

    The output starts as a copy of the shop, with orders and products partitioned by id. After each
    batch it is a consistent shop dataset with a complete status log and ledger. A batch rewrites
    only the partitions it changes. Spark deduplicates the feeds, so a batch only needs the outcomes
    in its own ``seq`` range to skip rows that other jobs have already processed.
    """
    job = StreamJob("shop_feeds", spark, data_dir, output_dir, pace)

    def copy_shop(output: Draft) -> None:
        output.tables.update(job.shop.tables)
        partition_updated_tables(output)

    def read_feeds() -> DataFrame:
        updates, movements = (
            job.read(name).select(
                F.lit(name).alias("feed"), "seq", F.struct("*").alias(name)
            )
            for name in (feed.name for feed in FEED_HANDLERS)
        )
        combined_df = updates.unionByName(movements, allowMissingColumns=True)
        return combined_df.dropDuplicates(["feed", "seq"])

    def apply_batch(batch_df: DataFrame, output: Draft) -> None:
        materialized_df = materialize(batch_df)
        seq_ranges = dict(
            materialized_df.groupBy("feed")
            .agg(F.array(F.min("seq"), F.max("seq")))
            .collect()
        )

        def apply_feed(feed: Table) -> None:
            feed_df = materialized_df.filter(F.col("feed") == feed.name).select(
                f"{feed.name}.*"
            )
            processed_df = get_feed_outcomes(output, feed).filter(
                F.col("seq").between(*seq_ranges[feed.name])
            )
            FEED_HANDLERS[feed](output, feed_df.join(processed_df, "seq", "left_anti"))

        run_concurrently(
            output.spark,
            apply_feed,
            [feed for feed in FEED_HANDLERS if feed.name in seq_ranges],
        )

    job.start_output({OUTCOMES_TABLE: OUTCOMES_SCHEMA}, copy_shop)
    return feed_outcomes(job.run(read_feeds, apply_batch))
