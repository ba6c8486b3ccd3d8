import pytest

from tests.support.compare import count_spark_jobs, collect_tuples
from tillbook.operators.ordered import number_rows, ordered_groups
from tillbook.reports.products import run_product_ranking
from tillbook.sources.footers import may_exceed_row_count
from tillbook.sources.scratch import materialize


@pytest.mark.parametrize("folder", ["plain", "with space and 100%"])
def test_size_check_reads_parquet_footers_without_spark_job(spark, tmp_path, folder):
    spark.range(0, 300, numPartitions=3).write.parquet(str(tmp_path / folder))
    df = spark.read.parquet(str(tmp_path / folder))
    results = []
    limits = (0, 299, 300)
    assert (
        count_spark_jobs(
            spark, lambda: results.extend(may_exceed_row_count(df, n) for n in limits)
        )
        == 0
    )
    assert results == [True, True, False]
    assert count_spark_jobs(spark, df.count) > 0


def test_size_check_treats_many_files_as_large_and_counts_in_memory_rows(spark):
    assert may_exceed_row_count(
        materialize(spark.range(0, 40, numPartitions=20)), 1_000
    )
    assert [may_exceed_row_count(spark.range(10), limit) for limit in (9, 10)] == [
        True,
        False,
    ]


def test_product_ranking_is_lazily_evaluated(spark, sample_dir):
    assert count_spark_jobs(spark, lambda: run_product_ranking(spark, sample_dir)) == 0


def test_blocks_are_based_on_derived_rows_not_source_table(spark, tiny_blocks):
    source_df = materialize(spark.range(5_000))
    assert (
        ordered_groups(
            source_df.filter("id < 4"), None, ["id"], computed_from=source_df
        ).hot
        is None
    )
    numbered_df = number_rows(
        source_df.filter("id % 50 = 0"), ["id"], "number", computed_from=source_df
    )
    assert sorted(collect_tuples(numbered_df)) == [(50 * n, n + 1) for n in range(100)]
    assert number_rows(
        source_df.filter("id < 0"), ["id"], "number", computed_from=source_df
    ).isEmpty()
