"""Tests for bucketed joins, Hilbert clustering for lookups, and partitioning for incremental updates."""

import re
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, collect_multiset, physical_plan
from tests.support.shops import append_file, make_records, write_shop
from tests.test_publishing import part_files
from tillbook import Dataset
from tillbook.functions.curves import hilbert_index
from tillbook.operators.colocated import join_orders
from tillbook.operators.mutation import update_rows
from tillbook.plans import purge, storage
from tillbook.plans.orders import (
    merge_order_updates,
    recompute_order_totals,
    with_line_totals,
)
from tillbook.reports.sales import join_lines_to_orders
from tillbook.session import temporary_settings
from tillbook.sources.dataset import Draft
from tillbook.sources.layout import LOOKUP_LAYOUTS
from tillbook.sources.literal import create_literal_df
from tillbook.sources.partitions import (
    Ranges,
    lookup_rows,
    partition_by_id,
    upsert_rows,
)
from tillbook.sources.scratch import materialize
from tillbook.sql import load_query


def make_numbers_draft(spark, output_dir: str, row_count: int = 20_000) -> Draft:
    draft = Draft.empty(spark, output_dir)
    ids = spark.range(-100, 3 * row_count - 100, 3).union(spark.range(2**62, 2**62 + 1))
    draft.replace("numbers", ids.withColumn("value", F.lit(0)))
    partition_by_id(draft, "numbers")
    return draft


def test_bucketed_tables_join_and_group_without_shuffle(
    spark, small_dir, output_dir, request
):
    storage.write_bucketed_tables(spark, small_dir, output_dir)
    for table in spark.sql("SHOW TABLES LIKE 'tillbook_buckets_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    request.getfixturevalue("no_broadcasts")
    unbucketed = Dataset.open(spark, small_dir)
    bucketed = Dataset.open(spark, output_dir)
    for query in (
        lambda tables: join_lines_to_orders(
            tables["order_lines"], tables["sales_orders"]
        ),
        lambda tables: with_line_totals(tables["sales_orders"], tables["order_lines"]),
        lambda tables: join_orders(tables, "payments", "payment_id"),
    ):
        assert "Exchange" in physical_plan(query(unbucketed))
        assert "Exchange" not in physical_plan(query(bucketed))
        assert collect_multiset(query(bucketed)) == collect_multiset(query(unbucketed))
    assert " Sort " not in physical_plan(storage.bucketed_purchases(spark, output_dir))


def test_hot_key_does_not_skew_buckets_and_appended_rows_still_join(
    spark, tmp_path, tiny_blocks
):
    lines = make_records(
        "id order_id", *((n, n // 3 if n % 3 else 1) for n in range(900)), (900, None)
    )
    orders = make_records("id", *((n,) for n in range(290)))
    data_dir = write_shop(tmp_path, sales_orders=orders, order_lines=lines)
    storage.write_bucketed_tables(spark, data_dir, data_dir, buckets=8)
    bucketed_dir, unbucketed_dir = (
        Dataset.open(spark, data_dir).tables["order_lines"].folders
    )
    bucket_sizes = spark.read.parquet(bucketed_dir).groupBy(F.input_file_name()).count()
    assert (
        spark.read.parquet(unbucketed_dir).count() == 302
        and bucket_sizes.where("count < 110").count() == 8
    )

    append_file(data_dir, "sales_orders", make_records("id", (295,)))
    append_file(
        data_dir,
        "order_lines",
        make_records("id order_id", (901, 295), (902, 7), (903, 999)),
    )
    joined = storage.bucketed_purchases(spark, data_dir)
    assert_matches_sql(joined, data_dir, load_query("plans", "bucketed_purchases"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(storage.bucketed_purchases(spark, data_dir))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("Bucketed: true") == 3
    )


def test_updates_and_cascading_deletes_preserve_bucketing(
    spark, small_dir, tmp_path, request
):
    unbucketed_dir = str(tmp_path / "plain")
    bucketed_dir = str(tmp_path / "bucketed")
    storage.write_bucketed_tables(spark, small_dir, bucketed_dir)
    for source_dir, target_dir in (
        (small_dir, unbucketed_dir),
        (bucketed_dir, bucketed_dir),
    ):
        recompute_order_totals(spark, source_dir, target_dir)
        merge_order_updates(spark, target_dir, target_dir)
        purge.purge_cancelled_orders(spark, target_dir, target_dir)

    request.getfixturevalue("no_broadcasts")
    expected = Dataset.open(spark, unbucketed_dir)
    actual = Dataset.open(spark, bucketed_dir)
    for name in storage.ORDER_KEY_COLUMNS:
        assert actual[name].dtypes == expected[name].dtypes and collect_multiset(
            actual[name]
        ) == collect_multiset(expected[name])
    for name in ("order_lines", "payments", "order_audit"):
        assert "Exchange" not in physical_plan(join_orders(actual, name, "own_id"))


def test_compaction_merges_appended_rows_into_buckets(spark, tmp_path, no_broadcasts):
    tables = {
        "sales_orders": make_records("id", (1,)),
        "order_lines": make_records("id order_id", (1, 1)),
    }
    data_dir = write_shop(tmp_path, **tables)
    storage.write_bucketed_tables(spark, data_dir, data_dir, buckets=4)
    for n in (2, 3):
        append_file(data_dir, "sales_orders", make_records("id", (n,)))
        append_file(data_dir, "order_lines", make_records("id order_id", (n, 5 - n)))
    storage.compact_tables(spark, data_dir, data_dir, max_folders=2)
    joined = storage.bucketed_purchases(spark, data_dir)
    assert "Exchange" not in physical_plan(joined)
    assert collect_multiset(joined, "line_id", "order_id") == collect_multiset(
        [(1, 1), (2, 3), (3, 2)]
    )


def test_hot_key_stays_unbucketed_after_delete(spark, tmp_path, tiny_blocks):
    lines = make_records(
        "id order_id", *((n, n // 3 if n % 3 else 1) for n in range(900))
    )
    orders = make_records(
        "id status", *((n, "paid" if n % 2 else "cancelled") for n in range(300))
    )
    data_dir = write_shop(tmp_path, sales_orders=orders, order_lines=lines)
    storage.write_bucketed_tables(spark, data_dir, data_dir, buckets=8)
    purge.purge_cancelled_orders(spark, data_dir, data_dir)
    table_dirs = Dataset.open(spark, data_dir).tables["order_lines"].folders
    assert [spark.read.parquet(path).count() for path in table_dirs] == [298, 302]


def test_deletes_preserve_partitioning(spark, small_dir, tmp_path):
    unpartitioned_dir = str(tmp_path / "plain")
    partitioned_dir = str(tmp_path / "partitioned")
    before = storage.prepare_partitioned_shop(spark, small_dir, partitioned_dir)
    for source_dir, target_dir in (
        (small_dir, unpartitioned_dir),
        (partitioned_dir, partitioned_dir),
    ):
        purge.retire_sold_out_products(spark, source_dir, target_dir)
        purge.purge_cancelled_orders(spark, target_dir, target_dir)
    expected = Dataset.open(spark, unpartitioned_dir)
    actual = Dataset.open(spark, partitioned_dir)
    for name in storage.UPDATED_TABLES:
        assert (
            Ranges.of(actual.tables[name]) == Ranges.of(before.tables[name]) is not None
        )
        assert collect_multiset(actual[name]) == collect_multiset(expected[name])


@pytest.mark.parametrize("corner", [(0, 0), (3584, 1024)])
def test_consecutive_hilbert_indexes_map_to_adjacent_cells(spark, corner):
    cells = spark.range(512**2).selectExpr(
        f"int({corner[0]} + id % 512) AS x", f"int({corner[1]} + id DIV 512) AS y"
    )
    indexed_cells = cells.select(
        hilbert_index(F.col("x"), F.col("y")).alias("place"), "x", "y"
    ).toPandas()
    deltas = indexed_cells.sort_values("place").diff().dropna()
    assert (deltas["place"] == 1).all() and (
        deltas["x"].abs() + deltas["y"].abs() == 1
    ).all()


def test_lookups_by_product_and_by_order_both_skip_most_files(spark, output_dir):
    lines = spark.range(200_000).selectExpr(
        "id",
        "7 * (id DIV 3) AS order_id",
        "if(id % 3 = 0, 1, pmod(xxhash64(id), 100) * pmod(hash(id), 100)) AS product_id",
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    draft = Draft.empty(spark, output_dir)
    with temporary_settings(spark, shuffle_settings):
        draft.replace("lines", lines, LOOKUP_LAYOUTS["order_lines"])
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in part_files(draft, "lines")
    ]
    assert (
        len(row_groups) == 64 and sum(group.num_rows for group in row_groups) == 200_000
    )
    assert max(group.num_rows for group in row_groups) < 2 * 200_000 / 64
    for column_index, values in (
        (1, range(0, 460_000, 4_999)),
        (2, range(2, 9_000, 53)),
    ):
        column_stats = [group.column(column_index).statistics for group in row_groups]
        files_scanned = [
            sum(stats.min <= value <= stats.max for stats in column_stats)
            for value in values
        ]
        assert (
            max(files_scanned) <= 64 / 3
            and sum(files_scanned) / len(files_scanned) <= 64 / 5
        )


def test_small_update_reads_and_writes_only_affected_partitions(spark, output_dir):
    draft = make_numbers_draft(spark, output_dir)
    original_dirs = draft.tables["numbers"].folders
    updates = [(2, 7), (30_002, 7), (50_000, 0), (3, 7)]
    source = materialize(create_literal_df(spark, updates, "id long, new int"))
    plan = physical_plan(lookup_rows(draft, "numbers", source, ["id"]))
    assert re.search(r"PartitionFilters: \[[^\]]*dynamicpruning", plan)

    # Corrupt the unaffected partitions so that reading any of them fails.
    ranges = Ranges.of(draft.tables["numbers"])
    affected_suffixes = tuple(f"={key >> ranges.bits}" for key, _ in updates)
    unaffected_files = [
        file
        for file in part_files(draft, "numbers")
        if not file.parent.name.endswith(affected_suffixes)
    ]
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    changed = update_rows(draft, "numbers", source, value=F.col("new"))
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert len(unaffected_files) >= 4 and collect_multiset(changed) == collect_multiset(
        updates[:2]
    )
    assert len(set(original_dirs) - set(draft.tables["numbers"].folders)) == 2
    assert collect_multiset(draft["numbers"], "value") == {(0,): 19_999, (7,): 2}


def test_update_spans_partitions_from_multiple_datasets_and_unpartitioned_rows(
    spark, tmp_path
):
    draft = (
        make_numbers_draft(spark, str(tmp_path / "first"))
        .publish()
        .draft(str(tmp_path / "second"))
    )
    for step, ids in enumerate(([2], [2, 3, 50_000]), start=1):
        draft.append(
            "numbers", create_literal_df(spark, [(step + 2, 0)], "id long, value int")
        )
        source = create_literal_df(spark, [(key,) for key in ids], "id long")
        update_rows(draft, "numbers", source, value=F.col("value") + 1)
    result = draft.publish()["numbers"]
    assert collect_multiset(result.where("value > 0")) == collect_multiset(
        [(2, 2), (3, 1), (50_000, 1)]
    )
    assert result.count() == result.distinct().count() == 20_003
    assert all(
        "_range_" in Path(urlparse(file).path).parent.name
        for file in result.inputFiles()
    )


def test_upsert_replaces_by_key_and_repartitions_as_table_grows(spark, output_dir):
    draft = Draft.empty(spark, output_dir)
    expected = {}
    partition_counts = []
    draft.clear("latest", spark.range(0).withColumn("step", F.lit(0)).schema)
    for step, (start, end) in enumerate([(0, 3), (2, 600), (1, 2), (500, 40_000)]):
        batch = spark.range(start, end).withColumn("step", F.lit(step))
        upsert_rows(draft, "latest", batch, ["id"])
        expected |= dict.fromkeys(range(start, end), step)
        partition_counts.append(len(draft.tables["latest"].folders))
    draft.publish()
    assert collect_multiset(
        Dataset.open(spark, output_dir)["latest"]
    ) == collect_multiset(expected.items())
    assert all(
        previous <= current <= 16 for previous, current in pairwise(partition_counts)
    )
