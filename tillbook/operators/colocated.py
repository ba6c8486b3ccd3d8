"""Bucketed storage and co-located joins for orders and their child tables.

Each bucket is read by a single task, so rows with hot order keys go to a separate unbucketed folder
to avoid skew. Rows appended later are also unbucketed. Every report reads a fully bucketed table as
a bucketed table; ``join_orders`` also avoids the shuffle when a table has unbucketed folders.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.groups import union_all
from tillbook.operators.lookup import join_lookup
from tillbook.operators.ordered import find_hot_keys
from tillbook.operators.screening import materialize_matches
from tillbook.sources.buckets import Buckets
from tillbook.sources.dataset import Dataset, Draft, TableFiles
from tillbook.sources.scratch import materialize


def write_bucketed_table(
    draft: Draft, table_name: str, df: DataFrame, buckets: Buckets
) -> None:
    """Overwrite a table with ``df``, bucketing all rows except those with hot keys.

    A key is hot if it holds more than one bucket's share of the existing table's rows.
    """
    existing = draft[table_name]
    unbucketed_folders = ()
    df = df.select(*existing.columns).to(existing.schema.toNullable())
    if hot_keys := find_hot_keys(existing, buckets.key, buckets.count):
        is_hot = F.col(buckets.key).isin(hot_keys).eqNullSafe(True)
        unbucketed_folders = draft.write(
            table_name, df.filter(is_hot).hint("rebalance")
        ).folders
        df = df.filter(~is_hot)
    folders = (buckets.write(df, draft.new_folder(table_name)), *unbucketed_folders)
    draft.tables[table_name] = replace(draft.tables[table_name], folders=folders)


def join_orders(dataset: Dataset, table_name: str, id_alias: str) -> DataFrame:
    """Inner join a table to its orders, renaming the table's ``id`` to ``id_alias``.

    The order's ``status`` is renamed to ``order_status``. Rows with no matching order are dropped.
    """

    def read_orders(table: TableFiles) -> DataFrame:
        renames = {"id": "order_id", "status": "order_status"}
        return table.read(dataset.spark).withColumnsRenamed(renames)

    def read_child_table(table: TableFiles) -> DataFrame:
        return table.read(dataset.spark).withColumnRenamed("id", id_alias)

    order_files = dataset.tables["sales_orders"]
    main_df, *unbucketed_dfs = map(
        read_child_table, _split_table_files(dataset.tables[table_name])
    )
    joined_dfs = [
        main_df.join(read_orders(part), "order_id")
        for part in _split_table_files(order_files)
    ]
    for df in unbucketed_dfs:
        order_ids = materialize(df.select("order_id").distinct())
        matched_orders = union_all(
            materialize_matches(read_orders(part), order_ids, ["order_id"])
            for part in _split_table_files(order_files)
        )
        joined_dfs.append(
            join_lookup(
                df.dropna(subset="order_id"), matched_orders, "order_id", id_alias
            )
        )
    return union_all(joined_dfs)


def _split_table_files(table: TableFiles) -> list[TableFiles]:
    """Split a table into its bucketed and unbucketed folders, in that order, if it has both."""
    if len(table.folders) < 2 or Buckets.of(table.folders[0]) is None:
        return [table]
    return [
        replace(table, folders=part) for part in (table.folders[:1], table.folders[1:])
    ]
