import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.shops import append_file, make_records
from tillbook import Dataset
from tillbook.schema import (
    STORED_TABLES,
    DEPENDENCY_TIERS,
    OnDelete,
    get_referencing_fields,
)
from tillbook.session import run_concurrently
from tillbook.sources import dataset, files
from tillbook.sources.dataset import Draft
from tillbook.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def test_publish_is_atomic_and_readers_see_a_snapshot(spark, example_dir, output_dir):
    Dataset.open(spark, example_dir).draft(output_dir).publish()
    before = Dataset.open(spark, output_dir)
    draft = before.draft(output_dir)
    draft.replace("products", draft["products"].limit(1))
    draft.append("reviews", draft["reviews"])

    def get_row_counts(shop: Dataset) -> list[int]:
        return [shop[name].count() for name in ("products", "reviews", "customers")]

    assert get_row_counts(Dataset.open(spark, output_dir)) == [4, 2, 6]
    draft.publish()
    assert get_row_counts(Dataset.open(spark, output_dir)) == [1, 4, 6]
    assert get_row_counts(before) == [4, 2, 6]


def test_reads_feed_files_alongside_published_tables(spark, output_dir):
    Draft.empty(spark, output_dir).publish()
    append_file(output_dir, "order_updates", make_records("seq", (1,)))
    assert Dataset.open(spark, output_dir)["order_updates"].count() == 1


def test_concurrent_publish_rejects_second_writer(spark, output_dir):
    first_draft = Draft.empty(spark, output_dir)
    second_draft = Draft.empty(spark, output_dir)
    first_draft.publish(writer="faster")
    with pytest.raises(FileExistsError):
        second_draft.publish(writer="slower")
    assert Dataset.open(spark, output_dir).notes == {"writer": "faster"}


def test_copied_dataset_reads_its_own_files(spark, tmp_path, output_dir):
    draft = Draft.empty(spark, output_dir)
    draft.replace("numbers", spark.range(3))
    draft.publish()
    copy_dir = shutil.copytree(output_dir, tmp_path / "copy")
    numbers_df = Dataset.open(spark, str(copy_dir))["numbers"]
    assert numbers_df.count() == 3 and all(
        "/copy/" in path for path in numbers_df.inputFiles()
    )


def test_only_folders_of_older_versions_are_superseded(spark, output_dir):
    folders = []
    for write in (Draft.replace, Draft.replace, Draft.append):
        draft = Draft.continuing(spark, output_dir)
        write(draft, "numbers", spark.range(3))
        folders.append(draft.publish().tables["numbers"].folders[-1])
    Draft.continuing(spark, output_dir).replace("numbers", spark.range(1))

    assert dataset.list_superseded_folders(spark, output_dir) == folders[:1]
    assert dataset.list_superseded_folders(spark, output_dir, keep_versions=3) == []
    assert Dataset.published(spark, output_dir, version=1)["numbers"].count() == 3


def test_file_arriving_during_or_after_rewrite_is_read_once(spark, tmp_path):
    folder = str(tmp_path / "a shop")

    def read_payment_ids() -> list[int]:
        return sorted(
            row.id for row in Dataset.open(spark, folder)["payments"].collect()
        )

    append_file(folder, "payments", make_records("id", (1,), (2,)))
    for new_id, expected in ((3, [2, 3]), (4, [3, 4])):
        draft = Dataset.open(spark, folder).draft(folder)
        [min_id] = draft["payments"].agg(F.min("id")).first()
        append_file(folder, "payments", make_records("id", (new_id,)))
        draft.replace("payments", draft["payments"].filter(F.col("id") > min_id))
        draft.publish()
        assert read_payment_ids() == expected
    shop_copy = Dataset.open(spark, folder).draft(None).publish()
    assert shop_copy["payments"].count() == 2


def test_rewrite_marks_single_file_table_as_ingested(spark, small_dir, tmp_path):
    shutil.copyfile(f"{small_dir}/payments.parquet", tmp_path / "payments.parquet")
    draft = Dataset.open(spark, str(tmp_path)).draft(str(tmp_path))
    draft.replace("payments", draft["payments"].limit(3))
    draft.publish()
    shop = Dataset.open(spark, str(tmp_path))
    assert shop["payments"].count() == 3
    assert list(shop.absorbed_files("payments").values()) == [shop.inbox("payments")]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        paths = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        files.exists(spark, path) for path in paths
    )


def test_scratch_scope_cleans_up_after_concurrent_actions(spark):
    with scratch_scope():
        dfs = run_concurrently(spark, materialize, [spark.range(3), spark.range(4)])
        paths = [path for df in dfs for path in df.inputFiles()]
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.materialize(spark.range(5))
    paths = first_df.inputFiles()
    second_df, matches = checkpointer.materialize(first_df, F.col("id") > 2)
    assert (second_df.count(), matches) == (5, 2) and not any(
        files.exists(spark, p) for p in paths
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tables_are_declared_in_dependency_order():
    declared = set()
    for tier in DEPENDENCY_TIERS:
        for table in tier:
            assert {fk.references for fk in table.foreign_keys} <= declared | {
                table.name
            }
        declared |= {table.name for table in tier}


def test_deletes_cascade_at_most_one_level():
    for table in STORED_TABLES:
        if any(fk.on_delete is OnDelete.CASCADE for fk in table.foreign_keys):
            assert not get_referencing_fields(table)
