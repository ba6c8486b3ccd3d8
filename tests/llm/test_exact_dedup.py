from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, ascii_lower, edge_case_texts, run_reference_sql
from tests.support.compare import collect_multiset, physical_plan
from tillbook.llm import queries
from tillbook.llm.exact_dedup import find_exact_duplicates

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id


def test_case_folding_is_ascii_only(spark):
    rows = [(1, "Café"), (2, "cafÉ"), (3, "CAFé"), (4, "café "), (5, None), (6, "")]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert collect_multiset(result_df, *DECISION_COLUMNS) == collect_multiset(
        [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 4, 1, True)]
        + [(5, 6, 2, False), (6, 6, 2, True)]
    )
    assert (
        result_df.filter("doc_id = 3").first().digest
        == sha256("café".encode()).digest()
    )


@pytest.mark.parametrize("salts", [1, 2, 256])
def test_handles_edge_cases_and_hot_key(spark, salts):
    rows = edge_case_texts() + [
        (n, "Hot" if n % 3 == 0 else f"text {n % 40}") for n in range(150)
    ]
    result_df = find_exact_duplicates(documents(spark, rows), salts)
    assert collect_multiset(result_df, *DECISION_COLUMNS) == collect_multiset(
        reference_exact_dedup(rows)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, f"text {n % 7}") for n in range(30)] + edge_case_texts()
    result_df = find_exact_duplicates(
        documents(spark, rows), digest=lambda text: F.length(text) % 2
    )
    assert collect_multiset(result_df, *DECISION_COLUMNS) == collect_multiset(
        reference_exact_dedup(rows)
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert collect_multiset(result_df) == collect_multiset(
        run_reference_sql(sample_dir, "exact_duplicates")
    )
    assert "Python" not in physical_plan(result_df)
