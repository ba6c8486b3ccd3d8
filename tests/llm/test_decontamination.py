import re
from random import Random

import pytest

from tests.llm.support import (
    documents,
    ascii_lower,
    edge_case_texts,
    generate_text,
    run_reference_sql,
)
from tests.support.compare import collect_multiset, collect_records
from tillbook.llm import decontamination, queries
from tillbook.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
ALPHABET = "a b c d e f g h i j k l"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(rows, items):
    shingle_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            shingle_index.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(shingle) for shingle in shingle_index}:
            for start in range(len(words) - size + 1):
                if item_ids := shingle_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def summarize_report(report):
    return collect_multiset(
        (r["doc_id"], r["n_words"], r["n_hit"], (*r["item_ids"],))
        for r in collect_records(report)
    )


def test_reports_expected_spans_and_item_ids(spark):
    items = documents(spark, [(10, ALPHABET), (9, "Short, item!")], BENCHMARK_SCHEMA)
    docs = documents(
        spark,
        [
            (1, "x B-c d e f g h i j K. x short item"),
            (2, "a b c d e f g h i x j"),
            (3, "a b c d e x b c d e f g h i j"),
        ],
    )
    report = {
        row["doc_id"]: row for row in collect_records(find_contamination(docs, items))
    }
    assert report[1]["spans"] == [{"start": 1, "end": 11}, {"start": 12, "end": 14}]
    assert (report[1]["n_words"], report[1]["n_hit"], report[1]["item_ids"]) == (
        14,
        12,
        ["10", "9"],
    )
    assert report[2]["spans"] == report[3]["spans"] == report[3]["item_ids"] == []


@pytest.mark.parametrize("broadcast", [True, False])
def test_edge_cases_match_brute_force(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    tail = " ".join(generate_text(905, 70_000).split()[-12:])
    items = [
        (1, generate_text(1, 25)),
        (1, generate_text(1, 25)),
        (2, generate_text(1, 14)),
        (3, "one"),
        (4, None),
        (5, ""),
    ]
    items += [
        (None, generate_text(909, 11)),
        (6, tail),
        (7, "la " * 12),
        (8, generate_text(907, 7)),
        (11, "École"),
    ]
    rows = edge_case_texts() + [
        (n, f"{generate_text(n + 50, n)} {generate_text(1, n)} {generate_text(n, 3)}")
        for n in range(26)
    ]
    rows += [(30, "la " * 9), (31, "la " * 40), (32, "ÉCOLE"), (33, "école")]
    report = find_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert summarize_report(report) == collect_multiset(
        reference_contamination(rows, items)
    )


def test_saturated_filter_and_shared_shingles_match_brute_force(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(decontamination, "_FILTER_WORDS", 4)
    rng = Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(8, 30))) for _ in range(400)]
    rows = list(enumerate(texts[:200]))
    items = list(enumerate(texts[190:]))
    report = find_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert summarize_report(report) == collect_multiset(
        reference_contamination(rows, items)
    )


def test_partial_containment_tolerates_one_changed_word(spark):
    items = documents(spark, [(1, "a b c d e f g h i j")], BENCHMARK_SCHEMA)
    docs = documents(
        spark, [(1, "a b c d x f g h i j"), (2, "a x c d x f g h x j"), (3, "b c d e")]
    )
    report = find_contamination(docs, items, shingle_words=2, containment=0.7)
    assert collect_multiset(report, "doc_id", "n_hit") == collect_multiset(
        [(1, 10), (2, 0), (3, 0)]
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = documents(
        spark, [(1, ALPHABET), (1, "clean"), (None, ALPHABET), (None, None)]
    )
    clean_df = drop_contaminated(
        docs, documents(spark, [(1, ALPHABET)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == collect_multiset(
        [(1, "clean"), (None, None)]
    )


def test_empty_input(spark):
    docs = documents(spark, [(1, "a b")])
    items = documents(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert summarize_report(
        find_contamination(docs, items.limit(0))
    ) == collect_multiset([(1, 2, 0, ())])
    assert find_contamination(docs.limit(0), items).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    report = collect_multiset(queries.benchmark_contamination(spark, small_dir))
    assert report == collect_multiset(
        run_reference_sql(small_dir, "benchmark_contamination")
    )
    assert any(row[-1] for row in report)
