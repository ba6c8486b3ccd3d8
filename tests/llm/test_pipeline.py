import pytest

import corpus_pipeline
from tests.llm.support import documents, edge_case_texts, generate_text
from tests.support.compare import collect_multiset, collect_tuples
from tillbook.sources.literal import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = generate_text(77, 12)
STAGES = dict(corpus_pipeline.STAGES)


def make_corpus():
    rows = [
        (n, generate_text(n, 900), "north", f"source {n % 3}", 1) for n in range(12)
    ]
    rows += [
        (20, generate_text(3, 900).upper(), "north", "source 0", 1),
        (21, generate_text(4, 901), None, None, None),
    ]
    return [
        *rows,
        (22, f"{generate_text(22, 50)} {LEAKED_TEXT}", "north", None, 1),
        (23, "1 2 3", "north", None, 1),
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_literal_df(spark, make_corpus(), SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = create_literal_df(
        spark, [(1, LEAKED_TEXT)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_writes_filtered_and_mixed_documents_to_token_shards(
    spark, corpus_dir
):
    output_rows = sorted(
        collect_tuples(
            corpus_pipeline.run(spark, corpus_dir), "start", "n_tokens", "doc_id"
        )
    )
    ids = [doc_id for *_, doc_id in output_rows]
    assert max(ids) < 20
    for length in range(1, len(ids)):
        for source, share in enumerate((8 / 18, 3 / 18, 7 / 18)):
            assert (
                abs(sum(n % 3 == source for n in ids[:length]) - share * length) <= 1.5
            )
    assert len(set(ids[:8])) == 8
    assert collect_multiset((doc_id % 3,) for doc_id in ids) == {
        (0,): 8,
        (1,): 3,
        (2,): 7,
    }
    assert all(a[0] + a[1] == b[0] for a, b in zip(output_rows, output_rows[1:]))


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [903, 904, 905, 906, 906, 907, 907, None, -(2**63)]),
        ("simhash_near_dedup", [900, 903, 904, 905, 906, 907, 907, None, -(2**63)]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in edge_case_texts()]),
        ("token_output", [doc_id for doc_id, _ in edge_case_texts()]),
    ],
)
def test_stages_handle_edge_cases(spark, corpus_dir, name, ids):
    docs = documents(
        spark, [(*row, "north", None, None) for row in edge_case_texts()], SCHEMA
    )
    result = STAGES[name](spark, docs, corpus_dir)
    assert collect_multiset(result, "doc_id") == collect_multiset(
        (doc_id,) for doc_id in ids
    )
    assert name == "token_output" or result.columns == docs.columns


def test_mixing_handles_edge_cases(spark, corpus_dir):
    docs = documents(
        spark, [(*row, None, None, None) for row in edge_case_texts()], SCHEMA
    )
    copies = collect_multiset(
        STAGES["source_mixing"](spark, docs, corpus_dir), "doc_id", "text"
    )
    assert set(copies) == {
        row for row in edge_case_texts() if row[1] and row[1].strip()
    }
    assert set(copies.values()) <= {1, 2}


def test_stages_handle_language_and_source_ties(spark, corpus_dir):
    docs = documents(
        spark,
        [(n, generate_text(1, 40), "ab"[n % 2], str(n), 1) for n in range(6)],
        SCHEMA,
    )
    assert STAGES["language_id"](spark, docs, corpus_dir).count() == 6
    orderings = [
        collect_tuples(
            STAGES["source_mixing"](
                spark, docs.repartition(num_partitions), corpus_dir
            ),
            "doc_id",
        )
        for num_partitions in (1, 5)
    ]
    assert orderings[0] == orderings[1] and len(orderings[0]) == 9


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_empty_input(spark, corpus_dir, name):
    assert STAGES[name](spark, documents(spark, [], SCHEMA), corpus_dir).count() == 0
