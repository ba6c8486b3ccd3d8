import pytest
from pyspark.sql import functions as F

from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support.compare import collect_multiset, collect_tuples
from tillbook.llm.language_id import train_language_identifier
from tillbook.llm.picking import sample_per_group, take_rows
from tillbook.sources.literal import create_literal_df


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")


def test_duplicate_rows_do_not_reduce_sample_size(spark, any_join):
    rows = [("hot", "same")] * 500 + [("hot", str(n)) for n in range(6)]
    rows += [("small", "a"), ("small", "a"), ("small", None), (None, "b")]
    df = create_literal_df(spark, rows, "kind string, text string")
    sample = collect_multiset(sample_per_group(df, "kind", 4, seed=1), "kind", "text")
    assert set(sample.values()) == {1} and set(sample) <= set(rows)
    assert collect_multiset((kind,) for kind, _ in sample) == {
        ("hot",): 4,
        ("small",): 2,
        (None,): 1,
    }
    assert (
        collect_multiset(
            sample_per_group(df.repartition(5), "kind", 4, seed=1), "kind", "text"
        )
        == sample
    )


def test_language_identifier_trains_on_rows_with_null_ids(spark):
    rows = [
        (None, generate_text(n, 10, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 400)
    ]
    docs = documents(spark, rows, "doc_id long, text string, lang string")
    assert set(train_language_identifier(docs, documents_per_language=2).languages) == {
        *SYLLABLES
    }


def test_take_rows_returns_requested_copies_of_duplicate_and_unique_rows(
    spark, any_join
):
    docs = documents(
        spark, [(1, "a")] * 50 + [(2, "b"), (3, "c"), (4, "d"), (5, "e"), (5, "e")]
    )
    selection = [(1, 50, [1, 4]), (2, 1, [0, 2, 5]), (3, 1, []), (5, 2, [3])]
    selection = create_literal_df(
        spark, selection, "doc_id long, repeats long, places array<int>"
    )
    result = take_rows(docs, F.col("doc_id"), selection)
    assert result.columns == docs.columns
    assert collect_multiset(result, "text") == {("a",): 2, ("b",): 3, ("e",): 1}
    ordered_result = take_rows(docs, F.col("doc_id"), selection, in_order=True)
    assert collect_tuples(ordered_result, "text") == [(text,) for text in "babeab"]
