from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    edge_case_texts,
    generate_text,
    tokenize_on_whitespace,
)
from tests.support.compare import collect_multiset, collect_records, collect_tuples
from tillbook.llm import queries
from tillbook.llm.elias_fano import EliasFano, PackedInts
from tillbook.llm.language_model import (
    LanguageModel,
    interpolation_weights,
    score_documents,
    train_language_model,
)
from tillbook.llm.ngram_trie import STEPS_PER_DECADE, quantise
from tillbook.llm.storage import open_file, read_arrays

END = ""
LONGS = st.integers(0, 2**63 - 1) | st.integers(0, 300)


class ReferenceModel:
    """Dictionary-backed n-gram model with the same smoothing as `LanguageModel`."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            for context, token in self.events(text):
                self.counts.update(
                    (*context[n:], token) for n in range(len(context) + 1)
                )
        self.unigrams = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.tokens = sum(self.unigrams.values())
        self.weights = interpolation_weights(self.tokens, order)

    def events(self, text):
        tokens = [END, *tokenize_on_whitespace(text), END]
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def fraction(self, context, token):
        suffixes = [tuple(context[len(context) - n :]) for n in range(len(context) + 1)]
        numerator = sum(
            w * self.counts[(*suffix, token)]
            for w, suffix in zip(self.weights, suffixes)
        )
        denominator = 1 + sum(
            w * self.counts[suffix] for w, suffix in zip(self.weights, suffixes)
        )
        return numerator or self.weights[0], denominator

    def row(self, text):
        events = self.events(text)
        counts = [self.unigrams.get(token, 0) for _, token in events]
        base_score = sum(
            log10((c + 1) / (self.tokens + len(self.unigrams) + 1)) for c in counts
        )
        log_numerator, log_denominator = quantise(
            np.array([self.fraction(*event) for event in events])
        ).sum(axis=0)
        return (
            len(events),
            np.count_nonzero(counts),
            round(base_score, 3),
            (log_numerator - log_denominator) / STEPS_PER_DECADE,
        )


def scored(rows):
    return collect_multiset(
        (doc_id, n, n_known, round(base_score, 3), score)
        for doc_id, n, n_known, base_score, score in rows
    )


def make_corpus():
    return [
        (n, f"{generate_text(n, n % 25)} of the {generate_text(n + 1, 3)} Of THE end")
        for n in range(300)
    ]


@given(st.lists(LONGS))
def test_packed_integers_round_trip(values):
    packed = PackedInts(PackedInts.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@given(
    st.lists(LONGS).map(sorted) | st.lists(st.integers(0, 300)).map(sorted), st.data()
)
def test_elias_fano_random_access_and_successor_search(values, data):
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(sequence))].tolist() == values
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    search_keys = values + data.draw(st.lists(LONGS))
    indices, is_match = sequence.successor(np.array(search_keys, np.int64), start, end)
    assert indices.tolist() == [
        start + sum(v < x for v in values[start:end]) for x in search_keys
    ]
    assert is_match.tolist() == [x in values[start:end] for x in search_keys]


def test_elias_fano_meets_space_bound():
    values = np.cumsum(np.random.default_rng(1).integers(0, 64, 10_000))
    assert 8 * EliasFano.encode(values).nbytes < len(values) * (2.1 + np.log2(32))


@pytest.mark.parametrize(("order", "shards"), [(1, 1), (2, 48), (4, 5)])
def test_scores_match_reference_model(spark, order, shards):
    training_rows = make_corpus() + edge_case_texts()[:5] + edge_case_texts()[6:]
    model = train_language_model(
        documents(spark, training_rows), order, min_shards=shards
    )
    reference = ReferenceModel([text for _, text in training_rows], order)
    assert (model.tokens, model.vocabulary) == (
        reference.tokens,
        len(reference.unigrams),
    )
    assert order == 1 or max(map(len, model.placement.frequent)) > 1

    rows = (
        training_rows[::7]
        + edge_case_texts()
        + [(1, "of the unheard of"), (2, generate_text(7, 50, "south"))]
    )
    actual = collect_tuples(score_documents(documents(spark, rows), model))
    assert scored(actual) == collect_multiset(
        (doc_id, *reference.row(text)) for doc_id, text in rows
    )


def test_rows_with_hash_collisions_or_string_ids_are_scored_separately(spark):
    texts = [text for _, text in make_corpus()]
    model = train_language_model(documents(spark, make_corpus()), min_shards=2)
    reference = ReferenceModel(texts, 2)
    # Spark's hash functions skip nulls, so an ID and a text with the same eight bytes collide.
    colliding_rows = [(int.from_bytes(b"of the a", "little"), None), (None, "of the a")]
    assert (
        len(
            collect_multiset(
                documents(spark, colliding_rows).selectExpr("xxhash64(doc_id, text)")
            )
        )
        == 1
    )
    for rows, id_type in (
        (colliding_rows, "long"),
        ([("1", "of"), ("01", "the end")], "string"),
    ):
        docs = documents(spark, rows, f"doc_id {id_type}, text string")
        actual = collect_tuples(score_documents(docs, model))
        assert scored(actual) == collect_multiset(
            (doc_id, *reference.row(text)) for doc_id, text in rows
        )


@pytest.mark.parametrize(
    "context", [[END], [END, "of"], ["of", "the"], ["new", "the"], ["new"]]
)
def test_smoothed_probabilities_sum_to_one(context):
    reference = ReferenceModel([text for _, text in make_corpus()], 3)
    fractions = [
        reference.fraction(context, token) for token in [*reference.unigrams, "unknown"]
    ]
    assert sum(
        numerator / denominator for numerator, denominator in fractions
    ) == pytest.approx(1)


def test_training_and_scoring_handle_empty_input(spark, output_dir):
    train_language_model(documents(spark, []), folder=output_dir, min_shards=2)
    model = LanguageModel.load(spark, output_dir)
    assert collect_tuples(score_documents(documents(spark, [(1, "a")]), model)) == [
        (1, 2, 0, 0, 0)
    ]
    assert score_documents(documents(spark, []), model).count() == 0
    with open_file(model.shard_files.first().file) as file:
        assert not any(array.flags.writeable for array in read_arrays(file).values())


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, small_dir
):
    docs = queries.read_table(spark, small_dir, "documents")
    rows = collect_records(
        queries.language_model_scores(spark, small_dir).join(docs, "doc_id")
    )
    reference = ReferenceModel([row["text"] for row in rows if not row["held_out"]], 2)
    columns = ("doc_id", "n_tokens", "n_known", "base_score", "score")
    assert scored([row[name] for name in columns] for row in rows) == collect_multiset(
        (row["doc_id"], *reference.row(row["text"])) for row in collect_records(docs)
    )
    assert {row["train_tokens"] for row in rows} == {reference.tokens}
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
