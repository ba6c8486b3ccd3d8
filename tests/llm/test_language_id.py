import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import SYLLABLES, documents, edge_case_texts, generate_text
from tests.support.compare import collect_multiset, collect_records, collect_tuples
from tillbook.llm import queries
from tillbook.llm.language_id import (
    LanguageIdentifier,
    _build_reference_text,
    identify_languages,
    filter_by_language,
    letters_only,
    train_language_identifier,
)
from tillbook.llm.suffix_automaton import SuffixAutomaton, to_padded_blocks

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "north"] * 20)
    ]
    rows += [
        (100, None, "west"),
        (101, "1 2 3", "west"),
        (None, "skol", None),
        (102, "la " * 9999, "south"),
    ]
    return train_language_identifier(documents(spark, rows, LABELLED_SCHEMA))


def count_phrases(texts, reference):
    blocks, block_offsets = to_padded_blocks(texts)
    return np.add.reduceat(
        SuffixAutomaton.of(reference).count_phrases(blocks), block_offsets
    ).tolist()


def reference_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@given(
    st.text("abé ", min_size=1, max_size=60),
    st.lists(st.text("abcé ", max_size=20), min_size=1),
)
def test_phrase_counts_use_greedy_longest_match(reference, texts):
    reference, texts = reference.encode(), [text.encode() for text in texts]
    assert count_phrases(texts, reference) == [
        reference_phrase_count(text, reference) for text in texts
    ]


def test_long_matches_are_not_split():
    reference = generate_text(1, 600).encode() + b"a" * 7
    texts = [
        reference[9:2057],
        b"a" * 5_000,
        generate_text(2, 900).encode(),
        b"",
        reference[:512] * 4,
    ]
    assert count_phrases(texts, reference) == [
        reference_phrase_count(text, reference) for text in texts
    ]
    assert count_phrases(texts, reference)[0] == 1


def test_predictions_and_scores_match_reference_cross_parsing():
    samples = [
        generate_text(n, 60 * n, lang) for n, lang in enumerate(SYLLABLES, start=1)
    ]
    references = [letters_only(sample.encode()) for sample in samples]
    sizes = tuple(map(len, references))
    model = LanguageIdentifier(
        (*SYLLABLES,), tuple(map(SuffixAutomaton.of, references)), sizes
    )
    texts = [
        f"{generate_text(n, n**3, 'north')} {generate_text(n, n**3 + 1, 'south')}".encode()
        for n in range(8)
    ]
    for text, prediction in zip(
        map(letters_only, texts), model.predict(texts).to_pylist()
    ):
        costs = [
            reference_phrase_count(text, ref) * np.log(len(ref)) for ref in references
        ]
        costs, best_index = np.array(costs) / np.log(sizes).mean(), np.argmin(costs)
        byte_coverage = np.mean([byte in references[best_index] for byte in text])
        score = pytest.approx(byte_coverage / np.exp(costs.min() - costs).sum())
        assert prediction == {"lang_pred": model.languages[best_index], "score": score}


def test_normalisation_keeps_only_letters_and_their_combining_marks():
    assert letters_only("Él, 42 veces!! हिंदी".encode()) == " él veces हिंदी ".encode()
    assert letters_only("12 _ \u0301 ² 😀".encode()) == letters_only(b"\xff") == b""


def test_identifies_language_of_unseen_texts(spark, identifier):
    assert identifier.languages == ("east", "north", "south")
    rows = [
        (n, generate_text(n + 500, 12, lang).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 9)
    ]
    predictions = identify_languages(
        documents(spark, [(n, text, "x") for n, text, _ in rows], LABELLED_SCHEMA),
        identifier,
    )
    assert collect_multiset(predictions, "doc_id", "lang_pred") == collect_multiset(
        (n, lang) for n, _, lang in rows
    )


def test_reference_text_uses_complete_texts_and_skips_oversized_ones():
    short_texts = [
        f"{a}{b} {a}{b}x {a}{b}y ".encode() for a in "abcdefgh" for b in "abcdefgh"
    ]
    long_text = generate_text(1, 5_000).encode()
    assert _build_reference_text([long_text, *short_texts], 500) == b" " + b"".join(
        short_texts[:45]
    )


def test_reference_text_includes_each_prefix_when_all_texts_are_oversized():
    texts = [generate_text(n, 5_000, lang).encode() for n, lang in enumerate(SYLLABLES)]
    reference = _build_reference_text(texts, 3_000)
    assert len(reference) == 3_000
    assert all(letters_only(text)[1:40] in reference for text in texts)


def test_prediction_uses_full_text(identifier):
    text = f"{generate_text(1, 2_000, 'south')} {generate_text(2, 20_000, 'north')}"
    assert identifier.predict([text.encode()]).field("lang_pred").to_pylist() == [
        "north"
    ]


def test_identification_handles_edge_cases(spark, identifier):
    predictions = collect_tuples(
        identify_languages(documents(spark, edge_case_texts()), identifier)
    )
    assert collect_multiset((row[0],) for row in predictions) == collect_multiset(
        (row[0],) for row in edge_case_texts()
    )
    undetermined = [(900, "und", 0), (901, "und", 0), (902, "und", 0), (None, "und", 0)]
    assert collect_multiset(
        row for row in predictions if row[1] == "und"
    ) == collect_multiset(undetermined)
    assert (
        all(0 <= score <= 1 for *_, score in predictions)
        and (905, "north", 1) in predictions
    )


def test_language_ties_are_broken_alphabetically(spark):
    model = train_language_identifier(
        documents(spark, [(1, "ab", "z"), (2, "ab", "y")], LABELLED_SCHEMA)
    )
    assert model.predict([b"ab"]).to_pylist() == [{"lang_pred": "y", "score": 0.5}]


def test_filtering_rejects_unknown_scripts_and_unlisted_languages(spark, identifier):
    rows = [
        (1, generate_text(1, 9)),
        (2, generate_text(2, 9, "south")),
        (3, "这是另一种文字"),
        (4, "123"),
        (5, None),
    ]
    docs = documents(spark, rows)
    assert filter_by_language(docs, identifier).columns == docs.columns
    assert collect_multiset(
        filter_by_language(docs, identifier), "doc_id"
    ) == collect_multiset([(1,), (2,)])
    assert collect_tuples(
        filter_by_language(docs, identifier, languages=["south"]), "doc_id"
    ) == [(2,)]


def test_training_accepts_empty_input_and_enforces_max_languages(spark):
    docs = documents(spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_SCHEMA)
    untrained = train_language_identifier(docs.limit(0))
    assert collect_multiset(identify_languages(docs, untrained)) == collect_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert identify_languages(docs.limit(0), untrained).count() == 0
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_identifier(docs, max_languages=1)


def test_held_out_accuracy(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = collect_records(
        queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    )
    correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(rows) == docs.count() and np.mean(correct) > 0.98
