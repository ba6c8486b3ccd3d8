import base64
import os
import random
import re
from collections import Counter
from math import log2
from statistics import quantiles

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.languages import PARAGRAPHS
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support.compare import assert_matches_sql, collect_multiset, collect_records
from tillbook.llm import queries
from tillbook.llm.fertility import (
    FilterRules,
    calibrate_bands,
    drop_rejected,
    evaluate_documents,
    measure_documents,
)
from tillbook.llm.text_measures import (
    COUNT_METRICS,
    ENTROPY_TOKENS,
    RATIO_METRICS,
    measure,
)
from tillbook.llm.vocabularies import Vocabulary
from tillbook.sql import load_query

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PIECE_VOCABULARY = "piece_bpe_32k"


@pytest.fixture(scope="module")
def vocabularies():
    return queries.load_public_vocabularies()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_verdicts_by_doc_id(spark, vocabularies, rows):
    verdicts_df = evaluate_documents(
        measure_documents(documents(spark, rows, LABELLED_SCHEMA), vocabularies)
    )
    return {row["doc_id"]: row for row in collect_records(verdicts_df)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aa  \n\n\té#\xa0\x1f", max_size=80), min_size=1, max_size=4))
def test_counts_match_reference_implementation(vocabularies, texts):
    metrics = measure(vocabularies, [text.encode() for text in texts]).to_pylist()
    assert [tuple(map(row.get, COUNT_METRICS)) for row in metrics] == list(
        map(plain_counts, texts)
    )


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 900), generate_text(2, 40, "east"), "ꙮ ☃ <s> 😀\n\n  x", "a"],
)
def test_ratios_match_full_text_encoding(vocabularies, text):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{PIECE_VOCABULARY}.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_path)
    normalized_text = " ".join(split_words(text))
    ids = tokenizer.encode(normalized_text)
    windows = [
        ids[start : start + ENTROPY_TOKENS]
        for start in range(0, len(ids), ENTROPY_TOKENS)
    ]
    bits = sum(
        -log2(window.count(token) / len(window))
        for window in windows
        for token in window
    )
    max_bits = sum(len(window) * log2(len(window)) for window in windows)
    num_fallbacks = sum(map(tokenizer.is_byte, ids))
    expected = [
        (len(normalized_text) + 1) / len(ids),
        num_fallbacks / len(ids),
        bits / max_bits if max_bits else 1,
    ]
    _, metrics = measure(vocabularies, [b"other text", text.encode()]).to_pylist()
    assert [
        metrics[f"{PIECE_VOCABULARY}_{ratio}"] for ratio in RATIO_METRICS
    ] == pytest.approx(expected)


def test_batch_encoding_matches_per_word_encoding(vocabularies):
    words = [
        *generate_text(3, 200).split(),
        "a▁b",
        "\xa0",
        "\xa0",
        "▁",
        "'s",
        "…",
        *generate_text(4, 70).split(),
    ]
    for tokenizer in (vocabulary.load() for vocabulary in vocabularies):
        assert tokenizer.spell(words).to_pylist() == [
            tokenizer.encode(word) for word in words
        ]


def test_detects_dominant_script(vocabularies):
    texts = ["(да) нет ok", "123456 ab", "これは 日本語", "ᚠᚢᚦ", "12 --", ""]
    scripts = (
        measure(vocabularies, [text.encode() for text in texts])
        .field("script")
        .to_pylist()
    )
    assert scripts == ["cyrillic", "latin", "cjk", "other", "none", "none"]


def test_each_ratio_rejects_junk_with_per_language_bands(spark, vocabularies):
    languages = ["north"] * 8 + ["south", "east"]
    rows = [
        (n, generate_text(n, 250, languages[n % 10]), languages[n % 10])
        for n in range(400)
    ]
    # Synthetic junk: base64 data, prose with runic characters, a tiny vocabulary, and numbers only.
    rng = random.Random(1)
    junk_by_reason = {
        f"{PIECE_VOCABULARY}_chars_per_token": [
            base64.b64encode(rng.randbytes(9)).decode() for _ in rows
        ],
        f"{PIECE_VOCABULARY}_fallback_share": [
            word + "ᚠ" * (len(word) > 9) for word in rows[0][1].split()
        ],
        f"{PIECE_VOCABULARY}_entropy": rng.choices(generate_text(5, 9).split(), k=250),
        "script": [str(rng.random()) for _ in range(50)],
    }
    rows += [
        (-n, " ".join(words), "north")
        for n, words in enumerate(junk_by_reason.values(), start=1)
    ]
    verdicts = get_verdicts_by_doc_id(spark, vocabularies, rows)
    assert all(verdicts[n]["kept"] for n in range(400))
    for n, reason in enumerate(junk_by_reason, start=1):
        assert reason in verdicts[-n]["reasons"]
        assert not verdicts[-n]["kept"] and not verdicts[-n]["base_failed"]


def test_rare_language_falls_back_to_script_bands_and_rare_script_to_limits(
    spark, vocabularies
):
    common_words = "the of house water between children morning together little because people never"
    rows = [(n, generate_text(n, 250), "north") for n in range(200)]
    texts = [
        " ".join(random.Random(n).sample(common_words.split() * 3, 36))
        for n in range(31)
    ]
    rows += [
        (300, texts[0], "rare"),
        (301, texts[0], None),
        (302, generate_text(1, 250, "east"), "rare"),
    ]
    rows += [(400 + n, text, "easy") for n, text in enumerate(texts)]
    verdicts = get_verdicts_by_doc_id(spark, vocabularies, rows)
    assert [verdicts[n]["kept"] for n in (300, 301, 302, 400)] == [
        False,
        False,
        True,
        True,
    ]


def test_per_script_limits_accept_natural_language_prose(spark, vocabularies):
    rows = [
        (n, text, language) for n, (language, text) in enumerate(PARAGRAPHS.items())
    ]
    verdicts = get_verdicts_by_doc_id(spark, vocabularies, rows)
    assert {
        language: verdicts[n] for n, _, language in rows if verdicts[n]["reasons"]
    } == {}


def test_bands_use_exact_quartiles_and_ignore_duplicates(spark, vocabularies):
    rows = [(n, generate_text(n, 60), "north") for n in range(50)]
    metrics_df = measure_documents(
        documents(spark, rows + rows[:1] * 200, LABELLED_SCHEMA), vocabularies
    )
    metric = f"{PIECE_VOCABULARY}_chars_per_token"
    rules = FilterRules(least_tolerance=dict.fromkeys(RATIO_METRICS, 0.0))
    values = [round(row[metric], 3) for row in collect_records(metrics_df.distinct())]
    q1, median, q3 = quantiles(values, method="inclusive")
    bands = {
        row["group"]: row["bands"][metric]
        for row in collect_records(calibrate_bands(metrics_df, rules))
    }
    expected = pytest.approx({"median": median, "tolerance": rules.spread * (q3 - q1)})
    assert bands == {"latin": expected, "latin/north": expected}


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_edge_cases(spark, request, vocabularies, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rows = [
        *edge_case_texts(),
        (1, "x" * 50_000),
        *((n, generate_text(n, 30)) for n in range(2, 40)),
    ]
    docs = documents(spark, rows)
    verdicts_df = evaluate_documents(measure_documents(docs, vocabularies))
    assert collect_multiset(verdicts_df, "doc_id", *COUNT_METRICS) == collect_multiset(
        (n, *plain_counts(text)) for n, text in rows
    )

    accepted_df = drop_rejected(docs, verdicts_df)
    assert accepted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_multiset(accepted_df, "doc_id", "text") == collect_multiset(
        row for row in rows if len(split_words(row[1])) >= 10
    )


def test_empty_input_and_unsupported_vocabulary_extension(
    spark, vocabularies, tokenizer_file
):
    assert get_verdicts_by_doc_id(spark, vocabularies, []) == {}
    with pytest.raises(ValueError, match="must end in"):
        Vocabulary.from_file(tokenizer_file)


def test_query_counts_match_reference_sql_and_verdicts_agree_with_labels(
    spark, sample_dir
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    counts_df = verdicts_df.select("doc_id", *COUNT_METRICS, "base_failed")
    assert_matches_sql(counts_df, sample_dir, load_query("llm", "base_quality_counts"))
    assert verdicts_df.filter("base_failed AND kept").isEmpty()

    labelled_df = verdicts_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]
