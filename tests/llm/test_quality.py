from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.support import documents, edge_case_texts, generate_text
from tests.support.compare import collect_multiset, collect_records, collect_tuples
from tillbook.llm import queries
from tillbook.llm.quality import (
    QualitySettings,
    extract_features,
    fit,
    score_quality,
    train_quality_classifier,
)

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_SETTINGS = QualitySettings(hash_bits=14)


def make_low_quality_text(seed):
    """Generate synthetic low-quality text: all-caps exclamations or a single repeated word."""
    words = generate_text(seed, 40).split()
    return " ".join(
        [words[0]] * 40 if seed % 4 else [f"{word.upper()}!!" for word in words]
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, 40) if n % 2 else make_low_quality_text(n))
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (900, 0),
        (901, None),
        (None, 1),
        (904, 7),
    ]
    return documents(spark, rows + edge_case_texts()), documents(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(training):
    return train_quality_classifier(*training, SMALL_SETTINGS)


def test_extracts_word_unigrams_bigrams_and_char_ngrams():
    unigrams, bigrams, *char_ngrams = extract_features(
        "éa  b\nb".encode(), SMALL_SETTINGS
    )
    assert [len(features) for features in (unigrams, bigrams, *char_ngrams)] == [
        2,
        2,
        5,
        3,
        1,
    ]
    assert bigrams[1] == [*extract_features(b"c c", SMALL_SETTINGS)][1][0]


def test_classifies_unseen_documents_using_full_text(spark, classifier):
    rows = [
        (n, generate_text(n, 40) if n % 2 else make_low_quality_text(n))
        for n in range(300, 340)
    ]
    rows.append((340, generate_text(1, 500) + f" {make_low_quality_text(4)}" * 2_000))
    scored = score_quality(documents(spark, rows), classifier)
    assert collect_multiset(scored, "doc_id", "predicted") == collect_multiset(
        (n, n % 2) for n, _ in rows
    )


def test_edge_case_scores_match_softmax_of_mean_embedding(spark, classifier):
    def reference_score(text):
        buckets = np.concatenate(
            [*extract_features((text or "").encode(), SMALL_SETTINGS)]
        )
        mean_embedding = classifier.embeddings[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(classifier.weights @ mean_embedding + classifier.bias)
        return exp_logits[1] / exp_logits.sum()

    scored = collect_tuples(
        score_quality(documents(spark, edge_case_texts()), classifier),
        "doc_id",
        "score",
    )
    assert collect_multiset((row[0],) for row in scored) == collect_multiset(
        (row[0],) for row in edge_case_texts()
    )
    expected = sorted(reference_score(text) for _, text in edge_case_texts())
    assert sorted(score for _, score in scored) == pytest.approx(expected, abs=1e-5)


def test_bounded_sample_does_not_depend_on_partitioning(training):
    docs, labels = training
    settings = QualitySettings(hash_bits=10, max_examples=50, max_sample_bytes=8_000)
    model_a, model_b = (
        train_quality_classifier(docs.repartition(n), labels, settings) for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings) and model_a.bias.any()


def test_untrained_classifier_predicts_uniform_probabilities(spark, training):
    docs, labels = training
    untrained = train_quality_classifier(docs, labels.limit(0), SMALL_SETTINGS)
    assert set(
        collect_tuples(score_quality(docs, untrained), "score", "predicted")
    ) == {(0.5, 1)}
    assert score_quality(docs.limit(0), untrained).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    rows = collect_records(
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            > 0.9
        )


def reference_features(text, hash_bits):
    """Hash word unigrams, word bigrams and character n-grams without vectorisation."""
    multiplier = 0x9E3779B97F4A7C15

    def hash_to_bucket(values):
        combined = reduce(lambda acc, x: acc * multiplier + x, values)
        return combined * multiplier % 2**64 >> 64 - hash_bits

    hashes = [xxh3_64_intdigest(word.encode()) for word in text.split()]
    features = [
        [1] if left == right else [left, right] for left, right in pairwise(hashes)
    ]
    for word, _ in groupby(text.split()):
        code_points = list(map(ord, f" {word} "))
        features.append([xxh3_64_intdigest(word.encode())])
        features += [
            code_points[i : i + n]
            for n in (2, 3, 4)
            for i in range(len(code_points) - n + 1)
        ]
    return sorted(map(hash_to_bucket, features))


@pytest.mark.parametrize(
    "text", ["a", "on on and on é😀", generate_text(1, 300, "east")]
)
def test_features_match_reference(text):
    actual = np.concatenate([*extract_features(text.encode(), SMALL_SETTINGS)])
    assert sorted(actual.tolist()) == reference_features(text, SMALL_SETTINGS.hash_bits)


def test_training_matches_reference_gradient_descent():
    settings = QualitySettings(hash_bits=5, dimensions=3, epochs=4)
    fitted = fit([(b"one two two", 1)], settings)
    initial = fit([], settings)
    embeddings = initial.embeddings
    weights = initial.weights
    bias = initial.bias
    buckets = reference_features("one two two", settings.hash_bits)
    frequencies = np.bincount(buckets, minlength=len(embeddings)) / len(buckets)
    for lr in (0.2, 0.15, 0.1, 0.05):
        mean_embedding = embeddings[buckets].mean(axis=0)
        exp_logits = np.exp(weights @ mean_embedding + bias)
        gradient = exp_logits / exp_logits.sum() - [0, 1]
        embeddings = embeddings - lr * np.outer(frequencies, gradient @ weights) / sum(
            frequencies**2
        )
        weights = weights - lr * np.outer(gradient, mean_embedding)
        bias = bias - lr * gradient
    assert fitted.embeddings == pytest.approx(embeddings, abs=1e-5)
    assert fitted.weights == pytest.approx(weights, abs=1e-5)
    assert fitted.bias == pytest.approx(bias, abs=1e-5)
