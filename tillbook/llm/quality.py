"""A fastText-style quality classifier using averaged subword embeddings (Joulin et al.).

Each document is represented by the mean embedding of its hashed words, word bigrams and character
n-grams, which a softmax layer maps to binary class probabilities. The embeddings and the softmax
layer are trained with SGD on a bounded sample. Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.functions.draws import DEFAULT_SEED, SeededRandom
from tillbook.llm.tasks import map_text_chunks
from tillbook.llm.text import row_key, utf8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 50_000

# The only feature emitted for a word that repeats the previous word, so that the model learns
# repetition as a signal of its own.
_REPEATED_WORD_HASH = np.uint64(1)


@dataclass(frozen=True)
class QualitySettings:
    """Model hyperparameters and training sample limits.

    The sample holds at most ``max_examples`` untruncated texts, totalling at most
    ``max_sample_bytes``. Texts larger than 1/16 of that byte limit are excluded.
    """

    hash_bits: int = 18
    dimensions: int = 16
    longest_ngram: int = 4
    epochs: int = 8
    learning_rate: float = 0.2
    max_examples: int = 5_000
    max_sample_bytes: int = 16 * 2**20
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: one embedding per hash bucket, plus the softmax weights and bias."""

    settings: QualitySettings
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityClassifier:
    """Train on a random sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels and null ids are ignored, and rows are deduplicated. A document with both labels
    yields one example per class. With no training examples, every score is 0.5.
    """
    doc_sizes = docs.select(
        "doc_id", row_key().alias("row"), F.length(utf8()).alias("bytes")
    )
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sort_keys = [
        SeededRandom(settings.seed, "quality", "row").bits("order"),
        "row",
        "quality",
    ]
    sampled_keys = (
        doc_sizes.filter(F.col("bytes") <= settings.max_sample_bytes // 16)
        .distinct()
        .join(valid_labels.distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(settings.max_examples)
        .withColumn("filled", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(F.col("filled") <= settings.max_sample_bytes)
    )
    texts = docs.select(row_key().alias("row"), utf8().alias("text"))
    sample = (
        texts.join(F.broadcast(sampled_keys), "row")
        .select("text", "quality")
        .distinct()
        .collect()
    )
    return fit(sorted((bytes(text), label) for text, label in sample), settings)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``predicted`` for each input row.

    Texts are never truncated. Null and blank texts have no features, so their score depends only
    on the bias. A score of exactly 0.5 predicts 1. Duplicate rows and null ids are preserved,
    empty input gives empty output, and other columns are ignored.
    """
    # The layers are linear, so each bucket's log-odds contribution can be precomputed.
    bucket_log_odds = classifier.embeddings @ (
        classifier.weights[1] - classifier.weights[0]
    )
    intercept = float(classifier.bias[1] - classifier.bias[0])
    settings = classifier.settings

    def compute_log_odds(text: bytes) -> float:
        total, count = 0.0, 0
        for buckets in extract_features(text, settings):
            total = total + bucket_log_odds.take(buckets).sum(dtype=float)
            count = count + len(buckets)
        return intercept + total / max(count, 1)

    def score_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            (1 + np.tanh(np.array([compute_log_odds(text) for text in texts]) / 2)) / 2
        )

    scored = docs.select(
        "doc_id",
        map_text_chunks(docs.sparkSession, score_texts, "double").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_features(text: bytes, settings: QualitySettings) -> Iterator[np.ndarray]:
    """Yield arrays of hash bucket indices for the text's features, including duplicates."""
    for hashes in _feature_hashes(text.split(), settings.longest_ngram):
        yield ((hashes * _HASH_MULTIPLIER) >> (64 - settings.hash_bits)).view(np.int64)


def fit(
    examples: Sequence[tuple[bytes, int]], settings: QualitySettings
) -> QualityClassifier:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    dimensions = settings.dimensions
    embeddings = np.zeros((2**settings.hash_bits, dimensions), np.float32)
    weights = rng.standard_normal((2, dimensions), np.float32) / dimensions**0.5
    bias = np.zeros(2, np.float32)

    feature_bags = [
        (*_bag_of_features(text, settings), label) for text, label in examples
    ]
    train_order = [
        idx
        for _ in range(settings.epochs)
        for idx in rng.permutation(len(feature_bags))
    ]
    for step, idx in enumerate(train_order):
        buckets, freqs, label = feature_bags[idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = freqs @ vectors
        logits = weights @ doc_embedding + bias
        errors = -np.exp(logits - np.logaddexp(*logits))
        errors[label] += 1
        errors *= settings.learning_rate * (1 - step / len(train_order))
        # Scale the update so the mean embedding's step size is independent of the feature count.
        embeddings[buckets] = vectors + np.outer(
            freqs / (freqs @ freqs), errors @ weights
        )
        weights += np.outer(errors, doc_embedding)
        bias += errors
    return QualityClassifier(settings, embeddings, weights, bias)


def _bag_of_features(
    text: bytes, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(
        np.concatenate([*extract_features(text, settings)]), return_counts=True
    )
    return buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _feature_hashes(words: list[bytes], longest_ngram: int) -> Iterator[np.ndarray]:
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    is_run_start = np.diff(hashes, prepend=~hashes[:1]) != 0
    yield hashes[is_run_start]
    yield np.where(
        is_run_start[1:],
        hashes[:-1] * _HASH_MULTIPLIER + hashes[1:],
        _REPEATED_WORD_HASH,
    )
    words = list(compress(words, is_run_start.tolist()))

    # Spaces mark word boundaries, so they are allowed only at the start or end of an n-gram.
    for start in range(0, len(words), _WORDS_PER_BATCH):
        padded_text = b" ".join([b"", *words[start : start + _WORDS_PER_BATCH], b""])
        code_points = np.frombuffer(
            padded_text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        ngrams = code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
        yield ngrams
        in_word = np.ones(len(ngrams), bool)
        for length in range(3, longest_ngram + 1):
            ngrams = ngrams[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
            in_word = in_word[:-1] & (code_points[length - 2 : -1] != ord(" "))
            yield ngrams[in_word]
