import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    ascii_lower,
    edge_case_texts,
    generate_text,
)
from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tillbook.llm import queries
from tillbook.llm.importance import (
    distinct_segments,
    filter_resampled,
    importance_resample,
)
from tillbook.llm.word_runs import NgramHasher
from tillbook.sql import load_query

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def hash_ngrams(text, max_n=3, num_buckets=10_000):
    words = tokenize(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_resampling(rows, target_texts, percent=5):
    """Compute the expected resampling output in pure Python, featurising each text in full."""
    features = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: floor(
            1000
            * log(
                (target_counts[bucket] + 1)
                * source_total
                / ((count + 1) * target_total)
            )
        )
        for bucket, count in source_counts.items()
    }
    scored, eligible = [], []
    for (doc_id, text), doc_features in zip(rows, features):
        random_bits = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, doc_features))
        score = weight + floor(-1000 * log(-log((random_bits + 0.5) / 2**32)))
        scored.append([doc_id, len(doc_features), weight, score, None])
        eligible += [scored[-1]] * (len(tokenize(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return collect_multiset(map(tuple, scored))


@settings(max_examples=300, deadline=None)
@given(
    st.text("aB9é😀 \n\r.\x00", max_size=60),
    st.integers(1, 5),
    st.sampled_from([7, 10**4, 10**6]),
)
def test_line_and_cross_line_ngrams_match_full_text_ngrams(text, max_n, num_buckets):
    hasher = NgramHasher(max_n, num_buckets)
    lines, cross_line_features = hasher.cut(text.encode())
    packed = [
        cross_line_features,
        *(hasher.of_lines(lines).to_pylist() if lines else []),
    ]
    actual = np.frombuffer(b"".join(packed), hasher.packing).tolist()
    assert sorted(actual) == sorted(hash_ngrams(text, max_n, num_buckets))
    assert len(actual) == hasher.count(len(tokenize(text)))


@pytest.mark.parametrize("at_scale", [False, True])
def test_resampling_handles_edge_cases_and_boilerplate_lines(spark, request, at_scale):
    if at_scale:
        request.getfixturevalue("no_broadcasts")
        request.getfixturevalue("tiny_blocks")
    rows = [
        (n, f"Share this!\n{generate_text(n % 60, 18)}\n\nx\nSHARE this")
        for n in range(200)
    ]
    rows += [*edge_case_texts(), (1000, "a" * 100_000 + "\n" + generate_text(1, 25))]
    target_texts = [generate_text(3, 18), generate_text(906, 30), None, ""]
    docs = documents(spark, rows)
    target_docs = documents(spark, list(enumerate(target_texts)))
    resampled = importance_resample(docs, target_docs, share=0.29)
    assert collect_multiset(resampled, *COLUMNS) == reference_resampling(
        rows, target_texts, percent=29
    )

    selected = filter_resampled(docs, resampled)
    assert selected.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_multiset(selected, "doc_id") == collect_multiset(
        resampled.filter("rank > 0"), "doc_id"
    )


def test_lines_are_deduplicated_across_partitions_and_hot_keys_are_split(spark):
    rows = [(n, f"Line {n % 100}.\nthe hot line") for n in range(900)]
    owner = F.expr("struct(doc_id, 0L AS variant)").alias("owner")
    texts = documents(spark, rows).select(owner, F.col("text").cast("binary"))
    lines = distinct_segments(texts, NgramHasher()).filter("is_line")
    occurrences = Counter(
        size for (size,) in collect_tuples(lines.select(F.size("owners")))
    )
    assert occurrences.pop(9) == 100
    assert sum(occurrences.elements()) == 900 and max(occurrences) < 900


def test_score_ties_are_broken_by_doc_id(spark):
    rows = [(n, "same " * 20) for n in range(400)]
    resampled = importance_resample(
        documents(spark, rows), documents(spark, []), share=1
    )
    assert resampled.select("score").distinct().count() < len(rows)
    assert collect_multiset(resampled, *COLUMNS) == reference_resampling(
        rows, [], percent=100
    )


def test_empty_input(spark):
    target_docs = documents(spark, [(1, "some words")])
    assert importance_resample(documents(spark, []), target_docs).count() == 0


def test_query_matches_sql(spark, small_dir):
    result = queries.importance_sample(spark, small_dir)
    assert_matches_sql(result, small_dir, load_query("llm", "importance_sample"))


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs, target_docs = (
        queries.read_table(spark, sample_dir, n) for n in ("documents", "benchmark")
    )
    target_texts = target_docs.toArrow()["text"].to_pylist()
    expected = reference_resampling(
        collect_tuples(docs, "doc_id", "text"), target_texts
    )
    result = queries.importance_sample(spark, sample_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert collect_multiset(result) == expected
