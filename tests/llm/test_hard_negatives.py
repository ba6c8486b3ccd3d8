from math import floor, inf, isfinite, nan
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents
from tests.support.compare import assert_matches_sql, collect_multiset
from tillbook.llm import queries
from tillbook.llm.hard_negatives import IndexLayout, mine_hard_negatives
from tillbook.llm.multi_index import (
    SCORE_BOUND,
    Codebooks,
    WindowSearch,
    multi_sequence,
)
from tillbook.sql import load_query

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
SMALL_LAYOUT = IndexLayout(
    4, sample_rows=50, shard_rows=60, run_shards=2, block_anchors=20
)


def make_clustered_vectors(count, dimensions=8, clusters=6, noise=0.15, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, dimensions))
    vectors = centroids[rng.integers(clusters, size=count)]
    vectors += noise * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_hard_negatives(rows, every):
    """Mine hard negatives by brute force, scoring each anchor against every other valid row."""
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label, *(vector or [])) and all(
            map(isfinite, vector)
        ):
            row = (label, [floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    triplets = []
    for anchor, (label, vector) in valid_rows.items():
        candidates = (
            [n for n in valid_rows if n != anchor] if anchor % every == 0 else []
        )
        scores = {n: sum(map(mul, vector, valid_rows[n][1])) for n in candidates}
        candidates.sort(key=lambda n: (-scores[n], n))
        for positive in [n for n in candidates if valid_rows[n][0] == label][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            negatives = [
                n
                for n in candidates
                if valid_rows[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(negatives[:3], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return collect_multiset(triplets)


def run_mining(spark, rows, every, layout=IndexLayout()):
    conflicting_columns = dict.fromkeys(["vector", "windows", "block"], F.lit("extra"))
    embeddings = documents(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        conflicting_columns
    )
    return collect_multiset(
        mine_hard_negatives(embeddings, F.col("vec_id") % every == 0, layout=layout)
    )


@given(*[st.lists(st.integers(-5, 5), min_size=1, max_size=6)] * 2)
def test_multi_sequence_yields_each_cell_once_by_descending_bound(first, second):
    traversal = list(multi_sequence(np.array(first, float), np.array(second, float)))
    sums = [x + y for x in first for y in second]
    assert [bound for bound, _ in traversal] == sorted(sums, reverse=True)
    assert sorted((cell, bound) for bound, cell in traversal) == list(enumerate(sums))


def run_search(vectors, lows, highs, codewords):
    """Search single-label vectors with the first rows as anchors and verify against a full scan."""
    rows = {
        "ids": np.arange(len(vectors)),
        "labels": np.zeros(len(vectors)),
        "vectors": vectors,
    }
    codebooks = Codebooks.fit(vectors[:500], codewords)
    anchors = {name: values[: len(lows)] for name, values in rows.items()}
    search = WindowSearch(codebooks, anchors | {"lows": lows, "highs": highs}, 3, True)
    search.scan(codebooks.shard(rows))
    for (anchor, window), low in np.ndenumerate(lows):
        scores = vectors.astype(np.int64) @ vectors[anchor].astype(np.int64)
        ids_in_window = np.flatnonzero(
            (scores >= low) & (scores <= highs[anchor, window])
        )
        expected_ids = sorted(
            set(ids_in_window) - {anchor}, key=lambda n: (-scores[n], n)
        )[:3]
        is_filled = search.scores[anchor, window] > -SCORE_BOUND
        assert search.ids[anchor, window][is_filled].tolist() == expected_ids
    return search


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 5), st.sampled_from([np.int8, np.int64]))
def test_window_search_matches_full_scan_with_ties(seed, codewords, dtype):
    rng = np.random.default_rng(seed)
    lows, highs = rng.integers(-12, 12, size=(2, 5, 3))
    run_search(rng.integers(-2, 3, size=(60, 3)).astype(dtype), lows, highs, codewords)


def test_search_prunes_most_rows_for_clustered_vectors():
    vectors = np.floor(256 * make_clustered_vectors(20_000, 32, clusters=12)).astype(
        np.int16
    )
    bounds = np.full((40, 1), SCORE_BOUND)
    assert run_search(vectors, -bounds, bounds, codewords=32).scored < 0.2 * 40 * len(
        vectors
    )


@pytest.mark.parametrize(
    "layout", [IndexLayout(), SMALL_LAYOUT], ids=["default", "small_pieces"]
)
def test_handles_edge_cases_and_heavily_duplicated_vector(spark, layout):
    vectors = make_clustered_vectors(300, noise=0.6).tolist()
    rows = [(n, vectors[n * (n % 3 > 0)], n % 4) for n in range(300)]
    edge_case_vectors = [
        None,
        [nan] * 8,
        [inf] * 8,
        [None, *vectors[1][1:]],
        [],
        [0.0] * 8,
        vectors[2][:3],
    ]
    rows += [(1000 + 5 * n, vector, 1) for n, vector in enumerate(edge_case_vectors)]
    rows += [
        (None, vectors[1], 1),
        (2000, vectors[1], None),
        rows[5],
        (10, vectors[4], 0),
    ]
    rows += [(-5, [1e5 * x for x in vectors[7]], 2), (2**63 - 1, vectors[8], 3)]
    expected = reference_hard_negatives(rows, every=5)
    assert expected.total() > 500
    assert run_mining(spark, rows, 5, layout) == expected


def test_selects_negatives_within_score_window(spark):
    scores = {
        1: (100, 0),
        2: (96, 1),
        3: (95, 1),
        4: (50, 1),
        5: (49, 1),
        6: (-10, 0),
        7: (-7, 1),
    }
    rows = [
        (n, [score / 256], label) for n, (score, label) in {0: (1, 0), **scores}.items()
    ]
    assert run_mining(spark, [*rows, (8, [1e30], 1)], 50) == collect_multiset(
        [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0)], [(0, [], 0), (1, [], 0)]]
)
def test_returns_no_rows_without_valid_triplets(spark, rows):
    assert not run_mining(spark, rows, 50)


def test_query_matches_reference_sql(spark, sample_dir):
    triplets_df = queries.hard_negatives(spark, sample_dir)
    assert_matches_sql(triplets_df, sample_dir, load_query("llm", "hard_negatives"))
