import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    components,
    documents,
    edge_case_texts,
    generate_text,
    tokenize_on_whitespace,
)
from tests.support.compare import collect_multiset, collect_tuples
from tillbook.llm import queries, simhash
from tillbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
    merge_labels,
)
from tillbook.operators.components import connected_components
from tillbook.sources.literal import create_literal_df


def to_signed_long(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = tokenize_on_whitespace(text)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_near_duplicates(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints,
        [p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance],
    )


def reference_simhash_dedup(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = group_near_duplicates(fingerprints)
    ids_by_group = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_group.setdefault(groups[fp], set()).add(doc_id)
    for (doc_id, _), fp in zip(rows, fingerprints):
        yield doc_id, fp, min(ids_by_group[groups[fp]] - {None}, default=None)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("two wÖrds"))).first()[0]
    assert fingerprint(" Two\tWÖrds\n".encode(), 4) == expected
    assert fingerprint(b" ", 4) == 0


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = edge_case_texts() + [
        (n, f"{generate_text(n % 4, 600)} {generate_text(n, n % 9)}") for n in range(40)
    ]
    actual = find_near_duplicates(documents(spark, rows))
    expected = [
        (doc_id, to_signed_long(fp), group)
        for doc_id, fp, group in reference_simhash_dedup(rows)
    ]
    assert collect_multiset(
        actual, "doc_id", "fingerprint", "component_id"
    ) == collect_multiset(expected)
    assert len({fp for _, fp, group in expected if group == 0}) > 1


@pytest.mark.parametrize(
    ("distance", "max_list"), [(4, 2048), (4, 6), (7, 40), (0, 2048)]
)
def test_splitting_posting_lists_preserves_components(spark, distance, max_list):
    rng, fingerprints = random.Random(1), []
    for bit_positions in [range(64)] * 30 + [range(14)] * 2:
        centre = rng.getrandbits(64)
        for _ in range(5 if len(bit_positions) == 64 else 25):
            fingerprints.append(
                to_signed_long(
                    centre
                    ^ sum(1 << n for n in rng.sample(bit_positions, rng.randint(0, 5)))
                )
            )
    for differing_bytes in combinations(range(8), 4):
        centre = rng.getrandbits(64)
        fingerprints += [
            to_signed_long(centre),
            to_signed_long(centre ^ sum(128 << 8 * byte for byte in differing_bytes)),
        ]
    df = create_literal_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = collect_tuples(link_fingerprints(df, distance, max_list))
    assert components(fingerprints, edges) == group_near_duplicates(
        fingerprints, distance
    )


def test_links_outliers_to_dense_cluster_and_to_each_other(spark):
    rng = random.Random(4)
    cluster = [rng.getrandbits(8) for _ in range(60)]
    neighbours = [
        fp | sum(1 << n for n in rng.sample(range(8, 32), 4)) for fp in cluster[:15]
    ]
    outliers = [rng.getrandbits(32) for _ in range(12)]
    fingerprints = [
        *cluster,
        *neighbours,
        *outliers,
        *(fp ^ 0x01010101 for fp in outliers[:8]),
    ]
    df = create_literal_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = collect_tuples(link_fingerprints(df, 4, max_list=5))
    assert components(fingerprints, edges) == group_near_duplicates(fingerprints)


def test_connected_components_of_path_and_star_graphs(spark, no_broadcasts):
    nodes = random.Random(2).sample(range(-500, 500), 200)
    edges = list(zip(nodes[:40], nodes[1:41])) + [
        (nodes[50], leaf) for leaf in nodes[51:]
    ]
    actual = connected_components(
        create_literal_df(spark, [*edges, *edges, (7, 7)], "a long, b long")
    )
    expected = components(nodes, edges)
    assert collect_multiset(actual) == collect_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_merge_labels_matches_reference_components():
    rng = np.random.default_rng(3)
    labels = np.arange(300)
    edge_batches = rng.integers(300, size=(3, 2, 70))
    for src, dst in edge_batches:
        merge_labels(labels, src, dst)
    assert dict(enumerate(labels)) == components(
        range(300), np.hstack(edge_batches).T.tolist()
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 900)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (None, "alone"),
        (9, None),
        (8, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "text") == collect_multiset(
        [(5, text), (None, "alone"), (8, "")]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_tuples(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in reference_simhash_dedup(rows)
    ]
    assert collect_multiset(
        queries.near_duplicates(spark, small_dir)
    ) == collect_multiset(expected)


def test_only_pairs_with_enough_shared_bytes_are_verified(monkeypatch):
    fingerprints = np.array([0, 0x0F, 0xFF00, 0x0101010101 << 16], np.uint64)
    verified_pairs = set()
    original_bit_distances = simhash.bit_distances

    def spy_bit_distances(left, right):
        verified_pairs.update(
            pair for pair in zip(left.tolist(), right.tolist()) if pair[0] < pair[1]
        )
        return original_bit_distances(left, right)

    monkeypatch.setattr(simhash, "bit_distances", spy_bit_distances)
    assert simhash._label_components(fingerprints, len(fingerprints), 4).tolist() == [
        0,
        0,
        2,
        3,
    ]
    assert verified_pairs == {(0, 0x0F), (0, 0xFF00), (0x0F, 0xFF00)}
