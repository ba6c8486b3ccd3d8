from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    edge_case_texts,
    generate_text,
    tokenize_on_whitespace,
)
from tests.support.compare import collect_multiset, collect_records, collect_tuples
from tillbook.functions.draws import SeededRandom
from tillbook.llm import queries
from tillbook.llm.mixing import (
    MixConfig,
    round_robin_weights,
    weights_from_table,
    mix_documents,
    plan_mix,
)
from tillbook.llm.text import row_key
from tillbook.sources.literal import create_literal_df

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, budget=1.5, max_repeats=2):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)
    }, {}
    while weights:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: max_repeats * sizes[source]
            for source in shares
            if shares[source] > max_repeats * sizes[source]
        }
        targets |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def make_corpus():
    sources = ["hot"] * 6 + ["b", "B", "é", None]
    rows = [(n, generate_text(n, 5 + n % 11), sources[n % 10]) for n in range(400)]
    return [*rows, (400, "tiny", "a"), (401, None, "void")]


def test_targets_match_hand_computed_values(spark):
    rows = [(n, "w " * 10, source) for n, source in enumerate("a" + "b" * 10 + "c" * 9)]
    plan = plan_mix(documents(spark, rows, DOCS_SCHEMA), queries.MIX_CONFIG)
    assert set(collect_multiset(plan, "source", "target")) == {
        ("a", 20),
        ("b", 100),
        ("c", 180),
    }
    assert collect_multiset(plan, "source", "copies") == {
        ("a", 2): 1,
        ("b", 1): 10,
        ("c", 2): 9,
    }


def test_plan_interleaves_sources_proportionally_and_fills_budget(spark, tiny_blocks):
    plan = collect_records(
        plan_mix(documents(spark, make_corpus(), DOCS_SCHEMA), queries.MIX_CONFIG)
    )
    targets = {row["source"]: row["target"] for row in plan}
    assert targets == pytest.approx(
        reference_targets({r["source"]: r["source_size"] for r in plan})
    )

    budget = sum(targets.values())
    word_counts = Counter()
    schedule = sorted(
        (start, row["size"], row["source"]) for row in plan for start in row["offsets"]
    )
    for offset, size, source in schedule:
        assert offset == word_counts.total()
        max_progress = max(
            (words / targets[name] for name, words in word_counts.items()), default=0
        )
        word_counts[source] += size
        assert word_counts[source] / targets[source] >= max_progress
    assert budget - 15 < word_counts.total() <= budget
    assert all(
        abs(word_counts[name] - target) <= 45 for name, target in targets.items()
    )
    for name in word_counts:
        copies = {row["copies"] for row in plan if row["source"] == name}
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1


def test_plan_depends_on_seed_but_not_partitioning(spark, request):
    docs = documents(spark, make_corpus(), DOCS_SCHEMA)
    config = MixConfig(round_robin_weights([1]), 0.5)
    baseline = collect_multiset(plan_mix(docs, config), "doc_id", "copies")
    assert (
        collect_multiset(
            plan_mix(docs, MixConfig(config.weighting, 0.5, seed=1)), "doc_id", "copies"
        )
        != baseline
    )
    request.getfixturevalue("tiny_blocks")
    request.getfixturevalue("no_broadcasts")
    assert (
        collect_multiset(plan_mix(docs.repartition(5), config), "doc_id", "copies")
        == baseline
    )


def test_mix_preserves_edge_case_texts_and_counts_duplicates_once(spark):
    docs = documents(spark, [(*row, None) for row in edge_case_texts()], DOCS_SCHEMA)
    mixed = mix_documents(
        docs, MixConfig(round_robin_weights([1]), budget=5, max_repeats=3)
    )
    assert mixed.columns == docs.columns
    assert collect_multiset(mixed, "doc_id", "text") == {
        row: 3 for row in edge_case_texts() if tokenize_on_whitespace(row[1])
    }


def test_weights_table_excludes_unlisted_and_zero_weight_sources(spark):
    weights = create_literal_df(
        spark, [(None, 1.0), ("b", 0.0)], "source string, weight double"
    )
    mixed = mix_documents(
        documents(spark, make_corpus(), DOCS_SCHEMA),
        MixConfig(weights_from_table(weights)),
    )
    assert collect_multiset(mixed, "source") == {(None,): 40}


def test_output_order_matches_reference_weighted_fair_queue(spark):
    docs = documents(spark, make_corpus(), DOCS_SCHEMA)
    random_key_col = SeededRandom(
        queries.MIX_CONFIG.seed, "mix", "row", "repetition"
    ).bits("order")
    repeated_docs = docs.withColumns(
        {"row": row_key(), "repetition": F.explode(F.lit([0, 1]))}
    )
    sizes = {
        doc_id: len(tokenize_on_whitespace(text)) for doc_id, text, _ in make_corpus()
    }
    source_sizes = Counter()
    queued_words = Counter()
    finish_times = []
    for doc_id, _, source in make_corpus():
        source_sizes[source] += sizes[doc_id]
    targets = reference_targets(source_sizes)
    for _, random_key, doc_id, source in sorted(
        collect_tuples(repeated_docs, "repetition", random_key_col, "doc_id", "source")
    ):
        if sizes[doc_id]:
            queued_words[source] += sizes[doc_id]
            finish_times.append(
                (queued_words[source] / targets[source], random_key, doc_id)
            )

    ordered_ids = [doc_id for *_, doc_id in sorted(finish_times)]
    cumulative_words = accumulate(map(sizes.get, ordered_ids))
    expected = [
        (doc_id,)
        for doc_id, words in zip(ordered_ids, cumulative_words)
        if words <= 1.5 * source_sizes.total()
    ]
    assert collect_tuples(mix_documents(docs, queries.MIX_CONFIG), "doc_id") == expected


def test_empty_input(spark):
    assert plan_mix(documents(spark, [], DOCS_SCHEMA), queries.MIX_CONFIG).count() == 0


def test_query_meets_source_targets_within_one_document(spark, sample_dir):
    rows = collect_records(queries.source_mix(spark, sample_dir))
    doc_rows = collect_records(queries.read_table(spark, sample_dir, "documents"))
    assert collect_multiset((r["doc_id"], r["size"]) for r in rows) == collect_multiset(
        (r["doc_id"], len(tokenize_on_whitespace(r["text"]))) for r in doc_rows
    )
    for source, target in reference_targets(
        {r["source"]: r["source_size"] for r in rows}
    ).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(target)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
