"""SimHash near-duplicate detection using an inverted index on byte position and value.

Two 64-bit fingerprints within Hamming distance ``d`` share at least ``8 - d`` bytes. Each distinct
fingerprint is indexed by its bytes and their positions. Pairs in the same posting list that share
enough bytes become candidates and are verified by Hamming distance. Each task emits only a
spanning forest of the resulting edges.

Posting lists grow with the corpus, so an oversized list is intersected with the lists for later
positions until it is small enough or its key covers ``8 - d`` bytes. A list that is still oversized
is a dense cluster of near duplicates. It is split into blocks that are searched independently,
which connects most of its members. Only members outside the largest component are then compared
with the other blocks, one tile (pair of blocks) at a time. This bounds the work per task without
losing connectivity.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.picking import take_rows
from tillbook.llm.tasks import map_text_chunks, map_groups
from tillbook.llm.text import row_key
from tillbook.operators.components import connected_components
from tillbook.operators.groups import first_per_group, union_all, with_group_aggregates
from tillbook.operators.lookup import join_lookup
from tillbook.sources.scratch import materialize

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_ROWS_PER_BATCH = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, max_list: int = 2048
) -> DataFrame:
    """Return ``doc_id, row, fingerprint, group, component_id`` for each input row.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle, and long texts are not truncated. Null and blank
    texts get fingerprint 0, which is matched like any other value. Documents in the same connected
    component share ``group`` (their smallest fingerprint) and ``component_id`` (their smallest
    ``doc_id``, null only if all ids are null). Duplicate rows get the same result, empty input
    gives empty output, and other columns are ignored. ``max_list`` affects only the query plan.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = map_text_chunks(docs.sparkSession, compute_fingerprints, "long")
    fingerprints = materialize(
        docs.select(row_key().alias("row"), fingerprint_col.alias("fingerprint"))
    )
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance, max_list)
    )
    grouped = join_lookup(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint", "row", "left"
    ).select(
        "row.doc_id",
        "row",
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("group"),
    )
    return with_group_aggregates(
        grouped, ["group"], "row", component_id=(F.min, "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` group, preserving all columns.

    Keeps the row with the smallest ``doc_id`` (nulls last), breaking ties by text hash.
    """
    row_counts = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("group", "row")
        .count()
    )
    canonical = first_per_group(row_counts, ["group"], [F.isnull("row.doc_id"), "row"])
    return take_rows(
        docs, row_key(), canonical.select("row", "count", F.lit([0]).alias("places"))
    )


def link_fingerprints(
    rows: DataFrame, max_distance: int, max_list: int = 2048
) -> DataFrame:
    """Return ``fingerprint`` edges with the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "only distances from 0 to 7 leave two fingerprints a byte in common"
        )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        members = tile["fingerprint"].to_numpy()
        in_core = tile["in_core"].to_numpy()
        members = members[np.lexsort([members, in_core])]
        roots = members[
            _label_components(members.view(np.uint64), (~in_core).sum(), max_distance)
        ]
        return pa.table(
            {"one": members[members != roots], "other": roots[members != roots]}
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select("list", "tile", "fingerprint", "in_core")
        return map_groups(
            tiles, ["list", "tile"], build_spanning_forest, "one long, other long"
        )

    distinct_fingerprints = materialize(rows.select("fingerprint").distinct())
    postings, oversized_lists = _build_postings(
        distinct_fingerprints, max_distance, max_list
    )
    block_id = _block(_block_count(F.coalesce("count", F.lit(1)), max_list))
    edges = find_edges(
        postings.withColumns({"tile": block_id, "in_core": F.lit(False)})
    )
    if oversized_lists is None:
        return edges
    roots = connected_components(edges).toDF("fingerprint", "root")
    return find_edges(_tile_oversized_lists(oversized_lists, roots, max_list)).union(
        roots
    )


def _build_postings(
    distinct_fingerprints: DataFrame, max_distance: int, max_list: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return all postings and the subset in oversized lists (None if there are none).

    Postings are keyed by ``list``, a position mask plus the masked bytes. ``count`` holds the list
    size for oversized lists and is null otherwise.
    """
    postings = distinct_fingerprints.select(
        "fingerprint", F.lit(-1).alias("position"), F.lit(0).cast("long").alias("mask")
    )
    mask, short_lists = F.col("mask"), []
    list_key = F.struct(mask, mask.bitwiseAND(F.col("fingerprint")).alias("bytes"))
    for n_shared in range(_FINGERPRINT_BYTES - max_distance):
        # At most max_distance differing bytes in total precede a matching pair's next shared byte.
        next_positions = F.sequence(
            F.col("position") + 1, F.lit(n_shared + max_distance)
        )
        postings = (
            postings.select(
                "fingerprint", "mask", F.explode(next_positions).alias("position")
            )
            .withColumn("mask", mask.bitwiseOR(F.expr("shiftleft(255L, 8 * position)")))
            .withColumn("list", list_key)
        )
        oversized_counts = materialize(
            postings.groupBy("list").count().filter(F.col("count") > max_list)
        )
        postings = join_lookup(
            postings, oversized_counts, "list", "fingerprint", "left"
        )
        short_lists.append(postings.filter("count IS NULL"))
        if oversized_counts.isEmpty():
            return union_all(short_lists), None
        postings = materialize(postings.filter("count IS NOT NULL"))
    return union_all([*short_lists, postings]), postings


def _tile_oversized_lists(
    postings: DataFrame, roots: DataFrame, max_list: int
) -> DataFrame:
    """Build tiles covering all pairs in each list, except within its core (largest component)."""
    members = join_lookup(
        postings.select("list", "fingerprint"), roots, "fingerprint", "list", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    size = F.col("count")
    list_stats = materialize(
        members.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(
            F.max(F.struct(size, "root"))["root"].alias("core"),
            _block_count(F.max(size), max_list).alias("core_blocks"),
            _block_count(F.sum(size) - F.max(size), max_list).alias("fringe_blocks"),
        )
        .filter("fringe_blocks > 0")
    )
    in_core = F.col("root") == F.col("core")
    other_block = F.col("other")
    core_blocks = F.col("core_blocks")
    fringe_blocks = F.col("fringe_blocks")
    block = F.when(in_core, fringe_blocks + _block(core_blocks)).otherwise(
        _block(fringe_blocks)
    )
    n_paired_blocks = F.when(in_core, fringe_blocks).otherwise(
        fringe_blocks + core_blocks
    )
    return (
        join_lookup(members, list_stats, "list", "fingerprint")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile",
            F.least(block, other_block) * (fringe_blocks + core_blocks)
            + F.greatest(block, other_block),
        )
        .withColumn("in_core", in_core)
    )


def _block_count(n_members: Column, max_list: int) -> Column:
    return F.ceil(n_members / max_list)


def _block(blocks: Column) -> Column:
    """Hash a fingerprint to a block, salted by list so that each list compares different pairs."""
    return F.pmod(F.xxhash64("list", "fingerprint"), blocks)


def _label_components(
    members: np.ndarray, n_queries: int, max_distance: int
) -> np.ndarray:
    """Label each fingerprint in a list with the smallest index in its connected component.

    Only pairs involving one of the first ``n_queries`` members need to be compared.
    """
    labels = np.arange(len(members))
    for start in range(0, n_queries, _ROWS_PER_BATCH):
        queries = members[start : min(start + _ROWS_PER_BATCH, n_queries)]
        candidates = np.flatnonzero(
            _matching_bytes(queries, members[start:])
            >= _FINGERPRINT_BYTES - max_distance
        )
        left_idx, right_idx = start + np.array(
            np.divmod(candidates, len(members) - start)
        )
        is_match = bit_distances(members[left_idx], members[right_idx]) <= max_distance
        merge_labels(labels, left_idx[is_match], right_idx[is_match])
    return labels


def _matching_bytes(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count the matching byte positions for each pair in the cross product of the inputs."""
    repeated = np.repeat(ones, len(others)).reshape(len(ones), -1)
    return np.bitwise_count(
        (repeated.view(np.uint8) == others.view(np.uint8)).view(np.uint64)
    )


def bit_distances(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(ones ^ others)


def merge_labels(labels: np.ndarray, ones: np.ndarray, others: np.ndarray) -> None:
    """Merge edges into ``labels`` in place, using union-find on a small, task-local graph.

    ``labels`` maps each node to the smallest node index in its component.
    """
    while (is_unmerged := labels[ones] != labels[others]).any():
        ones = labels[ones[is_unmerged]]
        others = labels[others[is_unmerged]]
        np.minimum.at(labels, np.maximum(ones, others), np.minimum(ones, others))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents
