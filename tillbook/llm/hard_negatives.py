"""Exact hard negative mining for contrastive training, using an inverted multi-index.

Rows are hash-partitioned by id into bounded-size shards that share two codebooks, so a skewed cell,
label or vector is spread across all shards. Each task searches one tile: a block of anchors against
a run (group) of shards read from shared storage. Spark then merges the runs' top-k rows per window.
The index is searched twice: for each anchor's positives, then for the score window below each one.
"""

from dataclasses import dataclass
from decimal import Decimal
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED, SeededRandom
from tillbook.llm.multi_index import SCORE_BOUND, Codebooks, WindowSearch
from tillbook.llm.storage import append_arrays, create_file, open_file, read_arrays
from tillbook.llm.tasks import map_groups
from tillbook.session import get_shuffle_partitions
from tillbook.sources import files
from tillbook.sources.literal import create_literal_df
from tillbook.sources.scratch import materialize, create_scratch_folder

_CANDIDATES_SCHEMA = "anchor_id long, window long, id long, score long"
_TILE_KEY = ("run", "block")

# Minimum anchors per block when splitting blocks further to use idle cores.
_MIN_BLOCK_ANCHORS = 256


@dataclass(frozen=True)
class IndexLayout:
    """Index and partitioning settings. These affect performance only, not results.

    Each codebook has ``codewords`` entries and is fitted on up to ``sample_rows`` rows. A task
    holds about ``shard_rows`` rows and ``block_anchors`` anchors in memory at a time, and reads
    ``run_shards`` files.
    """

    codewords: int = 16
    sample_rows: int = 4096
    shard_rows: int = 2**15
    run_shards: int = 64
    block_anchors: int = 2048
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks and a shard manifest of ``run`` and ``file``. An empty index has no codebooks."""

    layout: IndexLayout
    dimensions: int = 0
    codebooks: Codebooks | None = None
    shards: DataFrame | None = None
    runs: int = 0


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    score_window: tuple[float, float] = (0.5, 0.95),
    scale: int = 256,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Mine hard negatives for each anchor's top-scoring positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor`` is a
    predicate on ``vec_id`` or ``label``. Scores are inner products after each component is
    multiplied by ``scale`` and floored. Positives are the top-scoring other rows with the anchor's
    label. Negatives are the top-scoring rows with a different label within ``score_window``, an
    inclusive range given as fractions of the positive's score. Ties are broken by smallest id, and
    fewer rows are returned if there aren't enough candidates.

    See ``quantise`` for input filtering. Anchors without positives, positives without negatives and
    empty input produce no rows. Other columns are ignored.
    """
    quantised = quantise(embeddings, scale)
    index = build_index(quantised, layout)
    anchors = materialize(quantised.filter(is_anchor))
    full_range = _window_struct(F.lit(-SCORE_BOUND), F.lit(SCORE_BOUND))
    positives = search(
        index, anchors.withColumn("windows", F.array(full_range)), num_positives, True
    )
    positive_pairs = materialize(
        positives.selectExpr(
            "anchor_id",
            "rank - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
    )

    low, high = (
        F.col("positive_score") * Decimal(str(fraction)) for fraction in score_window
    )
    negative_window = F.struct(
        "window", _window_struct(F.ceil(low), F.floor(high)).alias("scores")
    )
    windows = positive_pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(negative_window))["scores"].alias("windows")
    )
    negatives = search(
        index, materialize(anchors.join(windows, "vec_id")), num_negatives, False
    )
    return negatives.join(positive_pairs, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise embeddings to integers and materialize one ``vec_id, label, vector`` row per id.

    Drops rows with a null id, label or vector, a null or non-finite component, or a scaled squared
    norm of at least 2**62. Deduplicates by id, keeping the first row ordered by label and vector.
    Shorter vectors, including empty ones, are treated as zero-padded.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, value: acc + value * value
    )
    row = F.struct(
        F.col("label").cast("long"), F.transform(scaled, lambda value: F.floor(value))
    )
    return materialize(
        embeddings.filter(
            F.isnotnull("vec_id") & F.isnotnull("label") & (squared_norm < SCORE_BOUND)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
        .toDF("vec_id", "label", "vector")
    )


def build_index(
    quantised: DataFrame, layout: IndexLayout = IndexLayout()
) -> MultiIndex:
    """Index the output of ``quantise``. Shard files are deleted with the enclosing scratch scope."""
    num_rows, dimensions = quantised.agg(F.count("*"), F.max(F.size("vector"))).first()
    if num_rows == 0:
        return MultiIndex(layout)
    random_order = SeededRandom(layout.seed, "codebooks", "vec_id").bits("sample")
    sample = quantised.orderBy(random_order).limit(layout.sample_rows).toArrow()
    codebooks = Codebooks.fit(_arrays(sample, dimensions)["vectors"], layout.codewords)
    index_dir = files.qualify_path(
        quantised.sparkSession, create_scratch_folder(quantised.sparkSession).path
    )

    def write_shard(shard: pa.Table) -> pa.Table:
        uri = f"{index_dir}/{uuid4().hex}.cells"
        with create_file(uri) as file:
            append_arrays(file, codebooks.shard(_arrays(shard, dimensions)))
        return pa.table({"run": [shard["shard"][0].as_py() % num_runs], "file": [uri]})

    num_shards = ceil(num_rows / layout.shard_rows)
    num_runs = ceil(num_shards / layout.run_shards)
    sharded = quantised.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    manifest = materialize(
        map_groups(sharded, ["shard"], write_shard, "run long, file string")
    )
    return MultiIndex(layout, dimensions, codebooks, manifest, num_runs)


def search(
    index: MultiIndex, anchors: DataFrame, top_k: int, same_label: bool
) -> DataFrame:
    """Return the exact ``top_k`` rows per score window as ``anchor_id, window, id, score, rank``.

    ``anchors`` is a materialized DataFrame with the ``quantise`` schema plus ``windows``, a
    zero-indexed array of ``low`` and ``high`` score bounds. If ``same_label`` is true, candidates
    are the other rows with the anchor's label; otherwise they are the rows with a different label.
    """
    spark = anchors.sparkSession
    codebooks = index.codebooks
    dimensions = index.dimensions
    if codebooks is None:
        return create_literal_df(spark, [], f"{_CANDIDATES_SCHEMA}, rank int")

    def search_tile(block: pa.Table, run: pa.Table) -> pa.Table:
        query_arrays = _arrays(block, dimensions) | _window_bounds(
            block["windows"].combine_chunks()
        )
        searcher = WindowSearch(codebooks, query_arrays, top_k, same_label)
        for uri in run["file"].to_pylist() if query_arrays["lows"].size else []:
            with open_file(uri) as file:
                searcher.scan(read_arrays(file))
        anchor_idx, window_idx, _ = hits = np.nonzero(searcher.scores > -SCORE_BOUND)
        columns = [
            query_arrays["ids"][anchor_idx],
            window_idx,
            searcher.ids[hits],
            searcher.scores[hits],
        ]
        return pa.table(columns, ["anchor_id", "window", "id", "score"])

    num_anchors = anchors.count()
    num_cores = spark.sparkContext.defaultParallelism
    parallel_blocks = min(num_cores // index.runs, num_anchors // _MIN_BLOCK_ANCHORS)
    num_blocks = max(ceil(num_anchors / index.layout.block_anchors), parallel_blocks, 1)
    queries = anchors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    queries = queries.withColumn("run", _explode_range(index.runs))
    shards = index.shards.withColumn("block", _explode_range(num_blocks))
    # Tiles are small but compute-heavy, so set the partition count to stop AQE coalescing them.
    num_tasks = min(4 * num_blocks * index.runs, get_shuffle_partitions(spark))
    queries, shards = (
        df.repartition(num_tasks, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (queries, shards)
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "id"
    )
    return (
        queries.cogroup(shards)
        .applyInArrow(search_tile, _CANDIDATES_SCHEMA)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_k)
    )


def _window_struct(low: Column, high: Column) -> Column:
    return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _arrays(table: pa.Table, dimensions: int) -> dict[str, np.ndarray]:
    """Convert a table to NumPy arrays, casting vectors to the smallest integer dtype that fits."""
    vectors = table["vector"].combine_chunks()
    matrix = _pad_to_matrix(vectors.flatten(), vectors.value_lengths(), dimensions, 0)
    min_dtype = np.min_scalar_type(-1 - int(np.abs(matrix).max(initial=0)))
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    return {"ids": ids, "labels": labels, "vectors": matrix.astype(min_dtype)}


def _window_bounds(windows: pa.ListArray) -> dict[str, np.ndarray]:
    """Return matrices of low and high bounds per anchor, padded with empty windows."""
    lengths = windows.value_lengths()
    bounds = windows.flatten()
    width = int(lengths.to_numpy().max(initial=0))
    return {
        "lows": _pad_to_matrix(bounds.field("low"), lengths, width, SCORE_BOUND),
        "highs": _pad_to_matrix(bounds.field("high"), lengths, width, -SCORE_BOUND),
    }


def _pad_to_matrix(
    values: pa.Array, lengths: pa.Array, width: int, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(lengths), width), fill_value, np.int64)
    matrix[np.arange(width) < lengths.to_numpy()[:, None]] = values.to_numpy()
    return matrix
