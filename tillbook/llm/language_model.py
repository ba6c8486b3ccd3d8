"""A corpus-wide n-gram language model, stored as memory-mapped Elias-Fano tries.

The model grows with the corpus, so it is never loaded on a single node. It is sharded by the
predicted token. Scoring routes each n-gram to its shard in compressed batches and aggregates the
results per document. To avoid skew, the few frequent paths are replicated to every shard: their
descendants are partitioned by the next token, and lookups of the path itself are salted by
document.

Smoothing interpolates counts. With ``c`` for counts, ``N`` tokens and a weight ``w`` per order,

    P(z | x y) = (c(z) / (N + 1) + w2 c(y z) + w3 c(x y z)) / (1 + w2 c(y) + w3 c(x y)),

which is a Dirichlet prior on the next lower order, and reserves one count for unknown words. The
numerator is stored in the shard of ``z`` and the denominator in that of ``y``, so a text's log
probability is a plain sum over shards. Tokens are identified by 63 bits of their hash.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType
from xxhash import xxh3_64_intdigest

from tillbook.llm.ngram_trie import END, STEPS_PER_DECADE, NgramTrie, build_levels
from tillbook.llm.storage import append_arrays, create_file, open_file, read_arrays
from tillbook.llm.tasks import chunks, map_batches, map_groups
from tillbook.llm.text import utf8
from tillbook.operators.lookup import join_lookup
from tillbook.session import get_shuffle_partitions, temporary_settings
from tillbook.sources import files
from tillbook.sources.scratch import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A path is frequent if it would fill a quarter of a shard, estimated from this document sample.
_SAMPLE_FRACTION = 0.05
_MAX_FREQUENT_PATHS = 100_000

_PATHS_PER_LOOKUP = 2**19

# Log counts are summed as fixed-point integers, so the result doesn't depend on summation order.
_LOG_COUNT_SCALE = 2**32

# The n-gram shuffle files dominate disk usage and aren't needed once their output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")

Batches = Iterator[pa.RecordBatch]
Path = tuple[int, ...]


@dataclass(frozen=True)
class ShardPartitioner:
    """Assigns paths to shards. ``frequent`` holds the counts of paths replicated to all shards."""

    order: int
    shards: int
    frequent: dict[Path, int]

    def deal(
        self, paths: np.ndarray, values: np.ndarray, hot_keys: pd.Index
    ) -> pa.RecordBatch:
        """Partition and compress paths and values by shard. Values also salt frequent paths."""
        keys = np.zeros(len(values), np.uint64)
        pending = np.arange(len(values))
        for tokens in paths:
            keys[pending] = extended = _extend_hashes(keys[pending], tokens[pending])
            pending = pending[hot_keys.get_indexer(extended) >= 0]
        keys[pending] = _extend_hashes(keys[pending], values[pending])

        shards = (keys % self.shards).astype(np.min_scalar_type(self.shards))
        by_shard = np.argsort(shards, kind="stable")
        shards, rows = shards[by_shard].astype(np.int64), np.vstack([paths, values])
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        compress = zstandard.ZstdCompressor(level=1).compress
        packed = [
            compress(rows.take(by_shard[start:end], axis=1).tobytes())
            for start, end in pairwise([*starts, len(shards)])
        ]
        return pa.record_batch({"shard": shards[starts], "packed": packed})

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decompress a payload into ``order`` rows of path tokens and a final row of values."""
        return np.frombuffer(zstandard.decompress(packed), np.int64).reshape(
            self.order + 1, -1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained, sharded n-gram model.

    ``shard_files`` is a persisted table of ``shard, file``. ``vocabulary`` is the vocabulary size,
    including the end token.
    """

    placement: ShardPartitioner
    shard_files: DataFrame
    tokens: int
    vocabulary: int

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a trained model from ``folder``."""
        meta = json.loads(files.read_text(spark, f"{folder}/model.json"))
        frequent = {tuple(path): count for path, count in meta["frequent"]}
        partitioner = ShardPartitioner(meta["order"], meta["shards"], frequent)
        shard_files = spark.read.parquet(f"{folder}/manifest").select("shard", "file")
        return LanguageModel(
            partitioner, shard_files, meta["tokens"], meta["vocabulary"]
        )


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    folder: str | None = None,
    shard_bytes: int = 16 * 2**20,
    min_shards: int = 48,
) -> LanguageModel:
    """Count all n-grams in ``docs`` and write one trie per ``shard_bytes`` of text.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. A null
    or blank text yields only the end token, and duplicate rows count each time. With empty input,
    every token is unknown and has probability 1. A model written to a new ``folder`` can be
    reloaded; without one it lasts as long as the application. The shard count doesn't affect
    results.
    """
    if order < 1:
        raise ValueError("the order of an n-gram model is at least 1")
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder or create_scratch_folder(spark).path)
    texts = docs.select(F.lit(0).alias("document"), utf8().alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    shards = max(min_shards, -(-total_bytes // shard_bytes))
    counts = _count_paths(texts, order, _estimate_frequent_paths(texts, order, shards))
    tokens = counts.pop((), 0)
    partitioner = ShardPartitioner(order, shards, counts)
    weights = interpolation_weights(tokens, order)

    def count_ngrams(batches: Batches) -> Batches:
        hot_keys = _path_keys(partitioner.frequent)
        for paths, _ in _paths(batches, order):
            *_, keys = _prefix_keys(paths)
            positions, occurrences = _count_distinct_keys(keys)
            yield partitioner.deal(paths[:, positions], occurrences, hot_keys)

    def build_shard(group: pa.Table) -> pa.Table:
        replicated, totals = _frequent_path_rows(partitioner)
        local_rows = (
            partitioner.unpack(packed.as_py()) for packed in group["packed"].drop_null()
        )
        rows = np.hstack([replicated, *local_rows])
        levels = build_levels(rows[:-1], rows[-1], totals, weights)
        shard = group["shard"][0].as_py()
        uri = f"{folder}/{shard:07d}-{uuid4().hex}.trie"
        with create_file(uri) as file:
            append_arrays(file, levels)
        local_words = levels["known_words"] - len(set(replicated[0]))
        return pa.table({"shard": [shard], "file": [uri], "own_words": local_words})

    ngrams = map_batches(texts, count_ngrams, "shard long, packed binary")
    padded = ngrams.unionByName(
        spark.range(shards).toDF("shard"), allowMissingColumns=True
    )
    manifest = map_groups(
        padded, ["shard"], build_shard, "shard long, file string, own_words long"
    )
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        manifest.write.parquet(f"{folder}/manifest")
    local_words = (
        spark.read.parquet(f"{folder}/manifest").agg(F.sum("own_words")).first()[0]
    )
    meta = {
        "order": order,
        "shards": shards,
        "tokens": tokens,
        "vocabulary": local_words + len({path[0] for path in counts}),
        "frequent": list(counts.items()),
    }
    files.create_text(spark, f"{folder}/model.json", json.dumps(meta))
    return LanguageModel.load(spark, folder)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is an add-one
    unigram baseline. A null or blank text yields only the end token. Duplicate rows get the same
    result, with or without an id. Empty input gives empty output, and other columns are ignored.

    N-grams are keyed by their document's integer id. Rows without a unique integer id are
    materialized with surrogate keys and scored separately, so two texts are never summed together.
    """
    id_type = docs.select("doc_id").schema[0].dataType
    int_id = F.col("doc_id") if isinstance(id_type, IntegralType) else F.lit(None)
    texts = docs.select(
        "doc_id", int_id.cast("long").alias("document"), utf8().alias("text")
    )
    id_counts = texts.groupBy("document").count()
    bad_ids, n_bad_ids = materialize_with_count(
        id_counts.where("count > 1 OR document IS NULL")
    )

    def score_by_doc_id(df: DataFrame) -> DataFrame:
        doc_id = F.col("document").cast(id_type).alias("doc_id")
        return _score_texts(df, model).select(doc_id, *_SCORE_COLUMNS)

    if not n_bad_ids:
        return score_by_doc_id(texts)
    flagged = join_lookup(texts, bad_ids, "document", "text", "left")
    is_unique = F.isnull("count")
    ambiguous = flagged.where(~is_unique).withColumn(
        "document", F.monotonically_increasing_id()
    )
    rekeyed = materialize(ambiguous)
    rekeyed_scores = rekeyed.join(_score_texts(rekeyed, model), "document").select(
        "doc_id", *_SCORE_COLUMNS
    )
    return score_by_doc_id(flagged.where(is_unique)).unionByName(rekeyed_scores)


def perplexity() -> Column:
    """Return the per-token perplexity of a ``score_documents`` row."""
    return F.pow(10.0, -F.col("score") / F.col("n_tokens"))


def interpolation_weights(n_tokens: int, order: int) -> list[float]:
    """Return the probability mass that one occurrence adds at each order.

    A word outweighs its prior once it has 16 * sqrt(N) occurrences.
    """
    prior = 16 * (n_tokens + 1) ** 0.5
    return [1 / (n_tokens + 1), *(4**depth / prior for depth in range(order - 1))]


def _score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``document`` and ``_SCORE_COLUMNS`` for texts with unique ``document`` keys."""
    spark = texts.sparkSession
    partitioner = model.placement
    unknown_prob = 1 / (model.tokens + 1)

    def to_requests(batches: Batches) -> Batches:
        hot_keys = _path_keys(partitioner.frequent)
        for paths, documents in _paths(batches, partitioner.order):
            yield partitioner.deal(paths, documents, hot_keys)

    def look_up(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            zip(b["file"].to_pylist(), b["packed"]) for b in batches
        )
        for uri, requests in groupby(rows, itemgetter(0)):
            with open_file(uri) as file:
                trie = NgramTrie(read_arrays(file), unknown_prob)
                for batch in _coalesce_requests(
                    partitioner.unpack(packed.as_py()) for _, packed in requests
                ):
                    yield _sums_by_document(trie, batch[:-1], batch[-1])

    # Any task can memory-map any shard, so salt requests to spread a small model over more tasks.
    n_salts = -(-get_shuffle_partitions(spark) // partitioner.shards)
    requests = map_batches(
        texts.select("document", "text"), to_requests, "shard long, packed binary"
    )
    requests = requests.withColumn("server", F.pmod(F.crc32("packed"), F.lit(n_salts)))
    routed = join_lookup(requests, model.shard_files, "shard", "server")
    by_shard = routed.repartition("shard", "server").sortWithinPartitions("shard")
    sums = ["n_tokens", "n_known", "log_counts", "steps"]
    partials = map_batches(
        by_shard, look_up, ", ".join(f"{n} long" for n in ["document", *sums])
    )
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        totals = materialize(
            partials.groupBy("document").agg(*(F.sum(n).alias(n) for n in sums))
        )

    log_norm = np.log10(model.tokens + model.vocabulary + 1).item()
    base_score = F.col("log_counts") / _LOG_COUNT_SCALE - F.col("n_tokens") * log_norm
    scores = {"base_score": base_score, "score": F.col("steps") / STEPS_PER_DECADE}
    return totals.withColumns(scores).select("document", *_SCORE_COLUMNS)


def _paths(batches: Batches, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's n-gram paths, one column per token, and their document keys."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            texts = [_hash_tokens(text) for text in batch["text"][chunk].to_pylist()]
            paths = np.full((order, sum(map(len, texts))), END)
            paths[0] = np.concatenate(texts)
            for depth in range(1, order):
                paths[depth, 1:] = paths[depth - 1, :-1]
            yield paths, np.repeat(
                batch["document"][chunk].to_numpy(), [*map(len, texts)]
            )


def _hash_tokens(text: bytes) -> np.ndarray:
    words = text.lower().split()
    hashes = np.fromiter(
        chain(map(xxh3_64_intdigest, words), [END]), np.uint64, len(words) + 1
    )
    return (hashes >> 1).view(np.int64)


def _extend_hashes(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    mixed = (keys + tokens.view(np.uint64) + 1) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def _prefix_keys(paths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the paths' prefixes, from shortest to longest."""
    keys = np.zeros(paths.shape[1], np.uint64)
    for tokens in paths:
        yield (keys := _extend_hashes(keys, tokens))


def _path_keys(paths: Iterable[Path]) -> pd.Index:
    keys = [np.empty(0, np.uint64)]
    for _, same_length in groupby(sorted(paths, key=len), len):
        keys.append([*_prefix_keys(np.array([*same_length]).T)][-1])
    return pd.Index(np.concatenate(keys))


def _count_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position and the occurrence count for each distinct key."""
    codes, distinct = pd.factorize(keys)
    positions = np.empty(len(distinct), np.int64)
    positions[codes] = np.arange(len(keys))
    return positions, np.bincount(codes)


def _estimate_frequent_paths(texts: DataFrame, order: int, shards: int) -> list[Path]:
    """Estimate frequent paths from a sample. This affects load balancing, not counts or scores."""

    def count(batches: Batches) -> Batches:
        for paths, _ in _paths(batches, order):
            for length, keys in enumerate(_prefix_keys(paths), start=1):
                positions, counts = _count_distinct_keys(keys)
                frequent = counts > max(1, len(keys) / (4 * shards))
                yield _path_counts_batch(
                    paths[:length, positions[frequent]], counts[frequent]
                )

    sample = texts.sample(_SAMPLE_FRACTION, seed=0)
    totals = (
        map_batches(sample, count, "path array<long>, n long").groupBy("path").sum("n")
    )
    limit = min(4 * shards * order, _MAX_FREQUENT_PATHS)
    return [
        tuple(row.path)
        for row in totals.orderBy(F.desc("sum(n)"), F.size("path")).take(limit)
    ]


def _count_paths(texts: DataFrame, order: int, targets: list[Path]) -> dict[Path, int]:
    """Return exact counts for a few target paths. The empty path maps to the total token count."""

    def count(batches: Batches) -> Batches:
        target_keys = _path_keys(targets)
        for paths, documents in _paths(batches, order):
            yield _path_counts_batch(paths[:0, :1], np.array([len(documents)]))
            for length, keys in enumerate(_prefix_keys(paths), start=1):
                hits = np.flatnonzero(target_keys.get_indexer(keys) >= 0)
                positions, counts = _count_distinct_keys(keys[hits])
                yield _path_counts_batch(paths[:length, hits[positions]], counts)

    totals = (
        map_batches(texts, count, "path array<long>, n long").groupBy("path").sum("n")
    )
    return {tuple(path): total for path, total in totals.collect()}


def _path_counts_batch(paths: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"path": pa.array(paths.T.tolist(), pa.list_(pa.int64())), "n": counts}
    )


def _frequent_path_rows(partitioner: ShardPartitioner) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent paths as zero-count payload rows, and their corpus totals by depth."""
    rows = np.full((partitioner.order + 1, len(partitioner.frequent)), END)
    totals = np.zeros_like(rows[:-1])
    for column, (path, count) in enumerate(partitioner.frequent.items()):
        rows[: len(path), column], rows[-1, column] = path, 0
        totals[len(path) - 1, column] = count
    return rows, totals


def _coalesce_requests(requests: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for request in requests:
        buffer.append(request)
        if (size := size + request.shape[1]) >= _PATHS_PER_LOOKUP:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def _sums_by_document(
    trie: NgramTrie, paths: np.ndarray, documents: np.ndarray
) -> pa.RecordBatch:
    counts, steps = trie.look_up(paths)
    terms = {
        "n_tokens": np.ones_like(counts),
        "n_known": counts > 0,
        "log_counts": np.rint(np.log10(counts + 1) * _LOG_COUNT_SCALE),
        "steps": steps,
    }
    starts = np.flatnonzero(np.concatenate([[True], documents[1:] != documents[:-1]]))
    sums = {
        name: np.add.reduceat(term.astype(np.int64), starts)
        for name, term in terms.items()
    }
    return pa.record_batch({"document": documents[starts], **sums})
