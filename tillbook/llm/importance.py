"""Importance resampling towards a target corpus (Xie et al.), with line-level deduplication.

Each text is split on newlines. Lines are deduplicated within each task and then across a shuffle,
and the features of each distinct line are computed once and stored with its occurrences. N-grams
that span line boundaries form one extra boundary segment per text. Corpus bucket counts and
document weights are both sums over these segments, weighted by occurrence count, so the texts are
read only once.

To avoid skew, lines that are frequent within a single chunk are salted and featurised once per
salt. No task therefore holds all occurrences of a line, however many documents contain it.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED
from tillbook.llm.tasks import chunks, map_batches
from tillbook.llm.text import utf8
from tillbook.llm.word_runs import NgramHasher
from tillbook.operators.lookup import join_lookup
from tillbook.operators.ordered import number_rows
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialize

# Salt a segment if it occurs at least this many times in one chunk.
_FREQUENT = 32

_OWNER = "struct<doc_id long, variant long>"
_SEGMENTS = f"is_line boolean, content binary, owners array<{_OWNER}>"


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    hasher: NgramHasher = NgramHasher(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank, variant`` for every row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. ``weight``
    is the text's log-likelihood ratio under ``target`` (``text``) versus ``docs``, in thousandths
    of a nat. ``score`` adds Gumbel noise seeded by the id, so taking the top scores is weighted
    sampling without replacement. Among documents with at least ``min_words``, the top ``share``
    (rounded down) are ranked from 1, with ties broken by id, nulls last. All other ranks are null.

    Null and empty texts have no features and weight 0, and long texts are not truncated. Duplicate
    rows each count and get consecutive ranks. A null id is hashed as an empty string, and
    ``variant`` distinguishes texts that share an id. An empty target is treated as uniform, empty
    input gives empty output, and other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to draw must lie from 0 to 1")
    segments = materialize(distinct_segments(_texts_with_owner(docs), hasher))
    dummy_owner = _owner_struct(F.lit(0), F.lit(0))
    target_segments = distinct_segments(
        target.select(dummy_owner, utf8().alias("text")), hasher
    )
    log_ratios = bucket_log_ratios(
        bucket_counts(segments, hasher), bucket_counts(target_segments, hasher)
    )
    weights = _importance_weights(segments, log_ratios, hasher)
    scored = materialize(
        weights.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )

    is_eligible = F.col("n_features") >= hasher.count(min_words)
    eligible = scored.filter(is_eligible)
    sample_size = int(Fraction(str(share)) * eligible.count())
    sort_keys = [-F.col("score"), F.isnull("doc_id"), "doc_id", "variant"]
    rank = F.when(F.col("rank") <= sample_size, F.col("rank")).alias("rank")
    return (
        number_rows(eligible, sort_keys, "rank")
        .unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
        .select("doc_id", "n_features", "weight", "score", rank, "variant")
    )


def filter_resampled(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ranked rows and their duplicates, keeping all columns."""
    sampled = materialize(
        resampled.filter(F.isnotnull("rank")).select("doc_id", "variant")
    )
    same_text = (sampled.variant == 0) | (sampled.variant == F.xxhash64(utf8()))
    return docs.join(
        sampled, docs["doc_id"].eqNullSafe(sampled.doc_id) & same_text, "left_semi"
    )


def distinct_segments(texts: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Split ``texts`` (``owner, text``) into deduplicated lines and boundary segments.

    Returns ``is_line, content, owners``. ``content`` holds the segment's packed buckets, and
    ``owners`` has one entry per occurrence. Identical lines share a row unless salting or a batch
    boundary separates them.
    """

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield _extract_batch_segments(batch[chunk], hasher)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_line"]))
            lines = _merge_adjacent_duplicates(batch.filter(batch["is_line"]))
            for chunk in chunks(lines["content"]):
                line_texts = (
                    lines["content"][chunk].to_numpy(zero_copy_only=False).tolist()
                )
                yield lines[chunk].set_column(1, "content", hasher.of_lines(line_texts))

    salt = F.pmod(
        F.xxhash64("owners"), F.lit(get_shuffle_partitions(texts.sparkSession))
    )
    partition_key = F.hash("content", F.when(F.size("owners") >= _FREQUENT, salt))
    shuffled = (
        map_batches(texts, split_segments, _SEGMENTS)
        .repartition(partition_key)
        .sortWithinPartitions(partition_key)
    )
    return map_batches(shuffled, featurise, _SEGMENTS)


def bucket_counts(segments: DataFrame, hasher: NgramHasher) -> np.ndarray:
    """Count the features in each hash bucket, weighting segments by their occurrence counts."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(hasher.buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch["content"]):
                buckets, sizes = hasher.unpack(batch["content"][chunk])
                occurrences = np.repeat(batch["occurrences"][chunk].to_numpy(), sizes)
                counts += np.bincount(buckets, occurrences, hasher.buckets).astype(
                    np.int64
                )
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "count": counts[bucket_ids]})

    segment_counts = segments.select("content", F.size("owners").alias("occurrences"))
    totals = (
        map_batches(segment_counts, count_buckets, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
    )
    bucket_ids, sums = totals.toArrow().columns
    counts = np.zeros(hasher.buckets, np.int64)
    counts[bucket_ids.to_numpy()] = sums.to_numpy()
    return counts


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's add-one smoothed target/source log ratio in thousandths, floored."""
    numerator = (target + 1.0) * float(source.sum() + len(source))
    denominator = (source + 1.0) * float(target.sum() + len(target))
    return np.floor(1000 * np.log(numerator / denominator)).astype(np.int64)


def _owner_struct(doc_id: Column, variant: Column) -> Column:
    return F.struct(doc_id, variant).cast(_OWNER).alias("owner")


def _texts_with_owner(docs: DataFrame) -> DataFrame:
    """Add an owner key. It is copied to every line, so only texts with duplicate ids are hashed."""
    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    duplicate_ids = materialize(texts.groupBy("doc_id").count().filter("count > 1"))
    variant = F.when(F.isnull("count"), 0).otherwise(F.xxhash64("text"))
    joined = join_lookup(texts, duplicate_ids, "doc_id", "text", "left")
    return joined.select(_owner_struct(F.col("doc_id"), variant), "text")


def _extract_batch_segments(
    batch: pa.RecordBatch, hasher: NgramHasher
) -> pa.RecordBatch:
    """Return the distinct lines and boundary segments in a batch of texts."""
    lines = defaultdict(list)
    boundaries = defaultdict(list)
    for row_index, text in enumerate(batch["text"].to_pylist()):
        doc_lines, boundary = hasher.cut(text)
        boundaries[boundary].append(row_index)
        for line in doc_lines:
            lines[line].append(row_index)
    row_indices = pa.array(
        [*lines.values(), *boundaries.values()], pa.list_(pa.int32())
    )
    owners = pa.ListArray.from_arrays(
        row_indices.offsets, batch["owner"].take(row_indices.values)
    )
    is_line = pa.array(np.arange(len(row_indices)) < len(lines))
    content = pa.array(chain(lines, boundaries), pa.binary(), size=len(row_indices))
    return pa.record_batch({"is_line": is_line, "content": content, "owners": owners})


def _merge_adjacent_duplicates(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent rows with identical content, concatenating their owners."""
    if len(lines) < 2:
        return lines
    differs = pc.not_equal(lines["content"][1:], lines["content"][:-1])
    bounds = np.flatnonzero([True, *differs.to_pylist(), True])
    owners = pa.ListArray.from_arrays(
        lines["owners"].offsets.take(bounds), lines["owners"].values
    )
    return (
        lines.drop_columns("owners").take(bounds[:-1]).append_column("owners", owners)
    )


def _importance_weights(
    segments: DataFrame, log_ratios: np.ndarray, hasher: NgramHasher
) -> DataFrame:
    """Return the feature count and importance weight of each input row.

    Each text has one boundary segment, so counting them per owner recovers duplicate rows.
    """

    @F.arrow_udf("long")
    def sum_log_ratios(packed: pa.Array) -> pa.Array:
        weights = []
        for chunk in chunks(packed):
            buckets, sizes = hasher.unpack(packed[chunk])
            prefix_sums = np.concatenate([[0], np.cumsum(log_ratios.take(buckets))])
            weights.append(np.diff(prefix_sums[np.cumsum(sizes)], prepend=0))
        return pa.array(np.concatenate(weights))

    size = F.expr(f"octet_length(content) DIV {hasher.packing.itemsize}")
    return (
        segments.select(
            "is_line",
            "owners",
            size.alias("size"),
            sum_log_ratios("content").alias("weight"),
        )
        .select("is_line", "size", "weight", F.inline("owners"))
        .groupBy("doc_id", "variant")
        .agg(
            F.sum("size").alias("size"),
            F.sum("weight").alias("weight"),
            F.count_if(~F.col("is_line")).alias("repeats"),
        )
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .selectExpr(
            "doc_id",
            "variant",
            "size DIV repeats AS n_features",
            "weight DIV repeats AS weight",
        )
    )


def _gumbel_noise(seed: int) -> Column:
    hash_key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    hash_value = F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((hash_value + 0.5) / float(2**32))))
