"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, reshuffled for every repetition. A
document's virtual finish time is its queue's cumulative word count, including the document, divided
by the source's target. Sorting all queues by that time interleaves them so that every prefix holds
the sources in their target proportions, and the mix is the longest prefix within the budget.

Only ids and sizes are queued. Both running sums are computed over ranges of bounded size, so
neither a large source nor the final ordering is processed by a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED, SeededRandom
from tillbook.llm.picking import take_rows
from tillbook.llm.text import row_key, text_or_empty, word_count
from tillbook.operators.lookup import join_lookup
from tillbook.operators.ordered import RunningSum, number_rows, ordered_groups
from tillbook.sources.scratch import materialize

_MIN_RANGE_ROWS = 256

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``budget`` is a multiple of the total word count. ``max_repeats`` caps the copies per document.
    """

    weighting: Weighting
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs a budget of at least 0 and max_repeats of at least 1"
            )


def weights_from_table(weights: DataFrame) -> Weighting:
    """Look up weights in a table with one row per ``source``. Unlisted sources aren't sampled."""
    lookup = weights.select(F.col("source").alias("listed"), "weight")
    same_source = F.col("source").eqNullSafe(F.col("listed"))
    return lambda sources: sources.join(lookup, same_source, "left").drop("listed")


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources, [F.isnull("source"), "source"], "place", after=-1
        )
        weight = F.get(F.lit(list(cycle)), (F.col("place") % len(cycle)).cast("int"))
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how often and where each document appears in the mix.

    Returns ``doc_id, row, source, repeats, size, source_size, target, copies, offsets`` per
    document. Sizes are word counts, and ``offsets`` holds each copy's word offset in the mix.

    Null sources and ids are treated as ordinary values. Null and empty texts have size 0 and are
    never selected, and long texts are never truncated. Rows with the same id, source and text are
    deduplicated into one document and counted in ``repeats``. Ties in finish time are broken by a
    seeded hash, so the result is deterministic. Empty input gives empty output, and other columns
    are ignored.
    """
    size = word_count(text_or_empty()).alias("size")
    sized = docs.select(row_key().alias("row"), "source", size)
    sizes = materialize(
        sized.groupBy(*sized.columns).agg(F.count("*").alias("repeats"))
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    documents = join_lookup(
        sizes, _allocate_budget(sources, config, budget), "source", "row"
    )

    queued = _with_finish_time(documents, config)
    scheduled = _with_cumulative_size(
        queued, None, ["finish", "draw", "source"], "served"
    )
    selected = (
        scheduled.filter(F.col("served") <= budget)
        .groupBy(_document_key().alias("document"))
        .agg(
            F.sort_array(F.collect_list(F.col("served") - F.col("size"))).alias(
                "offsets"
            )
        )
    )
    offsets = F.coalesce("offsets", F.array())
    return documents.join(
        selected, _document_key() == F.col("document"), "left"
    ).select(
        "row.doc_id",
        "row",
        "source",
        "repeats",
        "size",
        "source_size",
        "target",
        F.size(offsets).alias("copies"),
        offsets.alias("offsets"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Select, repeat and order the rows of ``docs`` as ``plan_mix`` plans, keeping all columns."""
    plan = plan_mix(docs, config).select(
        _document_key().alias("document"), "repeats", "offsets"
    )
    return take_rows(
        docs, F.struct(row_key().alias("row"), "source"), plan, in_order=True
    )


def _document_key() -> Column:
    return F.struct("row", "source")


def _allocate_budget(sources: DataFrame, config: MixConfig, budget: float) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over capacity (water-filling).

    Sources saturate in order of capacity per unit weight. Assuming that all sources before a given
    one are saturated gives a candidate number of words per unit weight for the rest; the actual
    number is the largest candidate.
    """
    weighted = materialize(
        config.weighting(sources).select(
            "source",
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * config.max_repeats).alias("capacity"),
        )
    )
    weight = F.col("weight")
    capacity = F.col("capacity")
    total_weight = weighted.agg(F.sum(weight)).first()[0] or 0.0
    by_saturation = ordered_groups(
        weighted.filter(weight > 0), None, [capacity / weight, "source"]
    )
    sums = by_saturation.add(
        filled=RunningSum(capacity), weighed=RunningSum(weight)
    ).rows
    words_left = budget - (F.col("filled") - capacity)
    weight_left = total_weight - (F.col("weighed") - weight)
    words_per_weight = (
        sums.agg(F.max(F.try_divide(words_left, weight_left))).first()[0] or 0.0
    )
    target = F.least(capacity, weight * words_per_weight).alias("target")
    return weighted.select("source", "source_size", target)


def _with_finish_time(documents: DataFrame, config: MixConfig) -> DataFrame:
    queues = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("repetition", F.explode(F.lit(list(range(config.max_repeats)))))
        .withColumn(
            "draw", SeededRandom(config.seed, "mix", "row", "repetition").bits("order")
        )
    )
    queued = _with_cumulative_size(
        queues, "source", ["repetition", "draw", "row"], "queued"
    )
    finish_time = (F.col("queued") / F.col("target")).alias("finish")
    return materialize(queued.select("row", "source", "size", "draw", finish_time))


def _with_cumulative_size(
    df: DataFrame, key: str | None, order: list[str], name: str
) -> DataFrame:
    ranges = ordered_groups(df, key, order, min_block_rows=_MIN_RANGE_ROWS)
    return ranges.add(**{name: RunningSum("size")}).rows
