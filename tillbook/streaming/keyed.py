"""Per-key state in Spark's state store, updated by a feed's events in ``seq`` order.

Plain keyed state would send all events for a hot key to one task. To avoid that skew, each batch is
split into chunks of consecutive ``seq`` values, whose size is bounded for any key distribution:

1. Each chunk is compacted to a digest: a few events per key with the same effect as the originals.
2. The stateful operator applies the digests and emits each chunk's start values.
   The original events pass through it unchanged, grouped by chunk.
3. Each chunk replays its events from those start values.

Initial values come from a second stream, so a batch reads only new files. Each state row holds a
block of a few hundred adjacent keys to avoid one Python call per key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillbook.plans.outcomes import OUTCOMES_TABLE, get_feed_outcomes
from tillbook.schema import Table
from tillbook.sources.dataset import Dataset
from tillbook.sources.shipping import ship_package
from tillbook.streaming.runner import StreamJob, read_state

# Output table of feed rows that batch jobs have processed and the seed values already reflect.
BATCH_OUTCOMES_TABLE = "settled_by_jobs"

_KEY_BLOCK_BITS = 8
_EVENT, _DIGEST, _SEED, _OPENING = range(4)


@dataclass(frozen=True)
class Fold:
    """The functions that apply events to a key's state.

    ``step`` returns the next state given the current state and an event's ``value``. ``digest``
    compacts a chunk's events, sorted by key and ``seq``, keeping at least one row per key. ``leap``
    returns the next state given the current state and one digest row.
    """

    step: Callable[[Any, Any], Any]
    digest: Callable[[pd.DataFrame], pd.DataFrame]
    leap: Callable[[Any, Any], Any]


def fold_by_key(
    events: DataFrame, seeds: DataFrame, fold: Fold, chunk_bits: int
) -> DataFrame:
    """Return deduplicated events with the state ``before`` and ``after`` each, if ``is_known``.

    ``events`` has ``key``, ``seq``, ``value`` and any other columns. Only string columns may be
    null, since pandas' default integer types are not nullable. ``seeds`` has ``key`` and ``value``;
    only the first seed for a key is used. ``is_known`` marks events whose key has been seeded.
    """

    def append_digest(chunk: pd.DataFrame) -> pd.DataFrame:
        digest = fold.digest(chunk.sort_values(["key", "seq"], ignore_index=True))
        return pd.concat([chunk, digest.assign(role=_DIGEST)])

    def update_state(
        group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        is_passthrough, _ = group_key
        yield from (
            pdf_iter
            if is_passthrough
            else [_compute_chunk_start_values(pd.concat(pdf_iter), state, fold)]
        )

    def replay_events(chunk: pd.DataFrame) -> pd.DataFrame:
        return _replay_chunk(chunk, fold)

    ship_package(events.sparkSession)
    value_type = events.schema["value"].dataType.simpleString()
    routing_columns = {"chunk": F.shiftright("seq", chunk_bits), "role": F.lit(_EVENT)}
    deduplicated_df = events.dropDuplicates(["seq"]).withColumns(routing_columns)
    schema = deduplicated_df.schema.toNullable()
    placeholder_columns = {
        f.name: F.lit(0).cast(f.dataType) for f in schema if f.name not in seeds.columns
    }
    seeds = seeds.where(F.isnotnull("key")).withColumns(
        placeholder_columns | {"role": F.lit(_SEED)}
    )

    is_passthrough = F.col("role") == _EVENT
    group_id = F.when(is_passthrough, F.col("chunk")).otherwise(
        F.shiftright("key", _KEY_BLOCK_BITS)
    )
    state_schema = f"keys array<long>, values array<{value_type}>"
    return (
        deduplicated_df.groupBy("chunk")
        .applyInPandas(append_digest, schema)
        .unionByName(seeds)
        .withColumns({"is_passing": is_passthrough, "group": group_id})
        .transform(lambda df: _apply_with_state(df, update_state, state_schema))
        .groupBy("chunk")
        .applyInPandas(
            replay_events,
            f"{schema.toDDL()}, is_known boolean, before {value_type}, after {value_type}",
        )
        .drop(*routing_columns)
    )


def read_current_values(output: Dataset) -> DataFrame | None:
    """Return ``(key, value)`` rows as of the last committed batch, or ``None`` if there is none."""
    state_df = read_state(output, "applyInPandasWithState")
    pairs = F.inline(F.arrays_zip("value.groupState.keys", "value.groupState.values"))
    return None if state_df is None else state_df.select(pairs).toDF("key", "value")


def with_batch_outcome(job: StreamJob, feed: Table) -> DataFrame:
    """Stream the feed, adding the ``outcome`` of rows processed before their key was seeded.

    The seed value already reflects those rows, so the stream must not apply them again. Outcomes
    are retained only for rows the stream has yet to read, so the join is eventually skipped.
    """
    feed_df = job.read(feed.name)
    output = job.output()
    outcomes_marker = (
        list(job.shop.tables[OUTCOMES_TABLE].folders[-1:])
        if OUTCOMES_TABLE in job.shop
        else []
    )
    if BATCH_OUTCOMES_TABLE in output or outcomes_marker != output.notes.get(
        "settled_through", []
    ):
        output = _publish_batch_outcomes(job.shop, feed, output, outcomes_marker)
    if BATCH_OUTCOMES_TABLE in output:
        return feed_df.join(output[BATCH_OUTCOMES_TABLE], "seq", "left")
    return feed_df.withColumn("outcome", F.lit(None).cast("string"))


def _publish_batch_outcomes(
    shop: Dataset, feed: Table, output: Dataset, outcomes_marker: list[str]
) -> Dataset:
    draft = output.draft(output.root)
    if outcomes_marker and outcomes_marker != output.notes.get("settled_through"):
        outcomes = get_feed_outcomes(shop, feed).selectExpr(
            "seq", "outcome", "subject_id AS key"
        )
        if (seeded_df := read_current_values(output)) is not None:
            outcomes = outcomes.join(seeded_df, "key", "left_anti")
        draft.append(BATCH_OUTCOMES_TABLE, outcomes.select("seq", "outcome"))
    if BATCH_OUTCOMES_TABLE in draft:
        pending_df = draft[BATCH_OUTCOMES_TABLE].distinct()
        if (dedupe_state_df := read_state(output, "dedupe")) is not None:
            pending_df = pending_df.join(
                dedupe_state_df.select("key.seq"), "seq", "left_anti"
            )
        if draft.replace(BATCH_OUTCOMES_TABLE, pending_df).isEmpty():
            del draft.tables[BATCH_OUTCOMES_TABLE]
    return draft.publish(settled_through=outcomes_marker)


def _apply_with_state(
    df: DataFrame, update_state: Callable, state_schema: str
) -> DataFrame:
    keys = ["is_passing", "group"]
    schema = df.schema.toNullable()
    return (
        df.groupBy(*keys)
        .applyInPandasWithState(
            update_state, schema, state_schema, "append", GroupStateTimeout.NoTimeout
        )
        .drop(*keys)
    )


def _compute_chunk_start_values(
    pdf: pd.DataFrame, state: GroupState, fold: Fold
) -> pd.DataFrame:
    """Update the state for a block of keys and return each key's start value per chunk."""
    stored_values = dict(zip(*state.get)) if state.exists else {}
    seeds = pdf[pdf["role"] == _SEED]
    values = dict(zip(seeds["key"].tolist(), seeds["value"].tolist())) | stored_values
    digests = pdf[(pdf["role"] == _DIGEST) & pdf["key"].isin(values)].sort_values("seq")
    before = []
    for digest in digests.itertuples(index=False):
        before.append(values[digest.key])
        values[digest.key] = fold.leap(before[-1], digest)
    if values != stored_values:
        state.update((list(values), list(values.values())))
    start_values = digests.assign(
        role=_OPENING, value=pd.array(before, pdf["value"].dtype)
    )
    return start_values.drop_duplicates(["chunk", "key"])


def _replay_chunk(chunk: pd.DataFrame, fold: Fold) -> pd.DataFrame:
    start_values = chunk[chunk["role"] == _OPENING]
    events = chunk[chunk["role"] == _EVENT]
    values = dict(zip(start_values["key"].tolist(), start_values["value"].tolist()))
    events = events.assign(is_known=events["key"].isin(values)).sort_values("seq")
    before, after = [], []
    for key, value in zip(events["key"].tolist(), events["value"].tolist()):
        before.append(values.get(key, value))
        after.append(fold.step(before[-1], value))
        values[key] = after[-1]
    return events.assign(before=before, after=after)
