"""Conditional running sums: a change applies only if the current sum is within that row's bounds.

Whether a change applies affects every later sum, so this is a sequential fold. To parallelize it,
a hot account is split into blocks that are folded speculatively from estimated opening balances.
Each block reports how far its opening balance can shift without affecting which changes apply.
Balances are then propagated across blocks, and blocks whose estimate was out of tolerance are
recomputed. Each iteration resolves at least the first such block of every account.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.ordered import BLOCK, ordered_groups

# Sentinel bound: larger than any sum, with enough headroom to subtract a sum without overflow.
UNBOUNDED = 2**62

_BLOCK_KEYS = ["account", BLOCK]


def conditional_running_sums(changes: DataFrame) -> DataFrame:
    """Add each account's running sum ``before`` and ``after`` every row, in ``seq`` order.

    ``changes`` must be materialized, with non-null long columns: ``account``, its ``opening``
    balance, ``seq``, and a ``change`` that applies only if the sum is between ``low`` and ``high``.
    """
    groups = ordered_groups(changes, "account", ["seq"])
    df, trials = groups.blocked, {}
    pending = None if groups.hot is None else df.where(groups.hot)
    while pending is not None:
        trials |= {
            (trial.account, trial[BLOCK]): trial
            for trial in _summarize_block_trials(pending).collect()
        }
        blocks = list(_propagate_openings(trials))
        block_openings = changes.sparkSession.createDataFrame(
            pa.Table.from_pylist(blocks)
        )
        df = groups.with_block_values(block_openings)
        df = df.withColumn("opening", F.coalesce("carried", "opening"))
        pending = (
            df.where("in_doubt") if any(block["in_doubt"] for block in blocks) else None
        )
    return _fold_blocks(df).select(*changes.columns, "before", "after")


def _summarize_block_trials(df: DataFrame) -> DataFrame:
    """Return each block's opening and closing balances and shift tolerance (``down`` to ``up``)."""
    to_low = F.col("low") - F.col("before")
    to_high = F.col("high") - F.col("before")
    min_shift = (
        F.when(to_low > 0, -UNBOUNDED).when(to_high < 0, to_high + 1).otherwise(to_low)
    )
    max_shift = (
        F.when(to_low > 0, to_low - 1).when(to_high < 0, UNBOUNDED).otherwise(to_high)
    )
    closing = F.max_by("after", "seq").alias("closing")
    blocks = _fold_blocks(df).groupBy(*_BLOCK_KEYS, "opening")
    return blocks.agg(
        closing, F.max(min_shift).alias("down"), F.min(max_shift).alias("up")
    )


def _propagate_openings(trials: dict[tuple[int, int], Row]) -> Iterator[dict]:
    """Yield block openings: exact through an account's first ``in_doubt`` block, then estimated."""
    balances: dict[int, int] = {}
    for (account, block), trial in sorted(trials.items()):
        opening = balances.get(account, trial.opening)
        shift = opening - trial.opening
        clamped_shift = min(max(shift, trial.down), trial.up)
        balances[account] = trial.closing + clamped_shift
        yield {
            "account": account,
            BLOCK: block,
            "carried": opening,
            "in_doubt": clamped_shift != shift,
        }


def _fold_blocks(df: DataFrame) -> DataFrame:
    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, balance = None, 0
        for batch in batches:
            before, after = [], []
            for *block_key, opening, change, low, high in zip(
                *(batch[c].tolist() for c in columns)
            ):
                if block_key != current_key:
                    current_key, balance = block_key, opening
                before.append(balance)
                balance += change * (low <= balance <= high)
                after.append(balance)
            yield batch.assign(before=before, after=after)

    columns = [*_BLOCK_KEYS, "opening", "change", "low", "high"]
    blocks = df.select("seq", *columns).repartition(*_BLOCK_KEYS)
    schema = StructType([*blocks.schema]).add("before", "long").add("after", "long")
    return blocks.sortWithinPartitions(*_BLOCK_KEYS, "seq").mapInPandas(
        fold_partition, schema
    )
