"""Running balances that reject any withdrawal that would overdraw the account.

A window sum gives correct balances up to an account's first rejection or, if the opening balance is
negative, up to its first accepted withdrawal. This is enough for most accounts. After that point
each decision affects all later balances, so the remaining rows need a sequential fold. The fold
runs in Python over sorted partitions, one batch at a time, without loading a whole account.

Hot accounts are split into blocks that are folded in parallel once each block's opening balance is
known. Two optimizations reduce the sequential work needed to compute those opening balances:

- A withdrawal can only be rejected if it takes its block's running sum to a new minimum. All other
  rows are pre-aggregated in the JVM into amounts that apply unconditionally. This leaves few rows
  for accounts with a high balance.
- If the balance after a row has a small upper bound, earlier rows can only produce a few possible
  balances there. Accounts with a low balance are split into segments at such rows. The segments are
  folded in parallel from each candidate opening balance and then chained together, using one row
  per segment and candidate.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.gates import UNBOUNDED, conditional_running_sums
from tillbook.operators.lookup import join_lookup
from tillbook.operators.ordered import BLOCK, OrderedGroups, RunningSum, ordered_groups
from tillbook.sources.scratch import materialize

# Up to this many uncertain rows, folding directly is faster than splitting into segments.
MAX_UNSPLIT_ROWS = 1_000_000

# Maximum number of candidate opening balances per segment.
_MAX_TRIALS = 64

_BLOCK_KEYS = ["account", BLOCK]


def compute_bounded_balances(
    changes: DataFrame, uncut_rows: int = MAX_UNSPLIT_ROWS, ceiling: int | None = None
) -> DataFrame:
    """Accept or reject changes in ``seq`` order and return ``(account, seq, accepted, balance)``.

    ``changes`` must be materialized, with non-null long columns ``account``, ``seq``, the signed
    ``change`` and the account's ``opening`` balance. Deposits that would take the balance above
    ``ceiling`` are also rejected.
    """
    change = F.col("change")
    balance = F.col("balance")
    # Initially assume that accounts opening below zero reject all withdrawals and others none.
    provisional = changes.withColumn(
        "accepted", (change >= 0) | (F.col("opening") >= 0)
    )
    running_totals = (
        ordered_groups(provisional, "account", ["seq"])
        .add(net=RunningSum(_accepted_change()))
        .rows
    )
    decisions = _recompute_from_first_error(
        running_totals.withColumn("balance", F.col("opening") + F.col("net")),
        F.col("accepted")
        != ((change >= 0) | (balance - _accepted_change() + change >= 0)),
        lambda remaining: _fold_in_blocks(remaining, uncut_rows),
    )
    if ceiling is not None:
        decisions = _recompute_from_first_error(
            decisions,
            (change > 0) & (balance > ceiling),
            lambda remaining: _fold_with_ceiling(remaining, ceiling),
        )
    return decisions.drop("change")


def split_into_segments(groups: OrderedGroups) -> DataFrame:
    """Split accounts into segments at points where the balance is guaranteed to be low.

    Each segment is identified by ``stretch`` and replicated once per candidate opening balance.
    """
    boundary = F.when(F.col("seq") > F.col("low.seq"), F.col("low")).otherwise(
        F.col("low_earlier")
    )
    openings = F.when(boundary.isNull(), F.array("opening")).otherwise(
        F.sequence(F.lit(0), boundary.at_most)
    )
    return (
        groups.with_block_values(_low_balance_points(groups.blocked))
        .withColumn("stretch", F.coalesce(boundary.seq.cast("string"), F.lit("first")))
        .withColumn("opening", F.explode(openings))
        .drop("low", "low_earlier")
    )


def _accepted_change() -> Column:
    return F.when(F.col("accepted"), F.col("change")).otherwise(0)


def _recompute_from_first_error(
    decisions: DataFrame, is_incorrect: Column, fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Recompute each account's decisions with ``fold``, starting at its first incorrect one."""
    decisions = materialize(
        decisions.select("account", "seq", "change", "accepted", "balance")
    )
    opening = F.min_by(F.col("balance") - _accepted_change(), "seq").alias("opening")
    restart_seq = F.min("seq").alias("restart")
    restart_points = materialize(
        decisions.where(is_incorrect).groupBy("account").agg(restart_seq, opening)
    )
    if restart_points.isEmpty():
        return decisions
    joined = join_lookup(decisions, restart_points, "account", "seq", "left")
    remaining = materialize(
        joined.where("seq >= restart").select("account", "seq", "change", "opening")
    )
    recomputed = fold(remaining).selectExpr(
        "account", "seq", "change", "after = before + change", "after"
    )
    return (
        joined.where("restart IS NULL OR seq < restart")
        .select(*decisions.columns)
        .union(recomputed)
    )


def _fold_with_ceiling(changes: DataFrame, ceiling: int) -> DataFrame:
    """Compute running balances, rejecting overdrafts and deposits that would breach ``ceiling``."""
    change = F.col("change")
    lower_bound = F.when(change < 0, -change).otherwise(-UNBOUNDED)
    upper_bound = F.when(change > 0, ceiling - change).otherwise(UNBOUNDED)
    return conditional_running_sums(
        changes.withColumns({"low": lower_bound, "high": upper_bound})
    )


def _fold_in_blocks(changes: DataFrame, uncut_rows: int) -> DataFrame:
    """Compute running balances per block for accounts with a non-negative opening balance."""
    groups = ordered_groups(changes, "account", ["seq"])
    df = groups.blocked
    if groups.hot is not None:
        df = groups.with_block_values(_block_opening_balances(groups, uncut_rows))
        df = df.withColumn("opening", F.coalesce("carried", "opening")).drop("carried")
    return _running_balances(df.withColumn("certain", F.lit(0)), _BLOCK_KEYS)


def _block_opening_balances(groups: OrderedGroups, uncut_rows: int) -> DataFrame:
    def chain_segments(candidates: pa.Table) -> pa.Table:
        """Select each segment's candidate that opens at the previous segment's closing balance."""
        rows = candidates.sort_by("start").to_pylist()
        selected = []
        balance = rows[0]["opening"]
        for _, segment in groupby(rows, itemgetter("start")):
            selected.append(next(row for row in segment if row["opening"] == balance))
            balance = selected[-1]["closing"]
        return pa.Table.from_pylist(selected, candidates.schema)

    uncertain_rows = materialize(_uncertain_rows(groups))
    block_opening = F.col("before").alias("carried")
    if uncertain_rows.count() <= uncut_rows:
        return (
            _running_balances(uncertain_rows, ["account"])
            .where("is_first")
            .select(*_BLOCK_KEYS, block_opening)
        )
    group_keys = ["account", "stretch", "opening"]
    candidates = (
        _running_balances(
            split_into_segments(replace(groups, blocked=uncertain_rows)), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.min("seq").alias("start"),
            F.max_by("after", "seq").alias("closing"),
            F.collect_list(
                F.when(F.col("is_first"), F.struct(BLOCK, block_opening))
            ).alias("blocks"),
        )
    )
    selected = candidates.groupBy("account").applyInArrow(
        chain_segments, candidates.schema
    )
    return selected.select("account", F.inline("blocks"))


def _uncertain_rows(groups: OrderedGroups) -> DataFrame:
    """Return each hot block's first and last rows, plus those that set a new running-sum minimum.

    ``certain`` is the sum of the changes skipped since the previous returned row.
    """
    block_window = groups.window()
    running_sum = F.col("running")
    previous_min = F.min(running_sum).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_min = running_sum < F.col("lowest_so_far")
    skipped_sum = (
        running_sum - F.col("change") - F.lag(running_sum, 1, 0).over(block_window)
    )
    return (
        groups.blocked.where(groups.hot)
        .withColumn("running", F.sum("change").over(block_window))
        .withColumn("lowest_so_far", previous_min)
        .withColumn("is_last", F.lead("seq").over(block_window).isNull())
        .withColumn("is_first", F.col("lowest_so_far").isNull())
        .where(F.col("is_first") | F.col("is_last") | is_new_min)
        .select(*groups.blocked.columns, "is_first", skipped_sum.alias("certain"))
    )


def _low_balance_points(df: DataFrame) -> DataFrame:
    """Find a low-balance point within each block and the latest one before the block.

    A point is a ``seq`` with a small upper bound, ``at_most``, on the balance after it. Each block
    assumes an opening balance of at most half its net deficit and tracks the resulting upper bound.
    The closing bounds show which assumptions were safe: a block that opens above its assumption
    exceeds its closing bound by at most the same amount.
    """

    def update_upper_bound(upper_bound: int, change: int) -> int:
        bound_if_rejected = min(upper_bound, -change - 1)
        return max(upper_bound + change, bound_if_rejected)

    deficit = -F.sum(F.col("certain") + F.col("change")).over(
        Window.partitionBy(*_BLOCK_KEYS)
    )
    with_assumed_opening = df.withColumn(
        "assumed", F.greatest(F.shiftright(deficit, 1), F.lit(0))
    )

    account_window = Window.partitionBy("account").orderBy(BLOCK)
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("closing")
    allowance = F.col("allowance")
    is_bound_valid = allowance >= F.greatest(
        "opening", F.max(allowance).over(preceding_window)
    )
    low_point = F.struct("seq", F.col("after").alias("at_most"))
    is_low = F.col("low.at_most") < _MAX_TRIALS
    return (
        _fold(with_assumed_opening, _BLOCK_KEYS, "assumed", update_upper_bound)
        .groupBy(*_BLOCK_KEYS, "opening", "assumed")
        .agg(
            F.max_by("after", "seq").alias("closing"),
            F.min_by(low_point, F.struct("after", "seq")).alias("low"),
        )
        .withColumn(
            "allowance",
            closing - F.sum(closing - F.col("assumed")).over(account_window),
        )
        .select(
            *_BLOCK_KEYS, F.when(is_bound_valid & is_low, F.col("low")).alias("low")
        )
        .withColumn("low_earlier", F.max("low").over(preceding_window))
    )


def _running_balances(df: DataFrame, group_keys: list[str]) -> DataFrame:
    def apply_change(balance: int, change: int) -> int:
        return balance + change if balance + change >= 0 else balance

    return _fold(df, group_keys, "opening", apply_change)


def _fold(
    df: DataFrame,
    group_keys: list[str],
    initial_col: str,
    step: Callable[[int, int], int],
) -> DataFrame:
    """Fold each group in ``seq`` order, recording the value ``before`` and ``after`` each change.

    Each row's ``certain`` amount is added to the accumulator first and is included in ``before``.
    """

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_group, acc = None, 0
        for batch in batches:
            groups = zip(*(batch[key].tolist() for key in group_keys))
            amounts = (
                batch[name].tolist() for name in (initial_col, "certain", "change")
            )
            before, after = [], []
            for group, initial, skipped_sum, change in zip(groups, *amounts):
                if group != current_group:
                    current_group, acc = group, initial
                before.append(acc + skipped_sum)
                acc = step(acc + skipped_sum, change)
                after.append(acc)
            yield batch.assign(before=before, after=after)

    schema = StructType([*df.schema]).add("before", "long").add("after", "long")
    sorted_df = df.repartition(*group_keys).sortWithinPartitions(*group_keys, "seq")
    return sorted_df.mapInPandas(fold_partition, schema)
