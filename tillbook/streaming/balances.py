"""A running balance fold that rejects overdrafts, with event compaction for hot products.

Given a non-negative opening balance, a withdrawal can only be rejected if it takes the chunk's
cumulative sum to a new minimum. All other rows are merged into unconditional deltas (``certain``),
so a regularly restocked product compacts to a few rows.

A product that runs out of stock has many new minima, but an opening balance too small to cover them
leaves a remainder smaller than one withdrawal. Rejections change that remainder by multiples of
``pack``, the greatest common divisor of the withdrawals. If the last few minima give the same final
balance for every such multiple, all earlier ones collapse into a single step: subtract their sum,
or keep only the balance modulo ``pack``.
"""

from typing import Any

import numpy as np
import pandas as pd

from tillbook.streaming.keyed import Fold

# Products with at most this many rows in a chunk are not compacted.
SHORT_ROWS = 64

# Once at most this many balances are possible, track each one instead of only the upper bound.
FOLLOWED_BALANCES = 256


def balance_after(balance: int, change: int) -> int:
    return balance + change if change >= 0 or balance + change >= 0 else balance


def digest(events: pd.DataFrame) -> pd.DataFrame:
    """Compact long runs of ``mergeable`` rows and clear the flag on all other rows."""
    should_merge = events["mergeable"] & (
        events.groupby("key")["seq"].transform("size") > SHORT_ROWS
    )
    merged_runs = (
        _merge_event_run(run) for _, run in events[should_merge].groupby("key")
    )
    return pd.concat([events[~should_merge].assign(mergeable=False), *merged_runs])


def leap(balance: int, row: Any) -> int:
    if row.mergeable:
        if balance < 0:
            raise ValueError(
                f"product {row.key} arrived with negative stock: restart the stream"
            )
        balance += row.certain
        balance = max(balance, balance % row.pack)
    return balance_after(balance, row.value)


GUARDED_BALANCE_FOLD = Fold(balance_after, digest, leap)


def _merge_event_run(run: pd.DataFrame) -> pd.DataFrame:
    changes = run["value"].to_numpy()
    running_sum = np.cumsum(changes)
    keep_mask = running_sum < np.minimum.accumulate(running_sum - changes)
    keep_mask[-1] = True
    rows = run[keep_mask]
    changes = changes[keep_mask]
    minima = running_sum[keep_mask]
    certain = np.diff(minima, prepend=0) - changes

    pack = int(np.gcd.reduce(-changes[:-1])) or 1
    max_balance = -int(changes.min()) - 1
    tail_size = SHORT_ROWS
    while tail_size < len(rows) and not _balances_converge(
        certain[-tail_size:-1], changes[-tail_size:-1], max_balance, pack
    ):
        tail_size *= 4
    cutoff = max(len(rows) - tail_size - 1, 0)
    if tail_size < len(rows):
        certain[cutoff], changes[cutoff] = minima[cutoff], 0
    return rows.assign(value=changes, certain=certain, pack=pack).iloc[cutoff:]


def _balances_converge(
    certain: np.ndarray, changes: np.ndarray, max_balance: int, pack: int
) -> bool:
    """Return whether all balances up to ``max_balance`` that are equal modulo ``pack`` converge."""
    steps = zip(certain.tolist(), changes.tolist())
    while max_balance >= max(pack, FOLLOWED_BALANCES):
        if (step := next(steps, None)) is None:
            return False
        offset, change = step
        max_rejected_balance = min(max_balance + offset, -change - 1)
        max_balance = max(max_balance + offset + change, max_rejected_balance)
    candidates = range(max_balance + 1)
    for offset, change in steps:
        if len(candidates) <= pack:
            break
        candidates = {balance_after(balance + offset, change) for balance in candidates}
    return len(candidates) <= pack
