"""First-come, first-served conflict resolution for all-or-nothing key claims.

Claims are rows of ``(scope, turn, key)``. Within a scope, turns are processed in ascending order. A
turn is accepted if no earlier accepted turn holds any of its keys. A rejected turn acquires no
keys, so it does not block later turns.

Only keys claimed more than once can conflict. A turn that is the earliest for all its keys is
accepted, and a few join-only iterations of this rule resolve nearly all claims. The remainder are
dependency chains in which each turn depends on the previous one. These are split into connected
components, each resolved sequentially in one task with a bounded number of claims per iteration.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.constraints import find_duplicate_rows
from tillbook.operators.groups import join_aggregate, union_all
from tillbook.operators.ordered import RowNumber, ordered_groups
from tillbook.sources.scratch import IterationCheckpointer, materialize

# Maximum number of claims that a single task resolves sequentially.
CLAIMS_PER_TASK = 500_000

_MAX_JOIN_PASSES = 3

_TURN_KEYS = ["scope", "turn"]
_CLAIM_KEYS = ["scope", "key"]


def find_rejected_turns(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the rejected ``(scope, turn)`` pairs. Keys must be unique within each turn."""
    contested = materialize(
        find_duplicate_rows(claims, _CLAIM_KEYS, row_id="turn").select(
            *_TURN_KEYS, "key"
        )
    )
    pending = contested
    pending_count = contested.count()
    checkpointer = IterationCheckpointer()
    accepted_dfs = []
    while pending_count:
        accepted = _uncontested_turns(pending)
        if len(accepted_dfs) == _MAX_JOIN_PASSES:
            pending = materialize(_with_conflict_groups(pending))
        if len(accepted_dfs) >= _MAX_JOIN_PASSES:
            accepted = accepted.union(
                _win_in_sequence(_earliest_turns(pending, claims_per_task))
            )
        accepted_dfs.append(materialize(accepted))
        acquired_keys = pending.join(accepted_dfs[-1], _TURN_KEYS, "left_semi").select(
            *_CLAIM_KEYS
        )
        resolved_turns = (
            pending.join(acquired_keys, _CLAIM_KEYS, "left_semi")
            .select(*_TURN_KEYS)
            .distinct()
        )
        unresolved_claims = join_aggregate(
            pending, resolved_turns, _TURN_KEYS, "left_anti"
        )
        pending, pending_count = checkpointer.materialize(unresolved_claims)
    turns = contested.select(*_TURN_KEYS).distinct()
    return (
        turns.join(union_all(accepted_dfs), _TURN_KEYS, "left_anti")
        if accepted_dfs
        else turns
    )


def _with_first_turn(claims: DataFrame) -> DataFrame:
    return join_aggregate(
        claims,
        claims.groupBy(*_CLAIM_KEYS).agg(F.min("turn").alias("first_turn")),
        _CLAIM_KEYS,
    )


def _uncontested_turns(claims: DataFrame) -> DataFrame:
    return (
        _with_first_turn(claims)
        .groupBy(*_TURN_KEYS)
        .agg(F.min("first_turn").alias("first_turn"))
        .where(F.col("first_turn") == F.col("turn"))
        .select(*_TURN_KEYS)
    )


def _with_conflict_groups(claims: DataFrame) -> DataFrame:
    """Label turns connected by shared keys. Hash collisions are safe: they only merge groups."""
    node = F.xxhash64(*_TURN_KEYS)
    first_turn_node = F.xxhash64("scope", "first_turn")
    roots = connected_components(_with_first_turn(claims).select(node, first_turn_node))
    labelled = claims.withColumn("node", node).join(roots, "node", "left")
    return labelled.select(
        *claims.columns, F.coalesce("root", "node").alias("conflict")
    )


def _earliest_turns(claims: DataFrame, limit: int) -> DataFrame:
    """Keep each conflict group's earliest complete turns, up to ``limit`` claims per group."""
    numbered = (
        ordered_groups(claims, "conflict", ["turn", *_CLAIM_KEYS])
        .add(number=RowNumber())
        .rows
    )
    cutoffs = numbered.where(F.col("number") == limit + 1).selectExpr(
        "conflict", "turn AS left_out"
    )
    with_cutoff = join_aggregate(claims, cutoffs, ["conflict"], "left")
    return with_cutoff.where("left_out IS NULL OR turn < left_out")


def _win_in_sequence(claims: DataFrame) -> DataFrame:
    def resolve_conflict(group: pd.DataFrame) -> pd.DataFrame:
        keys_by_turn: dict[int, list[str]] = {}
        for turn, key in zip(group["turn"].tolist(), group["key"].tolist()):
            keys_by_turn.setdefault(turn, []).append(key)
        acquired_keys, accepted_turns = set(), []
        for turn in sorted(keys_by_turn):
            if acquired_keys.isdisjoint(keys_by_turn[turn]):
                acquired_keys.update(keys_by_turn[turn])
                accepted_turns.append(turn)
        return pd.DataFrame({"scope": group["scope"].iloc[0], "turn": accepted_turns})

    return claims.groupBy("scope", "conflict").applyInPandas(
        resolve_conflict, "scope string, turn long"
    )
