"""Reproducible random sampling and random joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.draws import SeededRandom, PortableRandom
from tillbook.operators.ordered import number_rows


def sample_rows(
    df: DataFrame, keys: Sequence[str], probability: float, seed: int
) -> DataFrame:
    """Sample each row with the given probability, deterministically by ``keys`` and ``seed``."""
    return df.filter(PortableRandom(seed, "sample", *keys).chance("keep", probability))


def join_random(
    df: DataFrame, candidates: DataFrame, id_col: str, rng: SeededRandom
) -> DataFrame:
    """Join each row to a row of ``candidates``, sampled uniformly with replacement.

    If the candidate ids are not contiguous, the join uses a random row number instead.
    """
    count, min_id, max_id = candidates.agg(
        F.count("*"), F.min(id_col), F.max(id_col)
    ).first()
    if count == 0 and not df.isEmpty():
        raise ValueError(f"there is no {id_col} to draw from")
    if count > 0 and max_id - min_id + 1 == count:
        keyed_df = df.withColumn(id_col, rng.integer(id_col, min_id, max_id))
        return (
            keyed_df
            if candidates.columns == [id_col]
            else keyed_df.join(candidates, id_col)
        )
    keyed_df = df.withColumn("_option", rng.integer(id_col, 1, max(count, 1)))
    return keyed_df.join(number_rows(candidates, [id_col], "_option"), "_option").drop(
        "_option"
    )
