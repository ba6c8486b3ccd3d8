"""Row count and checksum validation for rewritten tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.groups import union_all
from tillbook.sources.literal import create_literal_df


def compare_copies(
    originals: Mapping[str, DataFrame], copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``rows_read``, ``rows_written`` and whether the copy is ``intact`` for each table.

    Row hashes are added for the original and subtracted for the copy, so matching rows cancel out
    regardless of order and the rows don't need to be shuffled.
    """
    spark = next(iter(originals.values())).sparkSession
    default_rows = [(name, 0, 0) for name in originals]
    hash_dfs = [
        create_literal_df(spark, default_rows, "table_name string, sign int, hash int")
    ]
    for sign, tables in ((1, originals), (-1, copies)):
        for name, original in originals.items():
            hashed = tables[name].select(
                F.lit(name), F.lit(sign), F.hash(*original.columns)
            )
            hash_dfs.append(hashed.toDF("table_name", "sign", "hash"))

    signed_hash = F.col("hash").cast("long") * F.col("sign")
    return (
        union_all(hash_dfs)
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("sign") > 0).alias("rows_read"),
            F.count_if(F.col("sign") < 0).alias("rows_written"),
            ((F.sum("sign") == 0) & (F.sum(signed_hash) == 0)).alias("intact"),
        )
    )


def verify_copies(
    originals: Mapping[str, DataFrame], copies: Mapping[str, DataFrame]
) -> None:
    """Raise ``RuntimeError`` if any copy's row count or checksum differs from the original's."""
    if mismatch := compare_copies(originals, copies).filter(~F.col("intact")).first():
        raise RuntimeError(
            f"rewriting {mismatch.table_name} lost, doubled or changed rows"
        )
