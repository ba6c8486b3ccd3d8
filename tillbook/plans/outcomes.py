"""Processing outcomes for feed rows, shared by every job that reads a feed.

A row's outcome is ``domain`` for an unknown status or kind, ``invalid`` for any other rule
violation, ``stock`` for a movement that would put stock out of range, and ``applied`` otherwise.
Jobs process only rows without an outcome, and publish outcomes and data changes in the same
version. Each row is therefore processed once, by the first job to read it, and rejection is final.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import (
    violates_any_rule,
    true_condition_names,
    row_rules,
    rule_name,
)
from tillbook.operators.lookup import join_lookup
from tillbook.schema import ID, Table
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.partitions import prune_partitions
from tillbook.sources.scratch import materialize

OUTCOMES_TABLE = "feed_outcomes"

# ``subject_id`` is the referenced order or product; ``log_id`` is the resulting log row.
OUTCOMES_SCHEMA = "feed string, seq long, outcome string, log_id long, subject_id long, decided_by string"
APPLIED, OUT_OF_STOCK = "applied", "stock"


def get_quarantine_table_name(feed: Table) -> str:
    """Return the table name for a feed's raw rejected rows plus ``outcome`` and ``broken_rules``."""
    return f"{feed.name}_quarantine"


def is_applied() -> Column:
    return F.col("outcome") == APPLIED


def get_feed_outcomes(shop: Dataset, feed: Table) -> DataFrame:
    return shop[OUTCOMES_TABLE].filter(F.col("feed") == feed.name)


def get_pending_rows(shop: Dataset, feed: Table) -> DataFrame:
    """Return the deduplicated feed rows that have no outcome yet."""
    rows = shop[feed.name].distinct()
    return (
        rows.join(get_feed_outcomes(shop, feed), "seq", "left_anti")
        if OUTCOMES_TABLE in shop
        else rows
    )


def validate_feed_rows(
    shop: Dataset, feed: Table, df: DataFrame, **lookup_columns: str
) -> DataFrame:
    """Materialize ``df`` with ``broken_rules`` and an ``outcome`` based only on those rules.

    ``lookup_columns`` maps output names to columns to add from the referenced order or product.
    """
    [foreign_key], [enum_field] = feed.foreign_keys, [
        field for field in feed.fields if field.domain
    ]
    lookup = prune_partitions(
        shop, foreign_key.references, df.select(F.col(foreign_key.name).alias("id"))
    ).select(
        *(
            F.col(column).alias(name)
            for name, column in {foreign_key.name: "id", **lookup_columns}.items()
        ),
        F.lit(True).alias("is_known"),
    )
    is_orphan = F.isnotnull(foreign_key.name) & F.isnull("is_known")
    rules = row_rules(feed) | {rule_name("reference", foreign_key.name): is_orphan}
    outcome = (
        F.when(rules[rule_name("domain", enum_field.name)], "domain")
        .when(violates_any_rule(feed) | is_orphan, "invalid")
        .otherwise(APPLIED)
    )
    joined = join_lookup(df, lookup, foreign_key.name, "seq", "left")
    validated = joined.withColumns(
        {"outcome": outcome, "broken_rules": true_condition_names(rules)}
    )
    return materialize(validated.drop("is_known"))


def record(draft: Draft, feed: Table, processed: DataFrame, job: str) -> None:
    """Record outcomes and quarantine rejected rows. ``id``, if present, is stored as ``log_id``."""
    [foreign_key] = feed.foreign_keys
    outcomes = processed.select(
        F.lit(feed.name).alias("feed"),
        "seq",
        "outcome",
        (F.col("id") if "id" in processed.columns else F.lit(None).cast(ID)).alias(
            "log_id"
        ),
        F.col(foreign_key.name).alias("subject_id"),
        F.lit(job).alias("decided_by"),
    )
    rejected = processed.filter(~is_applied()).select(
        *feed.columns, "outcome", "broken_rules"
    )
    draft.append_all(
        {OUTCOMES_TABLE: outcomes, get_quarantine_table_name(feed): rejected}
    )
