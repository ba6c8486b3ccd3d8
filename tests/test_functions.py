from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.awkward import (
    MALFORMED_PAYLOADS,
    EDGE_CASE_NUMBER_STRINGS,
    EDGE_CASE_TIMESTAMP_STRINGS,
)
from tests.support.compare import assert_uniform, collect_tuples
from tests.support.intake_model import read_value
from tests.support.shops import utc_timestamp
from tillbook.functions.bitsets import count_distinct_in_bucket, bitmap_bucket
from tillbook.functions.calendar import to_micros, add_micros, utc_day, utc_month
from tillbook.functions.draws import SeededRandom
from tillbook.functions.money import from_cents, percent_change, ratio
from tillbook.functions.parsing import parse_object, parse_value
from tillbook.schema import PRODUCTS, REVIEWS
from tillbook.sources.literal import create_literal_df


def round_half_up(quotient: Fraction) -> Decimal:
    hundredths = int(abs(quotient) * 100 + Fraction(1, 2))
    return Decimal(hundredths if quotient >= 0 else -hundredths) / 100


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(
        st.tuples(*[st.integers(-(10**15), 10**15)] * 2), min_size=40, max_size=40
    )
)
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, pairs):
    just_below_half = (5 * 10**14, 10**17 + 1)
    pairs = [*pairs, (1, 8), (-1, 8), (1, -200), (7, 0), just_below_half]
    cents_df = create_literal_df(spark, pairs, "a long, b long")
    actual = collect_tuples(
        cents_df.select(ratio(from_cents(F.col("a")), from_cents(F.col("b"))))
    )
    assert actual == [(round_half_up(Fraction(a, b)) if b else None,) for a, b in pairs]


def test_percent_change_is_not_rounded_twice(spark):
    df = create_literal_df(
        spark, [("112344.96", "100000.00")], "now decimal(31,2), was decimal(31,2)"
    )
    assert collect_tuples(df.select(percent_change(F.col("now"), F.col("was")))) == [
        (Decimal("12.34"),)
    ]


def test_day_and_month_truncation_uses_utc(spark):
    timestamps = [
        utc_timestamp("2024-01-31 23:59:59.999999"),
        utc_timestamp("2024-02-01"),
        utc_timestamp("1969-12-31 23:59:59.5"),
    ]
    df = create_literal_df(spark, [(ts,) for ts in timestamps], "t timestamp")
    assert collect_tuples(df.select(utc_day("t"), utc_month("t"))) == [
        (date(2024, 1, 31), date(2024, 1, 1)),
        (date(2024, 2, 1), date(2024, 2, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]


def test_add_micros_ignores_dst_transitions(spark):
    df = create_literal_df(spark, [(utc_timestamp("2024-03-09 12:00"),)], "t timestamp")
    shifted_df = df.select(add_micros("t", to_micros(timedelta(days=2))))
    assert collect_tuples(shifted_df) == [(utc_timestamp("2024-03-11 12:00"),)]


@pytest.mark.parametrize(
    "field",
    [*PRODUCTS.value_fields, REVIEWS.field("rating")],
    ids=lambda field: field.name,
)
def test_parse_value_requires_exact_format(spark, field):
    raw_values = [
        *EDGE_CASE_NUMBER_STRINGS,
        *EDGE_CASE_TIMESTAMP_STRINGS,
        "true",
        "false",
        "TRUE",
        "yes",
        "1.125",
        "-32768",
        None,
    ]
    df = create_literal_df(spark, [(text,) for text in raw_values], "text string")
    actual = collect_tuples(df.select(parse_value(F.col("text"), field.type)))
    assert actual == [(read_value(text, field),) for text in raw_values]


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    # The malformed payloads are synthetic test data.
    df = create_literal_df(
        spark, [(text,) for text in MALFORMED_PAYLOADS], "text string"
    )
    parsed_df = df.select("text", parse_object(F.col("text")).alias("given")).dropna()
    assert dict(parsed_df.collect()) == {"{}": {}, ' {"Name":"x"}\n': {"Name": "x"}}


def test_seeded_random_is_independent_across_names_and_adjacent_rows(spark):
    rng = SeededRandom(1, "test", "id")
    pairs = collect_tuples(
        spark.range(20_000).select(rng.integer("a", 1, 4), rng.integer("b", 1, 4))
    )
    outcomes = [(a, b) for a in range(1, 5) for b in range(1, 5)]
    assert_uniform(pairs, outcomes)
    assert_uniform(
        [(row[0], next_row[0]) for row, next_row in zip(pairs[::2], pairs[1::2])],
        outcomes,
    )


def test_bitmap_buckets_count_distinct_longs_of_any_size_and_sign(spark):
    values = [*range(-130, 130), *range(60, 70), -(2**63), 2**63 - 1, 2**63 - 1, None]
    df = create_literal_df(spark, [(value,) for value in values], "value long")
    bucket_counts_df = df.groupBy(bitmap_bucket("value")).agg(
        count_distinct_in_bucket("value").alias("values")
    )
    assert collect_tuples(bucket_counts_df.agg(F.sum("values"))) == [(262,)]
