from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storemetrics.functions.figures import clamp_price, format_fixed_point, trend_label
from storemetrics.functions.text import product_label
from storemetrics.operators.calendar import Days, parse_date
from storemetrics.operators.constraints import (
    apply_defaults,
    count_violations,
    max_length,
    not_null,
)
from storemetrics.session import create_local_df
from tests.shops import june
from tests.support import rows

near_ties = st.builds(
    lambda n, places: (n + 0.5) / 10**places, st.integers(0, 10**6), st.integers(0, 4)
)


def evaluate(spark, values, data_type, *expressions):
    return (
        create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(*expressions)
        .collect()
    )


@pytest.mark.parametrize("icu", ["true", "false"])
def test_product_labels_match_with_and_without_icu_case_mappings(spark, configure, icu):
    configure({"spark.sql.icu.caseMappings.enabled": icu})
    expected_labels = {
        "mAX pro": "B c Max pro",
        "ёЛКА": "B c Ёлка",
        "éCLAIR": "B c Éclair",
        "οδΟΣ": "B c Οδος",
        "": "B c ",
    }
    labels = evaluate(
        spark,
        [*expected_labels, None],
        "string",
        product_label(F.lit("B"), F.lit("c"), F.col("x")),
    )
    assert [label for (label,) in labels] == [*expected_labels.values(), None]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(0, 1e18) | near_ties, min_size=100, max_size=200))
@example(
    [
        0.0,
        0.5,
        1.5,
        2.5,
        0.125,
        2.675,
        0.05,
        0.005,
        0.0005,
        0.00005,
        1.99999,
        999.9996,
        12345678901234.57,
    ]
)
def test_format_fixed_point_matches_python_formatting(spark, values):
    formatted = evaluate(
        spark,
        values,
        "double",
        *(format_fixed_point(F.col("x"), places) for places in range(5)),
    )
    assert [list(row) for row in formatted] == [
        [f"{value:.{places}f}" for places in range(5)] for value in values
    ]


def test_trend_arrow_uses_unrounded_change(spark):
    labels = evaluate(
        spark, [0.01, -0.01, 0.0, 1234.25], "double", trend_label(F.col("x"))
    )
    assert [label for (label,) in labels] == ["↑ 0.0%", "↓ 0.0%", "→ 0.0%", "↑ 1234.2%"]


def test_prices_are_rounded_half_even_and_clamped(spark):
    raw_prices = [None, *map(Decimal, ["-1", "1000.005", "1000.015", "1e13"])]
    prices = evaluate(spark, raw_prices, "decimal(18,4)", clamp_price(F.col("x")))
    assert [price for (price,) in prices] == [
        None,
        1000,
        1000,
        Decimal("1000.02"),
        150000,
    ]


@pytest.mark.parametrize(
    ("text", "day"),
    [
        (" 2025-06-20\n", 20),
        ("2025-6-3", 3),
        (None, 9),
        (" ", 9),
        ("2025-02-30", 9),
        (7, 9),
    ],
)
def test_parse_date_uses_default_for_invalid_input(text, day):
    assert parse_date(text, june(9)) == june(day)


@pytest.mark.parametrize("chosen", [[], [2], [2, 3], [1, 3]], ids=str)
def test_selected_days_filter_rows_and_partitions(spark, chosen):
    days = Days.of(map(june, chosen))
    timestamps_df = create_local_df(
        spark,
        [(day, june(day, "23:59:59.999999")) for day in (1, 2, 3)],
        "day int, at timestamp_ntz",
    )
    assert rows(days.filter(timestamps_df, "at"), "day") == [(day,) for day in chosen]
    assert [
        day for day in (1, 2, 3) if str(june(day)) in days
    ] == chosen and None not in days


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    input_df = create_local_df(spark, [(None,)], "given int")
    assert rows(apply_defaults(input_df, {"given": F.lit(1), "omitted": F.lit(2)})) == [
        (None, 2)
    ]


def test_violations_are_counted_per_rule(spark):
    names_df = create_local_df(
        spark,
        [("😀😀",), ("😀😀",), ("abc",), (None,), (None,), (None,)],
        "name string",
    )
    counts_df = count_violations(
        names_df, [*not_null("name"), *max_length(name=2)], unique=["name"]
    )
    assert rows(counts_df, "rule", "bad_rows") == [
        ("length", 1),
        ("not_null", 3),
        ("unique", 2),
    ]
