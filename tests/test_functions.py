from __future__ import annotations

import csv
import io
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import pairwise_distances
from tillwise.functions.arithmetic import ratio_half_even, ratio_half_up
from tillwise.functions.csv_fields import (
    is_valid_record,
    raw_fields,
    parse_value,
    unquote_field,
)
from tillwise.functions.dates import days_since, utc_day
from tillwise.functions.literals import sql_literal
from tillwise.functions.vectors import MAX_UNROLLED_CENTRES, with_nearest_centre
from tillwise.schemas import AMOUNT
from tillwise.sources.tables import create_local_dataframe


@pytest.mark.parametrize("places", [0, 1, 2])
def test_ratio_rounding_matches_exact_arithmetic(spark, places):
    cases = [
        (Decimal(cents) / 100, count)
        for cents in range(-260, 260, 5)
        for count in (1, 2, 6)
    ]
    # These ratios are very close to a rounding tie, where double rounding gives the wrong result.
    cases += [
        (Decimal(text), 10**9)
        for text in ("4999999.99", "250000000.01", "-2500000000.01")
    ]
    result_df = create_local_dataframe(
        spark, cases, "total decimal(20,2), count bigint"
    ).select(
        "*",
        ratio_half_up("total", "count", places),
        ratio_half_even("total", "count", places),
    )
    for total, count, half_up, half_even in result_df.collect():
        exact = Fraction(total) / count
        expected_scaled = math.floor(abs(exact) * 10**places + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )
        assert half_up * 10**places == expected_scaled
        assert half_even == round(exact, places)


def test_ratio_with_zero_denominator_is_null(spark):
    assert spark.range(1).select(ratio_half_up("5", "id", 2)).first()[0] is None


def test_sql_literals_round_trip(spark):
    values = [
        None,
        -(2**63),
        0.1 + 0.2,
        -1e-300,
        Decimal("-0.05"),
        date(1, 1, 1),
        [[1.5], [2.5]],
    ]
    assert list(spark.range(1).selectExpr(*map(sql_literal, values)).first()) == values
    with pytest.raises(TypeError):
        sql_literal("text")


def test_days_since_defaults_to_today(spark):
    today_df = create_local_dataframe(spark, [(date.today(),)], "day date")
    assert today_df.select(days_since("day")).first()[0] == 0


def test_utc_day_ignores_the_session_time_zone(spark):
    timestamps = [
        (datetime(year, 12, 31, 23, 59, 59, 500, UTC),) for year in (1969, 2024)
    ]
    days = (
        create_local_dataframe(spark, timestamps, "at timestamp")
        .select(utc_day("at"))
        .collect()
    )
    assert [day for (day,) in days] == [date(1969, 12, 31), date(2024, 12, 31)]


@pytest.mark.parametrize("count", [3, MAX_UNROLLED_CENTRES + 1])
def test_nearest_centre_breaks_ties_by_lowest_index(spark, count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(50, 2))
    centres = rng.normal(size=(count, 2))
    centres[-1] = centres[0]
    result_df = with_nearest_centre(
        create_local_dataframe(spark, points, "x double, y double"),
        "xy",
        centres,
        "nearest",
    )
    actual = result_df.toPandas()
    distances = pairwise_distances(points, centres)
    assert list(actual.nearest) == list(distances.argmin(axis=1))
    np.testing.assert_allclose(actual.distance, distances.min(axis=1))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a,"\\ é🎁\t#', max_size=6)] * 3), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_local_dataframe(
        spark, zip(buffer.getvalue().splitlines()), "line string"
    )
    fields_expr = f"transform({raw_fields('line')}, field -> {unquote_field('field')})"
    parsed_rows = (
        lines_df.where(is_valid_record("line", 3)).selectExpr(fields_expr).collect()
    )
    assert [row[0] for row in parsed_rows] == [
        [text or None for text in record] for record in records
    ]


@pytest.mark.parametrize(
    ("sql_type", "readings"),
    [
        (
            "int",
            {
                " +007 ": 7,
                "-0": 0,
                "7.0": None,
                "2147483648": None,
                " ": None,
                "7\n": None,
            },
        ),
        (
            AMOUNT,
            {
                "-19.005": Decimal("-19.01"),
                "99999999.995": None,
                ".5": None,
                "1e3": None,
            },
        ),
        ("date", {" 0001-01-01": date(1, 1, 1), "2023-02-29": None, "2024-1-1": None}),
    ],
)
def test_values_are_parsed_strictly(spark, sql_type, readings):
    input_df = create_local_dataframe(spark, zip(readings), "text string")
    assert (
        dict(input_df.selectExpr("text", parse_value("text", sql_type)).collect())
        == readings
    )
