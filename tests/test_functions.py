from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.functions import clock, text, units
from curbside.functions.exact import rounded_quotient
from curbside.jobs.catalog import set_up_catalog
from curbside.warehouse import ANALYTICS
from tests.builders import make_df


def apply(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_temperature_conversion_implementations_agree(spark, warehouse):
    set_up_catalog(warehouse)
    units.register_conversions(spark)
    function_names = [
        "fahrenheit_to_celsius",
        warehouse.name(ANALYTICS, "fahrenheit_to_celsius"),
        units.register_python_conversion(spark),
    ]
    for expression in [
        units.to_celsius("value"),
        *(F.expr(f"{name}(value)") for name in function_names),
    ]:
        converted = apply(spark, "decimal(18,4)", [32, 212, -40, None], expression)
        assert converted == [0, 100, -40, None]


def test_inch_conversion_is_exact_and_rounds_half_away_from_zero(spark, warehouse):
    set_up_catalog(warehouse)
    catalog_expr = F.call_function(
        warehouse.name(ANALYTICS, "inch_to_millimeter"), F.col("value")
    )
    inches = ["1.2346", "-0.0004", "0", "99999999999999.9999", None]
    expected = [
        *map(Decimal, ["31.3588", "-0.0102", "0", "2539999999999999.9975"]),
        None,
    ]
    assert apply(spark, "decimal(18,4)", inches, catalog_expr) == expected
    assert (
        apply(spark, "decimal(18,4)", inches, units.to_millimeters("value")) == expected
    )


@given(
    st.lists(
        st.tuples(st.integers(-(10**18), 10**18), st.integers(1, 10**13)), min_size=1
    )
)
@example([(50, 1), (-50, 1), (50 * 10**12 - 1, 10**12), (1 - 50 * 10**12, 10**12)])
def test_rounded_quotient_avoids_double_rounding(spark, cases):
    def compute_expected(unscaled_total: int, count: int) -> Decimal:
        cents = int(abs(Fraction(unscaled_total, 100 * count)) + Fraction(1, 2))
        return Decimal(cents if unscaled_total > 0 else -cents).scaleb(-2)

    rows = [(Decimal(total).scaleb(-4), count) for total, count in cases]
    means = make_df(spark, "total decimal(38,4), n bigint", rows).select(
        rounded_quotient(F.col("total"), F.col("n"), 18, 2)
    )
    assert [row[0] for row in means.collect()] == [
        compute_expected(*case) for case in cases
    ]


def test_rounded_quotient_returns_null_for_zero_divisor(spark):
    assert apply(
        spark, "bigint", [0], rounded_quotient(F.lit(1), F.col("value"), 18, 2)
    ) == [None]


def test_timestamp_ntz_functions_ignore_daylight_saving(spark):
    new_york_dst_gap_ts = datetime(2021, 3, 14, 2, 30, 0, 1)
    midnight = clock.timestamp_ntz_lit(datetime(2021, 3, 14))
    row = (
        make_df(spark, "value timestamp_ntz", [(new_york_dst_gap_ts,)])
        .select(
            clock.truncate_to_bucket(F.col("value"), timedelta(hours=1)),
            clock.seconds_between(midnight, F.col("value")),
            clock.whole_seconds_between(F.col("value"), midnight),
            F.unix_micros(clock.ntz_to_utc_timestamp("value")),
        )
        .first()
    )
    micros = (new_york_dst_gap_ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert row == (datetime(2021, 3, 14, 2), Decimal("9000.000001"), -9000, micros)


# The email addresses and phone numbers are synthetic test data.
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.mail_address,
            {" Ana@Mail.example ": "ana@mail.example", "É@x": "É@x", "  ": None},
        ),
        (text.phone_digits, {"+00 (12) 3-4": "001234", "n/a": None, "٣": None}),
        (
            text.statement_shape,
            {
                " SELECT\t'a''b', 12?\r\n FROM t9 ": "select ?, ? from t?",
                "'one' 'open": "? 'open",
                "x" * 100_000 + " '" + "y" * 100_000 + "'": "x" * 100_000 + " ?",
                None: None,
            },
        ),
    ],
    ids=["address", "number", "statement"],
)
def test_text_normalization(spark, function, cases):
    assert apply(spark, "string", cases, function("value")) == list(cases.values())
