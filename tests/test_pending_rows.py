"""Tests for detecting whether a load adds any rows to the flattened view."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.plans.view_delta import ViewDelta
from tests.builders import masters
from tests.test_shuffle_volume import (
    LINE_COUNT,
    make_order_tables,
    measure_action_shuffle,
)


@pytest.fixture(scope="module")
def load(spark):
    return [df.withColumn("is_new", F.lit(True)) for df in make_order_tables(spark)]


def test_has_rows_avoids_full_shuffle_for_typical_load(spark, load):
    delta = ViewDelta(*load, masters(spark))
    assert delta.has_rows()
    assert measure_action_shuffle(spark, delta.has_rows) / LINE_COUNT < 0.1


@pytest.mark.parametrize(
    ("shift", "expected"), [(LINE_COUNT // 3 - 1, True), (LINE_COUNT // 3, False)]
)
def test_has_rows_detects_match_on_last_order_only(spark, load, shift, expected):
    lines, headers = load
    shifted_headers = headers.withColumn("order_id", F.col("order_id") + shift)
    assert ViewDelta(lines, shifted_headers, masters(spark)).has_rows() is expected
