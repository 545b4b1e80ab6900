"""Tests for table size on disk."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbside.warehouse import HARMONIZED


def test_sequential_ids_use_under_two_bytes_per_row(spark, warehouse):
    table = warehouse.table(HARMONIZED, "ids")
    table.append(spark.range(10**10, 10**10 + 200_000))
    files = spark.read.load(table.read().inputFiles(), "binaryFile")
    assert files.agg(F.sum("length")).first()[0] < 2 * table.read().count() == 400_000
