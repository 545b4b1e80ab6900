"""Unit conversions as column expressions and SQL-callable UDFs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FREEZING_POINT_F = 32
LENGTH_TYPE = "decimal(35,4)"

# The column expressions and SQL UDFs share these formulas so that they stay consistent.
_CELSIUS_SQL = f"(CAST({{}} AS double) - {FREEZING_POINT_F}) * 5 / 9"
_MILLIMETERS_SQL = f"CAST({{}} * 25.4 AS {LENGTH_TYPE})"


def to_celsius(fahrenheit_col: str) -> Column:
    """Convert a Fahrenheit column to Celsius, as a double."""
    return F.expr(_CELSIUS_SQL.format(f"`{fahrenheit_col}`"))


def to_millimeters(inches_col: str) -> Column:
    """Convert a decimal column from inches to millimeters, rounded to four decimal places."""
    return F.expr(_MILLIMETERS_SQL.format(f"`{inches_col}`"))


def register_conversions(spark: SparkSession, namespace: str | None = None) -> None:
    """Register the SQL UDFs ``fahrenheit_to_celsius`` and ``inch_to_millimeter``.

    With a ``namespace`` they are persisted in the catalog; otherwise they are session-scoped.
    Spark inlines SQL UDFs, so they add no overhead over the equivalent expression.
    """
    function_prefix = f"FUNCTION {namespace}." if namespace else "TEMPORARY FUNCTION "
    spark.sql(
        f"CREATE OR REPLACE {function_prefix}fahrenheit_to_celsius(temp_f double) RETURNS double"
        f" RETURN {_CELSIUS_SQL.format('temp_f')}"
    )
    spark.sql(
        f"CREATE OR REPLACE {function_prefix}inch_to_millimeter(inch {LENGTH_TYPE}) RETURNS {LENGTH_TYPE}"
        f" RETURN {_MILLIMETERS_SQL.format('inch')}"
    )


def register_python_conversion(
    spark: SparkSession, name: str = "fahrenheit_to_celsius_py"
) -> str:
    """Register the temperature conversion as a pandas UDF and return its name.

    The jobs use the SQL UDF. This is a template for conversions that need a Python library.
    """

    @F.pandas_udf("double")
    def convert(temp_f: pd.Series) -> pd.Series:
        return (temp_f.astype("float64") - FREEZING_POINT_F) * 5 / 9

    spark.udf.register(name, convert)
    return name
