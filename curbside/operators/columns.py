"""Helpers for conforming DataFrames to a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. All of its columns must be present."""
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: F.col(quoted(field.name)).cast(field.dataType)
        for field in schema
        if source_types.get(field.name) != field.dataType
    }
    selected_df = df.selectExpr(*map(quoted, schema.names))
    return selected_df.withColumns(casts) if casts else selected_df


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`cast_to_schema`, but fill missing columns with nulls. Names are case-sensitive."""
    source_cols = set(df.columns)
    select_exprs = (
        f"{quoted(n) if n in source_cols else 'NULL'} AS {quoted(n)}"
        for n in schema.names
    )
    return cast_to_schema(df.selectExpr(*select_exprs), schema)
