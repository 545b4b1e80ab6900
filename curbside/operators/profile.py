"""Column-level data profiling: row, null and distinct counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType

from curbside.operators.columns import quoted

_COLUMN_METADATA_TYPES = {
    "column_id": pa.int32(),
    "table_name": pa.string(),
    "column_name": pa.string(),
    "column_position": pa.int32(),
    "data_type": pa.string(),
}
_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its position, type and exact row, null and distinct counts.

    Multiple distinct counts in one aggregation would expand each row once per count. Instead,
    columns of the same type are unpivoted into narrow (column, value) rows and counted together.
    """
    metadata, stacked_by_type = [], defaultdict(list)
    for table_name, df in tables.items():
        stack_args = defaultdict(list)
        for position, field in enumerate(df.schema, start=1):
            if isinstance(field.dataType, IntegralType):
                stack_args[LongType()].append(
                    f"{len(metadata)}, bigint({quoted(field.name)})"
                )
            else:
                stack_args[field.dataType].append(
                    f"{len(metadata)}, {quoted(field.name)}"
                )
            record = (
                len(metadata),
                table_name,
                field.name,
                position,
                field.dataType.simpleString(),
            )
            metadata.append(dict(zip(_COLUMN_METADATA_TYPES, record, strict=True)))
        for data_type, pairs in stack_args.items():
            stack_expr = (
                f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_id, value)"
            )
            stacked_by_type[data_type].append(df.selectExpr(stack_expr))

    count_dfs = (
        _count_values(reduce(DataFrame.union, dfs)) for dfs in stacked_by_type.values()
    )
    spark = next(iter(tables.values())).sparkSession
    return (
        spark.createDataFrame(
            pa.Table.from_pylist(metadata, pa.schema(_COLUMN_METADATA_TYPES))
        )
        .join(reduce(DataFrame.union, count_dfs), "column_id", "left")
        .fillna(0, _COUNT_COLUMNS)
        .drop("column_id")
    )


def _count_values(stacked_df: DataFrame) -> DataFrame:
    group_expr = "value"
    distinct_expr = "least(count(value), 1)"
    if stacked_df.schema["value"].dataType == LongType():
        # IDs are sequential, so pack 64 consecutive values into one bitmap per group.
        group_expr = "value >> 6"
        distinct_expr = "bit_count(bit_or(shiftleft(1L, int(value & 63))))"
    return (
        stacked_df.groupBy("column_id", F.expr(f"{group_expr} AS value_group"))
        .agg(F.expr("count(*) AS cells"), F.expr(f"{distinct_expr} AS different"))
        .groupBy("column_id")
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr("sum(IF(value_group IS NULL, cells, 0)) AS null_count"),
            F.expr("sum(different) AS distinct_count"),
        )
    )
