"""Row-level reconciliation of the raw order tables against the staged files.

A replaced file can have the same name, size and row count, so only its contents are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import month_start
from curbside.jobs.raw_tables import YEARLY_RAW_TABLES, RawTable
from curbside.operators.columns import align_to_schema, quoted
from curbside.sources.stage import Stage
from curbside.warehouse import RAW_POS, Warehouse

_STATUS_SQL = """
    CASE WHEN loaded_rows = 0 THEN 'not_loaded'
         WHEN staged_rows = 0 THEN 'removed'
         WHEN only_loaded + only_staged > 0 THEN 'changed'
         ELSE 'same'
    END AS status"""
_COUNT_EXPRS = {
    "loaded_rows": "sum(loaded)",
    "staged_rows": "sum(staged)",
    "only_loaded": "sum(greatest(loaded - staged, 0))",
    "only_staged": "sum(greatest(staged - loaded, 0))",
}


def compare_months(loaded_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Count the total and unmatched rows on each side, by landing month.

    Rows are matched one-to-one using null-safe equality on all columns.
    """
    combined_df = loaded_df.selectExpr("*", "true AS is_loaded").union(
        staged_df.selectExpr("*", "false")
    )
    return (
        combined_df.groupBy(*map(quoted, loaded_df.columns))
        .agg(
            F.expr("count_if(is_loaded) AS loaded"),
            F.expr("count_if(NOT is_loaded) AS staged"),
        )
        .groupBy(month_start("landed_at").alias("month_start"))
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in _COUNT_EXPRS.items()))
        .selectExpr("month_start", _STATUS_SQL, *_COUNT_EXPRS)
    )


def reconcile(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Report which months of the order tables were never loaded, or later replaced or removed."""
    spark = warehouse.spark

    def reconcile_table(table: RawTable) -> DataFrame:
        loaded_df = spark.table(table.name)
        roots = stage.locate(spark, [table.folder])
        staged_dfs = (
            stage.deliveries(stage.listing(spark, roots), roots) if roots else ()
        )
        aligned_dfs = (align_to_schema(df, loaded_df.schema) for df in staged_dfs)
        monthly_df = compare_months(
            loaded_df, reduce(DataFrame.union, aligned_dfs, loaded_df.limit(0))
        )
        return monthly_df.select(F.lit(table.name).alias("table_name"), "*")

    with warehouse.using(RAW_POS):
        return reduce(DataFrame.union, map(reconcile_table, YEARLY_RAW_TABLES))
