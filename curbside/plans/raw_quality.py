"""Data quality checks on the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.exact import safe_divide
from curbside.operators.joins import flag_matching_keys
from curbside.operators.profile import profile_columns
from curbside.operators.spelling import fuzzy_match_name
from curbside.session import run_concurrently
from curbside.sources.export import Export
from curbside.sources.schemas import RAW_TABLE_NAMES, SCHEMAS

# Columns that hold free-text city names.
CITY_COLUMN_BY_TABLE = {
    "truck": "primary_city",
    "history_day": "city_name",
    "customer_loyalty": "city",
}
MAX_EDIT_DISTANCE = 3
# Some missing or late-arriving keys are expected. A rate above this suggests a bad load.
MAX_VIOLATION_RATE = 0.05
# Foreign keys that the flat view joins on, as (child table, key column, parent table).
FOREIGN_KEYS = (
    ("order_detail", "order_id", "order_header"),
    ("order_detail", "menu_item_id", "menu"),
    ("order_header", "truck_id", "truck"),
    ("order_header", "location_id", "truck_location"),
    ("truck", "franchise_id", "franchise"),
)


def find_unmatched_cities(
    cities_by_table: Mapping[str, DataFrame], country_city: DataFrame
) -> DataFrame:
    """Find city names missing from ``country_city``, with their row counts and closest match.

    ``cities_by_table`` maps each source table to a single-column DataFrame of city names.
    """
    source_city_dfs = (
        df.toDF("city_text").withColumn("source_table", F.lit(table))
        for table, df in cities_by_table.items()
    )
    reference_cities = country_city.select(F.col("city").alias("city_text"))
    unmatched_cities = (
        reduce(DataFrame.union, source_city_dfs)
        .dropna()
        .join(reference_cities, "city_text", "left_anti")
        .groupBy("source_table", "city_text")
        .agg(F.count("*").alias("row_count"))
    )
    suggestions = fuzzy_match_name(
        unmatched_cities, "city_text", reference_cities, MAX_EDIT_DISTANCE
    )
    return suggestions.withColumnRenamed("nearest", "suggested_city")


def check_foreign_keys(
    read_table: Callable[[str], DataFrame],
    max_violation_rate: float = MAX_VIOLATION_RATE,
) -> DataFrame:
    """Count the rows with a null or orphaned key for each of the ``FOREIGN_KEYS``.

    A foreign key ``passes`` if the fraction of such rows is at most ``max_violation_rate``.
    ``has_list`` distinguishes an empty parent table from an incomplete one.
    """

    def check_foreign_key(child_table: str, key: str, parent_table: str) -> DataFrame:
        flagged_keys = flag_matching_keys(
            read_table(child_table).groupBy(key).count(),
            read_table(parent_table),
            key,
            "is_listed",
        )
        counts = flagged_keys.selectExpr(
            "zeroifnull(sum(count)) AS row_count",
            f"zeroifnull(sum(IF({key} IS NULL, count, 0))) AS null_ids",
            f"zeroifnull(sum(IF({key} IS NULL OR is_listed, 0, count))) AS unlisted_ids",
        )
        violation_rate = F.zeroifnull(
            safe_divide(F.expr("null_ids + unlisted_ids"), "row_count")
        )
        return counts.select(
            F.lit(child_table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.lit(parent_table).alias("listed_in"),
            read_table(parent_table).exists().alias("has_list"),
            *counts.columns,
            violation_rate.alias("broken_share"),
            (violation_rate <= max_violation_rate).alias("passes"),
        )

    return reduce(
        DataFrame.union,
        (check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def require_valid_foreign_keys(
    read_table: Callable[[str], DataFrame], max_violation_rate: float
) -> None:
    """Raise a ValueError if any foreign key fails :func:`check_foreign_keys`."""
    if (
        failed_checks := check_foreign_keys(read_table, max_violation_rate)
        .filter("NOT passes")
        .collect()
    ):
        messages = (
            f"{row.table_name}.{row.column_name} ({row.broken_share:.1%})"
            for row in failed_checks
        )
        raise ValueError(f"too many ids are null or not listed: {', '.join(messages)}")


def raw_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each of the flat view's five joins would drop, checked against a threshold."""
    return check_foreign_keys(Export(spark, data_dir).table)


def raw_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of every column in the raw tables' files."""
    tables = run_concurrently(spark, Export(spark, data_dir).as_stored, RAW_TABLE_NAMES)
    return profile_columns(dict(zip(RAW_TABLE_NAMES, tables)))


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines with no null values."""
    return Export(spark, data_dir).table("order_detail").dropna()


def city_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match for unrecognized city names, which fail to join to weather data."""
    export = Export(spark, data_dir)
    cities_by_table = {
        name: export.table(name).select(column)
        for name, column in CITY_COLUMN_BY_TABLE.items()
    }
    return find_unmatched_cities(cities_by_table, export.table("country_city"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_position,
           CASE typeof(any_value({name}))
               WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
               WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(typeof(any_value({name})))
           END AS data_type,
           count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count
    FROM {table}
    """
    for table in RAW_TABLE_NAMES
    for position, name in enumerate(SCHEMAS[table].names, start=1)
)

COMPLETE_LINES_SQL = "SELECT * FROM order_detail WHERE COLUMNS(*) IS NOT NULL"

FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT *, (null_ids + unlisted_ids) / greatest(row_count, 1) AS broken_share,
           broken_share <= {MAX_VIOLATION_RATE} AS passes FROM (
    SELECT '{child_table}' AS table_name, '{key}' AS column_name, '{parent_table}' AS listed_in,
           EXISTS (FROM {parent_table}) AS has_list, count(*) AS row_count,
           count(*) - count({key}) AS null_ids,
           (SELECT count({key}) FROM {child_table} ANTI JOIN {parent_table} USING ({key})) AS unlisted_ids
    FROM {child_table})
    """ for child_table, key, parent_table in FOREIGN_KEYS)
