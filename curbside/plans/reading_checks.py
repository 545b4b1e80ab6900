"""Checks for weather readings that distort city averages, for reporting to the data provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.weather import CITY_MEASURES, STATION_DAY_KEYS
from curbside.sources.export import Export
from curbside.sources.schemas import WEATHER_MEASURES

_MEASURES_WITH_RANGE = [
    name.removeprefix("min_") for name in WEATHER_MEASURES if name.startswith("min_")
]

# SQL predicates that every reading must satisfy. Null values do not count as violations.
VALIDATION_RULES = (
    *(f"avg_{name} BETWEEN min_{name} AND max_{name}" for name in _MEASURES_WITH_RANGE),
    *(
        f"{name} BETWEEN 0 AND 100"
        for name in WEATHER_MEASURES
        if name.endswith("_pct")
    ),
    *(
        f"{name} BETWEEN 0 AND 360"
        for name in WEATHER_MEASURES
        if name.endswith("_deg")
    ),
    *(
        f"{name} >= 0"
        for name in WEATHER_MEASURES
        if name.startswith(("tot_", "min_wind_"))
    ),
)


def find_conflicting_reports(history_day: DataFrame) -> DataFrame:
    """Find days on which a station reported conflicting values for the ``CITY_MEASURES``.

    ``<measure>_spread`` is the max minus the min reported; exact duplicates are not conflicts.
    """
    return (
        history_day.groupBy(*STATION_DAY_KEYS, *CITY_MEASURES)
        .count()
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            F.sum("count").alias("reports"),
            F.count("*").alias("different_reports"),
            *(
                F.expr(f"max({name}) - min({name}) AS {name}_spread")
                for name in CITY_MEASURES
            ),
        )
        .filter("different_reports > 1")
    )


def find_rule_violations(history_day: DataFrame) -> DataFrame:
    """Count ``VALIDATION_RULES`` violations per station and rule, with the first and last dates."""
    violations_sql = ", ".join(
        f"IF(NOT ({rule}), '{rule}', NULL)" for rule in VALIDATION_RULES
    )
    return (
        history_day.selectExpr(
            *STATION_DAY_KEYS, f"explode(array({violations_sql})) AS rule"
        )
        .filter("rule IS NOT NULL")
        .groupBy("postal_code", "country", "rule")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("date_valid_std").alias("first_date"),
            F.max("date_valid_std").alias("last_date"),
        )
    )


def weather_conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-days with conflicting readings, all of which count toward the averages."""
    return find_conflicting_reports(Export(spark, data_dir).table("history_day"))


def weather_impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that report out-of-range values, such as humidity above 100 percent."""
    return find_rule_violations(Export(spark, data_dir).table("history_day"))


_SPREADS_SQL = ", ".join(
    f"(max({name})::DECIMAL(19,4) - min({name}))::DECIMAL(19,4) AS {name}_spread"
    for name in CITY_MEASURES
)

CONFLICTING_REPORTS_SQL = f"""
SELECT postal_code, country, date_valid_std, count(*) AS reports,
       count(DISTINCT ({", ".join(CITY_MEASURES)})) AS different_reports,
       {_SPREADS_SQL}
FROM history_day GROUP BY ALL HAVING different_reports > 1
"""

RULE_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT postal_code, country, '{rule}' AS rule, count(*) AS reading_count,
           min(date_valid_std) AS first_date, max(date_valid_std) AS last_date
    FROM history_day WHERE NOT ({rule}) GROUP BY postal_code, country
    """ for rule in VALIDATION_RULES)
