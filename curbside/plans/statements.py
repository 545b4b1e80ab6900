"""Reports on SQL query history."""

from __future__ import annotations

from datetime import datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import duration_seconds, timestamp_ntz_lit
from curbside.functions.exact import sum_counts
from curbside.functions.text import statement_shape
from curbside.plans.monitoring import EXPORTED_AT, NOW_SQL, REPORT_ROW_LIMIT
from curbside.sources.export import Export


def get_recent_statements(
    statements: DataFrame, now: datetime, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the most recent statements that started in the hour ending at ``now``."""
    time_bounds = timestamp_ntz_lit(now - timedelta(hours=1)), timestamp_ntz_lit(now)
    return (
        statements.filter(F.col("start_time").between(*time_bounds))
        .orderBy(F.desc("start_time"), F.desc("query_id"))
        .limit(limit)
    )


def aggregate_cost_by_fingerprint(statements: DataFrame) -> DataFrame:
    """Aggregate failures, duration and bytes scanned by query fingerprint.

    Statements that differ only in literals, case and whitespace share a fingerprint.
    """
    total_seconds = F.zeroifnull(F.sum(duration_seconds("start_time", "end_time")))
    return statements.groupBy(statement_shape("query_text").alias("shape")).agg(
        F.count("*").alias("statement_count"),
        F.count_if(F.col("execution_status") == "FAILED").alias("failed"),
        total_seconds.cast("double").alias("total_seconds"),
        sum_counts("bytes_scanned").alias("bytes_scanned"),
    )


def queries_last_hour(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Report the 100 most recent statements from the past hour."""
    return get_recent_statements(Export(spark, data_dir).table("query_history"), now)


def costly_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report execution cost by query fingerprint."""
    return aggregate_cost_by_fingerprint(Export(spark, data_dir).table("query_history"))


RECENT_STATEMENTS_SQL = f"""
SELECT * FROM query_history WHERE start_time BETWEEN {NOW_SQL} - INTERVAL 1 HOUR AND {NOW_SQL}
ORDER BY start_time DESC, query_id DESC LIMIT {REPORT_ROW_LIMIT}
"""

COST_BY_FINGERPRINT_SQL = rf"""
WITH blanked AS (
    SELECT *, regexp_replace(regexp_replace(query_text, '''[^'']*''', '?', 'g'),
                             '[0-9?]+', '?', 'g') AS text
    FROM query_history)
SELECT trim(regexp_replace(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                           '[ \t\r\n]+', ' ', 'g'), ' ') AS shape,
       count(*) AS statement_count, count(*) FILTER (execution_status = 'FAILED') AS failed,
       coalesce(sum(epoch_us(end_time) - epoch_us(start_time)) FILTER (end_time >= start_time), 0)
           / 1e6 AS total_seconds,
       coalesce(sum(bytes_scanned), 0)::BIGINT AS bytes_scanned
FROM blanked GROUP BY ALL
"""
