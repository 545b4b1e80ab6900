"""Incremental view maintenance: the rows that new input adds to the denormalized view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.latest import get_latest_with_sums
from curbside.plans.orders import (
    ORDER_COLUMNS,
    flat_expressions,
    join_on_order,
    filter_joinable_headers,
    filter_joinable_lines,
    get_weighted_headers,
    join_dimensions,
)
from curbside.session import Materializer, run_concurrently
from curbside.sources.export import DimensionTables

_INITIAL_PROBE_LINES = 100


@dataclass(frozen=True)
class ViewDelta:
    """The denormalized rows whose order line or header is new.

    ``lines`` and ``headers`` contain the new rows and at least the existing rows they join to.
    The ``is_new`` column distinguishes new rows from existing ones.
    """

    lines: DataFrame
    headers: DataFrame
    masters: DimensionTables

    def stored(self, materialize: Materializer) -> ViewDelta:
        """Return this delta with its existing rows materialized to avoid rescanning on reuse."""

        def materialize_existing(df: DataFrame) -> DataFrame:
            existing = df.filter("NOT is_new").drop("is_new")
            # There are no files to scan before the initial load.
            if not existing.inputFiles():
                return df
            materialized = materialize(existing).selectExpr("*", "false AS is_new")
            return df.filter("is_new").unionByName(materialized)

        inputs = run_concurrently(
            self.lines.sparkSession, materialize_existing, [self.lines, self.headers]
        )
        return ViewDelta(*inputs, self.masters)

    def rows(self) -> DataFrame:
        """Return all rows added to the view, including duplicates."""
        headers = self.headers.withColumnRenamed("is_new", "header_is_new")
        added_rows = join_on_order(self.lines, headers).filter(
            "is_new OR header_is_new"
        )
        return join_dimensions(added_rows, self.masters)

    def newest_rows(self) -> DataFrame:
        """Return the latest row per affected line, with its added row count in ``view_rows``.

        Counts are derived from weights to avoid join fan-out from duplicates and versions.
        Dimension attributes are not included; they are joined at write time.
        """
        headers = get_weighted_headers(self.headers, self.masters)
        orders = get_latest_with_sums(
            headers.selectExpr(
                "* EXCEPT (is_new)", "IF(is_new, copies, 0) AS new_copies"
            ),
            "order_id",
            by="header_landed_at",
            summed=["copies", "new_copies"],
        )

        def get_affected_lines(lines: DataFrame) -> DataFrame:
            joined = join_on_order(filter_joinable_lines(lines, self.masters), orders)
            output_columns = [name for name in joined.columns if name in ORDER_COLUMNS]
            weighted_lines = joined.selectExpr(
                *output_columns, "IF(is_new, copies, new_copies) AS view_rows"
            )
            return weighted_lines.filter("view_rows > 0")

        latest_lines = get_latest_with_sums(
            self.lines,
            "order_detail_id",
            by="line_landed_at",
            summed=["view_rows"],
            prepare=get_affected_lines,
        )
        return latest_lines.selectExpr(*flat_expressions(ORDER_COLUMNS), "view_rows")

    def rows_per_date(self) -> DataFrame:
        """Count the added rows per order date without building the rows themselves."""
        line_counts = (
            filter_joinable_lines(self.lines, self.masters)
            .groupBy("order_id")
            .agg(
                F.expr("count(*) AS all_lines"), F.expr("count_if(is_new) AS new_lines")
            )
        )
        return (
            join_on_order(get_weighted_headers(self.headers, self.masters), line_counts)
            .groupBy(F.expr("CAST(order_ts AS date) AS date"))
            .agg(
                F.expr("sum(copies * IF(is_new, all_lines, new_lines)) AS pending_rows")
            )
            .filter("pending_rows > 0")
        )

    def has_rows(self) -> bool:
        """Return whether the delta is non-empty, comparing only order IDs.

        One of the first new lines usually has a new header. If not, fall back to comparing all IDs.
        """
        columns = "order_id", "is_new"
        lines = filter_joinable_lines(self.lines, self.masters).selectExpr(
            *columns, "1 AS side"
        )
        headers = filter_joinable_headers(self.headers, self.masters).selectExpr(
            *columns, "2 AS side"
        )
        probe_ids = [
            row.order_id for row in lines.filter("is_new").take(_INITIAL_PROBE_LINES)
        ]
        if (
            probe_ids
            and not headers.filter(
                F.col("is_new") & F.col("order_id").isin(probe_ids)
            ).isEmpty()
        ):
            return True
        combined = lines.union(headers).dropna()
        has_new_match = F.expr("min(side) < max(side) AND any(is_new) AS gains")
        return (
            not combined.groupBy("order_id")
            .agg(has_new_match)
            .filter("gains")
            .isEmpty()
        )
