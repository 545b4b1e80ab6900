"""The flat (denormalized) order view, and the current version of each order and order line.

POS terminals resend an order whenever it is corrected, and sometimes unchanged. The flat view keeps
every combination of received versions; reports use the current lines, which are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import timestamp_ntz_lit
from curbside.operators.joins import join_aggregate
from curbside.operators.latest import (
    latest,
    get_latest_with_sums,
    get_latest_with_totals,
)
from curbside.sources.export import Export, DimensionTables
from curbside.sources.replay import CUTOVER_SQL
from curbside.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    SCHEMAS,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)

# Published schema of the flat view. The four order amounts repeat on each line of an order.
FLAT_SCHEMA = columns(
    order_id=BIGINT,
    truck_id=BIGINT,
    order_ts=TIMESTAMP_NTZ,
    order_ts_date=DATE,
    order_detail_id=BIGINT,
    line_number=INT,
    truck_brand_name=TEXT,
    menu_type=TEXT,
    primary_city=TEXT,
    region=TEXT,
    country=TEXT,
    franchise_flag=INT,
    franchise_id=BIGINT,
    franchisee_first_name=TEXT,
    franchisee_last_name=TEXT,
    location_id=BIGINT,
    menu_item_id=BIGINT,
    menu_item_name=TEXT,
    quantity=INT,
    unit_price=MONEY,
    price=MONEY,
    order_amount=MONEY,
    order_tax_amount=MONEY,
    order_discount_amount=MONEY,
    order_total=MONEY,
)
FLAT_COLUMNS = tuple(FLAT_SCHEMA.names)
# Columns denormalized onto each line from the dimension tables.
DIMENSION_COLUMNS = (
    "truck_brand_name",
    "menu_type",
    "menu_item_name",
    "primary_city",
    "region",
    "country",
    "franchise_flag",
    "franchise_id",
    "franchisee_first_name",
    "franchisee_last_name",
)
# Arrival times of a flat row's line and header. Line versions are sorted by these, in this order.
LANDED_COLUMNS = ("line_landed_at", "header_landed_at")
# Columns of a stored line that come from the two order tables; none are strings.
ORDER_COLUMNS = tuple(
    name for name in FLAT_COLUMNS + LANDED_COLUMNS if name not in DIMENSION_COLUMNS
)


def join_on_order(df: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join two large DataFrames on ``order_id`` in a way that lets Spark split skewed keys.

    The merge hint stops Spark from broadcasting millions of rows based on compressed file sizes.
    """
    return join_aggregate(df, orders.hint("merge"), "order_id", how=how)


def select_franchisees(franchise: DataFrame) -> DataFrame:
    """Select the franchise columns using their flat view names, keeping duplicate rows."""
    return franchise.selectExpr(
        "franchise_id",
        "first_name AS franchisee_first_name",
        "last_name AS franchisee_last_name",
    )


def with_truck_and_franchisee(df: DataFrame, masters: DimensionTables) -> DataFrame:
    """Add truck columns and the franchisee's name to rows known to match both, without fan-out.

    The dimensions are deliberately joined one at a time. Spark broadcasts each after checking its
    size, but estimates a join of two dimensions as large and would shuffle ``df`` instead. It
    eliminates the outer join entirely if the name columns are unused.
    """
    franchisees = select_franchisees(masters.franchise).dropDuplicates(["franchise_id"])
    return df.join(_select_trucks(masters), "truck_id").join(
        franchisees, "franchise_id", "left"
    )


def join_dimensions(lines: DataFrame, masters: DimensionTables) -> DataFrame:
    """Build flat rows from lines with header columns, one per combination of dimension matches."""
    return (
        lines.join(masters.truck_location.select("location_id"), "location_id")
        .join(_select_trucks(masters), "truck_id")
        .join(select_franchisees(masters.franchise), "franchise_id")
        .join(masters.menu, "menu_item_id")
        .selectExpr(*flat_expressions(FLAT_COLUMNS))
    )


def flat_expressions(column_names: Sequence[str]) -> list[str]:
    """Return SQL expressions for the given flat view columns. Only the order date is derived."""
    derived_exprs = {"order_ts_date": "CAST(order_ts AS date) AS order_ts_date"}
    return [derived_exprs.get(name, name) for name in column_names]


def filter_joinable_lines(lines: DataFrame, masters: DimensionTables) -> DataFrame:
    """Keep order lines whose item exists in the menu table."""
    matched_lines = lines.join(masters.menu, "menu_item_id", "left_semi")
    return matched_lines.withColumnRenamed("landed_at", "line_landed_at")


def filter_joinable_trucks(masters: DimensionTables) -> DataFrame:
    """Keep trucks whose franchise exists in the franchise table."""
    return masters.truck.join(masters.franchise, "franchise_id", "left_semi")


def filter_joinable_headers(headers: DataFrame, masters: DimensionTables) -> DataFrame:
    """Keep headers whose truck, franchise and location all exist in the dimension tables."""
    return (
        headers.join(filter_joinable_trucks(masters), "truck_id", "left_semi")
        .join(masters.truck_location, "location_id", "left_semi")
        .withColumnRenamed("landed_at", "header_landed_at")
    )


def get_weighted_headers(headers: DataFrame, masters: DimensionTables) -> DataFrame:
    """Return :func:`filter_joinable_headers` rows with their flat view fan-out as ``copies``."""
    return (
        headers.join(masters.truck.select("truck_id", "franchise_id"), "truck_id")
        .join(_count_rows_per_id(masters.franchise, "franchise"), "franchise_id")
        .join(_count_rows_per_id(masters.truck_location, "location"), "location_id")
        .selectExpr(*headers.columns, "franchise_copies * location_copies AS copies")
        .withColumnRenamed("landed_at", "header_landed_at")
    )


def get_current_headers(headers: DataFrame, masters: DimensionTables) -> DataFrame:
    """Return the latest joinable header for each order."""
    return latest(
        filter_joinable_headers(headers, masters), "order_id", by="header_landed_at"
    )


def with_current_header(
    lines: DataFrame, headers: DataFrame, masters: DimensionTables
) -> DataFrame:
    """Join each joinable line version to the latest joinable header of its order."""
    return join_on_order(
        filter_joinable_lines(lines, masters), get_current_headers(headers, masters)
    )


def describe(lines: DataFrame, masters: DimensionTables) -> DataFrame:
    """Populate the ``DIMENSION_COLUMNS`` without fan-out, leaving nulls for unmatched keys."""
    franchisees = select_franchisees(masters.franchise).dropDuplicates(["franchise_id"])
    return (
        lines.drop(*DIMENSION_COLUMNS)
        .join(_select_trucks(masters), "truck_id", "left")
        .join(franchisees, "franchise_id", "left")
        .join(masters.menu, "menu_item_id", "left")
    )


def get_current_lines(
    lines: DataFrame,
    headers: DataFrame,
    masters: DimensionTables,
    isolate_duplicates: bool = False,
) -> DataFrame:
    """Return one flat row per order line, from its latest joinable version and header.

    Equivalent to taking the latest flat view row per line, but headers are deduplicated before the
    join to avoid fan-out, and string columns are only added after both shuffles.

    With ``isolate_duplicates``, lines received only once skip the second shuffle. This costs an
    extra scan of the keys, which is worthwhile when most columns are used.
    """

    def join_headers(line_versions: DataFrame) -> DataFrame:
        joined_df = with_current_header(line_versions, headers, masters)
        return joined_df.select(
            *(name for name in joined_df.columns if name in ORDER_COLUMNS)
        )

    if isolate_duplicates:
        latest_lines = get_latest_with_sums(
            lines, "order_detail_id", "line_landed_at", [], join_headers
        )
    else:
        latest_lines = latest(
            join_headers(lines), "order_detail_id", by="line_landed_at"
        )
    return describe(latest_lines, masters).selectExpr(
        *flat_expressions(FLAT_COLUMNS), *LANDED_COLUMNS
    )


def mark_changed_lines(
    lines: DataFrame, headers: DataFrame, masters: DimensionTables, since: datetime
) -> DataFrame:
    """Return each current line's date, truck and price, with a ``has_changed`` flag.

    Any flat row added at or after ``since`` counts as a change, even if deduplication discards it.
    """
    is_new_row = F.greatest(*LANDED_COLUMNS) >= timestamp_ntz_lit(since)
    flagged_lines = (
        with_current_header(lines, headers, masters)
        .withColumn("has_changed", is_new_row)
        .selectExpr(
            *flat_expressions(
                ["order_detail_id", "order_ts_date", "truck_id", "price"]
            ),
            "line_landed_at",
            "has_changed",
        )
    )
    return get_latest_with_totals(
        flagged_lines,
        "order_detail_id",
        by="line_landed_at",
        has_changed="any(has_changed)",
    )


def _select_trucks(masters: DimensionTables) -> DataFrame:
    return masters.truck.selectExpr(*SCHEMAS["truck"].names)


def _count_rows_per_id(df: DataFrame, entity: str) -> DataFrame:
    return df.groupBy(f"{entity}_id").agg(F.expr(f"count(*) AS {entity}_copies"))


def read_current_lines(export: Export) -> DataFrame:
    """Apply :func:`get_current_lines` to a full export."""
    return get_current_lines(
        export.table("order_detail"), export.table("order_header"), export.masters()
    )


def read_latest_headers(export: Export) -> DataFrame:
    """Read the latest version of each order header, whether or not it is joinable."""
    return latest(export.table("order_header"), "order_id")


def read_latest_details(export: Export) -> DataFrame:
    """Read the latest version of each order line, whether or not it is joinable."""
    return latest(export.table("order_detail"), "order_detail_id")


FLAT_COLUMNS_SQL = ", ".join(FLAT_COLUMNS)

JOINED_ROWS_SQL = """
SELECT d.* EXCLUDE (landed_at), d.landed_at AS line_landed_at,
       h.* EXCLUDE (order_id, landed_at), h.landed_at AS header_landed_at,
       h.order_ts::DATE AS order_ts_date, t.* EXCLUDE (truck_id), m.* EXCLUDE (menu_item_id),
       f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name
FROM order_detail d
JOIN order_header h ON h.order_id = d.order_id
JOIN truck t ON t.truck_id = h.truck_id
JOIN franchise f ON f.franchise_id = t.franchise_id
JOIN truck_location l ON l.location_id = h.location_id
JOIN menu m ON m.menu_item_id = d.menu_item_id
"""

CURRENT_LINES_SQL = f"""
SELECT {FLAT_COLUMNS_SQL} FROM ({JOINED_ROWS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY order_detail_id ORDER BY line_landed_at DESC, header_landed_at DESC) = 1
"""

LATEST_HEADERS_SQL = """
SELECT * FROM order_header
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
"""

LATEST_DETAILS_SQL = """
SELECT * FROM order_detail
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY landed_at DESC) = 1
"""

# Run 1 follows the bulk load and run 2 the incremental load.
ROWS_BY_RUN_SQL = f"""
SELECT *, IF(greatest(line_landed_at, header_landed_at) < {CUTOVER_SQL}, 1, 2) AS run_number
FROM ({JOINED_ROWS_SQL})
"""

ORDER_CHANGES_SQL = f"""
WITH joined AS ({ROWS_BY_RUN_SQL}),
written AS (
    SELECT DISTINCT order_detail_id, run_number AS run,
           min(run_number) OVER (PARTITION BY order_detail_id) AS first_run
    FROM joined)
SELECT run AS run_number, IF(run = first_run, 'insert', 'update') AS change_type, {FLAT_COLUMNS_SQL}
FROM written JOIN joined USING (order_detail_id)
WHERE joined.run_number <= run
QUALIFY row_number() OVER (
    PARTITION BY run, order_detail_id ORDER BY line_landed_at DESC, header_landed_at DESC) = 1
"""
