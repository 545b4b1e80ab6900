"""Loyalty account reports: spend metrics, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import month_start
from curbside.functions.exact import money_or_zero, safe_divide
from curbside.functions.text import mail_address, phone_digits
from curbside.operators.graphs import connected_components
from curbside.operators.joins import join_aggregate
from curbside.plans.orders import LATEST_HEADERS_SQL, read_latest_headers
from curbside.sources.export import Export


def compute_account_metrics(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each account's order count, spend, first and last order and most visited location.

    Accounts without orders are included.
    """
    location_metrics = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "location_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("order_total").alias("spend"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
    top_location_expr = (
        "min_by(location_id, nvl2(location_id, struct(-orders, location_id), NULL))"
    )
    customer_metrics = location_metrics.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("spend").alias("spend"),
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.count("location_id").alias("location_count"),
        F.expr(top_location_expr).alias("usual_location_id"),
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(customer_metrics, "customer_id", "left")
        .fillna(0, ["order_count", "location_count"])
        .withColumn("spend", money_or_zero("spend"))
    )


def compute_cohort_retention(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that orders in each month since sign-up."""
    cohort_members = (
        accounts.filter("sign_up_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min(month_start("sign_up_date")).alias("cohort_month"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = orders.select(
        "customer_id", month_start("order_ts").alias("month")
    ).distinct()
    return (
        active_months.join(cohort_members, "customer_id")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_accounts"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", safe_divide("active_accounts", "cohort_size"))
    )


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Group accounts that are connected through shared email addresses or phone numbers.

    Each account is linked only to the lowest account ID with the same contact. This yields the same
    connected components as linking all pairs, with one edge per row however common a contact is.
    """
    contacts = (
        accounts.select(
            "customer_id",
            mail_address("e_mail").alias("address"),
            phone_digits("phone_number").alias("number"),
        )
        .unpivot("customer_id", ["address", "number"], "kind", "contact")
        .dropna()
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("first_id < last_id")
    )
    edges = join_aggregate(contacts, shared_contacts, "kind", "contact").select(
        "customer_id", "first_id"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return join_aggregate(
        account_groups, group_sizes, "group_id", how="left"
    ).selectExpr("customer_id", "group_id", "coalesce(group_size, 1) AS group_size")


def loyalty_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's order count, spend, first and last order and most visited location."""
    export = Export(spark, data_dir)
    return compute_account_metrics(
        export.table("customer_loyalty"), read_latest_headers(export)
    )


def loyalty_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention of loyalty accounts by sign-up cohort."""
    export = Export(spark, data_dir)
    return compute_cohort_retention(
        export.table("customer_loyalty"), read_latest_headers(export)
    )


def loyalty_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each loyalty account to the group of accounts that belong to the same person."""
    return resolve_identities(Export(spark, data_dir).table("customer_loyalty"))


ACCOUNT_METRICS_SQL = f"""
WITH orders AS (
    SELECT *, count(location_id) OVER (PARTITION BY customer_id, location_id) AS visits
    FROM ({LATEST_HEADERS_SQL}))
SELECT customer_id, count(order_id) AS order_count,
       coalesce(sum(order_total), 0)::DECIMAL(38,2) AS spend, min(order_ts) AS first_order_ts,
       max(order_ts) AS last_order_ts, count(DISTINCT location_id) AS location_count,
       first(location_id ORDER BY visits DESC, location_id) AS usual_location_id
FROM (SELECT DISTINCT customer_id FROM customer_loyalty) LEFT JOIN orders USING (customer_id)
GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', min(sign_up_date))::DATE AS cohort_month
    FROM customer_loyalty WHERE sign_up_date IS NOT NULL GROUP BY ALL),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
SELECT cohort_month, date_diff('month', cohort_month, order_ts::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_accounts, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM sized JOIN ({LATEST_HEADERS_SQL}) USING (customer_id)
WHERE order_ts >= cohort_month GROUP BY cohort_month, months_since, cohort_size
"""
