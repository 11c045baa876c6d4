"""Revenue and customer analyses over clean sales lines.

Money is summed as DECIMAL(38,2) and rounded half up after summing, so totals
are exact and do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.ranking import top_k_per_group
from fleetlake.session import checkpointed


def money_sum(c: str) -> Column:
    """Exact sum of 2-decimal amounts, rounded half up to cents, as a double."""
    return F.round(F.sum(F.col(c).cast("decimal(38,2)")), 2).cast("double")


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def sales_revenue_by_order_date(clean: DataFrame) -> DataFrame:
    """Per order date: distinct orders, units sold and revenue."""
    return clean.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum("total_amount").alias("total_revenue"),
    )


def sales_order_totals(clean: DataFrame) -> DataFrame:
    """One row per order: customer, first date, line count, units and total."""
    return clean.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("first_order_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_amount").alias("order_total"),
    )


def sales_customer_summary(clean: DataFrame) -> DataFrame:
    """Per customer: orders, lines, units, revenue and first and last order dates."""
    return clean.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def sales_top_products_by_month(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue per calendar month, ranked without ties."""
    per = clean.groupBy(month_of("order_date").alias("month"), "product_name").agg(
        money_sum("total_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    ranked = top_k_per_group(
        per, ["month"], [F.col("revenue").desc(), F.col("product_name").asc_nulls_last()], ["product_name"], k
    )
    return ranked.select("month", "product_name", "revenue", "units", "rank")


def sales_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Monthly distinct orders and revenue with a running total over months."""
    monthly = clean.groupBy(month_of("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.round(F.sum(F.col("total_amount").cast("decimal(38,2)")), 2).alias("_rev"),
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month",
        "order_count",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(running).cast("double").alias("cumulative_revenue"),
    )


def approx_sales_distinct_customers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and an estimated count of distinct buying customers per month."""
    return clean.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customer_count"),
    )


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with how much more often than by chance.

    An order holds each product once. The distinct rows are stored, so that
    adaptive execution can split an order of very many products.
    """
    lines = clean.where(F.col("product_name").isNotNull())
    bought = checkpointed(lines.select("order_id", F.col("product_name").alias("product")).distinct())
    orders = bought.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    total = bought.agg(F.count_distinct("order_id")).scalar()
    pairs = (
        bought.withColumnRenamed("product", "product_a")
        .join(bought.withColumnRenamed("product", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    both, with_a, with_b = F.col("order_count"), F.col("orders_a"), F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "order_count",
        (both / with_a).alias("confidence_a_to_b"),
        (both / with_b).alias("confidence_b_to_a"),
        (both.cast("double") * total / (with_a.cast("double") * with_b)).alias("lift"),
    )


def customer_cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each month of first order who order again in the months after it, and what they spend.

    Lines are first reduced to one row per customer and month. Every month up to
    the latest one with an order has a row, also if nobody of the cohort ordered.
    """
    known = clean.where(F.col("customer_id").isNotNull())
    spent = known.groupBy("customer_id", month_of("order_date").alias("month")).agg(F.sum(F.col("total_amount").cast("decimal(38,2)")).alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    later = lambda month: F.months_between(month, "cohort_month").cast("int")
    active = (
        spent.select(cohort, "month", "spent")
        .groupBy("cohort_month", later("month").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.round(F.sum("spent"), 2).cast("double").alias("revenue"))
    )
    sizes = active.where("months_later = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    last = known.agg(F.max(month_of("order_date"))).scalar()
    months = sizes.withColumn("months_later", F.explode(F.sequence(F.lit(0), later(last))))
    return (
        months.join(active, ["cohort_month", "months_later"], "left")
        .fillna(0, ["active_customers", "revenue"])
        .select(
            "cohort_month", "months_later", "cohort_size", "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
        )
    )
