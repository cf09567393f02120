"""Approximate and statistical analyses of the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import money


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and estimated distinct ordering customers per (year, month).

    HyperLogLog++ sketches (``approx_count_distinct``) have a fixed size per
    group and merge across tasks, so a month's customers are never gathered in
    one place.  With ``rsd`` = 1% the estimate stays well inside a 5% error
    bound; the sketch is a deterministic function of the values, so reruns give
    the same numbers.
    """
    return (orders.where(F.col("orderdate").isNotNull())
            .groupBy(F.year("orderdate").alias("year"), F.month("orderdate").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.approx_count_distinct("customerid", rsd).cast("bigint").alias("estimated_customers")))


SEGMENTS = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("big spenders", "m_score >= 4"),
    ("recent", "r_score >= 4"),
    ("at risk", "r_score <= 2 AND f_score >= 3"),
    ("lapsed", "r_score <= 2"),
]


def customer_segments(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                      scores: int = 5, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores and a segment per customer.

    * monetary: net value (qty x price - discount) of the customer's order lines;
    * frequency: number of orders placed;
    * recency: days from the last order to the latest order date in the data.

    Lines are summed per order before joining orders, and orders per customer
    after, so each shuffle carries partial aggregates.  Each measure is scored
    1..``scores`` by approximate quantile cut points computed once over all
    customers (a few numbers), so no global sort or single-partition window is
    needed.  Customers without orders get segment 'no orders'.
    """
    per_order = lines.groupBy("orderid").agg(
        F.sum(money.net_amount(F.col("qty"), F.col("unitprice"), F.col("discount"))).alias("value"))
    o = orders.select("orderid", "customerid", "orderdate").join(per_order, "orderid", "left")
    per_customer = (o.where(F.col("customerid").isNotNull()).groupBy("customerid")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
                         F.max("orderdate").alias("last_order")))
    latest = orders.agg(F.max("orderdate")).first()[0]
    per_customer = per_customer.withColumn(
        "recency_days", F.datediff(F.lit(latest), F.col("last_order")))

    probs = [i / scores for i in range(1, scores)]
    cuts = per_customer.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("r"),
        F.percentile_approx("orders", probs, accuracy).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("m")).first()

    def score(col, edges, reverse=False):
        s = F.lit(1)
        for edge in edges or []:
            s = s + F.when(col > F.lit(edge), 1).otherwise(0)
        return (F.lit(scores + 1) - s) if reverse else s

    scored = per_customer.select(
        "customerid", "orders", "monetary", F.to_date("last_order").alias("last_order_date"),
        "recency_days",
        score(F.col("recency_days"), cuts["r"], reverse=True).alias("r_score"),
        score(F.col("orders"), cuts["f"]).alias("f_score"),
        score(F.col("monetary").cast("double"), cuts["m"]).alias("m_score"))
    segment = F.lit("other")
    for name, rule in reversed(SEGMENTS):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    scored = scored.withColumn("segment", segment)
    known = customers.select("customerid").where(F.col("customerid").isNotNull())
    everyone = known.join(scored, "customerid", "full")
    return everyone.select(
        "customerid", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("monetary", F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        "last_order_date", "recency_days", "r_score", "f_score", "m_score",
        F.coalesce("segment", F.lit("no orders")).alias("segment"))
