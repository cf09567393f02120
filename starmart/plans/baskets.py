"""Which products are bought in the same orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that a task pairs with as many others; larger orders are cut into blocks of this size.
BLOCK = 500
#: A task reads about so many lines or makes so many pairs, which bounds the memory in which it sorts and counts them.
TASK_ROWS = 500_000


def basket_pairs(baskets: DataFrame, block: int = BLOCK, task_rows: int = TASK_ROWS) -> DataFrame:
    """``productid_a`` < ``productid_b`` for every two products of an order, once for each such order.

    ``baskets`` has each ``orderid`` and ``productid`` once.  The products of a large order are dealt into
    blocks, and every two blocks meet under a key of their own, so the pairs of one order are found by
    many tasks.  A pair within a block is made only where the block meets itself.  The number of tasks follows
    the number of pairs: the baskets are small next to these, so their size would put too many pairs in a task.
    """
    sizes = baskets.groupBy("orderid").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.sum(F.col("n").cast("double") * (F.col("n") + 1) / 2)).first()[0] or 0
    large = sizes.select("orderid", F.ceil(F.col("n") / block).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("productid"), F.col("blocks")).cast("int")
    dealt = (baskets.join(large, "orderid", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("orderid", "productid", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"))
             .repartition(math.ceil(pairs / task_rows) or 1, "orderid", "low", "high"))
    a, b = (dealt.withColumnsRenamed({"productid": f"productid_{side}", "own": f"own_{side}"}) for side in "ab")
    met = a.join(b, ["orderid", "low", "high"])
    return met.where((F.col("productid_a") < F.col("productid_b"))
                     & ((F.col("own_a") != F.col("own_b")) | (F.col("low") == F.col("high")))) \
        .select("productid_a", "productid_b")


def known_baskets(lines: DataFrame, orders: DataFrame, products: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Each ``orderid`` and ``productid`` of the lines once, where both are known."""
    tasks = math.ceil(lines.count() / task_rows) or 1
    return (lines.select("orderid", "productid")
            .join(orders.select("orderid").distinct(), "orderid", "left_semi")
            .join(products.select("productid").distinct(), "productid", "left_semi")
            .repartition(tasks, "orderid", "productid").distinct())


def bought_together(lines: DataFrame, orders: DataFrame, products: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products in the same order: orders with both and with each, and the lift over chance.

    Lines of unknown orders or products don't count, nor do repeated lines.  Needs a checkpoint folder:
    the distinct (order, product) pairs are read several times.
    """
    baskets = known_baskets(lines, orders, products).checkpoint()
    total = baskets.select("orderid").distinct().count()
    alone = baskets.groupBy("productid").agg(F.count(F.lit(1)).alias("n"))
    counts = basket_pairs(baskets, block).groupBy("productid_a", "productid_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        counts = counts.join(alone.select(F.col("productid").alias(f"productid_{side}"),
                                          F.col("n").alias(f"orders_{side}")), f"productid_{side}")
    lift = (F.col("orders_together").cast("double") * F.lit(float(total))
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return counts.select("productid_a", "productid_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
