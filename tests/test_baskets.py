"""Products bought together, against brute force, with one very large order."""

from __future__ import annotations

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from starmart.plans import baskets


@pytest.mark.parametrize("block", [3, 500])
def test_pairs_equal_brute_force(spark, block):
    draw = random.Random(7)
    # Order 0 holds 200 products, order 99 is unknown, product 999 too, and lines repeat.
    lines = [(0, p) for p in range(200)] + [(o, draw.randrange(40)) for o in range(1, 60) for _ in range(draw.randrange(6))]
    lines += lines[150:260] + [(99, 1), (99, 2), (5, 999)]
    held = collections.defaultdict(set)
    for order, product in lines:
        if order != 99 and product != 999:
            held[order].add(product)
    alone = collections.Counter(p for items in held.values() for p in items)
    together = collections.Counter(pair for items in held.values() for pair in itertools.combinations(sorted(items), 2))
    found = baskets.bought_together(
        spark.createDataFrame(lines, "orderid long, productid long").repartition(3),
        spark.createDataFrame([(o,) for o in range(60)], "orderid long"),
        spark.createDataFrame([(p,) for p in range(200)], "productid long"), block).collect()
    assert {tuple(r)[:5] for r in found} == {(a, b, n, alone[a], alone[b]) for (a, b), n in together.items()}
    assert len(found) == len(together)
    assert all(r.lift == pytest.approx(r.orders_together * len(held) / (alone[r.productid_a] * alone[r.productid_b]))
               for r in found)


def test_pairs_of_a_large_order_are_spread(spark):
    order = spark.createDataFrame([(1, p) for p in range(2000)], "orderid long, productid long")
    pairs = baskets.basket_pairs(order, 200)
    assert pairs.count() == 2000 * 1999 // 2 == pairs.distinct().count()


def test_pairs_of_many_small_orders_are_spread(spark):
    """The orders fit in one small partition, their pairs should not."""
    orders = spark.createDataFrame([(o, p) for o in range(400) for p in range(50)], "orderid long, productid long")
    pairs = baskets.basket_pairs(orders, task_rows=20_000)
    known = baskets.known_baskets(orders, orders, orders, task_rows=2_000)
    for rows, total, most in ((pairs, 400 * 50 * 49 // 2, 60_000), (known, 400 * 50, 6_000)):
        tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == total and max(tasks) < most
