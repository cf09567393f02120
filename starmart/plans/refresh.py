"""Bringing the sales fact up to date with new extracts, without building it anew.

Only two kinds of fact rows can differ after an extract: those of orders or products whose own lookups
changed, and lines that had been left out because their order, customer or product was unknown.  Both are
found from the keys that the extract adds or changes.  All other fact rows pass through as they are, and
every row that stays keeps its ``salesid``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, next_key_start
from starmart.plans import warehouse

_ORDER_KEYS = ["dateid", "customerid", "employeeid", "shipperid"]
_PRODUCT_KEYS = ["categoryid", "supplierid"]


def replace_rows(old: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``old`` with ``rows`` in place of those that have their keys, or added."""
    return old.join(rows.select(key), key, "left_anti").select(*old.columns).unionByName(rows)


def _moved(old: DataFrame, rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys of ``rows`` that ``old`` lacks or has with other values in ``columns``."""
    before = old.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return rows.join(before, F.col(key) == F.col("_key"), "left").where(F.col("_key").isNull() | ~same).select(key)


def _changes(keys: DataFrame, now: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each key, whether facts can still refer to it (``_<key>_ok``) and the values to set."""
    values = now.select(key, F.lit(True).alias("_found"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    return (keys.join(values, key, "left").withColumn(f"_{key}_ok", F.coalesce("_found", F.lit(False)))
            .drop("_found"))


def refresh_sales(facts: DataFrame, old: dict[str, DataFrame], merged: dict[str, DataFrame],
                  changed: dict[str, DataFrame]) -> DataFrame:
    """The sales fact over the ``merged`` staging tables, from that over the ``old`` ones.

    ``facts`` has an ``orderid`` for every row.  ``changed`` holds the new and changed rows by staging table.
    """
    new = {key: changed[table].select(key).join(old[table], key, "left_anti")
           for table, key in (("staging_customers", "customerid"), ("staging_employees", "employeeid"))}
    orders = _moved(old["staging_orders"], changed["staging_orders"], "orderid",
                    ["orderdate", "customerid", "employeeid", "shipperid"])
    for key, keys in new.items():
        orders = orders.union(merged["staging_orders"].join(keys, key, "left_semi").select("orderid"))
    orders = orders.distinct().checkpoint()
    products = _moved(old["staging_products"], changed["staging_products"], "productid", _PRODUCT_KEYS).checkpoint()

    now_orders, now_products = warehouse.sales_orders(merged), warehouse.sales_products(merged)
    order_changes = _changes(orders, now_orders, "orderid", _ORDER_KEYS)
    product_changes = _changes(products, now_products, "productid", _PRODUCT_KEYS)

    def value(column: str, key: str) -> Column:
        return F.when(F.col(f"_{key}_ok"), F.col(f"_new_{column}")).otherwise(F.col(column)).alias(column)

    set_to = {**{c: value(c, "orderid") for c in _ORDER_KEYS}, **{c: value(c, "productid") for c in _PRODUCT_KEYS}}
    kept = (facts.join(order_changes, "orderid", "left").join(product_changes, "productid", "left")
            .where(F.coalesce("_orderid_ok", F.lit(True)) & F.coalesce("_productid_ok", F.lit(True)))
            .select(*[set_to.get(c, F.col(c)) for c in facts.columns]))

    known = warehouse.sales_orders(old).join(orders, "orderid", "left_semi").select("orderid")
    late_orders = order_changes.where("_orderid_ok").select("orderid").join(known, "orderid", "left_anti")
    late_products = products.join(old["staging_products"].select("productid"), "productid", "left_anti")
    lines = merged["staging_order_details"]
    late = lines.join(late_orders, "orderid", "left_semi").unionByName(
        lines.join(late_products, "productid", "left_semi").join(late_orders, "orderid", "left_anti"))
    added = assign_keys(warehouse.join_lines(late, now_orders, now_products), "salesid", warehouse.LINE_ORDER,
                        start=next_key_start(facts, "salesid"))
    return kept.unionByName(added.select(*facts.columns))
