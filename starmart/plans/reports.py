"""Sales, supplier, customer and inventory reports over the star schema.

Each report is a function of the fact and dimension DataFrames it reads, so it
runs the same over freshly built frames or over published tables.  Conventions:

* groups are formed on exactly the listed columns, so different entities that
  share a name merge, and names differing in case or blanks stay apart;
* descending sorts put NULLs first and ascending sorts put them last;
* every ``limit`` is preceded by a sort that ends in the grouping columns, so
  ties are broken the same way on every run, and Spark plans the sort plus
  limit as a top-k (``TakeOrderedAndProject``) instead of a full sort;
* measures are cast to the declared output types (sums of money to
  decimal(38,2)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL, floor_mean, gross_amount


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _product_category(fact: DataFrame, dimproduct: DataFrame, dimcategory: DataFrame) -> DataFrame:
    """Fact rows with the product's name and its category (through the product)."""
    p = dimproduct.select("productid", "productname", F.col("categoryid").alias("p_categoryid"))
    c = dimcategory.select(F.col("categoryid").alias("p_categoryid"), "categoryname")
    return fact.drop("categoryid").join(p, "productid").join(c, "p_categoryid") \
               .withColumnRenamed("p_categoryid", "categoryid")


def _summed(fact: DataFrame, keys: list[str], **measures: Column | str) -> DataFrame:
    """Sum measures per key, with the number of rows as ``n``.

    Done before joining on a key: each task first sums what it reads, so a best-selling product
    reaches the join as a few rows.
    """
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                   *[F.sum(value).alias(name) for name, value in measures.items()])


def top_products_by_transactions(fact: DataFrame, dimproduct: DataFrame, dimcategory: DataFrame,
                                 n: int = 5) -> DataFrame:
    """Top product and category name pairs by sales rows, gross sales and tax."""
    summed = _summed(fact, ["productid"], taxamount="taxamount",
                     gross=gross_amount(F.col("quantitysold"), F.col("unitprice")))
    agg = _product_category(summed, dimproduct, dimcategory).groupBy("productname", "categoryname").agg(
        F.sum("n").alias("numberoftransactions"), F.sum("gross").cast(TOTAL).alias("totalsales"),
        F.sum("taxamount").cast(TOTAL).alias("totaltax"))
    return agg.orderBy(_desc("numberoftransactions"), _desc("totalsales"), _desc("totaltax"),
                       _asc("productname"), _asc("categoryname")).limit(n)


def customer_activity_ranking(fact: DataFrame, dimcustomer: DataFrame, dimproduct: DataFrame,
                              dimcategory: DataFrame, n: int = 5, descending: bool = False) -> DataFrame:
    """The least active customers by sales rows then amount, with categories bought.

    Sorted ascending, as the warehouse's original report does: these are the
    bottom customers; ``descending=True`` gives the most active instead.
    Category names are collected as a set per group (a partial aggregate, at
    most one entry per category) and joined in code-point order.
    """
    rows = _product_category(fact, dimproduct, dimcategory)
    c = dimcustomer.select("customerid", "contactname", "region", "country")
    rows = rows.join(c, "customerid")
    keys = ["customerid", "contactname", "region", "country"]
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("numberoftransactions"),
        F.sum("totalamount").cast(TOTAL).alias("purchaseamount"),
        F.array_join(F.array_sort(F.collect_set("categoryname")), ", ").alias("productcategories"))
    direction = _desc if descending else _asc
    return agg.orderBy(direction("numberoftransactions"), direction("purchaseamount"),
                       *[_asc(k) for k in keys]).limit(n)


def first_week_sales(fact: DataFrame, dimdate: DataFrame) -> DataFrame:
    """Net sales and quantity on days 1-7 of each month number, all years pooled."""
    d = dimdate.select("dateid", "day", "month").where(F.col("day").between(1, 7))
    return (fact.join(d, "dateid").groupBy("month")
            .agg(F.sum("totalamount").cast(TOTAL).alias("totalsalesamount"),
                 F.sum("quantitysold").cast("bigint").alias("totalquantitysold"))
            .orderBy(_asc("month")))


def weekly_category_sales(fact: DataFrame, dimdate: DataFrame, dimproduct: DataFrame,
                          dimcategory: DataFrame, year: int | None = None) -> DataFrame:
    """Per category, ISO week and month (years pooled), beside the month's total.

    ``year`` keeps one calendar year only (the filter reaches the date
    dimension before the join).

    The month total is a window over the aggregate (at most 12 x 53 x
    categories rows), never over the fact.
    """
    summed = _summed(fact, ["productid", "dateid"], quantitysold="quantitysold", totalamount="totalamount")
    rows = _product_category(summed, dimproduct, dimcategory)
    d = dimdate.select("dateid", F.weekofyear("date").alias("week"), F.month("date").alias("month"),
                       F.year("date").alias("_year"))
    if year is not None:
        d = d.where(F.col("_year") == year)
    agg = rows.join(d.drop("_year"), "dateid").groupBy("categoryid", "categoryname", "week", "month").agg(
        F.sum("quantitysold").cast("bigint").alias("weeklyquantitysold"),
        F.sum("totalamount").cast(TOTAL).alias("weeklytotalamount"))
    monthly = F.sum("weeklytotalamount").over(Window.partitionBy("month")).cast(TOTAL)
    return (agg.withColumn("monthlytotalamount", monthly)
            .orderBy(_asc("month"), _asc("week"), _asc("categoryid")))


def _month_category_country(fact: DataFrame, dimproduct: DataFrame, dimcustomer: DataFrame,
                            dimdate: DataFrame) -> DataFrame:
    p = dimproduct.select("productid", F.col("categoryid").alias("productcategory"))
    c = dimcustomer.select("customerid", "country")
    d = dimdate.select("dateid", F.month("date").alias("month"))
    return fact.join(p, "productid").join(c, "customerid").join(d, "dateid")


def average_sale_by_category_country(fact: DataFrame, dimproduct: DataFrame,
                                     dimcustomer: DataFrame, dimdate: DataFrame) -> DataFrame:
    """Floored exact mean net amount per month number, product category id and country."""
    rows = _month_category_country(fact, dimproduct, dimcustomer, dimdate)
    agg = rows.groupBy("month", "productcategory", "country").agg(
        F.sum(F.col("totalamount") * 100).alias("cents"), F.count("totalamount").alias("n"))
    return agg.select("month", "productcategory", "country",
                      floor_mean(F.col("cents"), F.col("n")).alias("monthlysales")) \
              .orderBy(_asc("month"), _asc("productcategory"), _asc("country"))


def median_sale_by_category_country(fact: DataFrame, dimproduct: DataFrame,
                                    dimcustomer: DataFrame, dimdate: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median net amount per month number, category and country.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot group never has to be gathered into one task.  Its rank
    error is at most 1/accuracy of the group size, and the value it returns is
    one of the group's own amounts.
    """
    rows = _month_category_country(fact, dimproduct, dimcustomer, dimdate)
    return rows.groupBy("month", "productcategory", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("totalamount", 0.5, accuracy).cast("decimal(10,2)").alias("median_amount"))


def category_quantity_ranking(fact: DataFrame, dimproduct: DataFrame, dimcategory: DataFrame) -> DataFrame:
    """Categories by total quantity sold, largest first."""
    rows = _product_category(_summed(fact, ["productid"], quantitysold="quantitysold"), dimproduct, dimcategory)
    return (rows.groupBy("categoryid", "categoryname")
            .agg(F.sum("quantitysold").cast("bigint").alias("totalquantitysold"))
            .orderBy(_desc("totalquantitysold"), _asc("categoryid"), _asc("categoryname")))


def supplier_spending(factsupplierpurchases: DataFrame, dimsupplier: DataFrame) -> DataFrame:
    """Snapshot purchase totals by supplier name and the snapshot's year and month."""
    s = dimsupplier.select("supplierid", "companyname")
    return (factsupplierpurchases.join(s, "supplierid")
            .groupBy("companyname", F.year("purchasedate").alias("year"),
                     F.month("purchasedate").alias("month"))
            .agg(F.sum("totalpurchaseamount").cast(TOTAL).alias("totalspend"))
            .select("companyname", "totalspend", "year", "month")
            .orderBy(_desc("totalspend"), _asc("companyname"), _asc("year"), _asc("month")))


def _supplier_product_lines(staging_order_details: DataFrame, staging_products: DataFrame,
                            dimsupplier: DataFrame) -> DataFrame:
    """Staged lines with their product's name and supplier's company name."""
    p = staging_products.select("productid", "productname", "supplierid")
    s = dimsupplier.select("supplierid", "companyname")
    return staging_order_details.join(p, "productid").join(s, "supplierid")


def supplier_product_costs(staging_order_details: DataFrame, staging_products: DataFrame,
                           dimsupplier: DataFrame) -> DataFrame:
    """Per supplier and product name: mean line price, quantity and gross value."""
    rows = _supplier_product_lines(staging_order_details, staging_products, dimsupplier)
    return (rows.groupBy("companyname", "productname")
            .agg((F.sum("unitprice").cast("double") / F.count("unitprice")).alias("averageunitprice"),
                 F.sum("qty").cast("bigint").alias("totalquantitypurchased"),
                 F.sum(gross_amount(F.col("qty"), F.col("unitprice"))).cast(TOTAL).alias("totalspend"))
            .orderBy(_asc("companyname"), _desc("totalspend"), _asc("productname")))


def supplier_top_products(staging_order_details: DataFrame, staging_products: DataFrame,
                          dimsupplier: DataFrame, n: int = 5, per_supplier: bool = False) -> DataFrame:
    """The first rows of the supplier-product spending list (not n per supplier).

    ``per_supplier=True`` keeps the top ``n`` products of every supplier name
    instead (ties at the cut kept), ranked over the aggregated rows.
    """
    rows = _supplier_product_lines(staging_order_details, staging_products, dimsupplier)
    agg = (rows.groupBy("companyname", "productname")
           .agg(F.sum(gross_amount(F.col("qty"), F.col("unitprice"))).cast(TOTAL).alias("totalspend")))
    if per_supplier:
        return _top_per_group(agg, ["companyname"], "totalspend", n)
    return agg.orderBy(_asc("companyname"), _desc("totalspend"), _asc("productname")).limit(n)


def _top_per_group(agg: DataFrame, groups: list[str], measure: str, n: int) -> DataFrame:
    """Rows ranking in the top ``n`` of their group by ``measure`` (ties kept).

    The rank window runs over aggregated rows, and Spark applies the rank
    limit on each task before the shuffle (``WindowGroupLimit``).
    """
    rank = F.rank().over(Window.partitionBy(*groups).orderBy(_desc(measure)))
    return agg.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def top_selling_products(factproductsales: DataFrame, dimproduct: DataFrame, n: int = 5) -> DataFrame:
    """Product names with the highest gross revenue in the product-sales fact."""
    p = dimproduct.select("productid", "productname")
    summed = _summed(factproductsales, ["productid"], quantitysold="quantitysold", totalsales="totalsales")
    return (summed.join(p, "productid").groupBy("productname")
            .agg(F.sum("quantitysold").cast("bigint").alias("totalquantitysold"),
                 F.sum("totalsales").cast(TOTAL).alias("totalrevenue"))
            .orderBy(_desc("totalrevenue"), _asc("productname")).limit(n))


def category_sales_trends(factproductsales: DataFrame, dimproduct: DataFrame,
                          dimcategory: DataFrame, dimdate: DataFrame) -> DataFrame:
    """Product-sales quantity and revenue by category name, year and month."""
    summed = _summed(factproductsales, ["productid", "dateid"], quantitysold="quantitysold", totalsales="totalsales")
    rows = _product_category(summed, dimproduct, dimcategory)
    d = dimdate.select("dateid", F.year("date").alias("year"), F.month("date").alias("month"))
    return (rows.join(d, "dateid").groupBy("categoryname", "year", "month")
            .agg(F.sum("quantitysold").cast("bigint").alias("totalquantitysold"),
                 F.sum("totalsales").cast(TOTAL).alias("totalrevenue"))
            .orderBy(_asc("year"), _asc("month"), _desc("totalrevenue"), _asc("categoryname")))


def inventory_valuation(dimproduct: DataFrame) -> DataFrame:
    """Stock value of every product at list price, largest first, unknown values first."""
    value = (F.col("unitsinstock").cast("decimal(10,0)") * F.col("unitprice")).cast("decimal(21,2)")
    return (dimproduct.select("productname", "unitsinstock", "unitprice", value.alias("inventoryvalue"))
            .orderBy(_desc("inventoryvalue")))


def supplier_performance(factproductsales: DataFrame, dimproduct: DataFrame,
                         dimsupplier: DataFrame) -> DataFrame:
    """Per supplier name: product-sales rows, units and gross revenue.

    ``factsalesid`` is the fact's unique key, so its distinct count is the row
    count; counting rows avoids a distinct aggregate's extra shuffle.
    """
    p = dimproduct.select("productid", "supplierid")
    s = dimsupplier.select("supplierid", "companyname")
    summed = _summed(factproductsales, ["productid"], quantitysold="quantitysold", totalsales="totalsales")
    return (summed.join(p, "productid").join(s, "supplierid").groupBy("companyname")
            .agg(F.sum("n").alias("numberofsalestransactions"),
                 F.sum("quantitysold").cast("bigint").alias("totalproductssold"),
                 F.sum("totalsales").cast(TOTAL).alias("totalrevenuegenerated"))
            .orderBy(_desc("totalrevenuegenerated"), _asc("companyname")))


def employee_sales_performance(fact: DataFrame, dimemployee: DataFrame) -> DataFrame:
    """Sales rows and net sales per employee first and last name.

    When ``dimemployee`` is a type 2 history (it has ``iscurrent``), only the
    current versions join, so each sale counts once.
    """
    e = dimemployee
    if "iscurrent" in e.columns:
        e = e.where(F.col("iscurrent"))
    e = e.select("employeeid", "firstname", "lastname")
    return (fact.join(e, "employeeid").groupBy("firstname", "lastname")
            .agg(F.count(F.lit(1)).alias("numberofsales"),
                 F.sum("totalamount").cast(TOTAL).alias("totalsales"))
            .orderBy(_desc("totalsales"), _asc("firstname"), _asc("lastname")))


def monthly_category_sales(fact: DataFrame, dimdate: DataFrame, dimcategory: DataFrame) -> DataFrame:
    """Net sales per month, year and category name, by the fact's own category key."""
    d = dimdate.select("dateid", "month", "year")
    c = dimcategory.select("categoryid", "categoryname")
    return (fact.join(d, "dateid").join(c, "categoryid")
            .groupBy("month", "year", "categoryname")
            .agg(F.sum("totalamount").cast(TOTAL).alias("totalsales"))
            .orderBy(_asc("year"), _asc("month"), _desc("totalsales"), _asc("categoryname")))


def quarterly_top_products(fact: DataFrame, dimdate: DataFrame, dimproduct: DataFrame,
                           n: int = 5, per_quarter: bool = False) -> DataFrame:
    """First rows of quantity per quarter, year and product name: the earliest quarter's best.

    ``per_quarter=True`` keeps the top ``n`` product names of every quarter.
    """
    d = dimdate.select("dateid", "quarter", "year")
    p = dimproduct.select("productid", "productname")
    agg = (fact.join(d, "dateid").join(p, "productid")
           .groupBy("quarter", "year", "productname")
           .agg(F.sum("quantitysold").cast("bigint").alias("totalquantitysold")))
    if per_quarter:
        return _top_per_group(agg, ["year", "quarter"], "totalquantitysold", n)
    return (agg.orderBy(_asc("year"), _asc("quarter"), _desc("totalquantitysold"), _asc("productname"))
            .limit(n))


def customer_sales_overview(fact: DataFrame, dimcustomer: DataFrame) -> DataFrame:
    """Net spend and sales rows per customer company name.

    ``salesid`` is unique, so its distinct count per group is the row count.
    """
    c = dimcustomer.select("customerid", "companyname")
    return (fact.join(c, "customerid").groupBy("companyname")
            .agg(F.sum("totalamount").cast(TOTAL).alias("totalspent"),
                 F.count(F.lit(1)).alias("transactionscount"))
            .orderBy(_desc("totalspent"), _asc("companyname")))


def monthly_sales_growth(fact: DataFrame, dimdate: DataFrame) -> DataFrame:
    """Monthly net sales, the previous month with sales, and the growth between them.

    The lag window has no partition, so it runs in one task, but over the
    monthly totals (one row per month), never over the fact.  A zero previous
    total raises a division-by-zero error, as the report requires.
    """
    d = dimdate.select("dateid", "year", "month")
    monthly = (fact.join(d, "dateid").groupBy("year", "month")
               .agg(F.sum("totalamount").cast(TOTAL).alias("totalsales")))
    prev = F.lag("totalsales").over(Window.orderBy("year", "month"))
    out = monthly.withColumn("previousmonthsales", prev)
    # As doubles: a decimal quotient would be cut to six places.
    growth = ((F.col("totalsales") - F.col("previousmonthsales")).cast("double")
              / F.col("previousmonthsales").cast("double"))
    return out.withColumn("growthrate", growth)


def sales_trend_fit(monthly: DataFrame, base_year: int = 2021) -> DataFrame:
    """Least-squares line through each category's monthly totals.

    ``monthly`` holds (categoryname, year, month, totalsales).  With
    x = 12 (year - base_year) + month - 1 the slope is
    cov(x, y) / var(x), from sums that aggregate partially; one month gives
    NULL slope and intercept.
    """
    x = (F.lit(12) * (F.col("year") - F.lit(base_year)) + F.col("month") - 1).cast("double")
    y = F.col("totalsales").cast("double")
    sums = monthly.select("categoryname", x.alias("x"), y.alias("y")).groupBy("categoryname").agg(
        F.count(F.lit(1)).alias("months"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"))
    slope = F.when((F.col("months") > 1) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
    return sums.select("categoryname", "months", slope.alias("slope"),
                       (F.col("my") - slope * F.col("mx")).alias("intercept"))


def shipper_delivery_performance(staging_orders: DataFrame, dimshipper: DataFrame) -> DataFrame:
    """Per shipper: orders, shipped, shipped after the required date, unshipped, mean delay.

    Orders join the shipper dimension on shipperid (orders naming no known
    shipper drop out).  An order is late when its shipped timestamp is after
    its required timestamp; ``avg_delay_days`` is the mean of whole days late
    over late orders.  One grouped aggregate, partial before the shuffle.
    """
    s = dimshipper.select("shipperid", "companyname")
    o = staging_orders.select("shipperid", "requireddate", "shippeddate")
    late = F.col("shippeddate").isNotNull() & F.col("requireddate").isNotNull() & \
        (F.col("shippeddate") > F.col("requireddate"))
    delay = F.datediff(F.to_date("shippeddate"), F.to_date("requireddate"))
    return (o.join(s, "shipperid").groupBy("shipperid", "companyname")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("shippeddate").alias("shipped"),
                 F.count_if(late).alias("late"),
                 F.count_if(F.col("shippeddate").isNull()).alias("unshipped"),
                 F.avg(F.when(late, delay)).cast("double").alias("avg_delay_days"))
            .orderBy(_desc("late"), _asc("shipperid")))
