"""Reports on sales: margins, baskets, cohorts, customers, months and shipping times.

Each ``report_*`` function takes DataFrames; the job of the same name without the prefix
reads its tables from a folder of Parquet tables.  Sales dates of eight digits
that spell no date are read as missing here, so a report never fails for one.

Sales are summed by their keys before they meet another table, so that a customer or
product with a large share of all lines is looked up a few times only.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.numbering import asc, dense_number
from strata.plans.gold import build_dim_customers, build_dim_products, build_fact_sales
from strata.plans.gold.star import SALES
from strata.plans.silver import build_silver, clean_sales
from strata.sources.catalog import staged
from strata.sources.tables import read_bronze, read_bronze_tables

#: Products of an order that one task pairs with as many others, about.
BASKET_BLOCK = 1_000

#: Lines that one task compares with each other when copies are counted, about.
COUNTED_LINES = 1_000_000


def _total(value: Column | str) -> Column:
    """A sum that is 0 over no values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def _of_known(sums: DataFrame, customers: DataFrame) -> DataFrame:
    """Sums whose customer is one of ``customers``.

    An inner join with distinct ids: Spark may move a semi join ahead of the sums, and then sends all lines of a customer to one task.
    """
    return sums.join(customers.select(F.col("cst_id").alias("sls_cust_id")).distinct(), "sls_cust_id")


# Reports over silver sales ---------------------------------------------------

def report_product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, amount, cost and margin per product number, at the cost that was valid on the order date.

    Args:
        sales: cleaned sales lines.
        products: raw product versions.  Of those that start on one day, the one with the largest id is valid.

    An as-of join without joining: a product's versions and its sales by day are put in one order of
    dates, and each day takes the cost of the last version before it.  A product has at most as many such rows as
    there are days, and versions.
    """
    amount, units = F.col("sls_sales").cast("long"), F.col("sls_quantity").cast("long")
    whole = amount.isNotNull() & units.isNotNull()
    days = sales.groupBy(F.col("sls_prd_key").alias("number"), F.col("sls_order_dt").alias("day")).agg(
        F.count("*").alias("lines"), _total(amount).alias("amount"), F.count(F.when(whole, 1)).alias("whole_lines"),
        _total(F.when(whole, amount)).alias("whole_amount"), _total(F.when(whole, units)).alias("units"),
    )
    costs = products.where("prd_start_dt IS NOT NULL AND prd_key IS NOT NULL").groupBy(C.product_number("prd_key").alias("number"), F.col("prd_start_dt").alias("day"))
    costs = costs.agg(F.max_by(C.fill_default("prd_cost", 0).cast("long"), "prd_id").alias("cost"))
    # Null days come first, so they meet no version.
    so_far = Window.partitionBy("number").orderBy("day", F.col("lines").isNotNull())
    valid = costs.unionByName(days, allowMissingColumns=True).withColumn("cost", F.last("cost", ignorenulls=True).over(so_far))
    costed = F.col("cost").isNotNull()
    report = valid.where("lines IS NOT NULL").groupBy(F.col("number").alias("sls_prd_key")).agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("sales_amount"), _total(F.when(costed, F.col("whole_lines"))).alias("costed_lines"),
        _total(F.col("units") * F.col("cost")).alias("cost"), _total(F.when(costed, F.col("whole_amount"))).alias("costed_amount"),
    )
    return report.select("sls_prd_key", "lines", "sales_amount", "costed_lines", "cost", (F.col("costed_amount") - F.col("cost")).alias("margin"))


def report_products_bought_together(sales: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that occur in one order: the orders with both, and those with each.

    Products are brought together by order once, and paired there.  Only orders of more than ``block`` products
    are exchanged again: their products are dealt to blocks, one for every ``block`` of them, and each pair of blocks is
    joined by itself, so that an order of very many products is spread over many tasks.
    """
    baskets = sales.where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL").select(F.col("sls_ord_num").alias("basket"), F.col("sls_prd_key").alias("product")).distinct()
    items = baskets.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("basket")) / block).cast("int"))

    small = items.where("blocks = 1")
    pairs = small.select("basket", F.col("product").alias("product_a")).join(small.select("basket", F.col("product").alias("product_b")), "basket")

    large = items.where("blocks > 1").withColumn("own", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = large.select("basket", F.col("own").alias("left"), every.alias("right"), F.col("product").alias("product_a"))
    second = large.select("basket", every.alias("left"), F.col("own").alias("right"), F.col("product").alias("product_b"))
    # A few rows make very many pairs here, so partitions must not be merged for holding little data; a set number prevents that.
    keys, tasks = ["basket", "left", "right"], int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = first.repartition(tasks, *keys).join(second.repartition(tasks, *keys), keys)
    pairs = pairs.unionByName(spread.drop("left", "right"))

    pairs = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        own = baskets.groupBy(F.col("product").alias(f"product_{side}")).agg(F.count("*").alias(f"orders_{side}"))
        pairs = pairs.join(own, f"product_{side}")
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b")


def report_customer_cohorts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers order again in later months, and for how much.

    Lines without an order date, or of customers that ``customers`` doesn't have, are left out.
    """
    months = sales.where("sls_order_dt IS NOT NULL").groupBy("sls_cust_id", _month("sls_order_dt").alias("month"))
    months = _of_known(months.agg(_total("sls_sales").alias("amount")), customers)
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"), F.sum("amount").alias("sales_amount"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "sales_amount")


def report_customer_value_scores(sales: DataFrame, customers: DataFrame, scores: int = 5) -> DataFrame:
    """Each buying customer's latest order, orders and amount, and a score from 1 to ``scores`` for each of the three.

    A score tells in which fifth of the customers one stands, by the share of those with a smaller value.  It follows
    from the values at the borders of the fifths; these are found by numbering all values over the whole cluster,
    and only they are brought to the driver.
    """
    orders = sales.where("sls_order_dt IS NOT NULL").groupBy("sls_cust_id", "sls_ord_num").agg(F.max("sls_order_dt").alias("last"), _total("sls_sales").alias("amount"))
    buyers = orders.groupBy("sls_cust_id").agg(F.max("last").alias("last_order_date"), F.count("sls_ord_num").alias("orders"), F.sum("amount").alias("sales_amount"))
    buyers = staged(_of_known(buyers, customers), "buyers")
    measures = {"recency": F.unix_date("last_order_date").cast("long"), "frequency": F.col("orders"), "monetary": F.col("sales_amount")}

    values = buyers.select(F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])))
    count = buyers.count()
    borders = [-(-count * i // scores) for i in range(1, scores)]
    placed = dense_number(values, "place", [asc("value")], ["measure"]).where(F.col("place").isin(borders)).collect()
    at = {(r["measure"], r["place"]): r["value"] for r in placed}

    def score(name: str) -> Column:
        above = [(measures[name] > at[name, place]).cast("int") for place in borders if count]
        return sum(above, F.lit(1)).alias(name)

    return buyers.select(F.col("sls_cust_id").alias("customer_id"), "last_order_date", "orders", "sales_amount", *[score(name) for name in measures])


def report_repeated_sales_lines(sales: DataFrame, task_lines: int = COUNTED_LINES) -> DataFrame:
    """Raw sales lines that occur more than once, each with its number of copies.

    Few lines are alike, so a task that counts them remembers nearly all it reads.  Lines are therefore dealt out evenly first, about
    ``task_lines`` to a task; copies of one line are spread too, and counted in each task before their counts meet.
    """
    tasks = math.ceil(sales.count() / task_lines) or 1
    dealt = sales.withColumn("_line", F.monotonically_increasing_id()).repartition(tasks, "_line")
    return dealt.groupBy(*sales.columns).agg(F.count("*").alias("copies")).where("copies > 1")


# Reports over the gold star ----------------------------------------------------

def sales_with_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact with each row's product ``category`` and customer ``country``."""
    bronze = read_bronze_tables(spark, source_dir)
    silver = build_silver(bronze)
    tables = {
        "crm_sales_details": clean_sales(bronze["crm_sales_details"], strict_dates=False),
        "dim_products": build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "dim_customers": build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
    }
    added = {"dim_products": "category", "dim_customers": "country"}
    lookups = tuple(replace(lookup, columns=(*lookup.columns, added[lookup.table])) for lookup in SALES.lookups)
    star = replace(SALES, lookups=lookups, columns=SALES.columns | {c: c for c in added.values()})
    return star.build(tables, salt_cols=["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_quantity"])


def report_customer_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, units, amount and first and last order date of every customer row, and of the facts without a customer.

    Facts are summed by customer and order first, so distinct orders are counted without sending all facts of a customer to one task.
    """
    orders = fact.groupBy("customer_key", "order_number").agg(
        _total("quantity").alias("quantity"), _total("sales_amount").alias("sales_amount"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    sums = orders.groupBy(F.col("customer_key").alias("of")).agg(
        F.count("order_number").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"),
    )
    # Sums without a customer match none, and stay as a row of their own.
    joined = dim_customers.select("customer_key", "customer_id").join(sums, F.col("customer_key") == F.col("of"), "full")
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "quantity", "sales_amount")]
    return joined.select("customer_key", "customer_id", *totals, "first_order_date", "last_order_date")


def report_sales_by_month(fact: DataFrame) -> DataFrame:
    """Amount, units and distinct orders per order month, category and country."""
    # The filter leaves out nothing that counts; with it, Spark sums amounts apart from the order numbers, which then travel alone.
    orders = F.expr("count(DISTINCT order_number) FILTER (WHERE order_number IS NOT NULL)")
    return fact.groupBy(_month("order_date").alias("order_month"), "category", "country").agg(
        _total("sales_amount").alias("sales_amount"), _total("quantity").alias("quantity"), orders.alias("orders")
    )


def report_shipping_times(fact: DataFrame) -> DataFrame:
    """Days from order to shipping and late lines per order month and country.

    Lines are counted by their number of days first, so the exact percentiles are read from a few rows for each group.
    """
    shipped = F.coalesce(F.col("shipping_date") >= F.col("order_date"), F.lit(False))
    days = F.when(shipped, F.date_diff("shipping_date", "order_date")).alias("days")
    late = F.count(F.when(shipped & (F.col("shipping_date") > F.col("due_date")), 1)).alias("late")
    counts = fact.where("order_date IS NOT NULL").groupBy(_month("order_date").alias("order_month"), "country", days).agg(F.count("*").alias("lines"), late)
    group = Window.partitionBy("order_month", "country")
    counts = counts.withColumn("shipped", F.when(F.col("days").isNotNull(), F.col("lines")).otherwise(0))
    within = F.sum("shipped").over(group.orderBy("days")) / F.sum("shipped").over(group)
    counts = counts.withColumn("within", F.when(F.col("days").isNotNull(), within))
    return counts.groupBy("order_month", "country").agg(
        F.sum("lines").alias("lines"), F.sum("shipped").alias("shipped"), F.sum("late").alias("late"),
        F.min(F.when(F.col("within") >= 0.5, F.col("days"))).alias("median_days"), F.min(F.when(F.col("within") >= 0.9, F.col("days"))).alias("p90_days"),
    )


# Jobs over a folder of bronze Parquet tables ------------------------------------

def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales(read_bronze(spark, source_dir, "crm_sales_details"), strict_dates=False)


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_product_margin(_sales(spark, source_dir), read_bronze(spark, source_dir, "crm_prd_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_products_bought_together(read_bronze(spark, source_dir, "crm_sales_details"))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_customer_cohorts(_sales(spark, source_dir), read_bronze(spark, source_dir, "crm_cust_info"))


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_customer_value_scores(_sales(spark, source_dir), read_bronze(spark, source_dir, "crm_cust_info"))


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = read_bronze_tables(spark, source_dir)
    silver = build_silver(bronze)
    customers = build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    sales = clean_sales(bronze["crm_sales_details"], strict_dates=False)
    return report_customer_sales(build_fact_sales(sales, products, customers), customers)


def repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_repeated_sales_lines(read_bronze(spark, source_dir, "crm_sales_details"))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_sales_by_month(sales_with_attributes(spark, source_dir))


def shipping_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_shipping_times(sales_with_attributes(spark, source_dir))
