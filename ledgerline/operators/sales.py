"""Sales analytics over order lines and reported yearly figures.

Every grouping here is a hash aggregation with a map-side partial step, so a
hot key (a busy day, a big customer) is pre-summed inside each task and only
one partial row per key and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.sales import order_day, revenue
from ledgerline.operators.relational import top_n


def line_revenue(df: DataFrame, quantity: str = "quantityordered",
                 price: str = "priceeach", out: str = "revenue") -> DataFrame:
    """Each row with ``quantity * price`` (null if either is null)."""
    return df.withColumn(out, revenue(quantity, price))


def daily_sales(df: DataFrame, date: str = "orderdate", quantity: str = "quantityordered",
                price: str = "priceeach", extra_aggs: tuple[Column, ...] = ()) -> DataFrame:
    """Revenue per calendar day: ``order_date, total_sales``.

    Lines with a null date form one group with a null ``order_date``; the sum
    skips null revenues and is null for a day without any.
    """
    return (df.select(order_day(date).alias("order_date"),
                      revenue(quantity, price).alias("revenue"),
                      *[c for c in df.columns if c not in (date, quantity, price)])
            .groupBy("order_date")
            .agg(F.sum("revenue").alias("total_sales"), *extra_aggs))


def rank_days(daily: DataFrame, n: int) -> DataFrame:
    """Top ``n`` days by total, nulls last, ties by the earlier date (null date last)."""
    order = [F.col("total_sales").desc_nulls_last(), F.col("order_date").asc_nulls_last()]
    return top_n(daily, n, order).select("rank", "order_date", "total_sales")


def best_selling_days(df: DataFrame, n: int = 10, date: str = "orderdate",
                      quantity: str = "quantityordered", price: str = "priceeach") -> DataFrame:
    """The ``n`` days with the highest revenue: ``rank, order_date, total_sales``."""
    return rank_days(daily_sales(df.select(date, quantity, price), date, quantity, price), n)


# The same ranking as one Spark SQL statement over a registered view of the export;
# {view} names the view and {n} the number of days.
RANKED_DAYS_SPARK_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST,
                                        order_date ASC NULLS LAST) AS INT) AS rank,
       order_date, total_sales
FROM (
    SELECT order_date, total_sales
    FROM (SELECT TO_DATE(orderdate) AS order_date,
                 SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS total_sales
          FROM {view}
          GROUP BY TO_DATE(orderdate))
    ORDER BY total_sales DESC NULLS LAST, order_date ASC NULLS LAST
    LIMIT {n}
)
"""


def yearly_revenue(df: DataFrame, date: str = "orderdate", quantity: str = "quantityordered",
                   price: str = "priceeach") -> DataFrame:
    """Revenue and line count per calendar year: ``year, total, n_lines``."""
    return (df.select(F.year(date).alias("year"), revenue(quantity, price).alias("revenue"))
            .groupBy("year")
            .agg(F.sum("revenue").alias("total"), F.count(F.lit(1)).alias("n_lines")))


def best_group(totals: DataFrame, key: str, total: str = "total") -> DataFrame:
    """The group with the highest non-null total; ties to the smallest key."""
    return (totals.where(F.col(key).isNotNull() & F.col(total).isNotNull())
            .orderBy(F.col(total).desc(), F.col(key).asc())
            .limit(1)
            .select(key, total))


def largest_line(df: DataFrame, quantity: str = "quantityordered", price: str = "priceeach",
                 tie_break: tuple[str, ...] = ("ordernumber", "orderlinenumber")) -> DataFrame:
    """The order line with the highest revenue; ties by ascending ``tie_break``."""
    lines = line_revenue(df, quantity, price).where(F.col("revenue").isNotNull())
    return lines.orderBy(F.col("revenue").desc(), *[F.col(c).asc() for c in tie_break]).limit(1)


def sales_view(df: DataFrame, date: str = "orderdate", quantity: str = "quantityordered",
               price: str = "priceeach") -> DataFrame:
    """Order day, integer quantity and the unit price as DECIMAL(12,2), rounded half up."""
    return df.select(order_day(date).alias("order_date"),
                     F.col(quantity).cast("int").alias("quantity"),
                     F.col(price).cast("decimal(12,2)").alias("price_each"))


def first_problem(checks: list[tuple[Column, str]]) -> Column:
    """Name of the first failed check, or null when every check passes."""
    expr = None
    for failed, name in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def order_line_problems(df: DataFrame) -> DataFrame:
    """Flag lines unusable for revenue: missing date, then quantity, then price."""
    problem = first_problem([
        (F.col("orderdate").isNull(), "missing_date"),
        (F.col("quantityordered").isNull(), "missing_quantity"),
        (F.col("priceeach").isNull(), "missing_price"),
    ])
    return df.withColumn("problem", problem)


def yearly_totals(df: DataFrame, year: str = "year", amount: str = "euros") -> DataFrame:
    """Sum of ``amount`` (64-bit) and record count per year: ``year, total, n_records``."""
    return (df.groupBy(F.col(year).alias("year"))
            .agg(F.sum(F.col(amount).cast("bigint")).alias("total"),
                 F.count(F.lit(1)).alias("n_records")))


def year_total(df: DataFrame, value: int, year: str = "year", amount: str = "euros") -> DataFrame:
    """Total for one year, or no row when the year has no records.

    The filter on the year is applied before the aggregation and reaches the
    Parquet scan as a pushed filter.
    """
    return (yearly_totals(df.where(F.col(year) == F.lit(value)), year, amount)
            .select("year", "total"))


def customer_key(name: str = "customername") -> Column:
    """Customer name compared without case and surrounding spaces."""
    return F.lower(F.trim(F.col(name)))


def top_customers(df: DataFrame, n: int = 10, name: str = "customername",
                  quantity: str = "quantityordered", price: str = "priceeach") -> DataFrame:
    """The ``n`` customers with the highest revenue, names normalised for case and spaces.

    ``customer`` is the normalised name; ``n_lines`` counts all the customer's
    lines and ``revenue`` sums their non-null revenues. One customer may hold a
    large share of all lines: the partial aggregation sums it inside every
    task, so the shuffle carries one row per spelling and task. Names are
    normalised once per spelling, not per line.
    """
    spellings = (df.select(F.col(name).alias("name"), revenue(quantity, price).alias("revenue"))
                 .groupBy("name")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("revenue")))
    totals = (spellings.groupBy(customer_key("name").alias("customer"))
              .agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue")))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer").asc()]
    return top_n(totals, n, order).select("rank", "customer", "n_lines", "revenue")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that one order holds, with their support and lift.

    ``product_a`` comes before ``product_b`` by code point. An order's products are
    gathered as a set, no larger than the order, and paired within it; what is then
    shuffled is one partial count per pair and task.
    """
    orders = (lines.where(F.col("ordernumber").isNotNull()).groupBy("ordernumber")
              .agg(F.collect_set("productcode").alias("products")))
    each = orders.select("products", F.explode("products").alias("product_a"))
    pairs = (each.select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
    sold = each.groupBy("product_a").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = orders.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "n_orders", (F.col("n_orders") / total).alias("support"),
                    (F.col("n_orders") * total / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def customer_activity(lines: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer orders.

    Only lines with a date, quantity and price count. ``customer`` is the name without
    case and surrounding spaces; recency_days runs to the latest order day of all customers.
    Lines are first summed per spelling and order, so a customer with a large share of
    all lines is spread over many tasks.
    """
    usable = lines.dropna(subset=["orderdate", "quantityordered", "priceeach"])
    orders = (usable.select("ordernumber", F.col("customername").alias("name"), order_day("orderdate").alias("day"),
                            revenue("quantityordered", "priceeach").alias("revenue"))
              .groupBy("name", "ordernumber").agg(F.max("day").alias("day"), F.sum("revenue").alias("revenue"))
              .groupBy(customer_key("name").alias("customer"), "ordernumber")
              .agg(F.max("day").alias("day"), F.sum("revenue").alias("revenue")))
    customers = orders.groupBy("customer").agg(F.max("day").alias("day"), F.count("ordernumber").alias("n_orders"),
                                               F.sum("revenue").alias("revenue"))
    latest = usable.agg(F.max(order_day("orderdate"))).scalar()
    return customers.select("customer", F.date_diff(latest, "day").alias("recency_days"), "n_orders", "revenue")
