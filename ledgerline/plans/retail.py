"""Analyses of the retailer's order-line export and its delivered feed.

Each public function takes ``(spark, tables_dir)``, reads the Parquet tables
it needs from ``tables_dir`` and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in portable SQL over tables registered
under their own names; the test suite runs them in DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import clustering, quality, relational, sales
from ledgerline.session import new_work_path
from ledgerline.sources.exports import read_order_export
from ledgerline.sources.tables import read_table, sql_over_views

_LINE_KEY = ["ordernumber", "orderlinenumber", "orderdate", "quantityordered", "priceeach"]


def _order_lines(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines", columns)


def best_selling_days(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten days with the highest revenue (quantity x unit price) over all order lines."""
    return sales.best_selling_days(_order_lines(spark, tables_dir), n)


BEST_SELLING_DAYS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, order_date ASC NULLS LAST) AS INTEGER) AS rank,
       order_date, total_sales
FROM (SELECT CAST(orderdate AS DATE) AS order_date,
             SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS total_sales
      FROM order_lines GROUP BY 1)
QUALIFY rank <= 10
"""


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order day, with one null-date row for undated lines."""
    df = _order_lines(spark, tables_dir, ["orderdate", "quantityordered", "priceeach"])
    return sales.daily_sales(df)


DAILY_SALES_SQL = """
SELECT CAST(orderdate AS DATE) AS order_date,
       SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS total_sales
FROM order_lines GROUP BY 1
"""


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its revenue."""
    return sales.line_revenue(_order_lines(spark, tables_dir, _LINE_KEY))


LINE_REVENUE_SQL = """
SELECT ordernumber, orderlinenumber, orderdate, quantityordered, priceeach,
       CAST(quantityordered AS DOUBLE) * priceeach AS revenue
FROM order_lines
"""


def retail_yearly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and line count per calendar year of the order date."""
    return sales.yearly_revenue(_order_lines(spark, tables_dir))


RETAIL_YEARLY_REVENUE_SQL = """
SELECT CAST(year(orderdate) AS INTEGER) AS year,
       SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS total,
       COUNT(*) AS n_lines
FROM order_lines GROUP BY 1
"""


def retail_best_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar year with the highest revenue; ties to the earlier year."""
    return sales.best_group(sales.yearly_revenue(_order_lines(spark, tables_dir)), "year")


RETAIL_BEST_YEAR_SQL = """
SELECT year, total FROM (
  SELECT CAST(year(orderdate) AS INTEGER) AS year,
         SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS total
  FROM order_lines GROUP BY 1)
WHERE year IS NOT NULL AND total IS NOT NULL
ORDER BY total DESC, year ASC LIMIT 1
"""


def retail_largest_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single order line with the highest revenue."""
    df = _order_lines(spark, tables_dir, _LINE_KEY + ["customername"])
    return sales.largest_line(df).select(
        "ordernumber", "orderlinenumber", "orderdate", "customername",
        "quantityordered", "priceeach", "revenue")


RETAIL_LARGEST_LINE_SQL = """
SELECT ordernumber, orderlinenumber, orderdate, customername, quantityordered, priceeach,
       CAST(quantityordered AS DOUBLE) * priceeach AS revenue
FROM order_lines
WHERE quantityordered IS NOT NULL AND priceeach IS NOT NULL
ORDER BY revenue DESC, ordernumber, orderlinenumber LIMIT 1
"""


def retail_sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order day, integer quantity and exact two-place unit price of every line."""
    return sales.sales_view(_order_lines(spark, tables_dir))


RETAIL_SALES_VIEW_SQL = """
SELECT CAST(orderdate AS DATE) AS order_date, quantityordered AS quantity,
       CAST(priceeach AS DECIMAL(12,2)) AS price_each
FROM order_lines
"""


def retail_quantity_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared quantities and row count per product line."""
    df = _order_lines(spark, tables_dir, ["productline", "quantityordered"])
    return relational.sum_of_squares(df, "quantityordered", by=["productline"])


RETAIL_QUANTITY_SQUARES_SQL = """
SELECT productline,
       CAST(COALESCE(SUM(CAST(quantityordered AS BIGINT) * quantityordered), 0) AS BIGINT) AS sum_squares,
       COUNT(*) AS n_rows
FROM order_lines GROUP BY 1
"""


def order_line_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the first missing field among date, quantity and price (or null)."""
    return sales.order_line_problems(_order_lines(spark, tables_dir, _LINE_KEY))


RETAIL_LINES_QUARANTINE_SQL = """
SELECT ordernumber, orderlinenumber, orderdate, quantityordered, priceeach,
       CASE WHEN orderdate IS NULL THEN 'missing_date'
            WHEN quantityordered IS NULL THEN 'missing_quantity'
            WHEN priceeach IS NULL THEN 'missing_price' END AS problem
FROM order_lines
"""


def order_lines_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first order lines in (ordernumber, orderlinenumber) order."""
    cols = ["ordernumber", "orderlinenumber", "orderdate", "productcode",
            "quantityordered", "priceeach", "customername"]
    return relational.preview(_order_lines(spark, tables_dir, cols), n,
                              order_by=["ordernumber", "orderlinenumber"])


ORDER_LINES_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ordernumber, orderlinenumber) AS INTEGER) AS rank,
       ordernumber, orderlinenumber, orderdate, productcode, quantityordered, priceeach, customername
FROM order_lines QUALIFY rank <= 3
"""


def combined_best_days(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten best days over the export and the delivered feed together, all rows kept."""
    cols = ["orderdate", "quantityordered", "priceeach"]
    both = relational.combine_sources(
        _order_lines(spark, tables_dir, cols),
        read_table(spark, tables_dir, "order_feed", cols))
    return sales.best_selling_days(both, n)


COMBINED_BEST_DAYS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, order_date ASC NULLS LAST) AS INTEGER) AS rank,
       order_date, total_sales
FROM (SELECT CAST(orderdate AS DATE) AS order_date,
             SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS total_sales
      FROM (SELECT orderdate, quantityordered, priceeach FROM order_lines
            UNION ALL
            SELECT orderdate, quantityordered, priceeach FROM order_feed)
      GROUP BY 1)
QUALIFY rank <= 10
"""


def feed_daily_sales_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day over every delivered feed file, with the number of files per day."""
    df = read_table(spark, tables_dir, "order_feed",
                    ["feed_file", "orderdate", "quantityordered", "priceeach"])
    return sales.daily_sales(df, extra_aggs=(F.countDistinct("feed_file").alias("n_files"),))


FEED_DAILY_SALES_BATCH_SQL = """
SELECT CAST(orderdate AS DATE) AS order_date,
       SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS total_sales,
       COUNT(DISTINCT feed_file) AS n_files
FROM order_feed GROUP BY 1
"""


def retail_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write usable lines and quarantined lines (with their problem) as two tables.

    Returns both tables read back as one, so the result reflects what was
    stored. The tables go to a fresh folder under the session's shared folder.
    """
    flagged = order_line_problems(spark, tables_dir)
    base = new_work_path(spark, "order-lines-split")
    clean, quarantine = quality.write_split(flagged, f"{base}/clean", f"{base}/quarantine")
    return quality.read_split(spark, clean, quarantine)


def best_selling_days_from_export(spark: SparkSession, export_path: str, n: int = 10,
                                  show: bool = True) -> DataFrame:
    """The best-selling days straight from the semicolon-delimited export files.

    Loads the export (header row first, declared schema), exposes it as the
    view ``order_lines`` and ranks the days in Spark SQL; with ``show`` the
    ranking is printed to standard output as well.
    """
    export = read_order_export(spark, export_path)
    ranked = sql_over_views(spark, sales.RANKED_DAYS_SPARK_SQL.format(view="order_lines", n=int(n)),
                            order_lines=export)
    # n rows: kept, so that printing and reading them scan the export once
    ranked = spark.createDataFrame(ranked.collect(), ranked.schema)
    if show:
        ranked.show(n, truncate=False)
    return ranked


def retail_top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten customers with the highest revenue, names compared without case or surrounding spaces."""
    df = _order_lines(spark, tables_dir, ["customername", "quantityordered", "priceeach"])
    return sales.top_customers(df, n)


RETAIL_TOP_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, customer) AS INTEGER) AS rank,
       customer, n_lines, revenue
FROM (SELECT lower(trim(customername)) AS customer, COUNT(*) AS n_lines,
             SUM(CAST(quantityordered AS DOUBLE) * priceeach) AS revenue
      FROM order_lines GROUP BY 1)
QUALIFY rank <= 10
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that are ordered together, and how much more often than by chance."""
    return sales.products_bought_together(_order_lines(spark, tables_dir, ["ordernumber", "productcode"]))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT ordernumber, productcode FROM order_lines
               WHERE ordernumber IS NOT NULL AND productcode IS NOT NULL),
     sold AS (SELECT productcode, COUNT(*) AS n FROM items GROUP BY 1),
     total AS (SELECT CAST(COUNT(DISTINCT ordernumber) AS DOUBLE) AS n FROM order_lines),
     pairs AS (SELECT a.productcode AS product_a, b.productcode AS product_b, COUNT(*) AS n_orders
               FROM items a JOIN items b ON a.ordernumber = b.ordernumber AND a.productcode < b.productcode
               GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, n_orders / total.n AS support,
       n_orders * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.productcode = product_a JOIN sold b ON b.productcode = product_b, total
"""


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Customers in ``k`` segments by how recently, how often and for how much they order."""
    lines = _order_lines(spark, tables_dir, ["ordernumber", "customername", "orderdate", "quantityordered", "priceeach"])
    customers = new_work_path(spark, "customers")
    sales.customer_activity(lines).write.parquet(customers)
    return clustering.segment(spark.read.parquet(customers), ["recency_days", "n_orders", "revenue"], k, by="revenue")


CUSTOMER_ACTIVITY_SQL = """
WITH usable AS (SELECT lower(trim(customername)) AS customer, ordernumber, CAST(orderdate AS DATE) AS day,
                       CAST(quantityordered AS DOUBLE) * priceeach AS revenue
                FROM order_lines WHERE orderdate IS NOT NULL AND quantityordered IS NOT NULL AND priceeach IS NOT NULL)
SELECT customer, CAST((SELECT MAX(day) FROM usable) - MAX(day) AS INTEGER) AS recency_days,
       COUNT(DISTINCT ordernumber) AS n_orders, SUM(revenue) AS revenue
FROM usable GROUP BY customer
"""
