"""Sales-level jobs: valid lines, monthly tables and top-k pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales as S
from tillroll.operators import star
from tillroll.plans import customer_layout
from tillroll.plans import inputs as I
from tillroll.plans.sql_fragments import (
    COMPLETE_LINES,
    MONTHLY_UNITS,
    NON_PRODUCT_LIST,
    SALES_FACT,
    VALID_SALES,
)
from tillroll.sources.stage import materialize


def clean_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines with typed columns, complete rows only."""
    return I.clean_lines(spark, data_dir).select(*star.RAW_TYPES)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with positive quantity and price, with amount and month."""
    return I.valid(spark, data_dir)


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-product lines for basket analysis."""
    return S.product_lines(I.fact(spark, data_dir))


def sales_with_country(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Valid lines with the customer dimension's country. With ``star_dir``, from the stored
    star's sales by customer."""
    if star_dir:
        return customer_layout.sales_with_country(spark, star_dir)
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    return S.sales_with_country(valid, materialize(star.dim_customer(lines), "customers"))


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, amount and lines per product and month, with description."""
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    return S.monthly_product_sales(valid, star.dim_product(lines))


def monthly_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and lines per customer and month, with country."""
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    return S.monthly_customer_spend(valid, star.dim_customer(lines))


def top_products(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The fallback pool: products with most units."""
    return S.top_products(I.valid(spark, data_dir), n)


def top_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The fallback pool: customers with most spend."""
    return S.top_customers(I.valid(spark, data_dir), n)


def top_items(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The item universe of exploratory basket mining."""
    return S.top_items(S.product_lines(I.fact(spark, data_dir)), n)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines with the purchase that they most likely undo: what comes
    back, and how soon."""
    return S.match_returns(I.fact(spark, data_dir))


# ---------------------------------------------------------------- SQL statements of the jobs

RETURNS_WITH_PURCHASES_SQL = f"""
WITH back AS (SELECT * FROM ({SALES_FACT}) f WHERE quantity < 0 AND invoice LIKE 'C%'),
bought AS (
  SELECT customer_id, stock_code, sale_date, max(invoice) AS invoice FROM ({VALID_SALES}) v GROUP BY ALL
)
SELECT r.invoice AS return_invoice, r.sale_date AS return_date, r.customer_id, r.stock_code,
  -CAST(r.quantity AS BIGINT) AS returned_units, r.unit_price, b.invoice AS purchase_invoice,
  b.sale_date AS purchase_date, CAST(r.sale_date - b.sale_date AS INT) AS days_to_return
FROM back r ASOF LEFT JOIN bought b
  ON r.customer_id = b.customer_id AND r.stock_code = b.stock_code AND r.sale_date >= b.sale_date
"""

COMPLETE_RAW_LINES_SQL = COMPLETE_LINES

VALID_SALES_SQL = VALID_SALES

PRODUCT_LINES_SQL = f"""
SELECT invoice, sale_date, customer_id, stock_code, quantity, unit_price
FROM ({SALES_FACT}) fact
WHERE quantity > 0 AND stock_code NOT IN ({NON_PRODUCT_LIST})
"""

TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, stock_code) AS INT) AS rank, stock_code, units
FROM (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS units FROM ({VALID_SALES}) v GROUP BY stock_code)
QUALIFY rank <= 30
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, customer_id) AS INT) AS rank, customer_id, amount
FROM (SELECT customer_id, sum(amount) AS amount FROM ({VALID_SALES}) v GROUP BY customer_id)
QUALIFY rank <= 20
"""

TOP_ITEMS_BY_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, stock_code) AS INT) AS rank, stock_code, line_count
FROM (SELECT stock_code, CAST(count(*) AS BIGINT) AS line_count FROM ({PRODUCT_LINES_SQL}) p GROUP BY stock_code)
QUALIFY rank <= 100
"""

MONTHLY_UNITS_SQL = MONTHLY_UNITS
