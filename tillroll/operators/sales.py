"""Sales filters, monthly aggregates and top-k rankings.

Every aggregate here runs with map-side partial aggregation, and monthly
tables are aggregated before they meet a dimension, so joins see one row
per key and month rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start
from tillroll.functions.constants import NON_PRODUCT_CODES

VALID_SALES_COLUMNS = (
    "invoice", "sale_date", "customer_id", "stock_code", "quantity", "unit_price",
    "amount", "month",
)


def line_amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    return F.col(quantity) * F.col(price)


def valid_sales(fact: DataFrame) -> DataFrame:
    """Lines that count for analysis: positive quantity and positive price.

    Adds ``amount = quantity * unit_price`` and ``month`` (first day of the
    month). Non-product codes and repeated rows stay.
    """
    return fact.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0)).select(
        "invoice", "sale_date", "customer_id", "stock_code", "quantity", "unit_price",
        line_amount().alias("amount"),
        month_start("sale_date").alias("month"),
    )


def product_lines(fact: DataFrame, excluded: tuple[str, ...] = NON_PRODUCT_CODES) -> DataFrame:
    """Lines of real products: positive quantity, non-product codes removed.

    The match is exact and case-sensitive; the price is not checked.
    """
    return fact.filter(
        (F.col("quantity") > 0) & ~F.col("stock_code").isin(list(excluded))
    ).select("invoice", "sale_date", "customer_id", "stock_code", "quantity", "unit_price")


def sales_with_country(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid lines with the customer dimension's country (inner join).

    A line-grain join: AQE's skew handling splits the partition of a hot
    customer.
    """
    return valid.join(customers.select("customer_id", "country"), "customer_id").select(
        *VALID_SALES_COLUMNS, "country"
    )


def enrich(df: DataFrame, dim: DataFrame, key: str, column: str, default: Column) -> DataFrame:
    """Left-join one dimension attribute, with ``default`` for a missing key."""
    joined = df.join(dim.select(key, F.col(column).alias("_dim_value")), key, "left")
    return joined.withColumn(column, F.coalesce(F.col("_dim_value"), default)).drop("_dim_value")


def monthly_product_sales(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Units, amount and line count per product and month, with description."""
    monthly = valid.groupBy("stock_code", "month").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("line_count"),
    )
    out = enrich(monthly, products, "stock_code", "description", F.col("stock_code"))
    return out.select("stock_code", "month", "units", "amount", "line_count", "description")


def monthly_customer_spend(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend and line count per customer and month, with country."""
    monthly = valid.groupBy("customer_id", "month").agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("line_count"),
    )
    out = enrich(monthly, customers, "customer_id", "country", F.lit("Unknown"))
    return out.select("customer_id", "month", "amount", "line_count", "country")


def monthly_figures(valid: DataFrame) -> DataFrame:
    """Units, amount and lines per month of every product and every customer.

    ``target`` is ``product`` or ``customer``, ``series_key`` the stock code or the customer
    id in digits. Customers have no units. Each kind is added up on its own, so lines
    collapse to months before the shuffle; few lines share product, customer and month.
    """

    def figures(target: str, key: str, units: Column) -> DataFrame:
        rows = valid.groupBy(key, "month").agg(
            units.cast("bigint").alias("units"), F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("line_count"))
        return rows.select(F.lit(target).alias("target"), F.col(key).cast("string").alias("series_key"),
                           "month", "units", "amount", "line_count")

    return figures("product", "stock_code", F.sum("quantity")).unionByName(
        figures("customer", "customer_id", F.lit(None)))


def add_up_months(parts: DataFrame) -> DataFrame:
    """Monthly figures from partial ones."""
    return parts.groupBy("target", "series_key", "month").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("amount").alias("amount"),
        F.sum("line_count").cast("bigint").alias("line_count"))


def top_by(totals: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """The n keys with the largest value, ranked 1..n; ties by key ascending.

    ``limit`` after ``orderBy`` plans as a distributed top-k
    (TakeOrderedAndProject): each partition keeps n rows, so only n rows per
    partition reach the final task.
    """
    top = totals.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, value)


def top_products(valid: DataFrame, n: int = 30) -> DataFrame:
    """Products with most units sold."""
    totals = valid.groupBy("stock_code").agg(F.sum("quantity").cast("bigint").alias("units"))
    return top_by(totals, "stock_code", "units", n)


def top_customers(valid: DataFrame, n: int = 20) -> DataFrame:
    """Customers with the largest total spend."""
    totals = valid.groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    return top_by(totals, "customer_id", "amount", n)


def top_items(lines: DataFrame, n: int = 100) -> DataFrame:
    """Codes on most lines (not units, not invoices)."""
    totals = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("line_count"))
    return top_by(totals, "stock_code", "line_count", n)


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in a top-k key list.

    The list holds at most k rows (k is a parameter), so broadcasting it is
    safe and avoids shuffling ``df``.
    """
    return df.join(F.broadcast(keys.select(key)), key, "left_semi")


def match_returns(fact: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the
    same product.

    Purchases collapse to one row per customer, product and day (the greatest
    invoice). Returns then look back over them in date order, in one pass that
    holds a single row: no customer or product has to fit in memory.
    """
    keys = ["customer_id", "stock_code"]
    bought = valid_sales(fact).groupBy(*keys, "sale_date").agg(F.max("invoice").alias("invoice")).select(
        *keys, "sale_date", F.struct("invoice", "sale_date").alias("purchase"))
    returned = fact.filter((F.col("quantity") < 0) & F.col("invoice").startswith("C")).select(
        *keys, "sale_date", F.struct("invoice", "quantity", "unit_price").alias("back"))
    # Purchases come before returns of the same day.
    in_order = Window.partitionBy(*keys).orderBy("sale_date", F.col("back").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = bought.unionByName(returned, allowMissingColumns=True).withColumn(
        "purchase", F.last("purchase", ignorenulls=True).over(in_order))
    return matched.filter(F.col("back").isNotNull()).select(
        F.col("back.invoice").alias("return_invoice"), F.col("sale_date").alias("return_date"), *keys,
        (-F.col("back.quantity").cast("bigint")).alias("returned_units"), F.col("back.unit_price").alias("unit_price"),
        F.col("purchase.invoice").alias("purchase_invoice"), F.col("purchase.sale_date").alias("purchase_date"),
        F.datediff("sale_date", "purchase.sale_date").alias("days_to_return"))
