"""Raw export lines to a star schema: date, customer and product dimensions
plus the sales fact.

The fact is a narrow projection of the scan (no shuffle). Each dimension is
one aggregation by its key with map-side partial aggregation, so a hot key
(one wholesale customer with a tenth of all lines) collapses before the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.constants import RAW_COLUMNS
from tillroll.sources.tables import SOURCE_FILE, SOURCE_ROW

FACT_COLUMNS = (
    "line_id", "invoice", "sale_date", "customer_id", "stock_code", "quantity",
    "unit_price",
)

RAW_TYPES = {
    "invoice": "string",
    "stockcode": "string",
    "description": "string",
    "quantity": "int",
    "invoicedate": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Header clean-up: strip, lower-case, blanks to underscores."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def drop_incomplete(df: DataFrame, subset: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows with a null in any column of ``subset`` (default: the raw
    columns). NaN counts as missing. The null tests reach the Parquet scan."""
    return df.filter(is_complete(df, subset))


def is_complete(df: DataFrame, subset: list[str] | tuple[str, ...] | None = None) -> Column:
    """True for rows that ``drop_incomplete`` keeps."""
    tests = [F.col(c).isNotNull() for c in subset or RAW_COLUMNS]
    tests += [~F.isnan(c) for c, kind in df.dtypes if c in (subset or RAW_COLUMNS) and kind in ("double", "float")]
    return reduce(lambda a, b: a & b, tests)


def cast_sales(df: DataFrame) -> DataFrame:
    """Give the eight raw columns their types.

    Text input is accepted: ids written as ``13085.0`` become integers by
    way of a double; a value that cannot be read raises (ANSI casts).
    """
    out = []
    for name in df.columns:
        kind = RAW_TYPES.get(name)
        col = F.col(name)
        if kind is None or df.schema[name].dataType.simpleString() == kind:
            out.append(col)
        elif kind in ("int", "bigint") and df.schema[name].dataType.simpleString() == "string":
            out.append(col.cast("double").cast(kind).alias(name))
        else:
            out.append(col.cast(kind).alias(name))
    return df.select(*out)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Complete, typed raw lines. Source-order columns, if present, are kept."""
    return drop_incomplete(cast_sales(raw), RAW_COLUMNS)


def fact_sales(lines: DataFrame, with_line_id: bool = True, first_id: int | None = None) -> DataFrame:
    """The sales fact: one row per clean line, duplicates and returns kept.

    ``line_id`` is assigned on the scan partitions, before any shuffle, so a
    recomputed partition gets the same ids. ``first_id`` shifts the ids, for
    appending to a fact that already holds ids below it.
    """
    cols = [
        F.col("invoice"),
        F.to_date("invoicedate").alias("sale_date"),
        F.col("customer_id"),
        F.col("stockcode").alias("stock_code"),
        F.col("quantity"),
        F.col("price").alias("unit_price"),
    ]
    if with_line_id:
        line_id = F.monotonically_increasing_id()
        if first_id:
            line_id = line_id + F.lit(first_id)
        cols = [line_id.alias("line_id")] + cols
    return lines.select(*cols)


def _first_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The first ``value`` in source order per key.

    Lines first collapse to one row per key, value and file, with the smallest
    row number. That is a hash aggregation; picking a text by its order
    directly would sort all lines.
    """
    firsts = rows.groupBy(*keys, value, SOURCE_FILE).agg(F.min(SOURCE_ROW).alias(SOURCE_ROW))
    return firsts.groupBy(*keys).agg(F.min_by(value, F.struct(SOURCE_FILE, SOURCE_ROW)).alias(value))


def dim_date(lines: DataFrame) -> DataFrame:
    """Each calendar date that occurs on a line, with year, month and day."""
    dates = lines.select(F.to_date("invoicedate").alias("sale_date")).distinct()
    return dates.select(
        "sale_date",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"),
    )


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per customer; the country of its first line in source order."""
    return _first_values(lines, ["customer_id"], "country")


def dim_product(lines: DataFrame) -> DataFrame:
    """One row per stock code (exact, case-sensitive); the first description."""
    return _first_values(lines.withColumnRenamed("stockcode", "stock_code"), ["stock_code"], "description")


def dimensions(lines: DataFrame) -> DataFrame:
    """The three dimensions from one pass over the lines.

    Each line is expanded into three narrow rows (kind, key, value): the
    customer with its country, the product with its description, the date.
    One aggregation of those rows replaces three scans of the lines, and
    each row carries only the value its dimension needs. The result is
    dimension-sized; split it with ``split_dimensions``.
    """
    parts = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("customer_id").cast("string").alias("key"), F.col("country").alias("value")),
        F.struct(F.lit(1).alias("kind"), F.col("stockcode").alias("key"), F.col("description").alias("value")),
        F.struct(F.lit(2).alias("kind"), F.to_date("invoicedate").cast("string").alias("key"), F.lit(None).cast("string").alias("value")),
    )
    rows = lines.select(SOURCE_FILE, SOURCE_ROW, F.explode(parts).alias("e")).select(
        "e.kind", "e.key", "e.value", SOURCE_FILE, SOURCE_ROW
    )
    return _first_values(rows, ["kind", "key"], "value")


def split_dimensions(agg: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dates, customers and products from the expanded aggregate."""
    customers = agg.filter(F.col("kind") == 0).select(
        F.col("key").cast("bigint").alias("customer_id"), F.col("value").alias("country")
    )
    products = agg.filter(F.col("kind") == 1).select(
        F.col("key").alias("stock_code"), F.col("value").alias("description")
    )
    dates = agg.filter(F.col("kind") == 2).select(F.col("key").cast("date").alias("sale_date")).select(
        "sale_date", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"),
    )
    return dates, customers, products


def unproven_lines(stored: DataFrame) -> DataFrame:
    """Line ids of a stored fact that may repeat.

    Loads number lines in the order in which they are written. So a file holds runs of lines
    whose id and row position differ by one constant. Ids in a run are distinct, and runs
    whose id ranges do not meet share none. Lines of all other runs are returned.
    """
    file, shift = F.col("_metadata.file_path").alias("file"), (F.col("line_id") - F.col("_metadata.row_index")).alias("shift")
    lines = stored.select("line_id", file, shift)
    runs = lines.groupBy("file", "shift").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
    # Few rows from here on. Runs that meet, also by way of others, form a group.
    in_order = Window.orderBy("low", "high", "file", "shift")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    groups = runs.select("*", F.when(F.col("low") > reached, 1).otherwise(0).alias("apart")).select(
        "file", "shift", F.sum("apart").over(in_order).alias("part"))
    together = F.count("file").over(Window.partitionBy("part")) > 1
    unproven = groups.select("file", F.col("shift").alias("of"), (together | F.col("shift").isNull()).alias("unproven")).filter("unproven")
    return lines.join(unproven.drop("unproven").withColumnRenamed("file", "in_file"),
                      (F.col("file") == F.col("in_file")) & F.col("shift").eqNullSafe(F.col("of")), "left_semi")


def repeated_line_ids(stored: DataFrame) -> DataFrame:
    """One row ``violations``: lines of a fact minus distinct line ids. Of a plain Parquet
    scan only ids that may repeat are compared; other sources have no row positions to go by."""
    try:
        lines = unproven_lines(stored)
    except AnalysisException:
        lines = stored
    return lines.agg((F.count(F.lit(1)) - F.countDistinct("line_id")).cast("bigint").alias("violations"))


def check_star_keys(
    dates: DataFrame, customers: DataFrame, products: DataFrame, fact: DataFrame
) -> DataFrame:
    """Violation counts of the four primary keys and three foreign keys.

    A primary-key count is rows minus distinct non-null keys; a foreign-key
    count is fact rows whose key has no dimension row. All zero for a sound star.
    """

    def pk(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.agg(
            (F.count(F.lit(1)) - F.countDistinct(key)).cast("bigint").alias("violations")
        ).select(F.lit(name).alias("check_name"), "violations")

    def fk(dim: DataFrame, key: str, name: str) -> DataFrame:
        # One row per key before the join, so a hot key costs no more than others.
        used = fact.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
        orphans = used.join(dim.select(key), key, "left_anti")
        return orphans.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    parts = [
        pk(dates, "sale_date", "dim_date.sale_date"),
        pk(customers, "customer_id", "dim_customer.customer_id"),
        pk(products, "stock_code", "dim_product.stock_code"),
        repeated_line_ids(fact).select(F.lit("fact_sales.line_id").alias("check_name"), "violations"),
        fk(dates, "sale_date", "fact_sales.sale_date"),
        fk(customers, "customer_id", "fact_sales.customer_id"),
        fk(products, "stock_code", "fact_sales.stock_code"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def audit_load(raw: DataFrame) -> DataFrame:
    """Per month of typed raw lines: lines that a load keeps and leaves out, with
    their amounts, and exact repeats among the kept ones.

    Kept lines are told apart by 128 bits of hashes over all columns, so no text is
    shuffled; the others add up by month at once. Lines without a date form the month
    null; a missing quantity or price makes the amount 0.
    """
    loaded, n = is_complete(raw), F.col("n")
    is_loaded = F.col("hash").isNotNull()
    lines = raw.groupBy(
        F.trunc("invoicedate", "month").alias("month"), F.when(loaded, F.xxhash64(*RAW_TYPES)).alias("hash"),
        F.when(loaded, F.xxhash64(F.lit(1), *RAW_TYPES)).alias("other_hash"),
    ).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(F.col("description").isNull()).alias("no_description"),
        F.sum(F.coalesce(F.col("quantity") * F.col("price"), F.lit(0.0))).alias("amount"))

    def total(test: Column, value: Column) -> Column:
        return F.sum(F.when(test, value).otherwise(F.lit(0).cast("bigint")))

    return lines.groupBy("month").agg(
        F.sum("n").alias("raw_lines"), total(is_loaded, n).alias("loaded_lines"), total(~is_loaded, n).alias("rejected_lines"),
        F.sum("no_customer").alias("no_customer"), F.sum("no_description").alias("no_description"),
        total(~is_loaded, F.col("amount")).alias("rejected_amount"), total(is_loaded, n - 1).alias("repeated_lines"),
        total(is_loaded, F.col("amount") * (n - 1) / n).alias("repeated_amount"))
