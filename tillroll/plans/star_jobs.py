"""Loading the star schema: full refresh, incremental batches and checks.

Layout of a star folder: ``dim_date``, ``dim_customer``, ``dim_product`` and
``fact_sales``, each a Parquet table partitioned by ``load_batch``, plus
``load_log`` (one row per batch: the line-id range it used, so the next
batch starts above it without scanning the fact), ``monthly_figures`` (what each batch
adds to the months of every product and customer) and ``loaded_batches`` (the
batches that are complete). A full load writes new versions
of all tables, checks their keys and then switches to them in one step. An
incremental load adds one batch partition to each current version. Its row in
``loaded_batches`` comes last: a repeated run finds it and does nothing, and a
resumed run rewrites exactly its own partitions.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import star
from tillroll.operators.sales import add_up_months, monthly_figures, valid_sales
from tillroll.plans import inputs as I
from tillroll.plans.sql_fragments import SALES_FACT
from tillroll.session import new_work_dir
from tillroll.sources import sinks
from tillroll.sources.stage import materialize
from tillroll.sources.tables import read_raw_lines, table_path

DIM_DATE = "dim_date"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
FACT = "fact_sales"
LOAD_LOG = "load_log"
LOADED = "loaded_batches"
MONTHLY = "monthly_figures"
FULL_BATCH = "full"
# monotonically_increasing_id puts the partition index above bit 33.
ID_SLOT = 1 << 33


# What a star holds, also while it has no row.
SCHEMAS = {
    DIM_DATE: "sale_date date, year int, month int, day int",
    DIM_CUSTOMER: "customer_id bigint, country string",
    DIM_PRODUCT: "stock_code string, description string",
    FACT: "line_id bigint, invoice string, sale_date date, customer_id bigint, stock_code string, "
          "quantity int, unit_price double",
    LOAD_LOG: "first_id bigint, next_id bigint",
    MONTHLY: "target string, series_key string, month date, units bigint, amount double, line_count bigint",
    LOADED: "batch_id string, merged boolean",
}


def star_path(spark: SparkSession, target: str, name: str) -> str:
    """The current version of one star table. A new star gets empty tables."""
    target = target.rstrip("/")
    current = sinks.published(spark, target)
    if not current:
        empty = {t: spark.createDataFrame([], schema) for t, schema in SCHEMAS.items()}
        _switch(spark, target, stage_tables(empty, target))
        current = sinks.published(spark, target)
    return current[name]


def stage_tables(tables: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write new versions of star tables, which no reader sees yet."""
    return {name: sinks.stage_version(df.withColumn(sinks.BATCH_COLUMN, F.lit(FULL_BATCH)), f"{target}/{name}",
                                      [sinks.BATCH_COLUMN]) for name, df in tables.items()}


def _switch(spark: SparkSession, target: str, staged: dict[str, str]) -> None:
    sinks.switch_versions(spark, target, staged)


def read_table_of_star(spark: SparkSession, path: str, name: str, exclude_batch: str | None = None) -> DataFrame:
    """One table of a star, from the version at ``path`` (optionally without one batch)."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return sinks.read_batches(spark, path, schema, exclude_batch).drop(sinks.BATCH_COLUMN)


def read_star(spark: SparkSession, target: str, paths: dict[str, str] | None = None) -> I.Star:
    """The four tables of a star folder, or of versions at ``paths``."""
    paths = paths or {name: star_path(spark, target, name) for name in SCHEMAS}
    figures = add_up_months(read_table_of_star(spark, paths[MONTHLY], MONTHLY)) if MONTHLY in paths else None
    return I.Star(*(read_table_of_star(spark, paths[name], name) for name in (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT)), figures)


def loaded_batches(spark: SparkSession, target: str) -> list[str]:
    """Names of all batches that a star holds. Two stars of equal sales history have equal names."""
    rows = read_table_of_star(spark, star_path(spark, target, LOADED), LOADED).select("batch_id").distinct().collect()
    return sorted(r["batch_id"] for r in rows)


def fact_of_batches(spark: SparkSession, target: str, batches: set[str]) -> tuple[DataFrame, DataFrame] | None:
    """The fact lines of ``batches`` and all others; None if a compaction has merged them."""
    merged = read_table_of_star(spark, star_path(spark, target, LOADED), LOADED).filter("merged").filter(F.col("batch_id").isin(sorted(batches)))
    if not merged.isEmpty():
        return None
    schema = spark.createDataFrame([], SCHEMAS[FACT]).schema
    lines = sinks.read_batches(spark, star_path(spark, target, FACT), schema)
    inside = F.col(sinks.BATCH_COLUMN).isin(sorted(batches))
    return lines.filter(inside), lines.filter(~inside)


def valid_sales_of(spark: SparkSession, target: str) -> DataFrame:
    """Valid sales of a stored star."""
    return valid_sales(read_star(spark, target).fact)


def monthly_of(spark: SparkSession, target: str, without_batch: str | None = None) -> DataFrame:
    """Monthly figures of a stored star (optionally as they were without one batch), from
    what each batch added. No line is read."""
    return add_up_months(read_table_of_star(spark, star_path(spark, target, MONTHLY), MONTHLY, without_batch))


def check_keys(s: I.Star) -> DataFrame:
    return star.check_star_keys(s.dates, s.customers, s.products, s.fact)


def assert_keys(s: I.Star) -> None:
    """Fail when any key check counts a violation."""
    bad = [r for r in check_keys(s).collect() if r["violations"]]
    if bad:
        raise ValueError("star key violations: " + ", ".join(f"{r['check_name']}={r['violations']}" for r in bad))


def load_star(lines: DataFrame, target: str) -> I.Star:
    """Full refresh from clean lines. A star that fails its key checks is never
    switched to, and the stored one stays."""
    spark = lines.sparkSession
    target = target.rstrip("/")
    # The dimensions come from one expanded pass, staged (it is
    # dimension-sized); the fact is a second, narrow pass.
    dates, customers, products = star.split_dimensions(materialize(star.dimensions(lines)))
    staged = stage_tables({DIM_DATE: dates, DIM_CUSTOMER: customers, DIM_PRODUCT: products, FACT: star.fact_sales(lines),
                     LOAD_LOG: _log_row(spark, 0, lines),
                     LOADED: spark.createDataFrame([(f"{FULL_BATCH}-{uuid.uuid4().hex[:12]}", False)], SCHEMAS[LOADED])}, target)
    written = read_star(spark, target, staged)
    staged |= stage_tables({MONTHLY: monthly_figures(valid_sales(written.fact))}, target)
    assert_keys(written)
    _switch(spark, target, staged)
    return written


def _log_row(spark: SparkSession, first_id: int, lines: DataFrame) -> DataFrame:
    """The id range a batch uses: ids are below first_id + partitions * 2^33."""
    partitions = max(1, lines.rdd.getNumPartitions())
    return spark.createDataFrame([(first_id, first_id + partitions * ID_SLOT)], "first_id bigint, next_id bigint")


def next_line_id(spark: SparkSession, target: str, exclude_batch: str | None = None) -> int:
    """The first id a new batch may use: above every stored batch's range."""
    log = read_table_of_star(spark, star_path(spark, target, LOAD_LOG), LOAD_LOG, exclude_batch)
    return int(log.agg(F.max("next_id")).first()[0] or 0)


def batch_id_of(lines: DataFrame) -> str:
    """A name for a batch: a digest of the path, size and modification time of
    its files. A new file under a used path is a new batch."""
    spark = lines.sparkSession
    found = []
    for path in sorted(lines.inputFiles()):
        file = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(path))
        status = file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file)
        found.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(found).encode()).hexdigest()[:16]


def load_batch(lines: DataFrame, target: str, batch_id: str | None = None) -> I.Star:
    """Add one batch of clean lines to a stored star.

    Dimensions get only unseen keys (first line in source order wins);
    every batch line is appended to the fact with new line ids above the
    stored ones, once its keys are checked. Safe to repeat or resume. A batch without lines adds nothing.
    """
    spark = lines.sparkSession
    batch_id = batch_id or batch_id_of(lines)
    paths = {name: star_path(spark, target, name) for name in SCHEMAS}
    if batch_id in loaded_batches(spark, target):
        return read_star(spark, target, paths)
    dates, customers, products = star.split_dimensions(materialize(star.dimensions(lines), "batch-dims"))
    sinks.insert_if_absent(dates, paths[DIM_DATE], ["sale_date"], batch_id)
    sinks.insert_if_absent(customers, paths[DIM_CUSTOMER], ["customer_id"], batch_id)
    sinks.insert_if_absent(products, paths[DIM_PRODUCT], ["stock_code"], batch_id)
    first_id = next_line_id(spark, target, exclude_batch=batch_id)
    sinks.write_batch(_log_row(spark, first_id, lines), paths[LOAD_LOG], batch_id)
    fact = materialize(star.fact_sales(lines, first_id=first_id), "batch-lines")
    assert_keys(I.Star(*(read_table_of_star(spark, paths[name], name) for name in (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT)), fact))
    sinks.write_batch(monthly_figures(valid_sales(fact)), paths[MONTHLY], batch_id)
    sinks.write_batch(fact, paths[FACT], batch_id)
    sinks.write_batch(spark.createDataFrame([(batch_id, False)], SCHEMAS[LOADED]), paths[LOADED], batch_id)
    return read_star(spark, target, paths)


def ensure_star(spark: SparkSession, data_dir: str, target: str) -> None:
    """Load the full export into a star folder that holds no star yet."""
    if not sinks.published(spark, target.rstrip("/")):
        load_star(I.clean_lines(spark, data_dir), target)


# ---------------------------------------------------------------- jobs


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates that occur on clean lines."""
    return star.dim_date(I.clean_lines(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer, first country in source order."""
    return star.dim_customer(I.clean_lines(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock code, first description in source order."""
    return star.dim_product(I.clean_lines(spark, data_dir))


def load_star_schema(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full load of the raw export into a star folder; returns the fact."""
    target = target or new_work_dir(spark, "star")
    return load_star(I.clean_lines(spark, data_dir), target).fact.select(*star.FACT_COLUMNS)


def check_star_keys(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Key checks of a freshly loaded star."""
    target = target or new_work_dir(spark, "star")
    return check_keys(load_star(I.clean_lines(spark, data_dir), target))


def incremental_star_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full load of the export, then the later batch; returns the fact."""
    target = target or new_work_dir(spark, "star")
    load_star(I.clean_lines(spark, data_dir), target)
    batch = I.clean_lines(spark, data_dir, I.LATE_LINES)
    return load_batch(batch, target).fact.select(*star.FACT_COLUMNS)


def update_monthly_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the later export into the stored star, and report every month of a product
    or customer that it changed, with the figures before and after.

    Each batch is stored with what it adds, so months without new lines are
    neither read nor written, and a repeated run reports the same.
    """
    target = target or new_work_dir(spark, "star")
    ensure_star(spark, data_dir, target)
    lines = I.clean_lines(spark, data_dir, I.LATE_LINES)
    load_batch(lines, target)
    keys, figures = ["target", "series_key", "month"], ["units", "amount", "line_count"]
    batch = batch_id_of(lines)
    before = monthly_of(spark, target, batch).select(*keys, *(F.col(c).alias(f"old_{c}") for c in figures))
    added = sinks.read_batches(spark, star_path(spark, target, MONTHLY), spark.createDataFrame([], SCHEMAS[MONTHLY]).schema)
    rows = added.filter(F.col(sinks.BATCH_COLUMN) == batch).join(before, keys, "left")
    old = {c: F.coalesce(f"old_{c}", F.when(F.col(c).isNotNull(), 0)) for c in figures}
    return rows.select(
        *keys, old["units"].alias("old_units"), (old["units"] + F.col("units")).alias("new_units"),
        old["amount"].alias("old_amount"), (old["amount"] + F.col("amount")).alias("new_amount"),
        old["line_count"].alias("old_lines"), (old["line_count"] + F.col("line_count")).alias("new_lines"))


def _merge_dimension(spark: SparkSession, data_dir: str, name: str, build, keys: list[str], target: str | None) -> DataFrame:
    target = target or f"{new_work_dir(spark, 'dimension')}/{name}"
    stored = build(I.clean_lines(spark, data_dir))
    sinks.replace_table(stored.withColumn(sinks.BATCH_COLUMN, F.lit(FULL_BATCH)), target, [sinks.BATCH_COLUMN])
    batch_lines = I.clean_lines(spark, data_dir, I.LATE_LINES)
    return sinks.insert_if_absent(build(batch_lines), sinks.current_path(spark, target), keys, batch_id_of(batch_lines))


def merge_customer_dimension(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored customer dimension plus customers first seen in the later batch."""
    return _merge_dimension(spark, data_dir, DIM_CUSTOMER, star.dim_customer, ["customer_id"], target).select("customer_id", "country")


def merge_product_dimension(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored product dimension plus codes first seen in the later batch."""
    return _merge_dimension(spark, data_dir, DIM_PRODUCT, star.dim_product, ["stock_code"], target).select("stock_code", "description")


def audit_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and amounts per month that loading both exports leaves out or
    counts more than once."""
    raw = [read_raw_lines(spark, table_path(data_dir, name)).select(*star.RAW_TYPES) for name in (I.RAW_LINES, I.LATE_LINES)]
    return star.audit_load(star.cast_sales(raw[0]).unionByName(star.cast_sales(raw[1])))


# ---------------------------------------------------------------- SQL statements of the jobs

LOAD_AUDIT_SQL = """
WITH lines AS (
  SELECT *, CAST(date_trunc('month', invoicedate) AS DATE) AS month, coalesce(quantity * price, 0.0) AS amount,
    invoice IS NOT NULL AND stockcode IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
    AND invoicedate IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL AS loaded
  FROM (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM late_invoice_lines) u
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY invoice, stockcode, description, quantity, invoicedate, price,
    customer_id, country) AS nth
  FROM lines
)
SELECT month, CAST(count(*) AS BIGINT) AS raw_lines, CAST(count(*) FILTER (loaded) AS BIGINT) AS loaded_lines,
  CAST(count(*) FILTER (NOT loaded) AS BIGINT) AS rejected_lines,
  CAST(count(*) FILTER (customer_id IS NULL) AS BIGINT) AS no_customer,
  CAST(count(*) FILTER (description IS NULL) AS BIGINT) AS no_description,
  coalesce(sum(amount) FILTER (NOT loaded), 0.0) AS rejected_amount,
  CAST(count(*) FILTER (loaded AND nth > 1) AS BIGINT) AS repeated_lines,
  coalesce(sum(amount) FILTER (loaded AND nth > 1), 0.0) AS repeated_amount
FROM numbered GROUP BY month
"""

CALENDAR_DATES_SQL = f"""
SELECT DISTINCT sale_date, CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
       CAST(day(sale_date) AS INT) AS day
FROM ({SALES_FACT}) fact
"""

STAR_KEY_CHECKS_SQL = f"""
WITH fact AS (SELECT row_number() OVER () AS line_id, * FROM ({SALES_FACT}) f),
dd AS (SELECT DISTINCT sale_date FROM fact),
dc AS (SELECT DISTINCT customer_id FROM fact),
dp AS (SELECT DISTINCT stock_code FROM fact)
SELECT 'dim_date.sale_date' AS check_name, CAST(count(*) - count(DISTINCT sale_date) AS BIGINT) AS violations FROM dd
UNION ALL SELECT 'dim_customer.customer_id', CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) FROM dc
UNION ALL SELECT 'dim_product.stock_code', CAST(count(*) - count(DISTINCT stock_code) AS BIGINT) FROM dp
UNION ALL SELECT 'fact_sales.line_id', CAST(count(*) - count(DISTINCT line_id) AS BIGINT) FROM fact
UNION ALL SELECT 'fact_sales.sale_date', CAST(count(*) AS BIGINT) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dd WHERE dd.sale_date = f.sale_date)
UNION ALL SELECT 'fact_sales.customer_id', CAST(count(*) AS BIGINT) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dc WHERE dc.customer_id = f.customer_id)
UNION ALL SELECT 'fact_sales.stock_code', CAST(count(*) AS BIGINT) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dp WHERE dp.stock_code = f.stock_code)
"""
