"""Valid sales of a stored star, laid out by customer.

Figures per customer and joins with customers need the lines of a customer in one place. To
shuffle the whole fact for each of these jobs costs more than the jobs themselves. So lines
are dealt into buckets by customer once, and each later load adds only its own.

A customer with a large share of all lines would fill a bucket alone. Those with more than one
in ``HOT_SHARE`` lines, of whom there are fewer than that, lie apart without buckets, so any number
of tasks can read them. Who they are and the number of buckets stay fixed until a full load
or a compaction writes the fact anew; then the layout starts anew too.

One job at a time may bring a layout up to date; any number may read it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import sales as S
from tillroll.operators import segments as G
from tillroll.plans import star_jobs as J
from tillroll.sources import sinks

LAYOUT = "sales_by_customer"
LINES_PER_BUCKET = 5_000_000
HOT_SHARE = 200
LINE = "invoice string, sale_date date, customer_id bigint, stock_code string, quantity int, unit_price double"
PART = "batches array<string>, buckets int, hot array<bigint>"


@dataclass
class SalesByCustomer:
    """Valid sales in two parts that share no customer: ``dealt`` into buckets by
    customer, and of ``hot`` customers, whose ids are ``hot_ids``."""

    dealt: DataFrame
    hot: DataFrame
    hot_ids: list[int]


def _is_hot(ids: list[int]) -> Column:
    return F.coalesce(F.col("customer_id").isin(ids), F.lit(False))


def _bucketed_table(spark: SparkSession, path: str, buckets: int) -> str:
    """The catalog name of the bucketed files at ``path``. Spark knows buckets only from its catalog."""
    name = f"{LAYOUT}_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LINE}, part string) USING parquet PARTITIONED BY (part) "
              f"CLUSTERED BY (customer_id) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def _add_part(spark: SparkSession, folder: str, lines: DataFrame, batches: list[str], earlier: list) -> None:
    """Add the lines of ``batches``. The row that makes them count is written last."""
    if earlier:
        buckets, hot = earlier[0]["buckets"], earlier[0]["hot"]
    else:
        total = lines.count()
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // LINES_PER_BUCKET)
        many = lines.groupBy("customer_id").count().where(F.col("count") > total / HOT_SHARE)
        hot = [r["customer_id"] for r in many.where("customer_id is not null").collect()]
    part = hashlib.sha1("\n".join(batches).encode()).hexdigest()[:16]
    name = _bucketed_table(spark, f"{folder}/dealt", buckets)
    # Dealt like the buckets, so that each task writes whole ones.
    dealt = lines.where(~_is_hot(hot)).repartition(buckets, "customer_id")
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (part = '{part}') SELECT * FROM {{dealt}}", dealt=dealt)
    sinks.write_batch(lines.where(_is_hot(hot)), f"{folder}/hot", part)
    sinks.write_batch(spark.createDataFrame([(batches, buckets, hot)], PART), f"{folder}/parts", part)


def sales_by_customer(spark: SparkSession, star_dir: str) -> SalesByCustomer:
    """The valid sales of all complete loads of a star by customer; adds what is not laid out yet."""
    fact_path = J.star_path(spark, star_dir, J.FACT)
    folder = f"{star_dir.rstrip('/')}/{LAYOUT}/{sinks.split_path(fact_path)[1]}"
    schemas = {text: spark.createDataFrame([], text).schema for text in (LINE, PART, J.SCHEMAS[J.FACT])}

    def stored_parts() -> list:
        return sinks.read_batches(spark, f"{folder}/parts", schemas[PART]).collect()

    parts = stored_parts()
    loaded = J.read_table_of_star(spark, J.star_path(spark, star_dir, J.LOADED), J.LOADED).where("not merged").collect()
    missing = {J.FULL_BATCH, *(r["batch_id"] for r in loaded)} - {b for p in parts for b in p["batches"]}
    if missing:
        fact = sinks.read_batches(spark, fact_path, schemas[J.SCHEMAS[J.FACT]])
        lines = S.valid_sales(fact.where(F.col(sinks.BATCH_COLUMN).isin(sorted(missing)))).select(schemas[LINE].names)
        _add_part(spark, folder, lines, sorted(missing), parts)
        parts = stored_parts()
    name = _bucketed_table(spark, f"{folder}/dealt", parts[0]["buckets"])
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    complete = [p[sinks.BATCH_COLUMN] for p in parts]
    hot = sinks.read_batches(spark, f"{folder}/hot", schemas[LINE]).where(F.col(sinks.BATCH_COLUMN).isin(complete))
    return SalesByCustomer(S.valid_sales(spark.table(name).where(F.col("part").isin(complete))), S.valid_sales(hot), parts[0]["hot"])


def customer_aggregates(spark: SparkSession, star_dir: str) -> DataFrame:
    """What RFM and profiles need of every customer. Only hot customers' lines are shuffled,
    after those of one invoice have been added up."""
    sales = sales_by_customer(spark, star_dir)
    return G.customer_aggregates(sales.dealt).unionByName(G.customer_aggregates(sales.hot))


def sales_with_country(spark: SparkSession, star_dir: str) -> DataFrame:
    """Valid sales with the customer's country. Customers are moved to the lines, never lines to them."""
    sales, customers = sales_by_customer(spark, star_dir), J.read_star(spark, star_dir).customers
    few = F.broadcast(customers.where(_is_hot(sales.hot_ids)))
    return S.sales_with_country(sales.dealt, customers).unionByName(S.sales_with_country(sales.hot, few))
