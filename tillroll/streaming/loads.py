"""Continuous loading of export files as they land in a folder.

Both streams read the landing folder with a fixed schema and keep their
progress in a checkpoint folder.

* The star load hands every micro-batch to the batch loader under the name
  ``epoch-<n>``. After a restart the checkpoint replays an unfinished epoch
  with the same files and the same name, and the loader skips an epoch
  whose fact partition exists, so nothing is lost or loaded twice.
* The monthly product table is a stateful aggregation without a watermark
  (a late line counts whatever its date). Each epoch writes the rows it
  changed into its own partition; the current table is the latest row per
  (stock_code, month). State is per product and month, bounded by the
  catalogue and the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.constants import RAW_COLUMNS
from tillroll.operators import star
from tillroll.plans.star_jobs import load_batch, read_star
from tillroll.sources import sinks
from tillroll.sources.tables import SOURCE_FILE, SOURCE_ROW

RAW_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw lines of newly landed Parquet files, oldest file first, with
    their source order. None takes all new files at once, in the order of their names."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(
        *RAW_COLUMNS,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def start_star_load(
    spark: SparkSession, landing_dir: str, star_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = 1, available_now: bool = True,
) -> StreamingQuery:
    """Start loading landed files into the star folder."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        load_batch(star.clean_lines(batch), star_dir, batch_id=f"epoch-{epoch_id:012d}")

    writer = (
        line_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_star_load(
    spark: SparkSession, landing_dir: str, star_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Load everything landed so far, then return the fact."""
    query = start_star_load(spark, landing_dir, star_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return read_star(spark, star_dir).fact.select(*star.FACT_COLUMNS)


def monthly_product_updates(lines: DataFrame) -> DataFrame:
    """Running units, amount and line count per product and month of
    complete lines with positive quantity and price."""
    counted = star.drop_incomplete(lines, RAW_COLUMNS).filter((F.col("quantity") > 0) & (F.col("price") > 0))
    return counted.groupBy(
        F.col("stockcode").alias("stock_code"), F.trunc(F.to_date("invoicedate"), "month").alias("month")
    ).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def start_monthly_product_sales(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = 1, available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the monthly product table up to date."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def write(updates: DataFrame, epoch_id: int) -> None:
        sinks.write_batch(updates, table_dir, f"epoch-{epoch_id:012d}")

    writer = (
        monthly_product_updates(line_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_monthly_product_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: the latest written row of every product and month."""
    rows = spark.read.parquet(table_dir)
    latest = rows.groupBy("stock_code", "month").agg(
        F.max_by(F.struct("units", "amount", "line_count"), F.col(sinks.BATCH_COLUMN)).alias("r")
    )
    return latest.select("stock_code", "month", "r.units", "r.amount", "r.line_count")


def stream_monthly_product_sales(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Consume everything landed so far, then return the current table."""
    query = start_monthly_product_sales(spark, landing_dir, table_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return read_monthly_product_sales(spark, table_dir)
