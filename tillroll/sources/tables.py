"""Readers for the stored tables.

Tables are Parquet folders or files named ``<base>/<name>.parquet``; a JDBC
source is also accepted for the star tables of a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import RAW_COLUMNS

# Source-order columns added to raw lines at the scan.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a stored Parquet table; filters and projections push down."""
    return spark.read.parquet(table_path(base, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a database table, split into ranges of ``partition_column``.

    Connection settings always come from the caller.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def read_jdbc_query(
    spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read the result of a projection or join evaluated by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def with_source_order(scan: DataFrame) -> DataFrame:
    """Add the file path and the row position inside the file.

    Must be applied directly to a Parquet scan. The pair orders rows as they
    are stored (files in path order), whatever the partitioning, so "first
    row wins" rules give the same answer on every run and after a task retry.
    """
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines (Parquet) with their source order."""
    return with_source_order(spark.read.parquet(path)).select(
        *RAW_COLUMNS, SOURCE_FILE, SOURCE_ROW
    )
