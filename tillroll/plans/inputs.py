"""The inputs every job starts from, built lazily from a data folder.

A data folder holds one Parquet table per name (``invoice_lines.parquet``,
``forecast_models.parquet`` ...). Nothing here runs a job; each function
returns a DataFrame plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales as S
from tillroll.operators import star
from tillroll.sources.tables import read_raw_lines, read_table, table_path

RAW_LINES = "invoice_lines"
LATE_LINES = "late_invoice_lines"


def clean_lines(spark: SparkSession, data_dir: str, table: str = RAW_LINES) -> DataFrame:
    """Complete typed raw lines with their source order."""
    return star.clean_lines(read_raw_lines(spark, table_path(data_dir, table)))


@dataclass
class Star:
    """A star schema held as DataFrames. ``figures`` are the stored monthly figures, if any."""

    dates: DataFrame
    customers: DataFrame
    products: DataFrame
    fact: DataFrame
    figures: DataFrame | None = None


def star_from_lines(lines: DataFrame) -> Star:
    """Build the four star tables from clean lines (lazy, nothing written)."""
    return Star(
        dates=star.dim_date(lines),
        customers=star.dim_customer(lines),
        products=star.dim_product(lines),
        fact=star.fact_sales(lines),
    )


def star_of(spark: SparkSession, data_dir: str, table: str = RAW_LINES) -> Star:
    return star_from_lines(clean_lines(spark, data_dir, table))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_sales(clean_lines(spark, data_dir), with_line_id=False)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.valid_sales(fact(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customer(clean_lines(spark, data_dir))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(clean_lines(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
