"""Intermediate tables in the shared folder.

A result used more than once (itemsets, customer aggregates, forecasts
before they are published) is written once as Parquet under the folder named
by ``spark.checkpoint.dir`` and read back. That cuts the lineage (a lost
executor does not recompute it), computes the plan exactly once (a reliable
RDD checkpoint of an uncached plan computes it twice) and gives the optimizer
file statistics for later joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder; return the read-back."""
    from tillroll.session import new_work_dir

    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
