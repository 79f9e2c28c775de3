"""Merging the small files that frequent loads leave in a stored star.

Every load adds at least one file to each table. Compaction writes each table anew in files of
a useful size and switches readers to all of them at once. Rows, line ids included, stay
as they are, and later loads go on as before. Readers that started earlier finish on
the old files, which stay until the owner of the folder removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.sales import add_up_months
from tillroll.plans import star_jobs as J
from tillroll.sources import sinks

FILE_BYTES = 128 << 20
REPORTED = (J.DIM_CUSTOMER, J.DIM_DATE, J.DIM_PRODUCT, J.FACT)


def compact_star(spark: SparkSession, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact a stored star. One row per dimension and for the fact: ``table_name``,
    ``row_count``, ``files_before`` and ``files_after``.

    No load may run at the same time: its rows would go to the old files.
    """
    target = target.rstrip("/")
    paths = {name: J.star_path(spark, target, name) for name in J.SCHEMAS}
    before = {name: J.read_table_of_star(spark, path, name) for name, path in paths.items()}
    files = {name: sinks.data_files(spark, path) for name, path in paths.items()}
    after = dict(before)
    # What many batches say about one thing is said once.
    after[J.MONTHLY] = add_up_months(before[J.MONTHLY])
    after[J.LOAD_LOG] = before[J.LOAD_LOG].agg(F.min("first_id").alias("first_id"), F.max("next_id").alias("next_id"))
    after[J.LOADED] = before[J.LOADED].select("batch_id", F.lit(True).alias("merged"))
    # Without a shuffle: neighbouring files are read together, so lines keep their order.
    staged = J.stage_tables({
        name: rows.coalesce(1 + sum(size for _, size in files[name]) // file_bytes) for name, rows in after.items()}, target)
    sinks.switch_versions(spark, target, staged)
    rows = [(name, J.read_table_of_star(spark, staged[name], name).count(), len(files[name]),
             len(sinks.data_files(spark, staged[name]))) for name in REPORTED]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, files_before bigint, files_after bigint")
