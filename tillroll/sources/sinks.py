"""Writers for result tables.

A results folder holds one folder per table, and in it one per version. Which
versions count is stated in one small file, ``_published/<number>``; the highest number
holds. A replacement is written in full as a new version, and then one new file
switches readers over, for any number of tables at once. A run that stops earlier
leaves every stored table as it was. Old versions stay for rollback; whoever
owns the folder removes them.

Appends that must survive a restart write one partition per batch with dynamic
partition overwrite, so a rerun rewrites its own batch and nothing else.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "load_batch"
PUBLISHED = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size of every Parquet file of a stored table."""
    fs, folder = _fs(spark, path)
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        file = files.next()
        if file.getPath().getName().endswith(".parquet"):
            found.append((file.getPath().toString(), file.getLen()))
    return found


def split_path(target: str) -> tuple[str, str]:
    """The results folder and the table name of ``target``."""
    base, _, name = target.rstrip("/").rpartition("/")
    return base, name


def _switches(spark: SparkSession, base: str) -> list[int]:
    fs, folder = _fs(spark, f"{base}/{PUBLISHED}")
    if not fs.exists(folder):
        return []
    return sorted(int(n) for n in (x.getPath().getName() for x in fs.listStatus(folder)) if n.isdigit())


def published(spark: SparkSession, base: str) -> dict[str, str]:
    """The version folder of every table in a results folder."""
    switches = _switches(spark, base)
    if not switches:
        return {}
    fs, file = _fs(spark, f"{base}/{PUBLISHED}/{switches[-1]:012d}")
    stream = fs.open(file)
    try:
        versions = json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()
    return {name: f"{base}/{name}/{version}" for name, version in versions.items()}


def current_path(spark: SparkSession, target: str) -> str | None:
    """The version folder that ``target`` stands for; None if never written."""
    base, name = split_path(target)
    return published(spark, base).get(name)


def stage_version(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of ``target``, which no reader sees yet."""
    base, name = split_path(target)
    path = f"{base}/{name}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def switch_versions(spark: SparkSession, base: str, staged: dict[str, str]) -> None:
    """Make staged versions (table name to path) the current ones, in one step."""
    versions = {name: split_path(path)[1] for name, path in (published(spark, base) | staged).items()}
    number = max(_switches(spark, base), default=0) + 1
    fs, draft = _fs(spark, f"{base}/{PUBLISHED}/draft-{uuid.uuid4().hex[:12]}")
    _, final = _fs(spark, f"{base}/{PUBLISHED}/{number:012d}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(versions).encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise OSError(f"another run has published to {base} meanwhile")


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The current contents of a replaced table; None if never written."""
    path = current_path(spark, target)
    return None if path is None else spark.read.parquet(path)


def replace_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a whole table in one step and return the new contents.

    ``df`` may read the table itself.
    """
    base, name = split_path(target)
    path = stage_version(df, target, partition_by)
    switch_versions(df.sparkSession, base, {name: path})
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_from(
    new_rows: DataFrame, stored: DataFrame | None, date_col: str, cutoff, keys: list[str] | None = None
) -> DataFrame:
    """``new_rows`` and the stored rows dated before ``cutoff`` or without a date.

    With ``keys``, a stored row gives way to a new one of the same keys and date,
    so a rerun over its own result changes nothing.
    """
    if stored is None:
        return new_rows
    cols = new_rows.columns
    kept = stored.filter(F.col(date_col).isNull() | (F.col(date_col) < F.lit(cutoff)))
    if keys:
        kept = kept.join(new_rows.select(*keys, date_col).distinct(), [*keys, date_col], "left_anti")
    return kept.select(*cols).unionByName(new_rows)


def replace_from(
    new_rows: DataFrame, target: str, date_col: str, cutoff, stored: DataFrame | None = None,
    keys: list[str] | None = None,
) -> DataFrame:
    """Drop stored rows dated on or after ``cutoff`` and append ``new_rows``; see
    ``merge_from``. ``stored`` is what a first run finds instead of the target."""
    now = read_current(new_rows.sparkSession, target)
    return replace_table(merge_from(new_rows, stored if now is None else now, date_col, cutoff, keys), target)


def merge_day(rows: DataFrame, stored: DataFrame | None, date_col: str, day) -> DataFrame:
    """One day's rows and the stored rows of every other day."""
    own = rows.filter(F.col(date_col) == F.lit(day))
    if stored is None:
        return own
    kept = stored.filter(F.col(date_col).isNull() | (F.col(date_col) != F.lit(day)))
    return kept.select(*rows.columns).unionByName(own)


def replace_day(rows: DataFrame, target: str, date_col: str, day, stored: DataFrame | None = None) -> DataFrame:
    """Replace one day's snapshot and keep every other day as stored."""
    now = read_current(rows.sparkSession, target)
    return replace_table(merge_day(rows, stored if now is None else now, date_col, day), target)


def write_batch(df: DataFrame, target: str, batch_id: str) -> None:
    """Write one batch as its own partition; rerunning the batch replaces
    exactly that partition (dynamic partition overwrite)."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(target)
    )


def read_batches(spark: SparkSession, target: str, schema: T.StructType, exclude_batch: str | None = None) -> DataFrame:
    """All batches of a batch-partitioned table (optionally but one). The
    schema is given, since a table may hold no row yet."""
    columns = [f for f in schema.fields if f.name != BATCH_COLUMN]
    full = T.StructType([*columns, T.StructField(BATCH_COLUMN, T.StringType())])
    if not path_exists(spark, target):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(target)
    return df if exclude_batch is None else df.filter(F.col(BATCH_COLUMN) != F.lit(exclude_batch))


def insert_if_absent(
    batch: DataFrame, target: str, keys: list[str], batch_id: str
) -> DataFrame:
    """Insert only keys the stored table lacks; stored rows never change.

    ``batch`` must already hold one row per key. Keys written by earlier
    runs of the same batch are ignored, so a rerun writes the same rows.
    """
    spark = batch.sparkSession
    stored = read_batches(spark, target, batch.schema, exclude_batch=batch_id)
    write_batch(batch.join(stored.select(*keys), keys, "left_anti").select(*batch.columns), target, batch_id)
    return read_batches(spark, target, batch.schema).drop(BATCH_COLUMN)


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, replacing earlier output. Text is written as
    is (no trimming); doubles in full precision."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
