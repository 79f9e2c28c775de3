"""Repeated lines across documents, by sorted runs of line hashes.

Documents come in batches. All lines seen so far are kept as runs: tables of line
hashes, dealt into buckets by hash and sorted. A new batch is anti-joined with each run in turn.
What remains are lines never seen before, which become a run of their own. Once a level
has ``FANOUT`` runs, they are merged into one run of the next level, so few runs
are read however many batches have come. Lines that do not remain are repeats. Only
these are counted and looked at again.

A run's buckets fit those of every batch, so a run is written once and then read in place,
never shuffled again, until it is merged.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.llm.expressions import BLANKS, bind
from tillroll.session import new_work_dir
from tillroll.sources.stage import materialize

FANOUT = 3
BATCHES = 6
LINES_PER_BUCKET = 5_000_000
MOST_COMMON = 10_000
HASH = ["hash_1", "hash_2"]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z in lower case. Texts in ASCII take the faster way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, SMALL))


class LineRuns:
    """Lines seen so far. ``buckets`` is the number of parts each run is dealt into."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.levels: list[list[str]] = []
        self.tables: list[str] = []

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid4().hex}"
        (lines.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", new_work_dir(self.spark, "line-run")).saveAsTable(name))
        self.tables.append(name)
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` (one row per line hash, with any other columns)
        that no run has yet."""
        fresh = reduce(lambda left, run: left.join(run.hint("merge"), HASH, "left_anti"), self.runs(), batch)
        self._put(self._write(fresh), 0)

    def _put(self, name: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == FANOUT:
            merged = self._write(reduce(DataFrame.union, map(self.spark.table, self.levels[level])))
            self.levels[level] = []
            self._put(merged, level + 1)

    def forget_names(self) -> None:
        """Take the runs out of the catalog. Their files stay in the work folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")
        self.tables, self.levels = [], []


def _long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """One row per document and distinct long line: ``holder`` (the document), ``HASH``, and
    ``places``, the numbers of the lines from 0."""
    line = F.btrim("line", F.lit(BLANKS))
    lines = (
        docs.select("holder", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .select("holder", "place", line.alias("line")).where(F.char_length("line") >= min_length)
        .select("holder", "place", lower_ascii(F.col("line")).alias("line"))
        .select("holder", "place", F.xxhash64("line").alias("hash_1"), F.xxhash64(F.lit(1), "line").alias("hash_2")))
    return lines.groupBy("holder", *HASH).agg(F.collect_set("place").alias("places"))


def _repeats(lines: DataFrame, batches: int) -> DataFrame:
    """Rows of ``lines`` whose line a newer document has, found batch by batch, newest first."""
    spark = lines.sparkSession
    ids = F.col("holder.doc_id")
    steps = [i / batches for i in range(1, batches)]
    bounds = set(lines.agg(F.percentile_approx(ids, steps).alias("at")).first()["at"] or [])
    batch = sum(((ids <= at).cast("int") for at in bounds), F.lit(0))
    path = new_work_dir(spark, "lines")
    lines.withColumn("batch", F.coalesce(batch, F.lit(len(bounds)))).write.partitionBy("batch").parquet(path)
    stored = spark.read.schema(StructType([*lines.schema.fields, StructField("batch", IntegerType())])).parquet(path)

    seen = LineRuns(spark, 1 + stored.count() // LINES_PER_BUCKET)
    for number in range(len(bounds) + 1):
        seen.add(stored.where(F.col("batch") == number).groupBy(*HASH).agg(F.max("holder").alias("holder")))
    # Dealt by document too, so that a line which very many documents share is no single task's.
    first = reduce(DataFrame.union, seen.runs()).repartition(*HASH, "holder")
    repeats = materialize(stored.drop("batch").join(first, [*HASH, "holder"], "left_anti"), "repeats")
    seen.forget_names()
    return repeats


def _of_frequent_lines(repeats: DataFrame, least: int) -> DataFrame:
    """Rows of ``repeats`` whose line has at least ``least`` of them.

    Lines with more than one in ``MOST_COMMON`` of all rows are fewer than that, so they
    are broadcast, and their many rows stay where they are.
    """
    counts = repeats.groupBy(*HASH).agg(F.count("*").alias("rows")).where(F.col("rows") >= least)
    many = repeats.count() / MOST_COMMON
    common = F.broadcast(counts.where(F.col("rows") > many))
    others = repeats.join(common, HASH, "left_anti").join(counts.where(F.col("rows") <= many), HASH, "left_semi")
    return repeats.join(common, HASH, "left_semi").unionByName(others)


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5, batches: int = BATCHES) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) without lines that many documents share.

    Two lines are equal if they are so without white space at both ends and with A-Z in lower
    case. Lines of at least ``min_length`` code points that stand in at least
    ``min_docs`` documents stay only in the one with the greatest ``doc_id``. What stays is
    joined as it was. ``n_lines`` and ``n_dropped`` are added, in place of columns of these names.

    A null or empty text is one empty line and comes back empty. Rows that repeat both id and
    text count as one document and lose the same lines. A row without ``doc_id`` counts
    as the one with the smallest.
    """
    rows = docs.drop("n_lines", "n_dropped", "holder").withColumns({
        "text": F.coalesce("text", F.lit("")),
        "holder": F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))})
    repeats = _repeats(_long_lines(rows, min_length), batches)
    # The newest document's own line is no repeat, so one sighting is missing.
    dropped = (_of_frequent_lines(repeats, min_docs - 1).groupBy("holder")
               .agg(F.flatten(F.collect_list("places")).alias("dropped")))
    lines = F.split("text", "\n", -1)

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(bind(lines, without_dropped))
    return rows.join(dropped, "holder", "left").select(
        *(text.alias("text") if c == "text" else c for c in rows.columns if c != "holder"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))
