"""Numbers that tell the rows of a stored table apart."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.stage import materialize

ROW = "_row"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row`` number that is the same whenever the table is read.

    Filters that work by row treat missing and repeated ids like any others. The number
    is a hash of the file and the row's place in it, so it does not depend on how files are
    split over tasks. Rows that are not read from Parquet files are written to some first.
    Two rows share a number by chance only, as two word shingles share a hash.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW)
    docs = docs.drop(ROW)
    try:
        return docs.select("*", place)
    except AnalysisException:  # no files behind these rows
        return materialize(docs, "rows").select("*", place)
