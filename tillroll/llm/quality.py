"""Quality rules: text statistics and lines that many documents repeat.

Lines that stand in many documents of one host are page furniture: menus, notices,
footers. They are counted over the whole corpus and taken out; a document of which
little is left is rejected. Of documents that lost the same lines, one stays, so that no text
vanishes because it was copied often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import BLANK_RUN, BLANKS, bind, word_array
from tillroll.sources.stage import materialize

SYMBOLS = "[#*$%&|<>]"


def repeated_window_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more."""

    def of_windows(windows: Column) -> Column:
        def of_sorted(ordered: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(ordered[i]["h"] == F.get(ordered, j)["h"], F.lit(False))

            repeated = F.filter(
                F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: same(i, i + 1) | same(i, i - 1))
            places = F.transform(repeated, lambda i: ordered[i]["at"])
            return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

        numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            bind(F.sort_array(numbered), of_sorted))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 3, 0).otherwise(bind(hashes, of_windows)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of ``text``; all 0 for a null text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    by_words = bind(word_array(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    return (docs.withColumn("_by_words", by_words)
            .withColumn("n_words", F.col("_by_words.n_words"))
            .withColumn("word_chars", F.length(F.regexp_replace(text, BLANK_RUN, "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", F.col("_by_words.n_repeat_words")).drop("_by_words"))


def judge_documents(docs: DataFrame, limit: int = 20, left_percent: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the text statistics,
    ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which stands for the host;
    other columns are ignored. ``base_failed``: fewer than 50 words, or more
    than half of the words in repeated windows. A document is depleted if lines that more
    than ``limit`` documents of its host have (trimmed, in lower case) hold more than
    ``100 - left_percent`` of its characters. Of the rest, depleted documents are
    rejected, except the one with the smallest ``doc_id`` among those of a host that
    lost the same lines.

    Null texts have no words and fail. A null source is a host of its own.
    Rows that repeat a ``doc_id`` are judged each by itself.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.transform(F.split(text, "\n"), lambda x: F.lower(F.btrim(x, F.lit(BLANKS))))
    lines = F.transform(
        F.array_distinct(F.filter(trimmed, lambda x: x != "")),
        lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars")))
    rows = materialize(
        text_statistics(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("host")))
        .select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                lines.alias("lines"), F.monotonically_increasing_id().alias("row"))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
        "quality")
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    each = rows.select("row", "host", chars.alias("all_chars"), F.inline("lines"))

    frequent = each.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > limit)
    lost = (each.join(frequent, ["host", "line"]).groupBy("row", "host")
            .agg(F.sum("chars").alias("removed"), F.first("all_chars").alias("all_chars"),
                 F.count("*").alias("lines"), F.bit_xor("line").alias("which"))
            .where(100 * (F.col("all_chars") - F.col("removed")) < left_percent * F.col("all_chars")))
    depleted = materialize(lost.join(rows.where("not base_failed").select("row", "doc_id"), "row"), "depleted")
    stays = depleted.groupBy("host", "lines", "which").agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
    depleted = depleted.join(stays, "row", "left_anti").select("row", F.lit(True).alias("depleted"))
    return rows.join(depleted, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("depleted").isNull()).alias("kept"))
