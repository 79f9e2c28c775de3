"""License notices in texts: fixed phrases, and a set-similarity join of text
blocks with notice templates.

A block is a line or, for notices wrapped over lines, one of the overlapping windows
of words over the whole text. It matches a template if it holds a given share of the
template's distinct words. Words are ordered by their frequency over the corpus, rarest
first. A match must then share a word within a short prefix of both sets, so
only blocks with such a word are looked at, and length and position of that
word rule out most of these before the sets are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import bind
from tillroll.sources.stage import materialize

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of common license notices: SPDX-like label, text, and the words that name
# the license, without which a block is another license's notice.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "general public"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    ("reserved", "Copyright. All rights reserved. No part may be reproduced without permission", "rights reserved"),
)


def license_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all non-ASCII characters."""
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def _places(words: Column, phrase: str) -> Column:
    """Positions at which the phrase's words stand consecutively."""
    parts = phrase.split()

    def hit(i: Column) -> Column:
        return reduce(lambda a, b: a & b, (
            F.coalesce(F.get(words, i + k) == w, F.lit(False)) for k, w in enumerate(parts)))

    return F.filter(F.sequence(F.lit(0), F.size(words)), hit)


def phrase_places(words: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """``array<struct<at, label>>`` of all places of all phrases."""

    def labelled(phrase: str, label: str) -> Column:
        return F.transform(_places(words, phrase), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    return F.concat(*(labelled(p, label) for p, label in phrases.items()))


def _template_table(docs: DataFrame, templates, percent: int) -> DataFrame:
    """One row per template: its distinct words, its length in words, the words that must
    be there, and the least shared number."""
    words = license_words(F.col("text"))
    return (docs.sparkSession.createDataFrame(list(templates), "label string, text string, names string")
            .select("label", F.array_distinct(words).alias("words"), F.size(words).alias("length"),
                    F.split("names", " ").alias("names"))
            .withColumn("needed", F.ceil(F.size("words") * percent / 100).cast("int")))


def _windows(words: Column, longest: int) -> Column:
    """Overlapping windows of a text's words. Each run of ``longest`` words stands in one."""
    step = longest // 2 + 1
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(step))
    return F.transform(starts, lambda i: F.slice(words, i + 1, longest + step))


def _names_license(words: Column, templates) -> Column:
    """Whether the words that name a template's license are all there."""
    return reduce(lambda a, b: a | b, (
        reduce(lambda a, b: a & b, (F.array_contains(words, w) for w in names.split()))
        for names in sorted({t[2] for t in templates})))


def scan_licenses(docs: DataFrame, templates=TEMPLATES, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; others are ignored):
    ``doc_id``, ``n_words``, ``n_base`` (places of fixed phrases), ``first_word``
    and ``last_word`` (first and last such place), ``base_labels``, ``labels``
    (with those of matched templates) and ``score``, the best share of a
    template found in one block; 1 at a fixed phrase, 0 without any match.

    Every block with ``percent`` of a template's words, the license's name among
    them, is found and named after the template that it holds most of. Windows are half
    as long again as the longest template, so a notice may be wrapped anywhere. The templates
    are a short list in code, so their words are sent to all tasks. A null or
    empty text has no words, no place and empty labels. Rows that repeat a
    ``doc_id`` are judged each by its own text.
    """
    known = _template_table(docs, templates, percent)
    vocabulary = sorted({w for (words,) in known.select("words").collect() for w in words})
    least, longest = known.agg(F.min("needed"), F.max("length")).first()
    text = F.coalesce("text", F.lit(""))
    of_template = F.array(*(F.lit(w) for w in vocabulary))

    may_hold = "|".join(p.replace(" ", NOT_WORD) for p in PHRASES)
    places = F.when(text.rlike(f"(?i){may_hold}"), bind(license_words(text), phrase_places))

    def may_match(words: Column) -> Column:
        return (F.size(words) >= least) & _names_license(words, templates)

    candidate = bind(F.array_intersect(F.col("distinct_words"), of_template), may_match)
    lines = F.transform(F.split(text, "\n"), license_words)
    windows = bind(license_words(text), lambda words: _windows(words, longest))
    blocks = F.array_distinct(F.filter(
        F.transform(F.concat(lines, windows), lambda x: F.array_intersect(x, of_template)), may_match))
    counted = bind(license_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.array_intersect(w, of_template).alias("distinct_words")))
    rows = materialize(
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), counted.alias("c"))
        .select("doc_id", "row", "text", "c.n_words", "c.distinct_words")
        .select("doc_id", "row", "n_words", "distinct_words", places.alias("places"),
                F.when(candidate, blocks).alias("blocks")), "licenses")

    frequency = rows.select(F.explode("distinct_words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rank = {r["word"]: (r["n"], r["word"]) for r in frequency.collect()}
    ordered = sorted(vocabulary, key=lambda w: rank.get(w, (0, w)))
    in_order = F.array(*(F.lit(w) for w in ordered))
    targets = known.withColumn("words", F.array_intersect(in_order, "words")).select(
        "label", "needed", "words", "names",
        F.posexplode(F.slice("words", F.lit(1), F.size("words") - F.col("needed") + 1)).alias("t_at", "word"))
    blocks = (rows.where(F.size("blocks") > 0).select("row", F.posexplode("blocks").alias("block", "found"))
              .withColumn("found", F.array_intersect(in_order, "found"))
              .select("row", "block", "found", F.posexplode("found").alias("b_at", "word")))
    matched = (
        blocks.join(F.broadcast(targets), "word")
        .where(F.size("found") >= F.col("needed"))
        .where(F.least(F.size("found") - F.col("b_at"), F.size("words") - F.col("t_at")) >= F.col("needed"))
        .withColumn("shared", F.size(F.array_intersect("found", "words"))).where("shared >= needed")
        .where(F.size(F.array_except("names", "found")) == 0)
        .groupBy("row", "block")
        .agg(F.max(F.struct((F.col("shared") / F.size("words")).alias("share"), "shared", "label")).alias("best"))
        .groupBy("row").agg(F.collect_set("best.label").alias("found_labels"), F.max("best.share").alias("share")))

    base = F.array_sort(F.array_distinct(F.coalesce(F.col("places.label"), F.array().cast("array<string>"))))
    more = F.coalesce("found_labels", F.array().cast("array<string>"))
    at = F.col("places.at")
    return rows.join(matched, "row", "left").select(
        "doc_id", "n_words", F.coalesce(F.size(at), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
