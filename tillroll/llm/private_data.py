"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers: the
protected entities. Taking only these out may not hide them, since words beside
them, such as an owner's name, can still tell which entity stood there. How much
a word tells is measured over the whole corpus: the share of an entity's
information that the word carries (normalised pointwise mutual information).
Words above one threshold are replaced by a general term, words above a higher
one are removed, wherever they stand: also far from the entity and in texts without it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bit_table import SLOTS, bits_of
from tillroll.llm.rows import ROW, number_rows
from tillroll.sources.stage import materialize

KINDS = ("email", "ip", "card", "phone")
MAIL_END = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_IN_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
# A run of digits is tried from its first digit only: later digits would end
# at the same place. This keeps very long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD_OF_LETTERS = re.compile(r"[^\W\d_]{3,}")

AROUND = 60  # characters on either side that tell copies of a passage from new ones
KIN_LETTERS = 4  # letters at the start of a word and of an address that make them akin
ERRORS = 2  # standard errors by which a word seen more often without the entity is judged lower
GENERALISE, REMOVE = 0.6, 0.8

Span = tuple[int, int]


def find_emails(text: str) -> list[Span]:
    """Each address holds one ``@``, so search from there: the name is the run
    of name characters before it, back to the end of the last address."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > last and not NOT_IN_NAME.match(text, begin - 1):
            begin -= 1
        end = MAIL_END.match(text, at + 1)
        if begin < at and end:
            last = end.end()
            spans.append((begin, last))
        at = text.find("@", max(at + 1, last))
    return spans


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= sum(c in "0123456789" for c in found) <= 15


def find_entities(text: str) -> dict[str, list[Span]]:
    """Spans of each kind, leftmost first and without overlap within a kind."""
    found = {"email": find_emails(text)}
    for kind, pattern, holds in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        found[kind] = [m.span() for m in pattern.finditer(text) if holds(m[0])]
    return found


def _words_outside(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Words that overlap none of the ``spans``, which are sorted."""
    i = 0
    for m in WORD_OF_LETTERS.finditer(text):
        while i < len(spans) and spans[i][1] <= m.start():
            i += 1
        if i == len(spans) or m.end() <= spans[i][0]:
            yield m


def words_akin(words: set[str], names: set[str]) -> set[str]:
    """Lower-case words that show in an address: parts of ``names`` (what stands before the
    ``@``), and words that begin as such a part does."""
    parts = {part for name in names for part in WORD_OF_LETTERS.findall(name)}
    starts = {part[:KIN_LETTERS] for part in parts if len(part) >= KIN_LETTERS}
    return {w for w in words if w in parts or (
        len(w) >= KIN_LETTERS and (w[:KIN_LETTERS] in starts or any(w in part for part in parts)))} if parts else set()


MET = "row long, entities array<struct<entity:long,context:long>>, words array<struct<word:string,akin:boolean>>"


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Entities, each with the hash of its first surroundings, and distinct words of
    every text that holds an entity; ``akin``: the word shows in an address of the text."""
    for batch in batches:
        rows = []
        for row, text in zip(batch["row"], batch["text"], strict=True):
            found = find_entities(text or "")
            spans = sorted(s for kind in KINDS for s in found[kind])
            contexts = {}
            for start, end in spans:
                around = text[max(0, start - AROUND):end + AROUND]
                contexts.setdefault(xxhash.xxh3_64_intdigest(text[start:end].lower()) >> 1,
                                    xxhash.xxh3_64_intdigest(around) >> 1)
            if spans:
                words = {m[0].lower() for m in _words_outside(text, spans)}
                akin = words_akin(words, {text[s:e].split("@")[0].lower() for s, e in found["email"]})
                rows.append((row, [{"entity": e, "context": c} for e, c in contexts.items()],
                             [{"word": w, "akin": w in akin} for w in words]))
        yield pd.DataFrame(rows, columns=["row", "entities", "words"])


FOUND = ("row long, doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, "
         "marks array<struct<word:string,start:int,end:int>>")


def _finder(table: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Finds entities, and the places of words whose bit is set in ``table``."""

    def may_tell(word: str) -> int:
        slot = zlib.crc32(word.encode()) % SLOTS
        return table[slot >> 3] >> (slot & 7) & 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                found = find_entities(text)
                base = ",".join(f"{kind}:{s}:{e}" for kind in KINDS for s, e in found[kind])
                spans = sorted(s for kind in KINDS for s in found[kind])
                wanted = set(filter(may_tell, {w.lower() for w in set(WORD_OF_LETTERS.findall(text))}))
                marks = [{"word": m[0].lower(), "start": m.start(), "end": m.end()}
                         for m in _words_outside(text, spans) if m[0].lower() in wanted] if wanted else []
                rows.append((row, doc_id, *(len(found[kind]) for kind in KINDS), base, marks))
            out = pd.DataFrame(rows, columns=["row", "doc_id", *(f"n_{k}" for k in KINDS), "base", "marks"])
            yield out.astype({"doc_id": "Int64"})

    return find


def telling_words(docs: DataFrame) -> DataFrame:
    """``(word, told)`` of words that tell at least ``GENERALISE`` of the information of
    an entity that stands in the same text, at any distance; ``told`` is the most
    that a word tells of any entity.

    It is log(P(word, entity) / (P(word) P(entity))) over
    -log P(word, entity), with document counts of the whole corpus. Copies of a
    passage are one piece of evidence: documents with the entity count by their
    different surroundings of it. Rare pairs count too, by the weight of their evidence: the
    share of a word's documents that hold the entity is taken ``ERRORS`` standard
    errors low. A common word that met the entity by chance tells little.

    One piece of evidence can't tell chance from a bond: every rare word of a text is
    found with its entities and nowhere else. So such a pair counts only if the word shows in the
    address itself, as a name does that is seen once beside it.
    """
    met = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "text").mapInPandas(_meet, MET), "met")
    each = met.select("row", F.inline("entities"))
    entities = each.groupBy("entity").agg(F.count_distinct("context").alias("with_entity"), F.count("*").alias("texts"),
                                          F.bit_xor(F.xxhash64("row")).alias("which"))
    # Entities of the same texts, as in copies of an address list, meet the same words: one stands for all.
    alike = F.xxhash64("which", "texts", "with_entity")
    each = (each.join(entities, "entity").groupBy("row", alike.alias("alike"))
            .agg(F.min(F.struct("entity", "context"))["context"].alias("context"), F.min("with_entity").alias("with_entity")))
    pairs = (each.join(met.select("row", "words"), "row")
             .select("alike", "with_entity", "context", "row", F.inline("words"))
             .groupBy("alike", "with_entity", "word")
             .agg(F.count_distinct("context").alias("both"), F.count("*").alias("rows"), F.max("akin").alias("akin"))
             .where("both > 1 or akin"))
    # A common word meets many entities, but with few different counts.
    counts = materialize(pairs.select("word", "with_entity", "both", "rows").distinct(), "pairs")

    words = F.array_distinct(F.transform(F.split("text", r"[^\p{L}\p{Nl}\p{No}]+"), F.lower))
    # Counted within each task before anything is joined or shuffled.
    corpus = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("in_docs"))
    n = F.lit(float(docs.count()))
    with_word = F.greatest(F.col("in_docs") - F.col("rows"), F.lit(0)) + F.col("both")
    error = F.sqrt(1 / F.col("both") - 1 / F.col("with_word"))
    told = (F.log(F.col("both") * n / (F.col("with_word") * F.col("with_entity"))) - ERRORS * error) / F.log(
        F.greatest(n / F.col("both"), F.lit(1.0 + 1e-9)))
    return (counts.join(corpus, "word").withColumn("with_word", with_word)
            .groupBy("word").agg(F.max(told).alias("told")).where(F.col("told") >= GENERALISE))


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; others are ignored):
    ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` (their spans) and
    ``spans`` (with those of telling words, kinds ``general`` and ``removed``).

    Spans are ``kind:start:end`` in code points, end exclusive, by kind, then start,
    joined by commas. Null and empty texts have none. Rows that repeat a
    ``doc_id`` are judged each by its own text. An entity that stands in a large
    part of all texts is counted like any other, in parts.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    telling = materialize(telling_words(docs), "telling")
    found = materialize(numbered.mapInPandas(_finder(bits_of(telling, F.crc32(F.encode("word", "UTF-8")) % SLOTS)), FOUND), "private")
    kind = F.when(F.col("told") >= REMOVE, "removed").otherwise("general")
    extra = (found.select("row", F.inline("marks")).join(telling, "word")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(kind.alias("kind"), "start", "end"))).alias("extra")))
    more = F.transform("extra", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    return found.join(extra, "row", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base",
        F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), more).alias("spans"))


def sanitise_text(text: str | None, spans: str) -> str | None:
    """The text with entities replaced by their kind in brackets, general words
    by ``[TERM]``, and removed words taken out. Overlapping spans merge."""
    if text is None or not spans:
        return text
    parts, at = [], 0
    for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(","))):
        if start >= at:
            parts += [text[at:start], {"removed": "", "general": "[TERM]"}.get(kind, f"[{kind.upper()}]")]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` sanitised, row by row, whatever their ``doc_id``; other columns stay."""
    numbered = number_rows(docs)
    spans = find_private_data(numbered.select(F.col(ROW).alias("doc_id"), "text")).where("spans <> ''").select(
        F.col("doc_id").alias(ROW), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def clean(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([sanitise_text(t, s or "") for t, s in zip(text, spans, strict=True)], dtype=object)

    return numbered.join(spans, ROW, "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean("text", "_spans"))).select(docs.columns)
