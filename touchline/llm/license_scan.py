"""License scans: an exact set-similarity join of text blocks with license templates.

A template is a set of words and matches a text block that holds at least a
given part of them.  The templates' words are ordered by how many documents of
the corpus hold them, rarest first.  Then

- *prefix filter*: a matching block holds one of a template's first few words,
  so texts and blocks without any of these are never looked at;
- *length filter*: a block needs as many different template words as must match;
- *positional filter*: of the block's words in the same order, too few may be
  left from the first common one on, since those before it can't match;

and what remains is compared word by word.  Blocks are runs of words that
overlap by half, so every run as long as the longest template lies in one.
Templates that are *phrases* count only where their words stand consecutively.
Everything is evaluated where the text is; only word counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters a-z (after lower-casing A-Z) and anything beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_ANY_CASE = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"


@dataclass(frozen=True)
class Template:
    """Words of a license statement; a phrase must stand as it is, others match as sets of words."""

    label: str
    text: str
    phrase: bool = False
    part: float = 0.8  # of the different words that a block must hold

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def needed(self) -> int:
        distinct = len(set(self.words))
        return distinct if self.phrase else -int(-distinct * self.part // 1)


PHRASES = (Template("gpl", "gnu general public license", phrase=True), Template("apache", "apache license", phrase=True),
           Template("cc-by", "cc by", phrase=True), Template("mit", "mit license", phrase=True))
# Statements by which a text names its terms, however their words are arranged.
STATEMENTS = (Template("gpl-notice", "work is licensed under the gnu general public license version"),
              Template("apache-notice", "licensed under the apache license version"),
              Template("cc-notice", "licensed under a creative commons attribution license"),
              Template("cc-by-nc-notice", "licensed under cc by nc", part=1.0),
              Template("mit-notice", "released under the mit license", part=1.0),
              Template("rights-reserved", "all rights reserved", phrase=True))
# Clauses by which a license's own text is known where nothing names it.
PASSAGES = (
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software", part=0.9),
    Template("bsd-text", "redistributions of source code must retain the above copyright notice this list of conditions and "
             "the following disclaimer", part=0.9),
    Template("isc-text", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted provided that the above copyright notice and this permission notice appear in all copies", part=0.9),
    Template("apache-text", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
             "irrevocable copyright license to reproduce prepare derivative works of", part=0.9),
    Template("gpl-text", "licenses for most software are designed to take away your freedom to share and change by contrast the "
             "gnu general public license is intended to guarantee your freedom", part=0.9),
    Template("mpl-text", "all distribution of covered software in source code form including any modifications that you create "
             "or to which you contribute must be under the terms of this license", part=0.9),
    Template("cc-text", "by exercising the licensed rights defined below you accept and agree to be bound by the terms and "
             "conditions of this creative commons", part=0.9),
    Template("cc0-text", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and "
             "surrenders all of affirmer s copyright and related rights", part=0.9),
    Template("unlicense-text", "this is free and unencumbered software released into the public domain anyone is free to copy "
             "modify publish use compile sell or distribute this software", part=0.9))


def _lower(text: str | Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _whole_words(words: list[str]) -> str:
    """Pattern for any of the words, standing alone, in either case of A-Z."""
    return f"(?i)(?<!{_ANY_CASE})(?:{'|'.join(words)})(?!{_ANY_CASE})"


def word_order(docs: DataFrame, words: set[str], text_col: str = "text") -> dict[str, int]:
    """Rank of each word by how many documents hold it, alone or within a longer word, rarest first."""
    ordered = sorted(words)
    lowered = docs.select(F.lower(text_col).alias("text"))
    counts = lowered.agg(*[F.count_if(F.col("text").contains(w)).alias(f"n{i}") for i, w in enumerate(ordered)]).first()
    return {w: rank for rank, (_, w) in enumerate(sorted(zip(counts, ordered)))}


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _template_ranks(template: Template, rank: dict[str, int]) -> tuple[list[int], list[int]]:
    """Ranks of a template's words, rarest first, and those of its prefix: a match holds one of these."""
    ordered = sorted({rank[w] for w in template.words})
    return ordered, ordered[:len(ordered) - template.needed + 1]


def may_match(ranks: Column, template: Template, rank: dict[str, int]) -> Column:
    """Whether a block passes the prefix, length and positional filters, given its sorted ranks; null is no."""
    prefix = F.array(*[F.lit(r) for r in _template_ranks(template, rank)[1]])
    first = F.array_position(ranks, F.array_min(F.array_intersect(ranks, prefix)))  # from 1
    return (F.size(ranks) >= template.needed) & (F.size(ranks) - first + 1 >= template.needed)


def _matching_blocks(blocks: Column, template: Template, rank: dict[str, int]) -> Column:
    """The blocks that hold enough of a template's words."""
    ordered = F.array(*[F.lit(r) for r in _template_ranks(template, rank)[0]])
    return F.filter(blocks, lambda b: may_match(b["ranks"], template, rank)
                    & (F.size(F.array_intersect(b["ranks"], ordered)) >= template.needed))


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES,
                  statements: tuple[Template, ...] = STATEMENTS + PASSAGES, text_col: str = "text") -> DataFrame:
    """Add ``licenses`` to every row: what its whole text says about its terms.

    A struct of ``n_words``; ``places``, where phrases stand, as (label, word
    number from 0) in order of label; ``labels``, all distinct labels found,
    sorted; and ``score``, the largest part of a template's words that one block
    holds, for texts that hold a template's rarest words, else 0.  Null and
    wordless texts have no words, places or labels.  An existing column
    ``licenses`` is replaced.
    """
    templates = phrases + statements
    rank = word_order(docs, {w for t in templates for w in t.words}, text_col)
    rarest = set()
    for t in templates:
        ordered = sorted(set(t.words), key=rank.__getitem__)
        rarest.update(ordered[:len(ordered) - t.needed + 1])
    half = max(len(t.words) for t in templates)
    names = [F.col(f"_row.`{c}`") for c in docs.columns if c != "licenses"]
    text = F.coalesce(text_col, F.lit(""))
    lowered = F.lower(text)
    wanted = reduce(or_, [lowered.contains(w) for w in sorted(rarest)]) & text.rlike(_whole_words(sorted(rarest)))
    none = F.array().cast("array<string>")
    rows = docs.select(
        F.struct("*").alias("_row"), F.regexp_count(text, F.lit(_ANY_CASE + "+")).cast("long").alias("n_words"),
        F.when(wanted, F.regexp_extract_all(_lower(text), F.lit(WORD), F.lit(0))).otherwise(none).alias("words"))
    # Numbers of the half blocks with a rare word; a block is two halves, so each belongs to two blocks.
    halves = F.array_distinct(F.flatten(F.filter(F.transform(
        "words", lambda w, i: F.when(w.isin(*sorted(rarest)), F.array(F.floor(i / half), F.greatest(F.floor(i / half) - 1, F.lit(0))))),
        lambda a: a.isNotNull())))
    rows = rows.withColumn("starts", F.transform(halves, lambda n: (n * half).cast("int")))
    # Of a block's words, only those of any template can match; they are kept as ranks, rarest first.
    known = _strings(sorted(rank, key=rank.__getitem__))
    ranks = lambda n: F.array_sort(F.transform(F.array_intersect(F.slice("words", n + 1, F.lit(2 * half)), known),
                                               lambda w: (F.array_position(known, w) - 1).cast("int")))
    rows = rows.withColumn("blocks", F.transform("starts", lambda n: F.struct(n.alias("start"), ranks(n).alias("ranks"))))

    def places(template: Template) -> Column:
        length = len(template.words)
        here = lambda i: F.slice("words", i + 1, F.lit(length)) == _strings(template.words)
        within = lambda b: F.filter(F.sequence(b["start"], b["start"] + half - 1), here)
        found = F.flatten(F.transform(_matching_blocks(F.col("blocks"), template, rank), within))
        return F.transform(found, lambda i: F.struct(F.lit(template.label).alias("label"), i.cast("long").alias("word")))

    part = F.greatest(F.lit(0.0), *[F.coalesce(F.array_max(F.transform("blocks", lambda b: F.size(
        F.array_intersect(b["ranks"], F.array(*[F.lit(r) for r in _template_ranks(t, rank)[0]]))) / len(set(t.words)))), F.lit(0.0))
        for t in templates])
    found = lambda t: places(t) if t.phrase else _matching_blocks(F.col("blocks"), t, rank)
    said = F.flatten(F.array(*[F.when(F.size(found(t)) > 0, F.array(F.lit(t.label))).otherwise(none)
                               for t in statements])) if statements else none
    some = F.size("blocks") > 0
    nowhere = F.array().cast("array<struct<label:string,word:bigint>>")
    rows = rows.select("_row", "n_words",
                       F.when(some, F.concat(nowhere, *[places(t) for t in phrases])).alias("places"),
                       F.when(some, said).alias("said"), F.when(some, part).otherwise(0.0).alias("score"))
    places_ = F.coalesce("places", nowhere)
    labels = F.array_sort(F.array_distinct(F.concat(F.transform(places_, lambda p: p["label"]), F.coalesce("said", none))))
    return rows.select(*names, F.struct("n_words", places_.alias("places"), labels.alias("labels"), "score").alias("licenses"))
