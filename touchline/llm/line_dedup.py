"""Removal of boilerplate lines by how common they are on their own site.

Pages are grouped by host.  A line is boilerplate on a host if more than a given
part of its pages hold it.  Pages that are copies of each other count once, equal
or edited, so what a mirrored page says isn't its own boilerplate.  The same line
can go on one site and stay on another.

Near copies are recognised by their sketches: the smallest hashes of a page's
five-word runs, dealt into bands.  Pages that agree on a whole band are one
page.  Pages that have only boilerplate in common agree on few bands or none.

A site of a few pages says little about its lines.  The other sites speak for it
there, with the weight of ``PRIOR_PAGES`` pages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import saved

RATIO = 0.08
PRIOR_PAGES = 12
BANDS, BAND_HASHES, SKETCH = 8, 3, 64
BROADCAST_LINES = 2_000_000  # boilerplate lines of all hosts, at eight bytes each, that are sent to every executor


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, though lambdas inside read it for every element."""
    return F.transform(F.array(value), use)[0]


def _bands(text: Column) -> Column:
    """Keys of which near copies share at least one: each band's smallest hashes of five-word runs."""
    runs = _once(F.split(text, r"\s+"), lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 5, F.lit(0))), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(5)])))
    bands = _once(F.array_distinct(F.slice(F.sort_array(runs), 1, SKETCH)), lambda sketch: F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.slice(F.filter(sketch, lambda h: F.pmod(h, F.lit(BANDS)) == band), 1, BAND_HASHES)))
    return F.transform(F.filter(bands, lambda hashes: F.size(hashes) == BAND_HASHES), lambda hashes: F.xxhash64(hashes))


def distinct_pages(pages: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Rows (host, page, lines, original): each different page's line hashes, and the page it is a copy of or itself."""
    text = F.col(text_col)
    lines = F.transform(F.filter(F.split(text, "\n"), lambda l: F.trim(l) != ""), lambda l: F.xxhash64(l))
    held = saved(pages.where(text.isNotNull()).select(F.col(host_col).alias("host"), F.xxhash64(text).alias("page"),
                                                      F.array_distinct(lines).alias("lines"), _bands(text).alias("bands"))
                 .dropDuplicates(["host", "page"]), "site-pages")
    # A host's name is part of the key: copies on different sites count on each.
    keys = held.select("host", "page", F.explode("bands").alias("band")).withColumn("band", F.xxhash64("host", "band"))
    firsts = keys.groupBy("band").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = keys.join(firsts, "band").groupBy(F.xxhash64("host", "page").alias("copy")).agg(F.min("first").alias("first"))
    return (held.join(copies, F.xxhash64("host", "page") == F.col("copy"), "left")
            .select("host", "page", "lines", F.coalesce("first", "page").alias("original")))


def boilerplate_lines(pages: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = RATIO) -> DataFrame:
    """Rows (host, lines): hashes of each host's boilerplate lines.  Lines of white space only never count.

    Seen from a page that holds a line, more than ``ratio`` of the other pages must
    hold it too: the host's own, one of them at least, and ``PRIOR_PAGES`` of other hosts.
    """
    distinct = saved(distinct_pages(pages, host_col, text_col), "site-lines")
    totals = distinct.groupBy("host").agg(F.countDistinct("original").alias("total"))
    everywhere = totals.agg(F.sum("total")).first()[0] or 0
    counts = saved(distinct.select("host", "original", F.explode("lines").alias("line")).groupBy("host", "line")
                   .agg(F.countDistinct("original").alias("held")), "line-pages")
    shared = counts.groupBy("line").agg(F.sum("held").alias("held_everywhere"), F.max("held").alias("most")).where("most > 1")
    others = F.coalesce((F.col("held_everywhere") - F.col("held")) / F.nullif(F.lit(everywhere) - F.col("total"), F.lit(0)), F.lit(0.0))
    common = (F.col("held") - 1 + PRIOR_PAGES * others) / (F.col("total") - 1 + PRIOR_PAGES)
    return (counts.where("held > 1").join(shared, "line").join(totals.withColumnRenamed("host", "site"), F.col("host").eqNullSafe(F.col("site")))
            .where(common > ratio).groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = RATIO) -> DataFrame:
    """Every row with its boilerplate lines removed from the text, and their number as ``lines_dropped``.

    Pages with a null host form a site of their own.  A null text stays null; a
    text whose lines are all boilerplate becomes empty.  Other lines keep their
    order and line ends.  An existing column ``lines_dropped`` is replaced.
    """
    found = saved(boilerplate_lines(pages, host_col, text_col, ratio), "boilerplate-lines")
    found = found.toDF("_host", "_lines")
    # A host has at most (lines of a page / ratio) such lines, but hosts can be many.
    size = found.agg(F.sum(F.size("_lines") + 1)).first()[0] or 0
    if size <= BROADCAST_LINES:
        found = F.broadcast(found)
    names = [c for c in pages.columns if c != "lines_dropped"]
    joined = pages.join(found, F.col(host_col).eqNullSafe(F.col("_host")), "left")
    lines = F.split(text_col, "\n", -1)
    kept = F.filter(lines, lambda l: ~F.array_contains("_lines", F.xxhash64(l)))
    joined = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull() & F.col(text_col).isNotNull(), kept))
    text = F.coalesce(F.array_join("_kept", "\n"), F.col(text_col))
    dropped = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0))
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in names],
                         F.when(F.col("_kept").isNull(), 0).otherwise(dropped).alias("lines_dropped"))
