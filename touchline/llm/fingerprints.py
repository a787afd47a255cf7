"""Short text fingerprints whose likeness estimates the Jaccard similarity of word shingles.

One-permutation MinHash: a text's shingle hashes are computed once and dealt
into bins by their leading bits; each bin keeps its smallest hash.  An empty
bin copies a bin chosen by a fixed random order of its own, the same for every
text.  Only a few low-order bits of each bin's hash are stored.  Bins that differ still
agree in those bits now and then; the likeness corrects for that.
"""

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.shingles import shingle_hashes

BINS = 512
BITS = 4
BUCKET_CHARS = 8_000_000  # text that one window over neighbouring documents holds
_CHANCE = 1 / (1 << BITS)
# Row i: the order in which empty bin i looks for a filled one.
_RANKS = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)]).astype(np.int16)
_ORDERS = np.argsort(_RANKS, axis=1)
_MARKS = np.random.default_rng(BINS).integers(0, 1 << 63, BINS, dtype=np.uint64)


def fingerprint(text: bytes | None) -> str:
    """Hexadecimal fingerprint of a UTF-8 text; empty for null and for texts without words."""
    hashes = shingle_hashes(text)
    if not len(hashes):
        return ""
    bins = (hashes >> np.uint64(55)).astype(np.int64)
    smallest = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])  # hashes are sorted
    filled = bins[smallest]
    values = np.zeros(BINS, np.uint64)
    values[filled] = hashes[smallest]
    if len(filled) < BINS:
        full = np.zeros(BINS, bool)
        full[filled] = True
        empty = np.flatnonzero(~full)
        if len(filled) > 40:
            source, step, open_ = np.empty(BINS, np.int64), 0, empty
            while len(open_):
                source[open_] = _ORDERS[open_, step]
                open_ = open_[~full[source[open_]]]
                step += 1
            source = source[empty]
        else:
            source = filled[_RANKS[np.ix_(empty, filled)].argmin(1)]
        values[empty] = values[source]
    # Mixed with the bin, so that two bins filled from one source agree by chance independently.
    low = ((values ^ _MARKS) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.uint8)
    return (low[0::2] << 4 | low[1::2]).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity behind two fingerprints, 0 to 1; two empty ones are alike."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    differ = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
    same = (np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ >> 4 == 0)) / BINS
    return float(min(1.0, max(0.0, (same - _CHANCE) / (1 - _CHANCE))))


def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint)


def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")


def text_fingerprint(text: str) -> Column:
    """Fingerprint of a text column; equal texts have equal fingerprints."""
    return F.pandas_udf(_fingerprints, "string")(F.coalesce(text, F.lit("")).cast("binary"))


def fingerprint_likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprint columns, 0 to 1."""
    return F.pandas_udf(_likenesses, "double")(a, b)


def with_next(docs: DataFrame, order: str, columns: list[str], size: str) -> DataFrame:
    """Add ``next_<column>``: each column of the next row in descending ``order``; the first row follows the last.

    Rows are dealt into ranges of ``order`` that hold about ``BUCKET_CHARS`` of
    the ``size`` column, and each range also gets the first row of the range
    after it, so no task sees more than its range.  Null order values come last.
    """
    total = docs.agg(F.sum(size), F.min(order).cast("double"), F.max(order).cast("double")).first()
    ranges = max(1, -(-(total[0] or 0) // BUCKET_CHARS))
    cuts = []
    if total[1] is not None and ranges > 1:
        cuts = sorted({c for c in docs.approxQuantile(order, [i / ranges for i in range(1, ranges)], 0.2 / ranges)
                       if total[1] < c <= total[2]})
    if cuts:
        rows = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=order, outputCol="range").transform(docs)
        rows = rows.withColumn("range", F.coalesce(len(cuts) - F.col("range").cast("int"), F.lit(len(cuts))))
    else:
        rows = docs.withColumn("range", F.lit(0))
    # One row per range: its first order value, and the range before it.
    firsts = rows.select("range", order).groupBy("range").agg(F.max(order).alias("first"))
    before = Window.orderBy("range")
    firsts = firsts.select("range", "first", F.coalesce(F.lag("range").over(before), F.max("range").over(
        before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))
    dealt = (rows.join(F.broadcast(firsts), "range")
             .withColumn("place", F.explode(F.when(F.col(order).eqNullSafe(F.col("first")), F.array(own, guest))
                                            .otherwise(F.array(own)))))
    follow = Window.partitionBy("place.range").orderBy("place.guest", F.col(order).desc_nulls_last(), *columns)
    return (dealt.select("*", *[F.lead(c).over(follow).alias(f"next_{c}") for c in columns])
            .where("not place.guest").drop("range", "first", "before", "place"))


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a half-rewritten version of it, and estimate their likeness.

    The edited text replaces the last half of the code points (rounded down) by
    as many from the start of the next document in descending id order; the
    last document is followed by the first.  Null texts count as empty.  Returns
    the id, ``n_chars``, ``edited_sha256``, both fingerprints, and ``near_edited``
    and ``near_next``: the likeness to the edited and to the next text.  Rows
    that repeat an id follow each other by fingerprint; null ids come last.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("n_chars", F.length("text").cast("long")).withColumn("fingerprint", text_fingerprint("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = (with_next(texts, "id", ["fingerprint", "text"], "n_chars").withColumn("edited", edited)
            .withColumn("edited_fingerprint", text_fingerprint("edited")))
    return rows.select(F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint",
                       fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"))
