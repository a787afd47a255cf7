"""Near-duplicate texts by an exact Jaccard join on word shingles.

Two texts link when their shingle sets have a Jaccard similarity of at least
0.75.  The join finds every such link with prefixes of token combinations:

1. Shingles are ordered by how many different texts hold them, rarest first.
   If two sets are similar enough, the first shingle they share lies in the
   short *prefix* of both.
2. A shared shingle that is rare (few texts) is a good index key by itself.
   If the first shared shingle is frequent, all shared ones are, and prefixes
   extended by g more shingles share at least g + 1 of them.  With frequent
   shingles dealt into g classes, two shared ones fall into one class, so
   *pairs* of frequent shingles of one class are the index keys.
3. Texts that meet under a key, directly or through others, are verified: their
   common shingles are counted exactly, block against block.

Shingles held by one text only never leave the counting step: they fill the
prefixes of ordinary texts, which therefore need no index entries at all.
Texts with equal sets are one node throughout.  The comparison returns a forest
of the links it finds, so a group of thousands of near copies costs a link each
and not a pair for every two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import text_slices
from touchline.llm.components import connected_components, forest, smallest_ids
from touchline.llm.shingles import WORDS, shingle_hashes
from touchline.llm.tables import saved

PERCENT = 75
RARE = 16  # a shingle held by at most so many texts is an index key by itself
BUCKET_TOKENS = 3_000_000  # shingles counted by one task at a time
CHUNK_TOKENS = 1_000_000  # shingles a task gathers before it sends them on
BLOCK_SETS = 1_000  # texts compared with as many others in one task
COMMON_AT_ONCE = 500_000  # common shingles counted at a time; each takes about 40 bytes while it is
_LOW = np.uint64((1 << 40) - 1)


def _set_key(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _pack(tokens: np.ndarray) -> bytes:
    """Shingles of one bucket in five bytes each; the bucket number holds the bits above."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 5)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :5] = raw
    return wide.view("<u8").ravel()


def _text_bytes(batch: pa.RecordBatch, column: int) -> Iterator[bytes | None]:
    for part in text_slices(batch, column):
        yield from part.column(column).cast(pa.large_binary()).to_pylist()


def _described(words: int):
    """(id, text) -> id, set size and the key that equal sets share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t, words) for t in _text_bytes(batch, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())],
                names=["id", "n_shingles", "node"])
    return run


_PACKED = "bucket int, nodes binary, sizes binary, counts binary, tokens binary"


def _dealt(words: int, buckets: int):
    """Texts' shingles by bucket, packed: one row per bucket for millions of shingles."""
    def flush(keys: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), lengths)
        bucket = ((tokens >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        tokens, owner, bucket = tokens[order], owner[order], bucket[order]
        edges = np.searchsorted(bucket, np.arange(buckets + 1))
        nodes = np.array(keys, np.int64)
        for b in range(buckets):
            own = owner[edges[b]:edges[b + 1]]
            if len(own):
                docs, counts = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([nodes[docs].tobytes()]),
                     pa.array([lengths[docs].astype(np.int32).tobytes()]),
                     pa.array([counts.astype(np.int32).tobytes()]),
                     pa.array([_pack(tokens[edges[b]:edges[b + 1]])])],
                    names=["bucket", "nodes", "sizes", "counts", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, held, seen = [], [], 0, set()
        for batch in batches:
            for text in _text_bytes(batch, 0):
                tokens = shingle_hashes(text, words)
                if not len(tokens) or (key := _set_key(tokens)) in seen:
                    continue
                seen.add(key)
                keys.append(key)
                sets.append(tokens)
                held += len(tokens)
                if held >= CHUNK_TOKENS:
                    yield from flush(keys, sets)
                    keys, sets, held, seen = [], [], 0, set()
        if sets:
            yield from flush(keys, sets)
    return run


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared(parts: int):
    """One bucket's shingles -> those held by two texts or more, with that number, dealt by text."""
    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        nodes, sizes, counts = (_joined(table, "nodes", np.int64), _joined(table, "sizes", np.int32),
                                _joined(table, "counts", np.int32))
        tokens = _unpack(table.column("tokens").to_pylist())
        _, first = np.unique(nodes, return_index=True)  # equal sets from different tasks count once
        once = np.zeros(len(nodes), bool)
        once[first] = True
        owner = np.repeat(np.arange(len(nodes), dtype=np.int32), counts)
        if not once.all():
            keep = np.repeat(once, counts)
            owner, tokens = owner[keep], tokens[keep]
        order = np.argsort(tokens)
        ordered = tokens[order]
        again = ordered[1:] == ordered[:-1]
        # Most shingles are held by one text; they go before anything else is worked out.
        more = order[np.r_[False, again] | np.r_[again, False]] if len(order) else order
        del order, ordered, again
        owner, tokens = owner[more], tokens[more]
        start = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]) if len(tokens) else np.empty(0, np.int64)
        held = np.diff(np.r_[start, len(tokens)]).astype(np.int32)
        held_by = np.repeat(held, held)
        tokens |= np.uint64(bucket << 40)
        part = (nodes[owner] % parts).astype(np.int32)
        order = np.lexsort((owner, part))
        owner, tokens, held_by, part = owner[order], tokens[order], held_by[order], part[order]
        edges = np.searchsorted(part, np.arange(parts + 1))
        rows = []
        for p in range(parts):
            own = slice(edges[p], edges[p + 1])
            if edges[p] < edges[p + 1]:
                docs, n = np.unique(owner[own], return_counts=True)
                rows.append((p, nodes[docs].tobytes(), sizes[docs].tobytes(), n.astype(np.int32).tobytes(),
                             tokens[own].tobytes(), held_by[own].tobytes()))
        kinds = [pa.int32()] + [pa.binary()] * 5
        columns = zip(*rows) if rows else [[]] * 6
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        names=["part", "nodes", "sizes", "counts", "tokens", "held_by"])
    return run


def _prefix(size: int, percent: int) -> int:
    """How many of a set's first shingles must hold one that a similar set shares."""
    return size - -(-percent * size // 100) + 1


def _classes(level: int) -> int:
    """Classes of frequent shingles, and by how many shingles prefixes are extended for them."""
    return max(1, (1 << level) // 8)


def index_keys(size: int, tokens: np.ndarray, held_by: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Index keys of one set, from its size and its shared shingles.

    ``tokens`` leave out the shingles no other text holds; they come first in
    the order and fill the prefix before any other.
    """
    alone = size - len(tokens)
    prefix = _prefix(size, percent)
    order = np.lexsort((tokens, held_by))
    tokens, held_by = tokens[order], held_by[order]
    rare = tokens[:max(0, prefix - alone)]
    keys = [rare[held_by[:len(rare)] <= RARE]]
    # A partner's size lies within the threshold, so it shares this level of sizes or the next one.
    level = size.bit_length()
    for shared_level in (level, level + 1):
        if shared_level > level and size * 100 < percent * (1 << level):
            continue
        classes = _classes(shared_level)
        wide = slice(0, max(0, prefix + classes - alone))
        frequent = tokens[wide][held_by[wide] > RARE]
        if len(frequent) < 2:
            continue
        group = (frequent * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(33)) % np.uint64(classes)
        order = np.lexsort((frequent, group))
        frequent, group = frequent[order], group[order]
        for step in range(1, len(frequent)):
            together = group[step:] == group[:-step]
            if not together.any():
                break
            a, b = frequent[:-step][together], frequent[step:][together]
            keys.append((a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xD6E8FEB86659FD93)
                        + np.uint64(shared_level))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _profiles(percent: int):
    """One part's texts with their shared shingles and index keys; texts without keys can't link."""
    def run(table: pa.Table) -> pa.Table:
        nodes, sizes, counts = (_joined(table, "nodes", np.int64), _joined(table, "sizes", np.int32),
                                _joined(table, "counts", np.int32))
        tokens, held_by = _joined(table, "tokens", np.uint64), _joined(table, "held_by", np.int32)
        owner = np.repeat(nodes, counts)
        order = np.argsort(owner, kind="stable")
        tokens, held_by = tokens[order], held_by[order]
        distinct, first = np.unique(nodes, return_index=True)
        edges = np.searchsorted(owner[order], distinct)
        ends = np.r_[edges[1:], len(tokens)]
        out = {"node": [], "n_shingles": [], "tokens": [], "keys": []}
        for node, size, start, end in zip(distinct.tolist(), sizes[first].tolist(), edges, ends):
            if size - (end - start) >= _prefix(size, percent) + _classes(size.bit_length() + 1):
                continue
            keys = index_keys(size, tokens[start:end], held_by[start:end], percent)
            if len(keys):
                out["node"].append(node)
                out["n_shingles"].append(size)
                out["tokens"].append(tokens[start:end].view(np.int64))
                out["keys"].append(keys)
        return pa.table({"node": pa.array(out["node"], pa.int64()),
                         "n_shingles": pa.array(out["n_shingles"], pa.int64()),
                         "tokens": pa.array(out["tokens"], pa.list_(pa.int64())),
                         "keys": pa.array(out["keys"], pa.list_(pa.int64()))})
    return run


def _overlaps(tokens: np.ndarray, owner: np.ndarray, rows: int, against: np.ndarray, holder: np.ndarray,
              columns: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix of common shingles) for some sets after another, against a sorted index of others."""
    first = np.searchsorted(against, tokens)
    found = np.searchsorted(against, tokens, "right") - first
    work = np.cumsum(np.bincount(owner, found, rows))
    start = 0
    while start < rows:
        done = work[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(work, done + COMMON_AT_ONCE)))
        own = slice(*np.searchsorted(owner, (start, end)))
        n = found[own]
        places = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cells = np.repeat(owner[own] - start, n) * columns + holder[places]
        yield start, np.bincount(cells, minlength=(end - start) * columns).reshape(-1, columns)
        start = end


def _compared(percent: int):
    """Two blocks of texts -> a forest of the links between them, as rows (a, b)."""
    def run(table: pa.Table) -> pa.Table:
        nodes, sizes = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
        lists = table.column("tokens").combine_chunks()
        tokens, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        side = table.column("side").to_numpy()
        left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        own = np.repeat(np.arange(len(nodes)), lengths)
        number = np.full(len(nodes), -1)
        number[right] = np.arange(len(right))
        indexed = number[own] >= 0
        order = np.argsort(tokens[indexed], kind="stable")
        against, holder = tokens[indexed][order], number[own[indexed]][order]
        number[:] = -1
        number[left] = np.arange(len(left))
        asking = number[own] >= 0
        met, joined, out = nodes[right], np.arange(len(right)), []
        for start, common in _overlaps(tokens[asking], number[own[asking]], len(left), against, holder, len(right)):
            rows = left[start:start + len(common)]
            linked = 100 * common >= percent * (sizes[rows][:, None] + sizes[right][None] - common)
            linked &= nodes[rows][:, None] != nodes[right][None]
            some = linked.any(1)
            if some.any():
                row_of, joined = forest(linked[some], joined)
                out.append((nodes[rows[some]], met[row_of]))
        # The columns' links are given once, however many steps the rows took.
        more = joined != np.arange(len(right))
        out.append((met[more], met[joined[more]]))
        a, b = (np.concatenate(c) for c in zip(*out))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def linked_sets(texts: DataFrame, total: int, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between set keys of ``texts`` (one text column) that connect all similar sets.

    Every two similar sets are connected by the links; those inside a group that
    is connected already are not all listed.
    """
    buckets = max(8, -(-total // BUCKET_TOKENS))
    shared = (texts.mapInArrow(_dealt(words, buckets), _PACKED).groupBy("bucket")
              .applyInArrow(_shared(buckets), "part int, nodes binary, sizes binary, counts binary, "
                                              "tokens binary, held_by binary"))
    profiles = saved(shared.groupBy("part").applyInArrow(
        _profiles(percent), "node long, n_shingles long, tokens array<long>, keys array<long>"), "shingle-profiles")
    # Texts that share an index key, directly or through others, are compared with each other.
    entries = profiles.select(F.explode("keys").alias("key"), "node")
    firsts = entries.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = entries.join(firsts, "key").where("node != first").select("node", "first").distinct()
    meetings = saved(connected_components(met, "node", "first"), "shingle-meetings")
    sizes = meetings.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    bundles = max(1, meetings.count() // BLOCK_SETS)
    small = F.col("blocks") == 1
    placed = meetings.join(sizes, "root").select(
        "node", "blocks", F.when(small, F.pmod(F.xxhash64("root"), F.lit(bundles))).otherwise(F.col("root")).alias("place"),
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    # Each two blocks of a large group meet in one task; side tells first (-1), second (1) or both (0).
    blocks = (profiles.select("node", "n_shingles", "tokens").join(placed, "node")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "n_shingles", "tokens", "place", "blocks", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), F.signum(F.col("block") - F.col("other")).cast("int").alias("side")))
    return blocks.groupBy("place", "blocks", "low", "high").applyInArrow(_compared(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link when 100 * common shingles >= ``percent`` * all their
    shingles; ``component_id`` is the smallest id reachable by links, the
    document's own included.  Null and wordless texts have no shingles and
    link with nothing.  Rows with a null id are returned too and belong to the
    group of their text; a group of such rows only has a null component.  Rows
    that repeat an id are judged by their own texts.  Other columns are ignored.
    """
    described = saved(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _described(words), "id long, n_shingles long, node long"), "shingle-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    links = saved(linked_sets(docs.select(text_col), total, words, percent), "shingle-links")
    named = smallest_ids(described, links, "a", "b")
    return (described.join(named, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
