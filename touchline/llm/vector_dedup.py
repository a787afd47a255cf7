"""Near-duplicate vectors by product quantisation, with every link confirmed by its exact cosine.

Unit vectors are filed in coarse inverted lists.  Within a list each vector is
stored as its residual's nearest codewords in a few subspaces, together with
the length of what the codes leave out.  A query reads its distances to all
entries of a list from small lookup tables, keeps those that could be near
enough given that length, and compares these by exact cosine.

Lists are stored as packed blocks, each vector once.  Every two blocks of a label
then meet by a join that reads the stored blocks again and again instead of
copying vectors to where they are compared: disk grows with the vectors, not with
the pairs of blocks.  A block's centre and radius tell which vectors of another
block can have a neighbour in it.  So no link is lost to the index; its training
sample only decides how much work is saved.

Equal vectors are one node with a count.  A comparison returns link counts and a
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import forest, smallest_ids
from touchline.llm.tables import saved

THRESHOLD = 0.93
TRAINING_ROWS = 20_000  # the index is fitted on at most so many vectors
LIST_ROWS = 4_000  # vectors of one label per inverted list aimed at
BLOCK_ROWS = 4_000  # vectors of a list stored and compared together, at most
SUBSPACES = 8
CODEWORDS = 64


def _square_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T, 0)


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; an empty cell keeps its centre."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _square_distances(x, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very large or small values stay in range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


@dataclass
class VectorIndex:
    """Coarse centroids and, per subspace of the residuals, the codewords."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    cuts: list[slice]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> VectorIndex:
        sample = _unit(sample)
        centroids = _centres(sample, lists)
        residuals = sample - centroids[_square_distances(sample, centroids).argmin(1)]
        edges = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return cls(centroids, [_centres(residuals[:, c], CODEWORDS) for c in cuts], cuts)

    def place(self, x: np.ndarray) -> np.ndarray:
        """Each vector's list."""
        return np.concatenate([_square_distances(part, self.centroids).argmin(1)
                               for part in np.array_split(x, -(-len(x) // 2000))]).astype(np.int32)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes per subspace, and the length of what they leave out."""
        codes = np.stack([_square_distances(residuals[:, c], book).argmin(1)
                          for c, book in zip(self.cuts, self.codebooks)])
        rest = residuals - np.concatenate([book[k] for book, k in zip(self.codebooks, codes)], axis=1)
        return codes, np.sqrt((rest * rest).sum(1))

    def distances(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of residual queries to coded entries, summed from one lookup table per subspace."""
        total = np.zeros((len(queries), codes.shape[1]))
        for cut, book, own in zip(self.cuts, self.codebooks, codes):
            total += _square_distances(queries[:, cut], book)[:, own]
        return np.sqrt(total)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _listed(models: dict[int, VectorIndex]):
    """Add its list to every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            own = np.zeros(len(widths), np.int32)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                own[rows] = models[int(width)].place(_unit(_matrix(batch.column("vector").take(pa.array(rows)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], names=[*batch.schema.names, "list"])
    return run


_BLOCK = "width int, list int, block long, nodes binary, copies binary, vectors binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors sorted by label, width and list -> one row per block, named by its first node."""
    def pack(rows: pa.Table) -> pa.RecordBatch:
        nodes = rows.column("node").to_numpy()
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        first = rows.slice(0, 1)
        return pa.RecordBatch.from_arrays(
            [*(first.column(c).combine_chunks() for c in ("label", "width", "list")), pa.array([nodes[0]], pa.int64()),
             *(pa.array([part.tobytes()], pa.binary()) for part in (nodes, rows.column("copies").to_numpy(), vectors))],
            names=["label", "width", "list", "block", "nodes", "copies", "vectors"])

    held, place = [], None
    for batch in batches:
        places = list(zip(*(batch.column(c).to_pylist() for c in ("label", "width", "list"))))
        start = 0
        while start < len(places):
            if places[start] != place or sum(map(len, held)) >= BLOCK_ROWS:
                if held:
                    yield pack(pa.Table.from_batches(held))
                held, place = [], places[start]
            end, last = start, min(len(places), start + BLOCK_ROWS - sum(map(len, held)))
            while end < last and places[end] == place:
                end += 1
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pack(pa.Table.from_batches(held))


def _compared(models: dict[int, VectorIndex], threshold: float, reach: float, kind: str):
    """Two blocks of a label: link counts and a forest of the links between them."""
    def block(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.frombuffer(row[f"{side}_vectors"], np.float32 if kind == "float" else np.float64).astype(np.float64).reshape(-1, row["width"])
        return np.frombuffer(row[f"{side}_nodes"], np.int64), np.frombuffer(row[f"{side}_copies"], np.int64), _unit(vectors)

    def links(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        model, same = models[row["width"]], row["a_block"] == row["b_block"]
        nodes, copies, x = block(row, "a")
        other_nodes, other_copies, y = block(row, "b")
        middle = y.mean(0, keepdims=True)
        radius = np.sqrt(_square_distances(y, middle).max())
        asking = np.flatnonzero(np.sqrt(_square_distances(x, middle)[:, 0]) <= radius + reach + 1e-7)
        if not len(asking):
            return
        centroid = model.centroids[row["b_list"]]
        codes, left_out = model.encode(y - centroid)
        for queries in np.array_split(asking, -(-len(asking) // 1000)):
            near = model.distances(x[queries] - centroid, codes) - left_out <= reach + 1e-7
            if same:
                near[np.arange(len(queries)), queries] = False
            some_q, some_e = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(some_q):
                continue
            linked = near[np.ix_(some_q, some_e)] & (x[queries[some_q]] @ y[some_e].T >= threshold)
            keep_q, keep_e = linked.any(1), linked.any(0)
            if not keep_q.any():
                continue
            linked = linked[np.ix_(keep_q, keep_e)]
            q, e = queries[some_q[keep_q]], some_e[keep_e]
            row_of, column_of = forest(linked)
            yield nodes[q], linked @ other_copies[e], other_nodes[e][row_of]
            # Within one block every vector asks for itself.
            back = np.zeros(len(e), np.int64) if same else copies[q] @ linked
            yield other_nodes[e], back, other_nodes[e][column_of]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for found in links(batch.slice(i, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["node", "links", "root"])
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null and their cosine, in
    double precision, is at least ``threshold``.  Null, empty and zero vectors,
    and those with a null or non-finite component, link with nothing, as do
    vectors of different length.  ``component_id`` is the smallest id reachable
    by links, the vector's own included; ``kept`` marks the vector of that id.
    A row with a null id takes part, is never kept unless no id is in reach,
    and then has a null component.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    vector = F.col("vector")
    usable = (F.col("label").isNotNull() & vector.isNotNull()
              & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(vector, lambda v: v != 0))
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal keys.
    kind = "float" if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else "double"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.transform(vector_col, lambda v: v.cast(kind) + F.lit(0.0).cast(kind)).alias("vector"))
    rows = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    nodes = saved(rows.where("node is not null").groupBy("node", "label", "vector").agg(F.count("*").alias("copies"))
                  .withColumn("width", F.size("vector")), "vector-nodes")
    rows = saved(rows.select("id", "node"), "vector-rows")
    models = {}
    largest = nodes.groupBy("width", "label").count().groupBy("width").agg(F.max("count"))
    for width, n in largest.collect():
        sample = (nodes.where(F.col("width") == width).orderBy(F.xxhash64("node"), "node")
                  .limit(TRAINING_ROWS).select("vector").toArrow())
        models[width] = VectorIndex.fit(_matrix(sample.column("vector")), int(min(2000, max(1, n // LIST_ROWS))))
    label_type = nodes.schema["label"].dataType.simpleString()
    place = ["label", "width", "list", "node"]
    listed = nodes.mapInArrow(_listed(models), f"node long, label {label_type}, vector array<{kind}>, copies long, width int, list int")
    blocks = saved(listed.repartitionByRange(*place).sortWithinPartitions(*place)
                   .mapInArrow(_packed, f"label {label_type}, {_BLOCK}"), "vector-blocks")
    sides = [blocks.select("label", "width", *[F.col(c).alias(f"{side}_{c}") for c in blocks.columns[2:]]) for side in "ab"]
    # Every two stored blocks are read where they meet; other joins would first copy them there.
    pairs = sides[0].join(sides[1].hint("shuffle_replicate_nl"), ["label", "width"]).where("a_block <= b_block")
    found = saved(pairs.drop("label").mapInArrow(_compared(models, threshold, reach, kind), "node long, links long, root long"),
                  "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = smallest_ids(rows, found, "node", "root")
    about = nodes.select("node", "copies").join(counts, "node", "left").join(named, "node")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (rows.select("id", "node").join(about, "node", "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))
