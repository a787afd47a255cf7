"""Whitening of embeddings: uncorrelated components of unit variance, by distributed block matrices.

Vectors are put on a grid of whole numbers first, so that counts, sums and
distances from the mean are exact however the rows are spread.  The centred
rows become a block matrix; multiplying it by its own transpose gives the
scatter, which is as small as a vector is long.  Its eigenvectors are found on
the driver, and a second block multiplication projects all rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import saved

SCALE, SHIFT = 1024, 100_000  # a component c becomes floor(SCALE * c) + SHIFT
COMPONENTS = 8
BLOCK_ROWS = 4_096  # vectors in one block of the matrix
BLOCKS_TOGETHER = 16  # blocks whose products are added up in one task
NO_VARIANCE = 1e-12  # of the largest eigenvalue: directions below it can't be scaled to unit variance


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``row``, counting from 0 without gaps: places in the stored files, after the rows of the files before."""
    placed = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    before = Window.orderBy("first_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (placed.groupBy(F.col("file").alias("first_file")).agg(F.count("*").alias("held"))
             .withColumn("start", F.coalesce(F.sum("held").over(before), F.lit(0))).drop("held"))
    return (placed.join(files, F.col("file") == F.col("first_file"))
            .withColumn("row", F.col("start") + F.col("place")).drop("file", "first_file", "start", "place"))


def _scatter(centred: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    All blocks add up to a single one, so the middle dimension is dealt over
    tasks, each of which adds up its own blocks first.  Python's ``multiply``
    lacks that parameter, so the method behind it is called.
    """
    across = centred.transpose()._java_matrix_wrapper
    splits = max(1, centred.numRowBlocks // BLOCKS_TOGETHER)
    product = across.call("multiply", centred._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def _projected(spark: SparkSession, centred: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """Rows (row, whitened): each row's products with the columns of ``onto``."""
    width, parts = onto.shape
    weights = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, parts, onto.ravel("F").tolist()))], 1)
    product = centred.multiply(BlockMatrix(weights, width, parts)).blocks.map(
        lambda block: (block[0][0], block[1].numRows, block[1].toArray().ravel().tolist()))
    values = spark.createDataFrame(product, "block long, held int, entries array<double>")
    return (values.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("held") - 1)))
            .select((F.col("block") * BLOCK_ROWS + F.col("place")).alias("row"),
                    F.slice("entries", F.col("place") * parts + 1, F.lit(parts)).alias("whitened")))


def _identity_error(projected: DataFrame, parts: int) -> float:
    """Largest absolute entry of the projected rows' covariance minus the identity."""
    value = lambda k: F.col("whitened")[k]
    means = projected.agg(*[F.avg(value(k)) for k in range(parts)]).first()
    pairs = [(i, j) for i in range(parts) for j in range(i, parts)]
    found = projected.agg(*[F.avg((value(i) - F.lit(means[i])) * (value(j) - F.lit(means[j]))) for i, j in pairs]).first()
    return max(abs(covariance - (i == j)) for covariance, (i, j) in zip(found, pairs))


def _whitened(stored: DataFrame, width: int, components: int) -> DataFrame | None:
    """``whiten_vectors`` for the stored rows (id, x) of one length; nothing if they don't vary."""
    spark = stored.sparkSession
    sums = {r["at"]: r for r in stored.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(19,0)")).alias("total"), F.count("*").alias("n")).collect()}
    n = sums[0].n
    # n times the distance from the mean is a whole number in every dimension.
    total = F.array(*[F.lit(sums[at].total).cast("decimal(38,0)") for at in range(width)])
    away = F.zip_with("x", total, lambda x, t: (x.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - t).cast("decimal(19,0)"))
    square = lambda sum_, d: (sum_ + d * d).cast("decimal(38,0)")
    rows = saved(_numbered(stored).withColumn("away", away).select(
        "id", "row", F.aggregate("away", F.lit(0).cast("decimal(38,0)"), square).alias("deviation"),
        F.transform("away", lambda d: d.cast("double") / float(n)).alias("centred")), "centred-vectors")
    vectors = rows.select("row", array_to_vector("centred").alias("vector"))
    centred = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), 0, width).toBlockMatrix(BLOCK_ROWS, width)
    covariance = _scatter(centred) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > NO_VARIANCE * max(values[-1], 1)]
    if not order:
        return None
    projected = saved(_projected(spark, centred, directions[:, order] / np.sqrt(values[order])), "whitened-vectors")
    explained = F.array(*[F.lit(float(values[k] / values.sum())) for k in order])
    return (rows.select("id", "row", "deviation").join(projected, "row")
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"),
                    F.lit(_identity_error(projected, len(order))).alias("identity_error")))


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the id, ``component`` (from 1, most variance first) and ``whitened``.

    ``n`` is the number of vectors; ``deviation`` is the exact sum over the
    dimensions of the squares of n times the distance from the mean;
    ``explained`` is the component's part of all variance, and ``identity_error``
    how far the covariance of all ``whitened`` values is from the identity.

    Vectors that are null or empty or hold a null or non-finite component have
    no rows.  Repeated rows count and return as often as they occur, null ids
    included.  Vectors of different lengths can't share components, so each
    length is whitened by itself.  Directions without variance have no component:
    vectors that are all equal give no rows.  Other columns are ignored.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    usable = vectors.where(finite & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), x.alias("x"))
    stored = saved(usable, "whole-vectors")
    widths = sorted(r.width for r in stored.select(F.size("x").alias("width")).distinct().collect())
    found = []
    for width in widths:
        own = stored if len(widths) == 1 else saved(stored.where(F.size("x") == width), "vectors-of-a-length")
        found.append(_whitened(own, width, components))
    found = [df for df in found if df is not None]
    if not found:
        return vectors.sparkSession.createDataFrame(
            [], f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n long, "
                "deviation decimal(38,0), whitened double, explained double, identity_error double")
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)
