"""Embedding whitening with distributed block matrices.

Vectors are scaled to whole numbers. The components are fitted to the list of distinct
vectors: its centred rows are numbered, cut into blocks over the cluster and multiplied by
their own transpose. Only that product, as large as the square of the dimension, comes to the
driver, which finds its eigenvectors. Multiplied by the resulting whitening matrix, the
blocks give coordinates that are uncorrelated and of variance one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dirloom.operators.components import stored
from dirloom.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
BLOCK_ROWS = 4096
OUTPUT = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def scaled(df: DataFrame, vector: str, key: str, scale: int) -> DataFrame:
    """``key`` and ``x``, the vector in whole steps of ``1 / scale``; incomplete vectors are left out."""
    fine = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    whole = df.select(F.col(key), F.col(vector).cast("array<double>").alias("v")).where(F.forall("v", fine) & (F.size("v") > 0))
    return whole.select(key, F.transform("v", lambda c: F.floor(c * scale).cast("long")).alias("x"))


def numbered(vectors: DataFrame) -> DataFrame:
    """The stored vectors with gapless numbers from 0 in column ``index``."""
    place = F.monotonically_increasing_id()
    rows = stored(vectors.select("x", F.shiftright(place, 33).alias("part"), place.alias("place")), "distinct-vectors")
    # One row per partition: its first place, and how many rows the partitions before it hold.
    parts = rows.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(starts, "part").select((F.col("place") + F.col("shift")).alias("index"), "x")


def block_matrix(rows: DataFrame, columns: int) -> BlockMatrix:
    """A distributed matrix from ``index`` and the array of doubles ``row``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("row")), "row")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, columns)


def scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The product of the matrix with its transpose from the left, summed up in ``splits`` parts.

    Without parts, all blocks would meet in the one task of the only block of the result.
    """
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened(df: DataFrame, vector: str = "embedding", key: str = "vec_id", count: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Per row and component: its whitened coordinate and how well the components fit.

    Columns: ``key``; ``component`` from 1 by falling variance, up to ``count``; ``n`` distinct
    vectors; ``deviation``, the sum of squares of ``n * x - sum`` over the dimensions, exact (an
    overflow raises an error); ``whitened``; ``explained``, the component's share of all variance;
    ``identity_error``, how far the covariance of the whitened list is from the identity.

    Vectors that are null or empty or hold null, NaN or infinite entries are left out; the others must
    have one length. Equal vectors count once for the fit and all get a row. Components without
    variance, as of equal vectors only, are left out too. Other columns are ignored.
    """
    spark = df.sparkSession
    rows = scaled(df, vector, key, scale)
    fit = stored(numbered(rows.select("x").distinct()), "numbered-vectors")
    sums = fit.select(F.posexplode("x").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x").alias("sum"), F.count("*").alias("n"))
    sums = sums.orderBy("dimension").collect()
    none = rows.select(key, *[F.lit(None).cast(kind).alias(name) for name, kind in OUTPUT.items()]).limit(0)
    if not sums:
        return none
    n, dimensions = sums[0]["n"], len(sums)
    if any(row["n"] != n for row in sums):
        raise ValueError("the vectors differ in length")
    total = F.array(*[F.lit(row["sum"]) for row in sums])
    mean = F.array(*[F.lit(row["sum"] / n) for row in sums])
    centred = block_matrix(fit.select("index", F.zip_with("x", mean, lambda x, m: x - m).alias("row")), dimensions)
    splits = int(spark.conf.get("spark.sql.shuffle.partitions"))
    variances, vectors = np.linalg.eigh(scatter(centred, splits) / n)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    trace = variances.sum()
    real = int((variances[:count] > trace * dimensions * np.finfo(float).eps).sum())
    if not real:
        return none
    matrix = vectors[:, :real] / np.sqrt(variances[:real])
    weights = block_matrix(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(matrix)], "index long, row array<double>"), real)
    # The right factor's row blocks have to be as high as the left one's column blocks are wide.
    weights = weights.toIndexedRowMatrix().toBlockMatrix(dimensions, real)
    # The matrix needs a name: its Java object goes with the last Python reference to it.
    coordinates = centred.multiply(weights).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", coordinates._java_matrix_wrapper._java_model)
    placed = stored(projected.select("index", vector_to_array("vector").alias("z")).join(fit, "index").select("x", "z"), "whitened-vectors")
    pairs = [(i, j) for i in range(real) for j in range(i + 1)]
    covariance = placed.agg(*[F.covar_pop(F.col("z")[i], F.col("z")[j]).alias(f"{i}_{j}") for i, j in pairs]).first()
    error = max(abs(covariance[f"{i}_{j}"] - (i == j)) for i, j in pairs)
    squares = F.aggregate(F.zip_with("x", total, lambda x, s: (x * n - s) * (x * n - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    shares = F.array(*[F.lit(float(v / trace)) for v in variances[:real]])
    return (
        rows.join(placed.withColumn("deviation", squares), "x")
        .select(key, "deviation", F.posexplode(F.arrays_zip(F.col("z").alias("whitened"), shares.alias("explained"))).alias("at", "of"))
        .select(
            key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
            "of.whitened", "of.explained", F.lit(float(error)).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every complete embedding along the first components."""
    return whitened(read_table(spark, tables_dir, "embeddings"))
