"""Centroid clustering of whole-number vectors, sharded by dimension.

Vectors are stored in blocks: some thousand vectors by a slice of their components.
A task takes blocks and the same slices of the centroids, so it never holds whole
vectors. Squared distances over the slices add up to exact ones, which give the
nearest centroid. Each shard then moves its own slice of the centroids to the mean
of their vectors, rounded down.

Blocks are dealt out by key once. Labels go back to the shards by the same key, so
from then on distances and labels are shuffled, but not the vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.staging import stage

#: Components in a shard's slice, vectors in a block, and blocks for one task.
WIDTH, ROWS, BLOCKS = 32, 4096, 16
#: Components must stay below this, so that squared distances fit 64 bits.
LIMIT = 1 << 27


def whole_numbers(vector: Column | str, dimensions: int, scale: float) -> Column:
    """``floor(scale * x)`` of each component x. NULL for a vector with another number
    of components, a missing or non-finite one, or one that exceeds ``LIMIT``."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))  # NaN is above all numbers
    return F.when((F.size(vector) == dimensions) & usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def _to_blocks(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and vectors as blocks of each shard; the first shard keeps the ids."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            ids, vectors = part.columns
            values = vectors.flatten().to_numpy().reshape(len(ids), -1)
            slices = [values[:, i:i + width].tobytes() for i in range(0, values.shape[1], width)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(slices), pa.int64()), pa.array(range(len(slices)), pa.int32()),
                 pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(slices), pa.int32()), ids),
                 pa.array(slices, pa.binary())], ["chunk", "shard", "ids", "block"])
            chunk += 1


def _values(block: bytes, centroids: np.ndarray) -> np.ndarray:
    return np.frombuffer(block, np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)


def _distances(slices: list[np.ndarray], item: tuple) -> tuple[int, np.ndarray]:
    """The squared distances of a block's vectors to all centroids over its slice."""
    (chunk, shard), block = item
    centroids = slices[shard]
    vectors = _values(block, centroids)
    return chunk, (vectors ** 2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids ** 2).sum(1)


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first if several are, and how far it is."""
    return distances.argmin(1), distances.min(1)


def _totals(slices: list[np.ndarray], item: tuple) -> tuple[int, np.ndarray]:
    """The sum of each cluster's vectors over a slice, and their number in a last column."""
    (_, shard), (block, labels) = item
    vectors = _values(block, slices[shard])
    totals = np.zeros((len(slices[shard]), vectors.shape[1] + 1), np.int64)
    order = labels.argsort(kind="stable")
    present, starts = np.unique(labels[order], return_index=True)
    totals[present, :-1] = np.add.reduceat(vectors[order], starts)
    totals[present, -1] = np.diff([*starts, len(labels)])
    return shard, totals


def _moved(slices: list[np.ndarray], item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    """A shard's slice of the centroids at the means; a centroid without vectors stays."""
    shard, totals = item
    counts = totals[:, -1:]
    return shard, np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), slices[shard])


def cluster(vectors: DataFrame, id_col: str, vector_col: str, centroids: np.ndarray, rounds: int,
            width: int = WIDTH) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every vector (``id_col``, ``cluster``, ``distance``
    squared) after ``rounds`` moves of the given ``centroids``, and where these are then.

    Vectors are arrays of int, all as long as a centroid and below ``LIMIT``. Ties go
    to the centroid with the smaller number; one without vectors stays in place. Rows
    with the same id are clustered each on its own. No vectors give no rows."""
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("shard", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(source.schema["id"].dataType)),
                           T.StructField("block", T.BinaryType())])
    stored = stage(source.mapInArrow(partial(_to_blocks, width), schema), "vector-blocks")
    tasks = max(1, math.ceil(stored.count() / BLOCKS))
    blocks = (stored.select("chunk", "shard", "block").rdd
              .map(lambda r: ((r.chunk, r.shard), bytes(r.block))).partitionBy(tasks))
    slices = [centroids[:, i:i + width].astype(np.int64) for i in range(0, centroids.shape[1], width)]

    def assigned() -> RDD:
        return blocks.map(partial(_distances, slices)).reduceByKey(add, tasks).mapValues(_nearest)

    for _ in range(rounds):
        shards = range(len(slices))
        labels = assigned().flatMap(lambda item: [((item[0], shard), item[1][0]) for shard in shards])
        totals = blocks.join(labels, tasks).map(partial(_totals, slices)).reduceByKey(add, len(slices))
        moved = dict(totals.map(partial(_moved, slices)).collect())  # the centroids: their size is given
        slices = [moved.get(shard, old) for shard, old in enumerate(slices)]
    found = spark.createDataFrame(assigned().map(lambda item: (item[0], item[1][0].tolist(), item[1][1].tolist())),
                                  "chunk long, cluster array<int>, distance array<long>", verifySchema=False)
    rows = stored.where("shard = 0").join(found, "chunk").select(F.inline(F.arrays_zip("ids", "cluster", "distance")))
    return rows.withColumnRenamed("ids", id_col), np.hstack(slices)


def cluster_embeddings(spark: SparkSession, data_dir: str, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                       scale: float = 64, seed: int = 1) -> DataFrame:
    """Every usable vector of the embeddings with its cluster, its squared distance
    from the centroid, the sum of these over its cluster and over all, and a digest of
    the centroid. The vectors whose ids have the smallest hashes serve as first centroids."""
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet")
               .select("vec_id", whole_numbers("embedding", dimensions, scale).alias("vector")).where("vector IS NOT NULL"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    found, centroids = cluster(vectors, "vec_id", "vector", centroids, rounds)
    found = stage(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    per_cluster = inertia.withColumn("inertia", F.lit(total).cast("long")).join(names, "cluster")
    return found.join(F.broadcast(per_cluster), "cluster").select(  # a row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
