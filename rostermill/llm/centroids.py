"""Cluster vectors around centroids, with a vector approximation file.

Each vector is also kept as one small cell number per dimension.  For every cell a table
holds the least and greatest squared distance to each centroid, so a few additions per vector
bound its distances.  Full vectors are compared only with the centroids whose bounds overlap the
best one's; most of them need a few comparisons, and some none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.common import stored
from rostermill.sources.tables import read_table

# Cells per dimension (6 bits) and how many vectors set their bounds.
CELLS = 64
CELL_SAMPLE = 4096
# Components are held within this bound, so that squared distances fit 64 bits.
LIMIT = 1 << 27
CHUNK = 2048


def whole_components(vector):
    """Components as integers, floor(256 * x), within LIMIT."""
    return F.transform(vector, lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * 256), F.lit(LIMIT).cast("long")), F.lit(-LIMIT).cast("long")).cast("int"))


def usable_vectors(table: DataFrame, dimensions: int, id_col: str, vector_col: str) -> DataFrame:
    """id and integer components of the vectors with ``dimensions`` finite components."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col)
    return table.filter((F.size(vector) == dimensions) & F.forall(vector, finite)) \
        .select(F.col(id_col).alias("id"), whole_components(vector).alias("vector"))


def _approximate(edges: np.ndarray):
    """Add each vector's cells; vectors and cells become bytes."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy()).astype("<i4")
            cells = np.stack([np.searchsorted(e, v, side="right") for e, v in zip(edges, vectors.T)], axis=1)
            yield pd.DataFrame({"id": batch["id"], "cells": [c.tobytes() for c in cells.astype(np.uint8)],
                                "vector": [v.tobytes() for v in vectors]})
    return encode


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Per dimension and cell, the least and then the greatest squared distance to each centroid."""
    ends = np.full((len(edges), 1), LIMIT)
    low = np.hstack([-ends, edges])[:, :, None] - centroids.T[:, None, :]
    high = np.hstack([np.maximum(edges - 1, -LIMIT), ends])[:, :, None] - centroids.T[:, None, :]
    greatest = np.maximum(low ** 2, high ** 2)
    least = np.where((low <= 0) & (high >= 0), 0, np.minimum(low ** 2, high ** 2))
    return np.concatenate([least, greatest], axis=2)


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first of equally near ones."""
    k = len(centroids)
    bounds = np.zeros((len(cells), 2 * k), dtype=np.int64)
    for table, cell in zip(tables, cells.T):
        bounds += table[cell]
    least, greatest = bounds[:, :k], bounds[:, k:]
    possible = least <= greatest.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    rows, others = np.nonzero(possible & (possible.sum(axis=1) > 1)[:, None])
    exact = np.full(possible.shape, np.iinfo(np.int64).max)
    exact[rows, others] = ((vectors[rows].astype(np.int64) - centroids[others]) ** 2).sum(axis=1)
    open_rows = np.unique(rows)
    found[open_rows] = exact[open_rows].argmin(axis=1)
    return found


def _assigned(batches: Iterator[pd.DataFrame], centroids: np.ndarray, edges: np.ndarray):
    """Ids, vectors and nearest centroids, a chunk at a time."""
    tables, size = distance_tables(edges, centroids), centroids.shape[1]
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            part = batch[at:at + CHUNK]
            cells = np.frombuffer(b"".join(part["cells"]), dtype=np.uint8).reshape(-1, size)
            vectors = np.frombuffer(b"".join(part["vector"]), dtype="<i4").reshape(-1, size)
            yield part["id"], vectors, nearest(cells, vectors, centroids, tables)


def _sums(centroids: np.ndarray, edges: np.ndarray):
    """Per centroid and dimension, the sum and number of one task's vectors."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for _, vectors, chosen in _assigned(batches, centroids, edges):
            counts += np.bincount(chosen, minlength=len(centroids))
            order = np.argsort(chosen, kind="stable")
            heads = np.flatnonzero(np.diff(chosen[order], prepend=-1))
            totals[chosen[order][heads]] += np.add.reduceat(vectors[order].astype(np.int64), heads)
        cluster, dimension = np.nonzero(np.broadcast_to(counts[:, None] > 0, centroids.shape))
        yield pd.DataFrame({"cluster": cluster, "dimension": dimension, "total": totals[cluster, dimension],
                            "n": counts[cluster]})
    return add


def _distances(centroids: np.ndarray, edges: np.ndarray):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, vectors, chosen in _assigned(batches, centroids, edges):
            yield pd.DataFrame({"id": ids, "cluster": chosen.astype(np.int32),
                                "distance": ((vectors - centroids[chosen]) ** 2).sum(axis=1)})
    return measure


def cluster_vectors(table: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster of every usable vector (id, cluster, distance) and the final centroids.

    Components become integers, floor(256 * x).  The first centroids are the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256; each round assigns all vectors to their nearest
    centroid and moves each centroid to the floored mean of its vectors.  Centroids without
    vectors stay; of equally near ones the first is taken, so reruns agree.

    Vectors with another number of components, or with null or non-finite ones, are left out.
    Rows that repeat an id count each; rows without an id are clustered but start no centroid unless
    too few others exist.  With fewer vectors than ``clusters`` there are as many centroids; an
    empty table gives no rows.  Components beyond 2**27 in size count as that.
    """
    usable = usable_vectors(table, dimensions, id_col, vector_col)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sample = usable.orderBy(rank.asc_nulls_last(), "vector").limit(CELL_SAMPLE).select("vector").toPandas()
    sample = np.array(sample["vector"].tolist(), dtype=np.int64).reshape(-1, dimensions)
    centroids = sample[:clusters]
    # Cells of equal width over the sample's range; the outermost reach to the limits.
    spread = sample if len(sample) else np.zeros((1, dimensions))
    edges = np.linspace(spread.min(axis=0), spread.max(axis=0) + 1, CELLS - 1, axis=1).astype(np.int64)
    coded = stored(usable.mapInPandas(_approximate(edges), "id long, cells binary, vector binary"), "vectors")
    for _ in range(rounds if len(centroids) else 0):
        sums = coded.mapInPandas(_sums(centroids, edges), "cluster int, dimension int, total long, n long") \
            .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        centroids = centroids.copy()
        centroids[sums["cluster"], sums["dimension"]] = sums["total"] // sums["n"]
    return coded.mapInPandas(_distances(centroids, edges), "id long, cluster int, distance long"), centroids


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and centroid of every vector, with the distances summed over its
    cluster and over all; a sum that exceeds 64 bits is null."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found = stored(found, "clusters")
    names = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    # One row per centroid.
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = inertia.join(names, "cluster").crossJoin(found.agg(F.try_sum("distance").alias("inertia")))
    return found.join(F.broadcast(inertia), "cluster") \
        .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
