"""Exact k-means clusters of vectors, with zone maps along a Hilbert curve.

Components become integers first, so every distance and mean is exact and
reruns agree.  Vectors are then ordered along a Hilbert curve through the
directions in which the first centroids differ most, and cut into small
blocks.  Each block keeps the smallest box around its vectors.  A centroid is
compared with a block's vectors only if its distance from the box is no more
than what the block needs to reach a centroid at all, which never excludes the
nearest one.

Rounds read the stored blocks.  A task returns one sum per centroid, so what
reaches the driver depends on the number of centroids only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.tables import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors with larger components have squared distances beyond 64-bit integers.
LARGEST = 2.0**18
BLOCK_VECTORS = 16
CURVE_AXES, CURVE_BITS = 8, 7

RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of every cell (a row of coordinates below ``2**bits``) on the Hilbert curve through all cells."""
    axes = list(cells.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turn) >> bit & 1
    return keys


def _integers(size: int):
    """Usable vectors as little-endian 32-bit integers; the others are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting = np.equal(batch.column(1).value_lengths().fill_null(-1).to_numpy(zero_copy_only=False), size)
            rows = batch.filter(pa.array(fitting))
            values = rows.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = (np.abs(values) < LARGEST).all(1)  # false for NaN, which also stands for null
            whole = np.floor(SCALE * values[usable]).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).filter(pa.array(usable)), pa.array([v.tobytes() for v in whole], pa.binary())], ["vec_id", "vector"])

    return run


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Concatenated vectors of a binary column, one per row."""
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def _curve_places(axes: np.ndarray, low: np.ndarray, width: np.ndarray):
    """Adds ``place``, the Hilbert key of the vector's coordinates along the first axes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                along = _matrix(batch.column(1), len(axes)) @ axes[:, :len(low)]
                cells = np.clip((along - low) / width * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, CURVE_BITS))],
                                                 ["vec_id", "vector", "place"])

    return run


def _blocks(axes: np.ndarray):
    """Runs of rows as blocks: their ids, their vectors and the corners of their box along ``axes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.arange(0, batch.num_rows, BLOCK_VECTORS)
            ends = np.append(starts[1:], batch.num_rows).astype(np.int32)
            offsets = pa.array(np.append(0, ends).astype(np.int32))
            vectors = _matrix(batch.column(1), len(axes))
            turned = vectors @ axes
            corners = [pa.array([c.tobytes() for c in edge.reduceat(turned, starts)], pa.binary()) for edge in (np.minimum, np.maximum)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(offsets, batch.column(0)),
                 pa.array([vectors[a:b].astype("<i4").tobytes() for a, b in zip(starts, ends)], pa.binary()), *corners],
                ["ids", "vectors", "low", "high"])

    return run


def nearest(vectors: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray,
            centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of every vector's nearest centroid (of equally near ones the smallest) and the squared distance.

    ``starts`` are the blocks' first vectors, ``low`` and ``high`` the corners of their boxes.
    """
    turned = centroids @ axes
    outside = np.stack([(np.maximum(np.maximum(low - c, c - high), 0) ** 2).sum(1) for c in turned], 1)
    middle = (low + high) / 2
    probe = np.argmin(np.stack([((middle - c) ** 2).sum(1) for c in turned], 1), 1)
    sizes = np.diff(np.append(starts, len(vectors)))
    apart = vectors - centroids[np.repeat(probe, sizes)]
    reach = np.maximum.reduceat(np.einsum("ij,ij->i", apart, apart), starts)
    candidate = outside <= (reach * (1 + 1e-9) + 1e-3)[:, None]  # with room for rounding in the turned coordinates
    best, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(np.repeat(candidate[:, number], sizes))
        apart = vectors[rows] - centroid
        found = np.einsum("ij,ij->i", apart, apart)
        closer = found < distance[rows]
        best[rows[closer]], distance[rows[closer]] = number, found[closer]
    return best, distance


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, clusters and distances of each batch of blocks."""
    size = len(axes)
    for batch in batches:
        if batch.num_rows:
            ids = batch.column(0)
            starts = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))[:-1]
            low, high = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.float64).reshape(-1, size) for i in (2, 3))
            vectors = _matrix(batch.column(1), size)
            yield ids.flatten(), vectors, *nearest(vectors, starts, low, high, centroids, axes)


def _sums(centroids: np.ndarray, axes: np.ndarray):
    """Number and componentwise sum of the vectors nearest to each centroid, a row per centroid and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, axes):
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            count += np.bincount(cluster, minlength=len(centroids))
            total[found] += np.add.reduceat(vectors[order], first)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(count), pa.array(list(total))],
                                         ["cluster", "n", "total"])

    return run


def _members(centroids: np.ndarray, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _first_centroids(vectors: DataFrame, clusters: int, seed: int, size: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([np.frombuffer(r["vector"], "<i4") for r in rows], np.int64).reshape(-1, size)


def centroid_clusters(table: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64,
                      id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of k-means, with its squared distance.

    Components are ``floor(256 * x)``.  Vectors need exactly ``size``
    components, none null, infinite, NaN or of 2**18 and more; others have no
    row.  The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``.  Means are rounded down; a centroid without vectors stays
    where it is.  Of equally near centroids the smaller number counts.
    Repeated rows are clustered each; ids may be null.  ``cluster_inertia``
    and ``inertia`` are the distances summed over the cluster and over all
    vectors, ``centroid`` the final centroid.  Without usable vectors the
    result is empty.
    """
    spark = table.sparkSession
    given = table.select(F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>"))
    kept = stored(given.mapInArrow(_integers(size), "vec_id long, vector binary"), "vectors")
    centroids = _first_centroids(kept, clusters, seed, size)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    spread = centroids - centroids.mean(0)
    axes = np.linalg.svd(spread, full_matrices=True)[2].T
    along = centroids @ axes[:, :CURVE_AXES]
    width = np.maximum(2 * (along.max(0) - along.min(0)), 1)
    low = (along.max(0) + along.min(0) - width) / 2
    placed = kept.mapInArrow(_curve_places(axes, low, width), "vec_id long, vector binary, place long")
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "vector")
    blocks = stored(ordered.mapInArrow(_blocks(axes), "ids array<long>, vectors binary, low binary, high binary"), "blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids, axes), "cluster int, n long, total array<long>")
        totals = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total"))
        for row in totals.where("n > 0").collect():
            centroids[row["cluster"]] = [total // row["n"] for total in row["total"]]
    members = stored(blocks.mapInArrow(_members(centroids, axes), "vec_id long, cluster int, distance long"), "members")
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(number, own, sum(inertia.values()), centroids[number].tolist()) for number, own in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
