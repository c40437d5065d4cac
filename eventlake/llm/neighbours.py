"""Approximate nearest neighbours through an inverted multi-index.

Vectors are cut into two halves, each quantised by its own codebook, and the pair of nearest
centroids names a vector's cell. A query walks the cells in order of summed distance, by a heap
over pairs of centroids, until they hold enough vectors, and the entries of those cells are ranked
by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.tables import stored

#: Vectors that the codebooks are fitted on at most: those with the smallest hash of their id.
SAMPLE_ROWS = 10_000
#: Centroids of each half.
CENTROIDS = 128
#: Entries that share their first centroid, and queries for them, that one task compares at once.
BLOCK_ROWS = 4096


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, started from points far apart."""
    rng = np.random.default_rng(7)
    centroids = points[rng.choice(len(points), 1)]
    nearest = ((points - centroids[0]) ** 2).sum(1)
    while len(centroids) < min(size, len(points)) and nearest.sum() > 0:
        chosen = points[rng.choice(len(points), p=nearest / nearest.sum())]
        centroids = np.vstack([centroids, chosen])
        nearest = np.minimum(nearest, ((points - chosen) ** 2).sum(1))
    for _ in range(rounds):
        owner = distances(points, centroids).argmin(1)
        for k in np.unique(owner):
            centroids[k] = points[owner == k].mean(0)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids."""
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def cells_in_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """The cells nearest to a query by summed distance of their centroids, until they hold ``enough`` vectors."""
    rows, columns = first.argsort(), second.argsort()
    heap, seen, cells, held = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heappop(heap)
        cell = int(rows[i] * len(second) + columns[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(rows) and j < len(columns) and (i, j) not in seen:
                seen.add((i, j))
                heappush(heap, (first[rows[i]] + second[columns[j]], i, j))
    return cells


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, least_share: float = 0.4, least: int = 200) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance, itself left out.

    ``vectors`` has vec_id and embedding; ``queries`` holds the vec_id of those to search for. Returns
    query_id, rank, vec_id and score, the distance, nearest first and ties to the smaller vec_id.
    A query looks at cells with ``least`` vectors or ``least_share`` of the distinct ones, whichever
    is more. The default share finds nine in ten neighbours even among vectors without any clusters;
    clustered ones need far less. Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    those without an id or with another length than the sampled ones. Repeated rows count once.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)).select("vec_id", "embedding")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], result)
    width = int(np.bincount([len(x) for x in sample.column("embedding")]).argmax())
    usable = usable.where(F.size(value) == width)
    points = _matrix(sample.filter(pa.array([len(x) == width for x in sample.column("embedding")])).column("embedding"))
    half = (width + 1) // 2
    books = [codebook(points[:, :half], CENTROIDS), codebook(points[:, half:], CENTROIDS) if width > half else np.zeros((1, 0))]
    n_cells = len(books[0]) * len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1))
            cell = distances(points[:, :half], books[0]).argmin(1) * len(books[1]) + distances(points[:, half:], books[1]).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], names=["vec_id", "embedding", "twin", "cell"])

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest. Equal vectors
    # share a twin number, and queries with one are searched for once.
    usable = usable.distinct().withColumn("twin", F.xxhash64("embedding"))
    order = F.row_number().over(Window.partitionBy("twin").orderBy("vec_id"))
    index = stored(
        usable.withColumn("copy", order).where(F.col("copy") <= k + 1).drop("copy")
        .mapInArrow(assign, "vec_id bigint, embedding array<float>, twin bigint, cell int"),
        "vector-index",
    )
    asked = stored(usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"), "vector-queries")
    sizes = np.zeros(n_cells, dtype=np.int64)
    for row in index.groupBy("cell").count().collect():  # at most CENTROIDS squared rows
        sizes[row["cell"]] = row["count"]
    enough = max(least, int(least_share * sizes.sum()))
    shape = (len(books[0]), len(books[1]))
    blocks = -(-sizes.reshape(shape).sum(1) // BLOCK_ROWS)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1))
            near = [distances(points[:, :half], books[0]), distances(points[:, half:], books[1])]
            found = []  # (row, first centroid, its second centroids, block)
            for row, (a, b) in enumerate(zip(*near, strict=True)):
                wanted = np.zeros(n_cells, dtype=bool)
                wanted[cells_in_order(a, b, sizes, enough)] = True
                for first in np.flatnonzero(wanted.reshape(shape).any(1)).tolist():
                    seconds = np.flatnonzero(wanted.reshape(shape)[first]).tolist()
                    found += [(row, first, seconds, block) for block in range(blocks[first])]
            rows, firsts, seconds, places = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    batch.column(1).take(pa.array(rows)),
                    pa.array(firsts, pa.int32()),
                    pa.array(seconds, pa.list_(pa.int32())),
                    pa.array(places, pa.int32()),
                ],
                names=["twin", "embedding", "first", "seconds", "block"],
            )

    distinct = asked.groupBy("twin").agg(F.min_by("embedding", "vec_id").alias("embedding"))
    probes = stored(distinct.mapInArrow(probe, "twin bigint, embedding array<float>, first int, seconds array<int>, block int"), "vector-probes")
    parts = np.ones(len(blocks), dtype=np.int64)
    for row in probes.where("block = 0").groupBy("first").count().collect():  # at most CENTROIDS rows
        parts[row["first"]] = -(-row["count"] // BLOCK_ROWS)

    def compare(asked: pa.Table, entries: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(entries):
            ids, points = entries.column("vec_id").to_numpy(), _matrix(entries.column("embedding"))
            second = entries.column("cell").to_numpy() % shape[1]
            queries = zip(asked.column("twin").to_pylist(), _matrix(asked.column("embedding")), asked.column("seconds").to_pylist(), strict=True)
            for twin, query, seconds in queries:
                listed = np.flatnonzero(np.isin(second, seconds))
                away = np.sqrt(((points[listed] - query) ** 2).sum(1))
                best = np.lexsort((ids[listed], away))[: k + 1]
                found += zip([twin] * len(best), ids[listed[best]].tolist(), away[best].tolist(), strict=True)
        twins, near, away = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"twin": pa.array(twins, pa.int64()), "vec_id": pa.array(near, pa.int64()), "score": pa.array(away, pa.float64())})

    # Entries with one first centroid are dealt into blocks and their queries into parts; each pair is a group.
    def of_first(counts: np.ndarray):
        return F.element_at(F.lit(counts.tolist()), F.col("first") + 1)

    keys = ["first", "block", "part"]
    probes = probes.withColumn("part", F.pmod(F.xxhash64("twin"), of_first(parts)).cast("int"))
    entries = index.withColumn("first", F.floor(F.col("cell") / shape[1]).cast("int"))
    entries = entries.withColumn("block", F.pmod(F.xxhash64("vec_id"), of_first(np.maximum(blocks, 1))).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), (of_first(parts) - 1).cast("int")))
    )
    near = probes.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInArrow(compare, "twin bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("twin").orderBy("score", "vec_id")
    near = near.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        asked.select(F.col("vec_id").alias("query_id"), "twin")
        .join(near, "twin")
        .where(F.col("query_id") != F.col("vec_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
