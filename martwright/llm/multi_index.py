"""Nearest neighbours by inner product, from an inverted multi-index.

Each vector is cut in two halves, and each half is quantised by a codebook of
its own. A pair of centroids is a cell, and the index lists the vectors of each
cell. A query walks the cells in order of summed distance, with a heap over
pairs of centroids. For an inner product, a centroid's distance is how far it
falls behind the best centroid of its half.

A search has two walks. The first stops after a few hundred vectors; the k-th
best of them is a floor. The second visits every cell that may still hold a
vector above the floor, judged by the spread of the cell's vectors around its
centroids. All vectors of the visited cells are compared by their exact inner
product in double precision. Clustered data need few cells; vectors without
structure need many, since nothing then tells where neighbours are.

Copies of a vector are indexed once, with their ``k + 1`` smallest ids; more of
them cannot be among the nearest k, as ties go to smaller ids.

Odd rows: vectors that are null, all zero, of another length than most, or that
hold null or non-finite numbers take no part. A query never finds its own id. A
query with fewer than k candidates gets all of them; an empty table gives no
rows. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IndexParams:
    """``sample_rows`` bounds the vectors that the codebooks are fitted on; all vectors are indexed."""

    nearest: int = 20
    sample_rows: int = 20_000
    vectors_per_cell: int = 200
    most_centroids: int = 256
    first_walk: int = 400
    spread: float = 4.5
    block_rows: int = 8_192


@dataclass(frozen=True)
class Codebooks:
    """Centroids of both halves and, by cell, the number of vectors and how far they stray from the centroids."""

    halves: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    strays: np.ndarray


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) whose vector can be compared."""
    vector = F.col(embedding).cast("array<float>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _gaps(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids."""
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def fit_codebook(points: np.ndarray, count: int, passes: int = 10) -> np.ndarray:
    """Centroids by k-means from evenly picked first ones; an empty centroid stays where it is."""
    points = points[np.random.default_rng(3).permutation(len(points))]
    centroids = points[:count].copy()
    for _ in range(passes):
        near = _gaps(points, centroids).argmin(1)
        sizes = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (points.shape[1] + 1) // 2
    return points[:, :middle], points[:, middle:]


def build_index(vectors: DataFrame, folder: str, params: IndexParams = IndexParams()) -> Codebooks | None:
    """Write the index of ``usable_vectors`` rows under ``folder``; None if there are no vectors.

    Entries hold the distinct vectors with the smallest ids of their copies.
    """
    spark = vectors.sparkSession
    width = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return None
    vectors = vectors.where(F.size("vector") == width["width"])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(params.sample_rows).select("vector").toArrow()
    points = matrix(sample["vector"].combine_chunks())
    size = int(np.clip((width["count"] / params.vectors_per_cell) ** 0.5, 1, params.most_centroids))
    halves = tuple(fit_codebook(half, size) for half in _split(points))
    size = max(len(half) for half in halves)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            gaps = [_gaps(half, book) for half, book in zip(_split(matrix(batch["vector"])), halves, strict=True)]
            cells = gaps[0].argmin(1) * size + gaps[1].argmin(1)
            stray = np.sqrt(np.maximum(0, gaps[0].min(1) + gaps[1].min(1)))
            yield pa.RecordBatch.from_pydict(
                {"cell": pa.array(cells, pa.int32()), "stray": pa.array(stray), "ids": batch["ids"], "vector": batch["vector"]}
            )

    copies = Window.partitionBy("vector").orderBy("vec_id")
    lowest = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= params.nearest + 1)
    distinct = lowest.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select("ids", "vector")
    entries = distinct.mapInArrow(assign, "cell int, stray double, ids array<long>, vector array<float>")
    entries.write.parquet(f"{folder}/entries")
    counts, strays = np.zeros(size * size, np.int64), np.zeros(size * size)
    cells = read_entries(spark, folder).groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("stray").alias("stray"))
    for row in cells.collect():  # at most most_centroids ** 2 rows
        counts[row["cell"]], strays[row["cell"]] = row["n"], row["stray"]
    return Codebooks(halves, counts.reshape(size, size), strays.reshape(size, size))


def read_entries(spark, folder: str) -> DataFrame:
    """The index table that ``build_index`` wrote."""
    return spark.read.schema("cell int, stray double, ids array<long>, vector array<float>").parquet(f"{folder}/entries")


def walk(query: np.ndarray, books: Codebooks) -> Iterator[tuple[int, int, float]]:
    """All cells (i, j) and the inner products with their centroids, best first."""
    likeness = [book @ half[0] for half, book in zip(_split(query[None]), books.halves, strict=True)]
    orders = [np.argsort(-own, kind="stable") for own in likeness]
    behind = [own[order[0]] - own[order] for own, order in zip(likeness, orders, strict=True)]
    best = sum(own[order[0]] for own, order in zip(likeness, orders, strict=True))
    heap, reached = [(0.0, 0, 0)], np.zeros(len(orders[0]), np.int64)  # reached: how far each row has been walked
    while heap:
        distance, i, j = heapq.heappop(heap)
        yield int(orders[0][i]), int(orders[1][j]), float(best - distance)
        reached[i] = j + 1
        if i + 1 < len(orders[0]) and reached[i + 1] == j:
            heapq.heappush(heap, (behind[0][i + 1] + behind[1][j], i + 1, j))
        if j + 1 < len(orders[1]) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (behind[0][i] + behind[1][j + 1], i, j + 1))


def cells_to_visit(query: np.ndarray, floor: float | None, books: Codebooks, params: IndexParams) -> list[int]:
    """Cells of the first walk (no floor), or all that may hold a vector whose inner product reaches the floor."""
    cells, held, size = [], 0, books.counts.shape[1]
    reach = params.spread * np.linalg.norm(query) / len(query) ** 0.5 * books.strays
    farthest = reach.max()
    for i, j, likeness in walk(query, books):
        if (held >= params.first_walk) if floor is None else (likeness + farthest < floor):
            break
        if books.counts[i, j] and (floor is None or likeness + reach[i, j] >= floor):
            cells.append(i * size + j)
            held += books.counts[i, j]
    return cells


def _compare(queries: pa.Table, entries: pa.Table, nearest: int) -> pa.Table:
    """The best entries of one shelf for each query that visits it, from the query's floor on."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and entries.num_rows:
        entries = entries.sort_by("cell")
        points, ids = matrix(entries["vector"].combine_chunks()), entries["ids"].combine_chunks()
        cells = entries["cell"].to_numpy()
        asked = matrix(queries["vector"].combine_chunks())
        floors = np.nan_to_num(queries["floor"].to_numpy(zero_copy_only=False).astype(np.float64), nan=-np.inf)
        for k, (query_id, visited) in enumerate(zip(queries["query_id"].to_pylist(), queries["cells"], strict=True)):
            visited = visited.values.to_numpy()
            ranges = zip(np.searchsorted(cells, visited), np.searchsorted(cells, visited, "right"), strict=True)
            places = np.concatenate([np.arange(low, high) for low, high in ranges])
            rough = points[places] @ asked[k]
            close = rough >= floors[k] - 1e-9
            if close.sum() > nearest + 1:  # one of them may be the query itself
                close &= rough >= np.partition(rough, -nearest - 1)[-nearest - 1] - 1e-9
            places = places[close]
            scores = (points[places] * asked[k]).sum(1)
            for place, score in zip(places, scores, strict=True):
                own = [i for i in ids[place].as_py() if i != query_id][:nearest]
                found["query_id"] += [query_id] * len(own)
                found["vec_id"] += own
                found["score"] += [float(score)] * len(own)
    return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def _visit(queries: DataFrame, entries: DataFrame, books: Codebooks, params: IndexParams) -> DataFrame:
    """Candidates (query_id, vec_id, score) of the cells that each query (query_id, vector, floor) visits.

    Entries stand on shelves of about ``block_rows`` vectors, cell after cell. A
    large cell takes several shelves, so no task holds more than one shelf, and
    a query goes once to each shelf that holds some of its cells.
    """
    shared = queries.sparkSession.sparkContext.broadcast(books)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        counts = books.counts.ravel()
        ends = np.cumsum(counts)
        first, last = (ends - counts) // params.block_rows, (ends - 1) // params.block_rows
        for batch in batches:
            rows, shelves, visits = [], [], []
            floors = batch["floor"].to_pylist()
            for k, query in enumerate(matrix(batch["vector"]) if batch.num_rows else ()):
                by_shelf: dict[int, list[int]] = {}
                for cell in cells_to_visit(query, floors[k], books, params):
                    for shelf in range(first[cell], last[cell] + 1):
                        by_shelf.setdefault(shelf, []).append(cell)
                rows += [k] * len(by_shelf)
                shelves += by_shelf
                visits += by_shelf.values()
            columns = {"shelf": pa.array(shelves, pa.int64()), "cells": pa.array(visits, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns | {c: batch[c].take(pa.array(rows, pa.int64())) for c in batch.schema.names})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value.counts.ravel()
        begins = np.cumsum(counts) - counts
        for batch in batches:
            cells = batch["cell"].to_numpy()
            spots = begins[cells] + batch["spot"].to_numpy() % np.maximum(1, counts[cells])
            yield batch.drop_columns("spot").append_column("shelf", pa.array(spots // params.block_rows, pa.int64()))

    visits = queries.select("query_id", "vector", "floor").mapInArrow(
        plan, "shelf long, cells array<int>, query_id long, vector array<float>, floor double"
    )
    spot = F.abs(F.xxhash64(F.col("ids")[0]) % (1 << 40)).alias("spot")
    held = entries.select("cell", "ids", "vector", spot).mapInArrow(
        place, "cell int, ids array<long>, vector array<float>, shelf long"
    )
    return (
        visits.groupBy("shelf")
        .cogroup(held.groupBy("shelf"))
        .applyInArrow(lambda asked, held: _compare(asked, held, params.nearest), "query_id long, vec_id long, score double")
    )


def _best(candidates: DataFrame, nearest: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)


def search(queries: DataFrame, folder: str, books: Codebooks | None, params: IndexParams = IndexParams()) -> DataFrame:
    """The nearest indexed vectors of each query (vec_id, vector): query_id, rank from 1, vec_id, score."""
    spark = queries.sparkSession
    if books is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    entries = read_entries(spark, folder)
    width = sum(half.shape[1] for half in books.halves)
    asked = queries.where(F.size("vector") == width).select(F.col("vec_id").alias("query_id"), "vector")
    first = _visit(asked.withColumn("floor", F.lit(None).cast("double")), entries, books, params)
    _best(first, params.nearest).write.parquet(f"{folder}/first")
    first = spark.read.schema("query_id long, vec_id long, score double, rank int").parquet(f"{folder}/first")
    floors = first.where(F.col("rank") == params.nearest).select("query_id", F.col("score").alias("floor"))
    lowest = F.coalesce("floor", F.lit(float("-inf")))
    second = _visit(asked.join(floors, "query_id", "left").withColumn("floor", lowest), entries, books, params)
    both = first.select("query_id", "vec_id", "score").union(second).dropDuplicates(["query_id", "vec_id"])
    return _best(both, params.nearest).select("query_id", "rank", "vec_id", "score")
