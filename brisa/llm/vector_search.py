"""Exact search for the highest inner products with metric-tree pages.

An extra coordinate gives all stored vectors the same length, so that a higher
inner product means a smaller distance and the triangle inequality holds. The
vectors near one routing vector are stored in pages by their distance to it.
Every page knows its covering radii, every vector its distance to the routing
vector. A search takes pages by their least possible distance and skips pages
and vectors that these stored distances rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.blocks import complete_runs, run_starts
from brisa.llm.tables import kept
from brisa.sources.tables import table_path

ROUTING_VECTORS = 64       # picked by a hash of the id; they affect speed only
PAGE_ROWS = 1_024
PAGES_AT_ONCE = 64         # pages of a subtree that a task searches best first
QUERIES_AT_ONCE = 512


def scaled(vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(vector: str) -> Column:
    """Whether a vector has components and all are finite numbers."""
    odd = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(odd, F.lit(True))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distance(vectors: np.ndarray, norm: float, routing: np.ndarray) -> np.ndarray:
    """Distances of stored vectors (lifted to length sqrt(norm)) to stored routing vectors."""
    lift = np.sqrt(np.maximum(norm - (vectors**2).sum(axis=1), 0))
    base = np.sqrt(np.maximum(norm - (routing**2).sum(axis=1), 0))
    square = 2 * norm - 2 * (vectors @ routing.T + np.outer(lift, base))
    return np.sqrt(np.maximum(square, 0))


def _routed(routing: dict[int, tuple[np.ndarray, float]]):
    """Each vector with its nearest routing vector of the same size."""

    def route(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                base, norm = routing[int(size)]
                away = _distance(_matrix(rows.column("vector")), norm, base)
                nearest = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("size", "id", "vector")), pa.array(nearest),
                     pa.array(away[np.arange(len(nearest)), nearest])], ["size", "id", "vector", "route", "away"])

    return route


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages of consecutive rows with one routing vector; rows are sorted by it and their distance."""
    for batch in batches:
        size, route = batch.column("size").to_numpy(), batch.column("route").to_numpy()
        cuts = run_starts(size, route)
        for low, high in zip(cuts, [*cuts[1:], len(size)]):
            for at in range(low, high, PAGE_ROWS):
                rows = batch.slice(at, min(PAGE_ROWS, high - at))
                away = rows.column("away").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (int(size[low]), int(route[low]), float(away.min()), float(away.max()),
                                             rows.column("id").to_numpy().tobytes(), away.tobytes(),
                                             _matrix(rows.column("vector")).tobytes())],
                    ["size", "route", "inner", "outer", "ids", "away", "vectors"])


def _search(k: int, routing: dict[int, tuple[np.ndarray, float]]):
    """The best ``k`` rows of some pages for each query of a block."""

    def search_block(rows: pa.Table):
        size = rows["size"][0].as_py()
        base, norm = routing[size]
        ids = np.frombuffer(rows["query_ids"][0].as_py(), np.int64)
        queries = np.frombuffer(rows["queries"][0].as_py(), np.float64).reshape(len(ids), size)
        length = (queries**2).sum(axis=1)
        # Queries have no extra coordinate, so only the length of stored vectors enters their distances.
        to_route = np.sqrt(np.maximum(length[:, None] + norm - 2 * queries @ base.T, 0))
        slack = 1e-6 * (1 + np.sqrt(norm + length))
        route, inner, outer = (rows[c].to_numpy() for c in ("route", "inner", "outer"))
        least = np.maximum(np.maximum(to_route[:, route] - outer, inner - to_route[:, route]), 0) - slack[:, None]
        scores = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        for page in np.argsort(least.min(axis=0)):
            # The distance at which a vector would tie with the k-th best score so far.
            reach = np.sqrt(np.maximum(length + norm - 2 * scores[:, -1], 0)) + slack
            open_ = np.flatnonzero(least[:, page] <= reach)
            if not len(open_):
                continue
            own = np.frombuffer(rows["ids"][int(page)].as_py(), np.int64)
            away = np.frombuffer(rows["away"][int(page)].as_py(), np.float64)
            near = to_route[open_, route[page]]
            some = np.flatnonzero((away >= (near - reach[open_]).min()) & (away <= (near + reach[open_]).max()))
            vectors = np.frombuffer(rows["vectors"][int(page)].as_py(), np.float64).reshape(len(own), size)[some]
            product = queries[open_] @ vectors.T
            product[ids[open_][:, None] == own[some][None, :]] = -np.inf
            all_scores = np.concatenate([scores[open_], product], axis=1)
            all_ids = np.concatenate([found[open_], np.broadcast_to(own[some], product.shape)], axis=1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[open_] = np.take_along_axis(all_scores, order, axis=1)
            found[open_] = np.take_along_axis(all_ids, order, axis=1)
        real = np.isfinite(scores)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, k)[real.ravel()]), pa.array(found[real]), pa.array(scores[real].astype(np.int64))],
            ["query_id", "id", "score"])

    def search(batches):
        for table in complete_runs(batches, "cell"):
            start = run_starts(table["cell"].to_numpy())
            for low, high in zip(start, [*start[1:], table.num_rows]):
                yield search_block(table.slice(low, high - low))

    return search


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            for low in range(0, rows.num_rows, QUERIES_AT_ONCE):
                some = rows.slice(low, QUERIES_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(size)]), pa.array([some.column("id").to_numpy().tobytes()]),
                     pa.array([_matrix(some.column("vector")).tobytes()])], ["size", "query_ids", "queries"])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stored vectors with the highest inner products for each query.

    Both tables have id and vector, an array of whole numbers (absolute sums of
    products below 2^53). A query is compared with all vectors of its size but
    those with its own id. Ties go to the smaller id. Returns query_id, rank (from
    1), id and score; rows without a vector must be left out before. Queries are
    searched in blocks; empty tables give no rows.
    """
    spark = vectors.sparkSession
    stored = vectors.select(F.size("vector").cast("long").alias("size"), F.col("id").cast("long").alias("id"), "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest = {r["size"]: r.norm for r in stored.groupBy("size").agg(F.max(square).alias("norm")).collect()}
    routing = {}
    for size, norm in longest.items():
        rows = stored.where(F.col("size") == size).orderBy(F.xxhash64("id"), "id").limit(ROUTING_VECTORS).collect()
        routing[size] = (np.array([r.vector for r in rows], float), norm)

    routed = stored.mapInArrow(_routed(routing), "size long, id long, vector array<long>, route long, away double")
    pages = (routed.orderBy("size", "route", "away", "id")
             .mapInArrow(_pages, "size long, route long, inner double, outer double, ids binary, away binary, vectors binary"))
    pages = kept(pages, "vector_pages")
    blocks = kept(queries.select(F.size("vector").cast("long").alias("size"), F.col("id").cast("long").alias("id"), "vector")
                  .mapInArrow(_query_blocks, "size long, query_ids binary, queries binary")
                  .withColumn("block", F.monotonically_increasing_id()), "query_blocks")
    subtrees = max(1, -(-pages.count() // PAGES_AT_ONCE))
    # Each block of queries meets every page of its vector size once, some pages of a subtree at a time.
    met = (pages.withColumn("subtree", F.pmod(F.xxhash64("ids"), F.lit(subtrees))).join(blocks, "size")
           .withColumn("cell", F.xxhash64("block", "subtree")))
    found = (met.repartition("cell").sortWithinPartitions("cell")
             .select("cell", "size", "route", "inner", "outer", "ids", "away", "vectors", "query_ids", "queries")
             .mapInArrow(_search(k, routing), "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, on components scaled to whole numbers."""
    rows = (spark.read.parquet(table_path(base_dir, "embeddings")).where(usable("embedding"))
            .select(F.col("vec_id").alias("id"), scaled("embedding").alias("vector")))
    return top_inner_products(rows, rows.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
