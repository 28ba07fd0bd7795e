"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell. A query
probes cells in order of summed distance using a heap, and the entries in the probed cells are reranked
by exact inner product. Cells are packed into shards of bounded size, with oversized cells split across
several, and a query is routed only to the shards that contain one of its probed cells.

The number of cells to probe (nprobe) is tuned against a brute-force search to reach a target recall.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.arrays import list_array, run_starts, spans
from loanloom.llm.frames import (
    Materializer,
    skew_safe_join,
    block_number,
    sample_by_hash,
    workspace,
)
from loanloom.llm.vectors import get_max_dimensions, to_matrix, deduplicate_embeddings
from loanloom.sources import storage

KMEANS_PASSES = 15
# The upper limit gives about a million cells, which bounds the size of the shard layout sent to every task.
FEWEST_CENTROIDS, MOST_CENTROIDS = 64, 1_024
QUERIES_PER_TILE = 4_096
# The batch size for scoring a cell's entries, and the number of new candidate pairs that triggers pruning.
ENTRIES_AT_ONCE = 32
SHORTLIST_PAIRS = 100_000
# Matrix product rounding varies by position, so candidates within this tolerance of the top k are rescored exactly.
ROUNDING = 1e-9

logger = logging.getLogger(__name__)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        np.square(centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit up to `count` centroids, initialised from the first distinct points of a randomly ordered sample."""
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]]
    for _ in range(KMEANS_PASSES):
        membership = (
            _find_nearest_centroids(points, centroids)
            == np.arange(len(centroids))[:, None]
        )
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_sizes > 0,
            membership @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Centroids `i` and `j` map to cell `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        head, tail = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(head, self.first) * len(
            self.second
        ) + _find_nearest_centroids(tail, self.second)

    def walk(self, query: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` cells nearest to a query, in order. Each half's distance is its negated inner product."""
        head, tail = np.split(query, [self.first.shape[1]])
        row_dists = -self.first @ head
        col_dists = -self.second @ tail
        row_order = np.argsort(row_dists, kind="stable")
        col_order = np.argsort(col_dists, kind="stable")
        row_dists = row_dists[row_order].tolist()
        col_dists = col_dists[col_order].tolist()
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        visited = []
        for _ in range(min(count, self.cells)):
            _, i, j = heapq.heappop(heap)
            visited.append(i * len(col_dists) + j)
            if j + 1 < len(col_dists):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(row_dists):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))
        i, j = np.divmod(visited, len(col_dists))
        return row_order[i] * len(col_dists) + col_order[j]


@dataclass(frozen=True)
class MultiIndex:
    """Stored `entries` (`id`, `vector`, `cell`, `shard`). Each cell spans `shards` shards starting at `first_shard`."""

    codebooks: Codebooks
    entries: DataFrame
    first_shard: np.ndarray
    shards: np.ndarray


def _assign_shards(sizes: np.ndarray, shard_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack consecutive cells into shards. Empty cells get none, and oversized cells get several dedicated shards."""
    first_shard = np.zeros(len(sizes), np.int32)
    shard_counts = -(-sizes // shard_size)
    num_shards, free_slots = 0, 0
    for cell in np.flatnonzero(sizes):
        if sizes[cell] > free_slots:
            num_shards = num_shards + shard_counts[cell]
            free_slots = shard_size
        first_shard[cell], free_slots = (
            num_shards - shard_counts[cell],
            free_slots - sizes[cell],
        )
    return first_shard, shard_counts.astype(np.int32)


def choose_centroid_count(num_vectors: int) -> int:
    """Return the clamped cube root of the vector count, keeping cells small: 1,000 entries for a billion vectors."""
    return min(max(round(math.cbrt(num_vectors)), FEWEST_CENTROIDS), MOST_CENTROIDS)


def build_index(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    centroids: int | None = None,
    training_rows: int = 20_000,
    shard_size: int = 16_384,
    path: str | None = None,
) -> MultiIndex:
    """Index every valid vector, fitting up to `centroids` centroids per half on at most `training_rows` vectors.

    More centroids give smaller cells and a more selective search; the default comes from `choose_centroid_count`.
    Entries are written to the new directory `path`, or to scratch space by default.
    """
    spark = embeddings.sparkSession
    with storage.temporary_table(
        deduplicate_embeddings(embeddings, key, vector_col).dropna()
    ) as vectors:
        dimensions, centroids = max(
            get_max_dimensions(vectors), 2
        ), centroids or choose_centroid_count(vectors.count())
        sample = to_matrix(
            sample_by_hash(vectors, "id", training_rows).toArrow()["vector"], dimensions
        )
        halves = np.hsplit(
            sample if len(sample) else np.zeros((1, dimensions)), [dimensions // 2]
        )
        codebooks = Codebooks(*(_kmeans(half, centroids) for half in halves))

        @F.arrow_udf("int")
        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cell_of(to_matrix(batch, dimensions)), pa.int32())

        entries = storage.materialize(
            vectors.withColumn("cell", assign_cells("vector")), path
        )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cells, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    first_shard, shard_counts = _assign_shards(sizes, shard_size)
    layout = pa.table(
        {
            "cell": np.arange(len(sizes), dtype=np.int32),
            "first": first_shard,
            "shards": shard_counts,
        }
    )
    shard = F.col("first") + block_number(F.col("shards"), "id")
    entries = entries.join(
        F.broadcast(spark.createDataFrame(layout).filter("shards > 0")), "cell"
    )
    return MultiIndex(
        codebooks,
        entries.select("id", "vector", "cell", shard.alias("shard")),
        first_shard,
        shard_counts,
    )


def _routes(index: MultiIndex, queries: DataFrame, nprobe: int) -> DataFrame:
    """Return one row per query and target shard, with the `cells` to probe in that shard."""
    codebooks = index.codebooks
    first_shard = index.first_shard
    shard_counts = index.shards

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, query in enumerate(
                to_matrix(batch["query"], codebooks.dimensions)
            ):
                cells = codebooks.walk(query, nprobe).astype(np.int32)
                shard_ids = spans(first_shard[cells], shard_counts[cells])
                cells = np.repeat(cells, shard_counts[cells])
                target_shards, lengths = np.unique(
                    shard_ids.astype(np.int32), return_counts=True
                )
                routed = batch.take(np.full(len(target_shards), row_idx)).append_column(
                    "shard", pa.array(target_shards)
                )
                yield routed.append_column(
                    "cells", list_array(cells[np.lexsort((cells, shard_ids))], lengths)
                )

    # Cell traversal costs far more than reading a query, so input size is a poor guide to the parallelism needed.
    queries = queries.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    queries = queries.toDF("query_id", "query")
    return queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, shard int, cells array<int>"
    )


def _rerank(routes: pa.Table, entries: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Return the top `k` entries from the probed cells for each query in a tile."""
    entries = entries.sort_by("cell")
    query_ids = routes["query_id"].to_numpy()
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    queries = to_matrix(routes["query"], dimensions)
    vectors = to_matrix(entries["vector"], dimensions)
    probe_cells = pc.list_flatten(routes["cells"]).to_numpy()
    by_cell = np.argsort(probe_cells, kind="stable")
    probe_rows = np.repeat(
        np.arange(len(routes), dtype=np.int32), pc.list_value_length(routes["cells"])
    )[by_cell]
    probe_cells = probe_cells[by_cell]
    tolerances = ROUNDING * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    thresholds = np.full(len(routes), -np.inf)

    def prune_to_top_k(candidates: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        query_idx, entry_idx = pairs = np.concatenate(candidates, axis=1)
        exact_scores = sum(
            q[query_idx] * v[entry_idx]
            for q, v in zip(queries.T, vectors.T, strict=True)
        )
        order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_best = order[rank == k - 1]
        thresholds[query_idx[kth_best]] = (
            exact_scores[kth_best] - tolerances[query_idx[kth_best]]
        )
        return pairs[:, order[rank < k]], exact_scores[order[rank < k]]

    candidates, num_added = [np.empty((2, 0), np.int64)], 0
    starts = run_starts(cells, np.arange(len(cells)) // ENTRIES_AT_ONCE)
    for start, end in zip(starts, [*starts[1:], len(cells)]):
        query_rows = probe_rows[
            slice(
                *np.searchsorted(
                    probe_cells,
                    np.array([cells[start], cells[start] + 1], probe_cells.dtype),
                )
            )
        ]
        scores = queries[query_rows] @ vectors[start:end].T
        query_idx, entry_idx = np.nonzero(
            (scores >= thresholds[query_rows, None])
            & (query_ids[query_rows, None] != ids[start:end])
        )
        candidates.append(np.stack([query_rows[query_idx], start + entry_idx]))
        if (num_added := num_added + len(query_idx)) > SHORTLIST_PAIRS:
            candidates, num_added = [prune_to_top_k(candidates)[0]], 0
    (query_idx, entry_idx), scores = prune_to_top_k(candidates)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "id": ids[entry_idx],
            "cell": cells[entry_idx],
            "score": scores,
        }
    )


def _search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    nprobe: int,
    materialize: Materializer,
) -> DataFrame:
    """Find the top `k` entries per query. Hot shards are replicated to bound the queries and entries in each tile."""
    routes = materialize(_routes(index, queries, nprobe))
    dimensions = index.codebooks.dimensions
    tile_counts = materialize(
        routes.groupBy("shard").agg(
            F.ceil(F.count("*") / QUERIES_PER_TILE).cast("int").alias("tiles")
        )
    )
    routes = skew_safe_join(routes, tile_counts, "shard", "query_id").withColumn(
        "tile", block_number(F.col("tiles"), "query_id")
    )
    entries = skew_safe_join(
        index.entries, tile_counts.toDF("shard", "copies"), "shard", "id", how="inner"
    )
    entries = entries.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )

    def rerank_tile(tile_routes: pa.Table, tile_entries: pa.Table) -> pa.Table:
        return _rerank(tile_routes, tile_entries, k, dimensions)

    tiles = routes.groupBy("shard", "tile").cogroup(entries.groupBy("shard", "tile"))
    candidates = tiles.applyInArrow(
        rerank_tile, "query_id bigint, id bigint, cell int, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _tune_nprobe(
    recall: float,
    index: MultiIndex,
    trial: DataFrame,
    k: int,
    materialize: Materializer,
) -> int:
    """Return the smallest nprobe that reaches `recall` on the trial queries, measured against an exhaustive search."""
    codebooks = index.codebooks
    ground_truth = (
        _search(index, trial, k, codebooks.cells, materialize)
        .select("query_id", "cell")
        .toArrow()
    )
    if not len(ground_truth):
        return codebooks.cells
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    queries = trial.toArrow()
    probes_needed = np.concatenate(
        [
            np.argsort(codebooks.walk(query, codebooks.cells))[
                cells[query_ids == query_id]
            ]
            + 1
            for query_id, query in zip(
                queries["id"].to_numpy(),
                to_matrix(queries["vector"], codebooks.dimensions),
            )
        ]
    )
    nprobe = int(np.sort(probes_needed)[math.ceil(recall * len(probes_needed)) - 1])
    logger.info(
        "%d of %d cells give a recall of %.3f",
        nprobe,
        codebooks.cells,
        np.mean(probes_needed <= nprobe),
    )
    return nprobe


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    trial_queries: int = 200,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` entries by inner product, as `query_id`, `rank`, `key` and `score`.

    The number of cells to probe is tuned to reach the target `recall` against brute force on a sample of at most
    `trial_queries` queries. A query with fewer than `k` results falls back to probing all cells. Scores are
    exact in double precision, ties go to the smaller key, and the entry with the query's own key is excluded.

    Vectors that are null, empty or zero, or have a null or non-finite component, are excluded from both sides.
    Shorter vectors are zero-padded. Rows are deduplicated by key and rows with a null key are dropped; see
    `deduplicate_embeddings`. An empty index or query set returns an empty DataFrame. Other columns are ignored.
    """
    if k < 1 or trial_queries < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and the number of trial queries must be positive, and the recall above 0 and at most 1"
        )
    with workspace(queries.sparkSession) as materialize:
        queries = materialize(deduplicate_embeddings(queries, key, vector_col).dropna())
        nprobe = _tune_nprobe(
            recall,
            index,
            materialize(sample_by_hash(queries, "id", trial_queries)),
            k,
            materialize,
        )
        neighbours = materialize(_search(index, queries, k, nprobe, materialize))
        complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = materialize(
            queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if not incomplete_queries.isEmpty():
            fallback_neighbours = _search(
                index, incomplete_queries, k, index.codebooks.cells, materialize
            )
            neighbours = neighbours.join(
                complete_ids, "query_id", "left_semi"
            ).unionByName(fallback_neighbours)
        return storage.materialize(
            neighbours.select("query_id", "rank", F.col("id").alias(key), "score")
        )
