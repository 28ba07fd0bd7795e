"""Group near-duplicate embeddings using random-hyperplane locality-sensitive hashing (LSH).

Each hash table buckets a vector by the signs of its hyperplane projections. Candidate pairs that share a
bucket are verified by exact cosine similarity, and the resulting edges are grouped into connected components.
Only vectors in non-singleton buckets are sent for verification. Large buckets are split into tiles of
bounded size, each of which returns degree counts and a spanning forest rather than all matching pairs.

Clusters of duplicates avoid pairwise comparison. Identical vectors are deduplicated. Vectors within half
the threshold angle of a hot bucket's centroid form a ball, in which every pair matches by the triangle
inequality; they only need to be compared with vectors outside the ball.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import list_array, run_starts
from loanloom.llm.components import connected_components, label_local_components
from loanloom.llm.frames import Materializer, skew_safe_join, block_number, workspace
from loanloom.llm.vectors import get_max_dimensions, to_matrix, deduplicate_embeddings
from loanloom.sources import storage

# Approximate vector components per pack of tiles sent to Python, and cosines computed per matrix multiplication.
COMPONENTS_PER_PACK = 1_000_000
MAX_COSINES_PER_BATCH = 1_000_000
# Build balls only for the largest hot buckets of the first hash table. Other clusters are verified in tiles.
MAX_BALLS = 1_024
HOT_BUCKET_THRESHOLD = 64
# Shrink each ball by this margin so that rounding errors never match a pair below the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LshTables:
    """`count` hash tables of `bits` random hyperplanes each, regenerated from the seed in every task."""

    count: int
    bits: int
    dimensions: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vectors' bucket IDs for each hash table. A bucket ID modulo `count` is its table index."""
        rng = np.random.default_rng(self.seed)
        for table_idx in range(self.count):
            sign_bits = vectors @ rng.standard_normal((self.dimensions, self.bits)) > 0
            yield sign_bits @ (1 << np.arange(self.bits)) * self.count + table_idx


@dataclass(frozen=True)
class LshConfig:
    """LSH settings for matching vectors with a cosine similarity of at least `threshold`.

    `miss_rate` bounds the false-negative probability at the threshold; more similar pairs are missed far less
    often. Each hash table uses `spare_bits` more bits than are needed to index the vectors, which keeps random
    collisions rare at any scale. The number of tables is then derived from the miss rate. Buckets are split
    into blocks of about `block_size` vectors.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    spare_bits: int = 6
    block_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and 1 <= self.spare_bits <= 10
        ):
            raise ValueError(
                "threshold and miss rate lie strictly between 0 and 1, and spare bits between 1 and 10"
            )

    def tables_for(self, num_vectors: int, dimensions: int) -> LshTables:
        bits = num_vectors.bit_length() + self.spare_bits
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return LshTables(
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob)),
            bits,
            dimensions,
            self.seed,
        )


def _rescale_vectors(
    arrow_vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosines while avoiding overflow and underflow in its norm."""
    vectors = to_matrix(arrow_vectors, dimensions)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_lsh_buckets(distinct_df: DataFrame, tables: LshTables) -> DataFrame:
    """Add a `buckets` array column with one bucket ID per hash table."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        buckets = np.column_stack(
            list(tables.buckets(_rescale_vectors(batch, tables.dimensions)))
        )
        return list_array(buckets.ravel(), np.full(len(batch), tables.count))

    return distinct_df.withColumn("buckets", hash_vectors("vector"))


def _compute_hot_bucket_centroids(
    hashed_df: DataFrame, dimensions: int, materialize: Materializer
) -> np.ndarray:
    """Return the unit-length centroid of each hot bucket, in descending order of bucket size."""
    hashed_df = hashed_df.withColumn("code", F.col("buckets")[0])
    hot_buckets_df = (
        hashed_df.groupBy("code").count().filter(F.col("count") >= HOT_BUCKET_THRESHOLD)
    )
    hot_buckets_df = materialize(
        hot_buckets_df.orderBy(F.desc("count"), "code").limit(MAX_BALLS)
    )
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    members_df = hashed_df.join(F.broadcast(hot_buckets_df), "code").withColumn(
        "scale", scale
    )
    exploded_df = members_df.select(
        "code", "count", "scale", F.posexplode("vector").alias("place", "value")
    )
    sums = (
        exploded_df.groupBy("count", "code", "place")
        .agg(F.sum(F.col("value") / F.col("scale")).alias("sum"))
        .toArrow()
    )
    buckets, row_idx = np.unique(
        np.column_stack([-sums["count"].to_numpy(), sums["code"]]),
        axis=0,
        return_inverse=True,
    )
    centroids = np.zeros((len(buckets), dimensions))
    centroids[row_idx, sums["place"].to_numpy()] = sums["sum"].to_numpy()
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _with_balls(
    hashed_df: DataFrame, threshold: float, dimensions: int, materialize: Materializer
) -> DataFrame:
    """Add a `ball` column with the index of the first ball containing the vector, or null if there is none."""
    centroids = _compute_hot_bucket_centroids(hashed_df, dimensions, materialize)
    min_cosine = math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
    if not len(centroids):
        return hashed_df.withColumn("ball", F.lit(None).cast("bigint"))

    @F.arrow_udf("bigint")
    def assign_ball(batch: pa.Array) -> pa.Array:
        vectors = _rescale_vectors(batch, dimensions)
        in_ball = vectors @ centroids.T >= min_cosine * np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        return pa.array(in_ball.argmax(axis=1), mask=~in_ball.any(axis=1))

    return materialize(hashed_df.withColumn("ball", assign_ball("vector")))


def _batch_tiles_by_size(starts: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield matrices of row indices, one row per tile, so that equal-sized tiles can be multiplied as a batch."""
    for size in np.unique(sizes[sizes > 1]).tolist():
        row_indices = starts[sizes == size, None] + np.arange(size)
        batch_size = max(1, MAX_COSINES_PER_BATCH // size**2)
        yield from (
            row_indices[offset : offset + batch_size]
            for offset in range(0, len(row_indices), batch_size)
        )


def _verify_pack(pack: pa.Table, threshold: float, tables: LshTables) -> pa.Table:
    """Verify a pack of tiles, returning each matched vector `a`, its component root `b` and degree `links` per tile."""
    pack = pack.sort_by(
        [("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")]
    )
    bucket, low, high, block, ids, copies = (
        pack[name].to_numpy()
        for name in ("bucket", "low", "high", "block", "id", "copies")
    )
    vectors = _rescale_vectors(pack["vector"], tables.dimensions)
    ball = pack["ball"].fill_null(-1).to_numpy()
    squared_norms = np.square(vectors).sum(axis=1)
    # Rehashing the vectors is cheaper than shuffling all their bucket IDs with every replicated row.
    _, unique_idx, inverse_idx = np.unique(ids, return_index=True, return_inverse=True)
    buckets_by_table = [
        buckets[inverse_idx] for buckets in tables.buckets(vectors[unique_idx])
    ]
    table_idx = bucket % tables.count
    tile_starts = run_starts(bucket, low, high)
    degrees = np.zeros(len(pack))
    roots = np.arange(len(pack))
    for rows in _batch_tiles_by_size(
        tile_starts, np.diff(tile_starts, append=len(pack))
    ):
        cosines = (
            vectors[rows]
            @ vectors[rows].mT
            / np.sqrt(squared_norms[rows][:, :, None] * squared_norms[rows][:, None, :])
        )
        tile, i, j = np.nonzero(np.triu(cosines >= threshold, 1))
        a, b = rows[tile, i], rows[tile, j]
        # Count each pair once: in its shared ball, or else in its block pair's tile in the first table where it collides.
        belongs_to_tile = ((low[a] == high[a]) | (block[a] != block[b])) & (
            (ball[a] != ball[b]) | (ball[a] < 0)
        )
        a, b = a[belongs_to_tile], b[belongs_to_tile]
        for prior_table_idx, buckets in enumerate(
            buckets_by_table[: table_idx[a].max(initial=0)]
        ):
            is_new_pair = (table_idx[a] <= prior_table_idx) | (buckets[a] != buckets[b])
            a, b = a[is_new_pair], b[is_new_pair]
        degrees += np.bincount(a, copies[b], len(pack)) + np.bincount(
            b, copies[a], len(pack)
        )
        roots = np.minimum(roots, label_local_components(a, b, len(pack)))
    return pa.table(
        {"a": ids, "b": ids[roots], "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def _get_candidate_buckets(assignments_df: DataFrame, block_size: int) -> DataFrame:
    """Return buckets with candidate pairs, with block counts for the `main_ball` (`inner`) and the rest (`outer`)."""
    ball_counts_df = (
        assignments_df.dropna(subset="ball").groupBy("bucket", "ball").count()
    )
    main_balls_df = ball_counts_df.groupBy("bucket").agg(
        F.max(F.struct("count", "ball")).alias("main")
    )
    bucket_size = F.col("count")
    ball_size = F.coalesce("main.count", F.lit(0))
    buckets_df = (
        assignments_df.groupBy("bucket")
        .count()
        .filter(bucket_size > 1)
        .join(main_balls_df, "bucket", "left")
        .filter(bucket_size > ball_size)
    )
    outer_blocks, inner_blocks = (
        F.ceil(size / block_size).cast("int")
        for size in (bucket_size - ball_size, ball_size)
    )
    tile_rows = (bucket_size - ball_size) * (
        outer_blocks + inner_blocks
    ) + ball_size * outer_blocks
    buckets_df = buckets_df.select(
        "bucket", "main.ball", outer_blocks, inner_blocks, tile_rows
    )
    return buckets_df.toDF("bucket", "main_ball", "outer", "inner", "tile_rows")


def _find_tile_edges(
    distinct_df: DataFrame,
    config: LshConfig,
    tables: LshTables,
    materialize: Materializer,
) -> DataFrame:
    """Find edges by verifying every block pair in each bucket, skipping pairs where both are in the main ball."""
    assignments_df = distinct_df.select(
        "id", "ball", F.explode("buckets").alias("bucket")
    )
    buckets_df = materialize(_get_candidate_buckets(assignments_df, config.block_size))
    num_elements = (
        buckets_df.agg(F.sum("tile_rows")).first()[0] or 0
    ) * tables.dimensions
    num_packs = num_elements // COMPONENTS_PER_PACK + int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    outer_blocks = F.col("outer")
    inner_blocks = F.col("inner")
    in_main_ball = F.col("ball") == F.col("main_ball")
    block = F.when(
        in_main_ball, outer_blocks + block_number(inner_blocks, "id")
    ).otherwise(block_number(outer_blocks, "id"))
    num_paired_blocks = F.when(in_main_ball, outer_blocks).otherwise(
        outer_blocks + inner_blocks
    )
    tiles_df = (
        skew_safe_join(
            assignments_df.select("id", "bucket"),
            buckets_df.drop("tile_rows"),
            "bucket",
            spread_by="id",
            how="inner",
        )
        .join(distinct_df.drop("buckets"), "id")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("pack", block_number(num_packs, "bucket", "low", "high"))
    )

    def verify(pack: pa.Table) -> pa.Table:
        return _verify_pack(pack, config.threshold, tables)

    return tiles_df.groupBy("pack").applyInArrow(
        verify, "a bigint, b bigint, links bigint"
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    config: LshConfig = LshConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning `n_links`, `component_id` and `kept` for each integer `key`.

    `n_links` counts the other vectors found with a double-precision cosine similarity at or above the threshold.
    `component_id` is the smallest key in the connected component, and `kept` flags the vector with that key.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element. Shorter vectors
    are zero-padded. Identical vectors all match. Rows are deduplicated by key and null keys are dropped; see
    `deduplicate_embeddings`. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    with workspace(embeddings_df.sparkSession) as materialize:
        vectors_df = materialize(deduplicate_embeddings(embeddings_df, key, vector))
        tables = config.tables_for(vectors_df.count(), get_max_dimensions(vectors_df))
        distinct_df = (
            vectors_df.dropna()
            .groupBy("vector")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        distinct_df = _with_balls(
            materialize(_with_lsh_buckets(distinct_df, tables)),
            config.threshold,
            tables.dimensions,
            materialize,
        )
        edges_df = materialize(
            _find_tile_edges(distinct_df, config, tables, materialize)
        )

        balls_df = distinct_df.groupBy("ball").agg(
            F.min("id").alias("first"), F.sum("copies").alias("in_ball")
        )
        distinct_df = distinct_df.join(F.broadcast(balls_df), "ball", "left")
        components_df = connected_components(
            edges_df.select("a", "b").union(distinct_df.select("id", "first")),
            materialize,
        )
        degrees_df = edges_df.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        nodes_df = components_df.join(degrees_df, "node", "left").withColumnRenamed(
            "node", "id"
        )
        groups_df = distinct_df.join(nodes_df, "id", "left").select(
            "vector",
            (F.coalesce("in_ball", "copies") - 1 + F.coalesce("links", F.lit(0))).alias(
                "n_links"
            ),
            F.coalesce("component", "id").alias("component"),
        )
        component = F.coalesce("component", "id")
        result_df = skew_safe_join(
            vectors_df,
            materialize(groups_df.filter("n_links > 0")),
            "vector",
            spread_by="id",
        ).select(
            "id", F.coalesce("n_links", F.lit(0)), component, F.col("id") == component
        )
        return storage.materialize(
            result_df.toDF(key, "n_links", "component_id", "kept")
        )
