import numpy as np
import pytest

from loanloom.llm import multi_index
from loanloom.llm.multi_index import (
    Codebooks,
    build_index,
    choose_centroid_count,
    find_nearest_neighbours,
)
from loanloom.llm.queries import embedding_neighbours
from loanloom.sources.tables import literal_table
from tests.llm.corpus import EMBEDDING_SCHEMA, column, make_indexed_df


def measure_recall(rows, ids, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k against an exact inner-product search."""
    vectors = dict(zip(ids, np.array(vectors, np.float32).astype(float), strict=True))
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: float(vectors[query_id] @ vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k])
        )
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_recall_on_sample_data(spark, data_dir):
    ids = column(data_dir, "embeddings", "vec_id")
    vectors = column(data_dir, "embeddings", "embedding")
    rows = embedding_neighbours(spark, data_dir).collect()
    assert (
        measure_recall(
            rows, ids, vectors, [vec_id for vec_id in ids if vec_id % 20 == 0], 20
        )
        >= 0.9
    )


def test_recall_generalises_beyond_trial_queries_with_varying_norms_and_cell_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "QUERIES_PER_TILE", 100)
    monkeypatch.setattr(multi_index, "SHORTLIST_PAIRS", 500)
    rng = np.random.default_rng(8)
    random_vectors = rng.normal(size=(2_000, 15)) * rng.lognormal(
        0, 0.5, size=(2_000, 1)
    )
    vectors = rng.permutation(
        np.vstack([random_vectors, [3 * random_vectors[0]] * 1_000])
    ).tolist()
    embeddings_df = make_indexed_df(spark, vectors, EMBEDDING_SCHEMA)
    index = build_index(embeddings_df, centroids=16, training_rows=500, shard_size=300)
    shard_sizes = [
        row["count"] for row in index.entries.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 3_000 and max(shard_sizes) <= 330
    rows = find_nearest_neighbours(
        index, embeddings_df.filter("vec_id % 10 = 0"), k=10, trial_queries=80
    ).collect()
    assert (
        0.9 <= measure_recall(rows, range(3_000), vectors, range(0, 3_000, 10), 10) < 1
    )


def test_centroid_count_scales_with_row_count_within_bounds(spark, monkeypatch):
    assert [
        choose_centroid_count(n_vectors)
        for n_vectors in (0, 10**5, 10**6, 10**9, 10**12)
    ] == [64, 64, 100, 1_000, 1_024]
    monkeypatch.setattr(multi_index, "FEWEST_CENTROIDS", 2)
    embeddings_df = make_indexed_df(
        spark, np.random.default_rng(3).normal(size=(125, 4)).tolist(), EMBEDDING_SCHEMA
    )
    assert build_index(embeddings_df).codebooks.cells == 25


def test_cells_are_traversed_by_descending_summed_inner_product():
    rng = np.random.default_rng(9)
    codebooks = Codebooks(rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    cell_scores = np.add.outer(
        codebooks.first @ query[:2], codebooks.second @ query[2:]
    ).ravel()
    assert codebooks.walk(query, 99).tolist() == np.argsort(-cell_scores).tolist()
    assert codebooks.walk(query, 4).tolist() == np.argsort(-cell_scores)[:4].tolist()


def test_search_handles_few_candidates_ties_and_invalid_rows(spark, either_join):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (20, None),
        (40, [0.0, 0.0]),
        (60, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [np.inf, 1.0]),
        (9, []),
    ]
    embeddings_df = literal_table(
        spark,
        [(*row, "x", 1) for row in rows],
        f"{EMBEDDING_SCHEMA}, cell string, rank int",
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), recall=0.3
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_empty_result_with_expected_schema(
    spark, rows
):
    embeddings_df = literal_table(spark, rows, EMBEDDING_SCHEMA)
    neighbours_df = find_nearest_neighbours(build_index(embeddings_df), embeddings_df)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours_df.collect() == []
