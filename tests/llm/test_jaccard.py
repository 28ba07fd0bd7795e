import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from loanloom.llm import jaccard
from loanloom.llm.frames import workspace
from loanloom.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from loanloom.llm.queries import text_duplicates
from loanloom.llm.shingles import (
    SimilarityConfig,
    assign_blocks,
    build_shingle_profiles,
)
from loanloom.sources.tables import literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    components_of,
    make_indexed_df,
    physical_plan,
    prose,
    read_texts,
)


def build_similarity_graph(texts, similarity):
    def extract_shingles(text):
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        return frozenset(tuple(words[i : i + similarity.width]) for i in starts)

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    return shingle_sets, [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and overlap >= similarity.threshold * (len(set_a) + len(set_b) - overlap)
    ]


def brute_force_clusters(texts, similarity=SimilarityConfig()):
    shingle_sets, edges = build_similarity_graph(texts, similarity)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in components_of(shingle_sets, edges).items()
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "other", f"new{rng.randrange(10**6)}"]
        )
    return " ".join(words)


def test_sample_clusters_match_brute_force(spark, data_dir):
    assert sorted(
        map(tuple, text_duplicates(spark, data_dir).collect())
    ) == brute_force_clusters(read_texts(data_dir))


def test_clustering_handles_duplicates_chains_shared_passages_and_edge_cases(
    spark, either_join
):
    rng = random.Random(5)
    original = prose(rng, 120)
    passage = prose(rng, 60)
    long_text = prose(rng, 60_000)
    texts = [original] * 60 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=prose(rng, 100),
    )
    texts += [f"{passage} {prose(rng, rng.randint(1, 25))}" for _ in range(80)] + [
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [None, None, "", " \t\n", "One two", "one\x0bTWO ", "one two two"]
    texts += ["É", "é", "a b", "a b", "x " * 9, "x " * 5]
    rng.shuffle(texts)
    actual = find_near_duplicate_groups(
        make_indexed_df(spark, texts), block_bytes=100_000
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(dict(enumerate(texts)))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(1, Fraction(4, 5)),
        SimilarityConfig(1, 0.7, 1),
        SimilarityConfig(2, 0.4, 5),
    ],
)
def test_cross_component_pass_handles_dense_overlaps(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "CELLS_PER_TILE", 10)
    rng = random.Random(6)
    texts = [
        " ".join(
            rng.choices("abcdefghijklmnopqr"[:: similarity.width], k=rng.randint(5, 14))
        )
        for _ in range(350)
    ]
    actual = find_near_duplicate_groups(
        make_indexed_df(spark, texts), similarity, block_bytes=10_000
    ).collect()
    expected = brute_force_clusters(dict(enumerate(texts)), similarity)
    assert (
        sorted(map(tuple, actual)) == expected
        and 20 < len({row[2] for row in expected}) < 345
    )


def test_similarity_join_pairs_distinct_sets_and_links_duplicates_to_lowest_id(spark):
    rng = random.Random(18)
    originals = [prose(rng, 100) for _ in range(4)]
    texts = [
        None,
        "",
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 2))
            for _ in range(150)
        ),
    ]
    shingle_sets, edges = build_similarity_graph(
        dict(enumerate(texts)), SimilarityConfig()
    )
    canonical_ids = set(
        {
            shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
        }.values()
    )
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if a in canonical_ids
        and (b in canonical_ids or shingle_sets[a] == shingle_sets[b])
    ]
    assert (
        sorted(map(tuple, find_similar_pairs(make_indexed_df(spark, texts)).collect()))
        == expected
        and len(expected) > 300
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "a b c d e f g h i", "j k l m n o p", "j k l m n o p q"]
    assert sorted(
        map(tuple, find_near_duplicate_groups(make_indexed_df(spark, texts)).collect())
    ) == [
        (0, 4, 0),
        (1, 5, 0),
        (2, 3, 2),
        (3, 4, 3),
    ]


def test_profiles_reuse_shuffle_and_omit_shingles_for_unrelated_texts(spark, data_dir):
    texts_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "doc_id AS id", "text"
    )
    with workspace(spark) as store:
        profiles_df = build_shingle_profiles(
            texts_df, SimilarityConfig(), store, 500_000
        )
        rows = profiles_df.collect()
    assert "ReusedExchange" in physical_plan(profiles_df)
    assert sum(row.shared is None for row in rows) > 0.6 * len(rows)


def test_heavily_duplicated_rows_cluster_correctly_without_block_skew(
    spark, either_join
):
    rng = random.Random(19)
    texts = dict(enumerate(prose(rng, 100) for _ in range(300)))
    texts[300] = apply_random_edits(rng, texts[7], 1)
    docs = literal_table(
        spark,
        [*texts.items(), *[(300, texts[300]), (None, texts[8])] * 300],
        DOCUMENT_SCHEMA,
    )
    with workspace(spark) as store:
        assigned_df, n_blocks = assign_blocks(docs.toDF("id", "text"), 50_000, store)
        block_sizes = Counter(row.block for row in assigned_df.collect())
    assert (
        block_sizes.total() == 901
        and max(block_sizes.values()) < 2 * 901 / n_blocks < 300
    )

    expected = brute_force_clusters(texts)
    expected += [expected[300], (None, expected[8][1], None)] * 300
    assert expected[300][2] == 7
    assert Counter(
        map(tuple, find_near_duplicate_groups(docs, block_bytes=50_000).collect())
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "same text", "x"),
        (3, "Same text", "y"),
        (3, "Same text", "y"),
        (None, "same text", "z"),
    ]
    rows += [
        (8, None, None),
        (9, None, None),
        (10, "alone", "w"),
        (11, "tie a", "v"),
        (11, "tie b", "v"),
    ]
    docs = literal_table(spark, rows, f"{DOCUMENT_SCHEMA}, stays string")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        [rows[1], *rows[3:7], rows[8]], key=str
    )


def test_deduplication_handles_empty_input(spark):
    assert (
        drop_near_duplicates(literal_table(spark, [], DOCUMENT_SCHEMA)).collect() == []
    )
