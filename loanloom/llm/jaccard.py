"""Group near-duplicate documents using an exact Jaccard self-join with multiple prefix filters.

Two sets that meet the similarity threshold share a prefix shingle under every global ordering. Candidates
are generated from prefixes ordered by ascending frequency, then pruned by requiring prefix overlap under
each additional ordering. Only the remaining candidates are verified against their full sets.

Identical sets are deduplicated first. A group of near-duplicates still has quadratically many edges, but
few are needed to connect it. The first pass therefore compares each set with just one hub per prefix shingle,
which connects most of a group. A second pass verifies every candidate pair that still spans two
components, so the connected components are exactly those of the full join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.components import connected_components
from loanloom.llm.frames import (
    Materializer,
    skew_safe_join,
    block_number,
    get_stashed_names,
    stash_columns,
    restore_columns,
    workspace,
)
from loanloom.llm.shingles import BLOCK_BYTES, SimilarityConfig, build_shingle_profiles
from loanloom.sources import storage

# Components that share a prefix shingle are compared in tiles with roughly this many cells on one side.
CELLS_PER_TILE = 2_000


def _build_postings(sets_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per set and prefix shingle.

    `reach` is the maximum size of a matching set, assuming this is the first shingle the two sets share.
    """
    numerator, denominator = config.threshold.as_integer_ratio()
    postings_df = sets_df.select(
        "id", "size", "shared_size", F.posexplode("prefix").alias("position", "shingle")
    )
    max_overlap = F.col("shared_size") - F.col("position")
    max_match_size = F.floor(
        max_overlap * (numerator + denominator) / numerator
    ) - F.col("size")
    return postings_df.select("shingle", "id", "size", max_match_size.alias("reach"))


def _suffix_columns(df: DataFrame, suffix: str, *excluded_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in excluded_cols else f"{name}_{suffix}" for name in df.columns)
    )


def _apply_positional_filter(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter("size_a <= reach_b AND size_b <= reach_a")


def _get_hub_candidates(postings_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Pair each set with the hub of each of its prefix shingles: the set with the highest `reach` / `size` ratio."""
    hub = F.max(
        F.struct((F.col("reach") / F.col("size")).alias("lead"), "id", "size", "reach")
    )
    hubs_df = (
        postings_df.groupBy("shingle")
        .agg(hub.alias("hub"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    hubs_df = materialize(
        _suffix_columns(
            hubs_df.select("shingle", "hub.id", "hub.size", "hub.reach"), "b", "shingle"
        )
    )
    pairs_df = skew_safe_join(
        _suffix_columns(postings_df, "a", "shingle"),
        hubs_df,
        "shingle",
        spread_by="id_a",
        how="inner",
    )
    return (
        _apply_positional_filter(pairs_df)
        .filter("id_a != id_b")
        .select("id_a", "id_b")
        .distinct()
    )


def _get_cross_component_candidates(
    postings_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return all cross-component candidate pairs without enumerating pairs within a component.

    Postings are grouped into cells by (shingle, component), and cells are paired using their minimum `size`
    and maximum `reach`. The smaller set in a match must satisfy `reach >= size`, which prunes most sets on
    that side of the join.
    """
    cells_df = postings_df.groupBy("shingle", "component").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    cells_df = materialize(cells_df)
    shingles_df = cells_df.groupBy("shingle").agg(
        F.count("*").alias("cells"), F.expr("count_if(reach >= size) AS open")
    )
    num_tiles = F.ceil(F.col("cells") / CELLS_PER_TILE).cast("int").alias("tiles")
    shingles_df = materialize(
        shingles_df.filter("cells > 1 AND open > 0").select("shingle", num_tiles)
    )
    cells_df = skew_safe_join(
        cells_df, shingles_df, "shingle", spread_by="component", how="inner"
    )

    smaller_df = cells_df.filter("reach >= size").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    larger_df = cells_df.withColumn("tile", block_number(F.col("tiles"), "component"))
    cell_pairs_df = _suffix_columns(smaller_df, "a", "shingle", "tile").join(
        _suffix_columns(larger_df, "b", "shingle", "tile"), ["shingle", "tile"]
    )
    cell_pairs_df = _apply_positional_filter(cell_pairs_df).filter(
        "component_a != component_b"
    )

    def expand_cells(
        pairs_df: DataFrame, side: str, members_df: DataFrame
    ) -> DataFrame:
        """Expand the cell on one side of each pair into its members that pass the positional filter."""
        cell_key = F.struct("shingle", f"component_{side}")
        pairs_df = materialize(
            pairs_df.withColumn("cell", cell_key).drop(
                f"component_{side}", f"size_{side}", f"reach_{side}"
            )
        )
        members_df = (
            _suffix_columns(members_df, side, "shingle")
            .withColumn("cell", cell_key)
            .drop("shingle", f"component_{side}")
        )
        return _apply_positional_filter(
            skew_safe_join(
                members_df, pairs_df, "cell", spread_by=f"id_{side}", how="inner"
            )
        )

    pairs_df = expand_cells(
        expand_cells(cell_pairs_df, "b", postings_df),
        "a",
        postings_df.filter("reach >= size"),
    )
    return (
        pairs_df.filter("(size_a, id_a) < (size_b, id_b)")
        .select("id_a", "id_b")
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that pass all additional prefix filters and meet the Jaccard threshold."""
    numerator, denominator = config.threshold.as_integer_ratio()
    sets_df = sets_df.select("id", "size", "shared", "other_prefixes")
    pairs_df = skew_safe_join(
        candidates_df,
        _suffix_columns(sets_df, "a"),
        "id_a",
        spread_by="id_b",
        how="inner",
    )
    pairs_df = skew_safe_join(
        pairs_df, _suffix_columns(sets_df, "b"), "id_b", spread_by="id_a", how="inner"
    )
    prefix_overlaps = F.zip_with(
        "other_prefixes_a", "other_prefixes_b", F.arrays_overlap
    )
    overlap_size = F.size(F.array_intersect("shared_a", "shared_b")).cast("bigint")
    total_size = F.col("size_a") + F.col("size_b")
    matches_df = pairs_df.filter(
        F.forall(prefix_overlaps, lambda x: x)
        & (overlap_size * (numerator + denominator) >= total_size * numerator)
    )
    return matches_df.select(
        "id_a", "id_b", overlap_size / (total_size - overlap_size)
    ).toDF("a", "b", "similarity")


def _deduplicate_sets(
    profiles_df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets, keyed by their smallest `id`, and edges from that ID to its duplicates."""
    eligible_df = profiles_df.filter("digest IS NOT NULL AND id IS NOT NULL")
    agg_exprs = [
        F.first(name).alias(name)
        for name in ("size", "shared", "prefix", "other_prefixes")
    ]
    sets_df = eligible_df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *agg_exprs
    )
    sets_df = materialize(
        sets_df.withColumn("shared_size", F.size("shared").cast("bigint"))
    )
    canonical_df = sets_df.filter("copies > 1").select("digest", F.col("id").alias("a"))
    duplicate_edges_df = skew_safe_join(
        eligible_df.select("digest", F.col("id").alias("b")),
        canonical_df,
        "digest",
        "b",
        how="inner",
    )
    return sets_df, duplicate_edges_df.select("a", "b")


def _find_components(
    profiles_df: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    sets_df, duplicate_edges_df = _deduplicate_sets(profiles_df, materialize)
    postings_df = _build_postings(sets_df, config)
    hub_components_df = connected_components(
        _verify_candidates(
            materialize(_get_hub_candidates(postings_df, materialize)), sets_df, config
        ),
        materialize,
    )
    postings_df = postings_df.join(
        hub_components_df.withColumnRenamed("node", "id"), "id", "left"
    )
    candidates_df = materialize(
        _get_cross_component_candidates(
            postings_df.withColumn("component", F.coalesce("component", "id")),
            materialize,
        )
    )
    edges_df = hub_components_df.toDF("a", "b").union(duplicate_edges_df)
    if not candidates_df.isEmpty():
        candidate_ids_df = materialize(
            candidates_df.select(
                F.explode(F.array("id_a", "id_b")).alias("id")
            ).distinct()
        )
        sets_df = materialize(
            skew_safe_join(
                sets_df, candidate_ids_df, "id", spread_by="digest", how="inner"
            )
        )
        edges_df = edges_df.union(
            _verify_candidates(candidates_df, sets_df, config).drop("similarity")
        )
    return connected_components(edges_df, materialize)


def _select_id_and_text(docs_df: DataFrame, key: str, text: str) -> DataFrame:
    return docs_df.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")
    )


def find_similar_pairs(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return matching document pairs as keys `a` < `b` with their Jaccard `similarity`.

    Documents with identical shingle sets are represented by their smallest key, which is paired with each
    duplicate at similarity 1. All matches between distinct sets are returned, so n near-duplicates produce
    about n * n / 2 rows. `find_near_duplicate_groups` avoids this, and documents edge cases that also apply here.
    """
    with workspace(docs_df.sparkSession) as materialize:
        sets_df, duplicate_edges_df = _deduplicate_sets(
            materialize(
                build_shingle_profiles(
                    _select_id_and_text(docs_df, key, text), config, materialize
                )
            ),
            materialize,
        )
        postings_df = _build_postings(sets_df, config).withColumn(
            "component", F.col("id")
        )
        candidates_df = materialize(
            _get_cross_component_candidates(postings_df, materialize)
        )
        edges_df = _verify_candidates(candidates_df, sets_df, config).union(
            duplicate_edges_df.withColumn("similarity", F.lit(1.0))
        )
        grouped_edges = edges_df.filter("a != b").groupBy(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        return storage.materialize(
            grouped_edges.agg(F.max("similarity").alias("similarity"))
        )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer `key`, `n_shingles` and `component_id` (the smallest key in its connected component).

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle size
    forms a single shingle. Null, empty and blank texts have no shingles and never match. Long texts are not
    truncated, and the threshold is inclusive. Rows with duplicate keys are all retained and share a component;
    rows with a null key never match and have a null component. Empty input returns an empty DataFrame.
    Other columns are ignored.
    """
    with workspace(docs_df.sparkSession) as materialize:
        profiles_df = materialize(
            build_shingle_profiles(
                _select_id_and_text(docs_df, key, text),
                config,
                materialize,
                block_bytes,
            )
        )
        components_df = materialize(
            _find_components(profiles_df, config, materialize).withColumnRenamed(
                "node", "id"
            )
        )
        groups_df = skew_safe_join(
            profiles_df.select("id", "size"), components_df, "id", spread_by="size"
        )
        groups_df = groups_df.select("id", "size", F.coalesce("component", "id"))
        return storage.materialize(groups_df.toDF(key, "n_shingles", "component_id"))


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each group from `find_near_duplicate_groups`, preserving all columns.

    Ties on the key are broken by keeping the text that sorts last. All rows with a null key are retained.
    """
    groups_df = find_near_duplicate_groups(docs_df, config, key, text).toDF(
        "id", "size", "component"
    )
    keep_flags_df = groups_df.groupBy("id").agg(
        F.bool_or(F.expr("id = component")).alias("stays"), F.count("*").alias("rows")
    )
    duplicate_ids_df = storage.materialize(
        keep_flags_df.filter("id IS NOT NULL AND (NOT stays OR rows > 1)").drop("rows")
    )
    flagged_df = skew_safe_join(
        stash_columns(docs_df, id=F.col(key).cast("bigint"), text=text),
        duplicate_ids_df,
        "id",
        spread_by="text",
    )
    passthrough_df = restore_columns(flagged_df.filter("stays IS NULL"), docs_df)
    if duplicate_ids_df.filter("stays").isEmpty():
        return passthrough_df
    max_text_row = F.max_by(F.struct(*get_stashed_names(docs_df)), F.struct("text"))
    deduplicated_df = (
        flagged_df.filter("stays").groupBy("id").agg(max_text_row.alias("row"))
    )
    return passthrough_df.union(
        restore_columns(deduplicated_df.select("row.*"), docs_df)
    )
