import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanloom.llm.components import connected_components
from loanloom.llm.frames import (
    TEXT_BATCH_BYTES,
    skew_safe_join,
    fits_broadcast,
    limit_text_batches,
    stash_columns,
    restore_columns,
    workspace,
)
from loanloom.sources.tables import literal_table
from tests.llm.corpus import components_of, physical_plan


def test_stash_and_restore_preserve_input_columns_with_any_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["work", "_own0", "a.b", "Result"])
    stashed_df = stash_columns(df, work=F.col("work") * 10).withColumn(
        "result", F.col("work") + 1
    )
    assert restore_columns(stashed_df, df, "result").first().asDict() == {
        "work": 1,
        "_own0": 2,
        "a.b": 3,
        "result": 11,
    }


def test_broadcast_size_estimate_includes_nested_values(spark):
    large_string = F.repeat(F.lit("x"), 2**20)
    assert fits_broadcast(
        spark.range(20).select("id", F.array(F.struct("id")).alias("small"))
    )
    assert not fits_broadcast(
        spark.range(20).select("id", F.array(F.struct(large_string)).alias("large"))
    )


def test_limit_text_batches_caps_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_text_batches(session)
    texts_df = session.range(2_000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000)
    )
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "bytes bigint").collect()).bytes
        < 1.1 * TEXT_BATCH_BYTES
    )


def test_skew_safe_join_salts_hot_key_without_dropping_rows(spark, no_broadcast):
    skewed_df = spark.range(90).withColumn(
        "key", F.when(F.col("id") < 60, 0).when(F.col("id") < 89, F.col("id"))
    )
    joined_df = skew_safe_join(
        skewed_df,
        literal_table(spark, [(0, "hot"), (70, "cold")], "key bigint, value string"),
        "key",
        "id",
    )
    assert "SortMergeJoin [key" in physical_plan(
        joined_df
    ) and "_salt" in physical_plan(joined_df)
    assert dict(joined_df.groupBy("value").count().collect()) == {
        "hot": 60,
        "cold": 1,
        None: 29,
    }


def test_skew_safe_join_spreads_duplicate_rows_across_partitions(spark, no_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(160, numPartitions=16).select(
        F.floor(F.col("id") / 160).alias("key")
    )
    joined_df = skew_safe_join(
        skewed_df,
        literal_table(session, [(0, "hot")], "key bigint, value string"),
        "key",
        spread_by="key",
    )
    partition_sizes = Counter(
        partition
        for partition, _ in joined_df.select(F.spark_partition_id(), "value").collect()
    )
    assert partition_sizes.total() == 160 and max(partition_sizes.values()) <= 80


@pytest.mark.parametrize("links_per_block", [60, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_block):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(-50, 200)] + [
        (1_000 + i, 2_000) for i in range(150)
    ]
    edges += [
        (rng.randrange(3_000, 3_300), rng.randrange(3_300, 3_400)) for _ in range(150)
    ] + [(2**63 - 1, -(2**63))]
    edges_df = literal_table(
        spark, [*edges, *edges[:5], (7_000, 7_000), (None, 7_001)], "a bigint, b bigint"
    )
    with workspace(spark) as store:
        actual = connected_components(edges_df, store, links_per_block).collect()
    assert sorted(map(tuple, actual)) == sorted(
        components_of({node for edge in edges for node in edge}, edges).items()
    )
