import random
import re
from collections import Counter, defaultdict

import pytest

from loanloom.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from loanloom.llm.queries import source_mix
from loanloom.sources.tables import literal_table
from tests.llm.corpus import collect_by_id, column

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def make_weights_df(spark, weights):
    return literal_table(spark, weights, "source string, weight double")


def water_filling_targets(sizes, weights, budget, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        remaining_budget, total_weight = budget - sum(targets.values()), sum(
            weights[name] for name in uncapped_sources
        )
        shares = {
            name: remaining_budget * weights[name] / total_weight
            for name in uncapped_sources
        }
        if not (
            over_cap := {
                name
                for name in uncapped_sources
                if shares[name] > max_epochs * sizes[name]
            }
        ):
            return targets | shares
        targets |= {name: max_epochs * sizes[name] for name in over_cap}
        uncapped_sources -= over_cap


def assert_production_mix(result, docs):
    rows_by_source = defaultdict(list)
    for doc_id, text, source in docs:
        assert result[doc_id].size == len(re.findall(r"[^ \t-\r]+", text or ""))
        rows_by_source[source].append(result[doc_id])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    for source, target in water_filling_targets(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_mix_meets_source_targets_on_sample_data(spark, data_dir):
    docs = zip(
        *(column(data_dir, "documents", name) for name in ("doc_id", "text", "source")),
        strict=True,
    )
    assert_production_mix(collect_by_id(source_mix(spark, data_dir)), docs)


def test_mix_meets_targets_for_edge_case_texts_and_sources(
    spark, tmp_path, either_join
):
    rng = random.Random(4)
    sources = ["hot"] * 6 + [None, "", "B", "a", "\uffff", "\U0001f600"]
    docs = [
        (i, "w\u00a0x\t" * rng.randint(0, 30), rng.choice(sources)) for i in range(300)
    ]
    docs += [(300, None, "a"), (301, "", "silent"), (302, "long " * 100_000, "hot")]
    df = literal_table(spark, docs, "doc_id bigint, text string, source string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_production_mix(collect_by_id(source_mix(spark, str(tmp_path))), docs)


def test_excess_budget_is_redistributed_to_uncapped_sources(spark):
    docs = [(i, source, 1) for i, source in enumerate("a" * 10 + "b" * 30 + "c" * 60)]
    weights_df = make_weights_df(spark, [("a", 6.0), ("b", 3.0), ("c", 1.0)])
    mixed_df = mix_sources(
        literal_table(spark, docs, DOCUMENT_SIZE_SCHEMA), weights_df, budget=1.5
    )
    assert {row.source: row.target for row in mixed_df.collect()} == {
        "a": 20,
        "b": 60,
        "c": 70,
    }
    epoch_counts = Counter(
        (row.source, row.epoch) for row in repeat_rows(mixed_df).collect()
    )
    assert epoch_counts == {
        ("a", 0): 10,
        ("a", 1): 10,
        ("b", 0): 30,
        ("b", 1): 30,
        ("c", 0): 60,
        ("c", 1): 10,
    }


def test_small_document_fills_remaining_budget_without_overshoot(spark):
    docs = literal_table(
        spark, [(i, "a", 1_000 if i else 240) for i in range(11)], DOCUMENT_SIZE_SCHEMA
    )
    mixed_df = mix_sources(
        docs, make_weights_df(spark, [("a", 1.0)]), budget=1_240 / 10_240
    )
    assert sum(row.size * row.copies for row in mixed_df.collect()) == 1_240


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = literal_table(spark, [(i, "a", 1) for i in range(200)], DOCUMENT_SIZE_SCHEMA)
    weights_df = make_weights_df(spark, [("a", 1.0)])

    def sample_doc_ids(df, seed):
        return {
            row.doc_id
            for row in mix_sources(df, weights_df, 0.5, seed=seed)
            .filter("copies = 1")
            .collect()
        }

    assert (
        sample_doc_ids(docs.coalesce(1), 1)
        == sample_doc_ids(docs.repartition(7), 1)
        != sample_doc_ids(docs, 2)
    )


def test_mix_handles_nulls_duplicates_missing_weights_and_column_conflicts(spark):
    rows = [
        *[(None, "a", 5, 1, 9)] * 2,
        (1, "a", None, 1, 9),
        (2, "unlisted", 7, 1, 9),
        (3, "off", 7, 1, 9),
    ]
    docs = literal_table(spark, rows, f"{DOCUMENT_SIZE_SCHEMA}, draw int, copies int")
    weights_df = make_weights_df(
        spark, [("a", 1.0), ("a", None), ("off", float("nan")), ("absent", 4.0)]
    )
    mixed_df = mix_sources(docs, weights_df, budget=10, max_epochs=3)
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "size",
        "draw",
        "source_size",
        "target",
        "copies",
    ]
    assert sorted(
        (row.source, row.draw, row.target, row.copies) for row in mixed_df.collect()
    ) == [
        *[("a", 1, 30, 3)] * 3,
        ("off", 1, 0, 0),
        ("unlisted", 1, 0, 0),
    ]


def test_mix_handles_empty_input(spark):
    docs = literal_table(spark, [], DOCUMENT_SIZE_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []
