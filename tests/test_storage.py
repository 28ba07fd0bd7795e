import math
from types import SimpleNamespace

import pytest

from loanloom.operators import keys
from loanloom.sources import commits, storage
from loanloom.sources.commits import BatchLog, KeyedLog, KeyedTable
from loanloom.sources.tables import literal_table
from tests.compare import assert_same_rows


def test_scratch_path_is_under_checkpoint_directory(spark):
    assert storage.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_root(cluster_session)


def test_directory_is_published_atomically(spark, tmp_path):
    with storage.publishing(spark, str(tmp_path / "out")) as staging_dir:
        storage.write_json(spark, f"{staging_dir}/a.json", {"name": "农"})
        assert not (tmp_path / "out").exists()
    assert storage.read_json(spark, str(tmp_path / "out/a.json")) == {"name": "农"}
    assert storage.list_names(spark, str(tmp_path)) == ["out"]


def test_concurrently_created_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError), storage.publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        storage.write_json(spark, f"{staging_dir}/a.json", {})
        (tmp_path / "out").mkdir()
    assert list(tmp_path.rglob("*")) == [tmp_path / "out"]


def test_write_json_converts_non_finite_numbers_to_null(spark, tmp_path):
    storage.write_json(
        spark,
        str(tmp_path / "a.json"),
        {"values": [math.inf, -math.inf, math.nan, 0.1]},
    )
    assert storage.read_json(spark, str(tmp_path / "a.json")) == {
        "values": [None, None, None, 0.1]
    }


KEYED_SCHEMA = "k string, version int"
FIRST = [("kept", 5), ("untouched", 1), (None, None)]
SECOND = [("kept", 4), (None, 2), ("new", 1), ("new", 3)]
EXPECTED_LATEST_ROWS = [("kept", 5), ("untouched", 1), (None, 2), ("new", 3)]


def _commit(table, batch_id, rows):
    with table.changes.commit(batch_id) as commit_dir:
        literal_table(table.spark, rows, table.schema).write.parquet(
            f"{commit_dir}/rows"
        )


def test_keyed_table_keeps_highest_version_per_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "it's a table"), KEYED_SCHEMA, ["k"], ["version"]
    )
    table.create(literal_table(spark, [], KEYED_SCHEMA), buckets=3)
    assert table.read().collect() == []
    _commit(table, 1, FIRST)
    table.compact()
    _commit(table, 2, SECOND)
    assert_same_rows(table.read().collect(), EXPECTED_LATEST_ROWS)
    table.compact()
    assert_same_rows(
        spark.read.parquet(f"{table.snapshots.path(2)}/rows").collect(),
        EXPECTED_LATEST_ROWS,
    )
    assert table.snapshots.numbers() == [1, 2]


@pytest.mark.parametrize(("listed", "broadcast_bytes"), [(10, 0), (1, 1000), (1, 0)])
def test_keyed_log_returns_highest_version_per_key(
    spark, tmp_path, monkeypatch, listed, broadcast_bytes
):
    monkeypatch.setattr(commits, "LISTED_KEYS", listed)
    monkeypatch.setattr(keys, "BROADCAST_BYTES", broadcast_bytes)
    log = KeyedLog(spark, str(tmp_path), KEYED_SCHEMA, ["k"], ["version"], fold_after=2)
    assert log.read().collect() == []
    for batch_id, rows in enumerate([FIRST, SECOND[2:], SECOND]):
        _commit(log, batch_id, rows)
        log.fold()
    assert_same_rows(log.read().collect(), EXPECTED_LATEST_ROWS)
    lookup_keys_df = literal_table(spark, [(None,), ("absent",), ("new",)], "k string")
    assert_same_rows(log.lookup(lookup_keys_df).collect(), [(None, 2), ("new", 3)])
    assert log.lookup(lookup_keys_df.limit(0)).collect() == []


def test_point_lookup_scans_small_fraction_of_log(spark, tmp_path):
    log = KeyedLog(
        spark, str(tmp_path), "k bigint, version int", ["k"], ["version"], fold_after=2
    )
    num_rows = 500_000
    for batch_id in range(2):
        with log.changes.commit(batch_id) as commit_dir:
            batch_df = spark.range(num_rows).selectExpr(
                f"id * 7919 % {num_rows} AS k", f"{batch_id} AS version"
            )
            batch_df.write.parquet(f"{commit_dir}/rows")
    log.fold()
    log.spark = spark.newSession()
    log.spark.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = log.lookup(literal_table(spark, [(5,), (num_rows - 5,)], "k bigint"))
    assert_same_rows(result_df.collect(), [(5, 1), (num_rows - 5, 1)])
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < num_rows / 10


def test_compaction_limits_directory_count(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "n int", fold_after=3)
    dir_counts = []
    for batch_id in range(29):
        _commit(log, batch_id, [(batch_id,)])
        log.fold()
        dir_counts.append(len(list(tmp_path.rglob("rows"))))
    assert sorted(n for (n,) in log.rows().collect()) == list(range(29))
    assert (
        max(dir_counts) <= 12
        and len({path.rpartition("/")[0] for path in log.rows().inputFiles()}) == 3
    )


def test_batches_from_previous_run_are_compacted_but_not_deleted(spark, tmp_path):
    previous_log, current_log = (
        BatchLog(spark, str(tmp_path), "n int", fold_after=2) for _ in range(2)
    )
    for batch_id, log in enumerate(
        [previous_log, current_log, current_log, current_log]
    ):
        _commit(log, batch_id, [(batch_id,)])
        log.fold()
    assert current_log.changes.numbers() == [0, 2, 3] and sorted(
        n for (n,) in current_log.rows().collect()
    ) == [0, 1, 2, 3]
