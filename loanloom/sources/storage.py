"""Utilities for the cluster's shared file system: scratch space and atomic publishing.

Publishing relies on an atomic rename, as Spark's streaming checkpoints do. Only directories
created by the current run are ever deleted.
"""

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_numbered_entries(spark: SparkSession, folder: str) -> list[int]:
    """Return a directory's numeric entry names as sorted integers, avoiding a JVM call per entry."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not len(entries):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        map(
            int,
            re.findall(
                re.escape(paths[0].getParent().toString()) + "/([0-9]+)[,}]", listing
            ),
        )
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of the files Spark reads from `path`."""
    files_df = spark.read.format("binaryFile").load(path)
    count, digest = files_df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{count}:{digest}"


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    require_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small payload to a new file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document, such as a run summary, to a new file. NaN and infinity become null."""
    sanitized = json.loads(json.dumps(document), parse_constant=lambda _: None)
    write_bytes(
        spark,
        path,
        json.dumps(sanitized, ensure_ascii=False, indent=2).encode() + b"\n",
    )


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="loanloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{scratch_root(spark)}/loanloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Yield a temporary directory, in scratch space by default, and delete it recursively on exit.

    Its name starts with an underscore, so Spark ignores it when reading the parent directory.
    """
    temp_dir = (
        f"{inside}/_work-{uuid.uuid4().hex}" if inside else scratch_path(spark, "_work")
    )
    make_folder(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and atomically rename it to `path` if the block succeeds.

    Readers therefore never see partial output. Raises `FileExistsError` before any work is
    done if `path` already exists.
    """
    require_absent(spark, path)
    parent_dir = qualify_path(spark, path).rpartition("/")[0]
    with temporary_folder(spark, inside=parent_dir) as temp_dir:
        yield f"{temp_dir}/draft"
        rename(spark, f"{temp_dir}/draft", path)


class Publisher:
    """Publishes directories atomically and tracks them, so that it only ever deletes its own output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._published: set[str] = set()

    @contextmanager
    def publishing(self, path: str) -> Iterator[str]:
        with publishing(self._spark, path) as staging_path:
            yield staging_path
        self._published.add(path)

    def withdraw(self, should_delete: Callable[[str], bool]) -> None:
        for path in sorted(filter(should_delete, self._published)):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._published.remove(path)


def materialize(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet, in scratch space by default, and read it back.

    Downstream steps then share one evaluation, and a lost executor causes a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of the DataFrame and delete its files on exit."""
    with temporary_folder(df.sparkSession) as temp_dir:
        yield materialize(df, f"{temp_dir}/table")
