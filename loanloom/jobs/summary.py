"""JSON summaries of job metrics, logged and stored alongside the job's output."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import storage

# The underscore hides the file from Spark when the folder is read as data.
SUMMARY_FILE = "_summary.json"

logger = logging.getLogger(__name__)


def summary_to_dict(summary: DataFrame, key_column: str) -> dict[str, dict[str, Any]]:
    """Collect a per-model or per-month summary into a JSON-serialisable dict keyed by `key_column`."""
    rows = (row.asDict() for row in summary.collect())
    return dict(sorted((row.pop(key_column), row) for row in rows))


def write_summary(spark: SparkSession, folder: str, job: str, **stats: Any) -> None:
    logger.info("%s: %s", job, json.dumps(stats, ensure_ascii=False))
    storage.write_json(spark, f"{folder}/{SUMMARY_FILE}", {"job": job, **stats})


def read_summary(spark: SparkSession, folder: str) -> dict[str, Any]:
    return storage.read_json(spark, f"{folder}/{SUMMARY_FILE}")


class RowCountMismatchError(RuntimeError):
    """Rows were lost or duplicated between a job's input and output, so nothing was published."""
