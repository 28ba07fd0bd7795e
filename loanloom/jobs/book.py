"""Loan book storage and incremental upserts of delivered files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanloom.jobs.summary import write_summary
from loanloom.operators.keys import deduplicate_loans, join_lookup
from loanloom.operators.ordering import assign_batch
from loanloom.operators.records import HEADER, QUARANTINED, VALID, parse_lines
from loanloom.schema import BIGINT, INSTANT, LINE_SCHEMA, LOAN_COLUMNS, LOAN_SCHEMA
from loanloom.sources import storage
from loanloom.sources.commits import Commits, KeyedTable
from loanloom.sources.tables import literal_table

# Lineage columns, in the sort order used to pick the latest row per loan. Null for the initial load.
_ORIGIN = (
    StructField("exported_at", INSTANT),
    StructField("file_id", BIGINT),
    StructField("line_no", BIGINT),
)
_REJECT_SCHEMA = "file_id bigint, line_no bigint, reason string, bad_column string, line string, commit_no int"
_APPLIED_SCHEMA = "file_id bigint, lines bigint, digest bigint, first_line bigint, last_line bigint, commit_no int"
_TABLE_BY_STATUS = {VALID: "rows", HEADER: "headers", QUARANTINED: "rejected"}
# Sentinel batch id for lines whose file is missing from the delivery log.
_UNLISTED = -1
BATCHES = 3


def _contents(lines: DataFrame) -> DataFrame:
    """Compute the line count, content digest and line number range of each file."""
    return lines.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("digest"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


class LoanBook:
    """Table holding the most recently exported row per loan, regardless of delivery order.

    Each batch writes its valid rows, rejected lines and file digests in a single commit. After an interrupted
    run the book stays readable, and the next `merge` resumes with the uncommitted files. It also reprocesses
    files that changed after they were applied, such as one that was still being copied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        schema = StructType([*LOAN_SCHEMA, *_ORIGIN])
        self._table = KeyedTable(
            spark, path, schema, ["loan_id"], [field.name for field in _ORIGIN]
        )
        self._unlisted = Commits(spark, f"{path}/unlisted")

    def exists(self) -> bool:
        return bool(self._table.snapshots.numbers())

    def create(self, loans: DataFrame, buckets: int | None = None) -> None:
        """Deduplicate the loans and write the initial snapshot.

        Later merges run one task per bucket. `buckets` defaults to the session's shuffle partition count.
        """
        null_lineage = {
            field.name: F.lit(None).cast(field.dataType) for field in _ORIGIN
        }
        buckets = buckets or int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._table.create(deduplicate_loans(loans).withColumns(null_lineage), buckets)

    def read(self) -> DataFrame:
        """Read the current book with each row's `source_file_id`, which is null for rows from the initial load."""
        return self._table.read().select(
            *LOAN_COLUMNS, F.col("file_id").alias("source_file_id")
        )

    def rejected_lines(self) -> DataFrame:
        """Return the invalid lines of all applied files, excluding those superseded by a later commit."""
        rejected_df, applied_df = (
            self._table.changes.read(name, schema).alias(name)
            for name, schema in (
                ("rejected", _REJECT_SCHEMA),
                ("files", _APPLIED_SCHEMA),
            )
        )
        in_later_commit = "files.commit_no > rejected.commit_no AND line_no BETWEEN first_line AND last_line"
        is_superseded = F.expr(
            f"files.file_id = rejected.file_id AND {in_later_commit}"
        )
        return rejected_df.join(applied_df, is_superseded, "left_anti").drop(
            "commit_no"
        )

    def unlisted_lines(self) -> DataFrame:
        """Return the lines the last merge skipped because their file was missing from the delivery log."""
        return self._unlisted.read_latest("lines", LINE_SCHEMA)

    def applied_files(self) -> DataFrame:
        return self._table.changes.read("files", "file_id bigint").distinct()

    def merge(
        self,
        lines: DataFrame,
        files: DataFrame,
        batches: int = BATCHES,
        compact: bool = True,
    ) -> None:
        """Upsert the new or changed files in the delivery log, batched by arrival time.

        If `compact` is set, the book is then rewritten as a single snapshot. Frequent small merges can
        defer compaction to a later run so that their cost does not scale with the size of the book.
        """
        if not self.exists():
            raise FileNotFoundError(
                "the book has to be created before deliveries are merged into it"
            )
        # Stage under the book's path so that completed output can be published with a rename.
        with storage.temporary_folder(self._spark, inside=self._path) as work:
            delivery_log = self._plan_batches(lines, files, batches, work)
            batched_lines, unlisted_count = self._sort_into_batches(
                lines, delivery_log, work
            )
            self._set_aside(f"{work}/lines/batch={_UNLISTED}", unlisted_count)
            nonempty_batches = [
                batch
                for batch in range(batches)
                if storage.exists(self._spark, f"{work}/lines/batch={batch}")
            ]
            if nonempty_batches:
                self._file_records(delivery_log, nonempty_batches).write.parquet(
                    f"{work}/files", partitionBy="batch"
                )
            for batch in nonempty_batches:
                self._apply(
                    batched_lines.filter(F.col("batch") == batch).drop("batch"),
                    f"{work}/files/batch={batch}",
                )
        if compact:
            self._table.compact()

    def _plan_batches(
        self, lines: DataFrame, files: DataFrame, batches: int, work: str
    ) -> DataFrame:
        """Add file statistics, `batch` and `applied` (null for new or changed files) to the delivery log.

        The log is materialized before use so that the digests are computed only once.
        """
        join_keys = ["file_id", "lines", "digest"]
        applied_df = (
            self._table.changes.read("files", _APPLIED_SCHEMA)
            .select(*join_keys)
            .distinct()
        )
        delivery_log = storage.materialize(
            files.select("file_id", "exported_at", "delivered_at")
            .join(_contents(lines), "file_id", "left")
            .join(applied_df.withColumn("applied", F.lit(True)), join_keys, "left"),
            f"{work}/log",
        )
        pending_files = delivery_log.filter(F.col("applied").isNull())
        return delivery_log.withColumn(
            "batch", assign_batch(pending_files, F.unix_micros("delivered_at"), batches)
        )

    def _sort_into_batches(
        self, lines: DataFrame, delivery_log: DataFrame, work: str
    ) -> tuple[DataFrame, int]:
        """Stage pending lines by `batch` for partition pruning, and return them with the unlisted line count."""
        lookup_df = delivery_log.select("file_id", "exported_at", "applied", "batch")
        observation = Observation()
        pending_lines = (
            join_lookup(lines, lookup_df, "file_id", spread_by="line_no")
            .filter(F.col("applied").isNull())
            .drop("applied")
            .fillna({"batch": _UNLISTED})
            .observe(
                observation, F.count_if(F.col("batch") == _UNLISTED).alias("unlisted")
            )
        )
        batched_lines = storage.materialize(
            pending_lines, f"{work}/lines", partition_by="batch"
        )
        return batched_lines, observation.get["unlisted"]

    def _set_aside(self, lines_path: str, count: int) -> None:
        with self._unlisted.commit(self._unlisted.next_number()) as commit_dir:
            if storage.exists(self._spark, lines_path):
                storage.make_folder(self._spark, commit_dir)
                storage.rename(self._spark, lines_path, f"{commit_dir}/lines")
            else:
                literal_table(self._spark, [], LINE_SCHEMA).write.parquet(
                    f"{commit_dir}/lines"
                )
            write_summary(self._spark, commit_dir, "merge_book", unlisted_lines=count)

    def _file_records(self, delivery_log: DataFrame, batches: list[int]) -> DataFrame:
        """Build the file metadata for each batch, assuming `batches` are committed next and in the given order."""
        commit_no = (
            self._table.changes.next_number()
            + F.array_position(F.lit(batches), F.col("batch"))
            - 1
        )
        pending_files = delivery_log.filter(
            F.col("applied").isNull() & F.col("lines").isNotNull()
        )
        return pending_files.drop("exported_at", "delivered_at", "applied").withColumn(
            "commit_no", commit_no.cast("int")
        )

    def _apply(self, lines: DataFrame, files_path: str) -> None:
        commit_no = self._table.changes.next_number()
        observation = Observation()
        status_counts = [
            F.count_if(F.col("status") == status).alias(f"{status}_lines")
            for status in _TABLE_BY_STATUS
        ]
        with self._table.changes.commit(commit_no) as commit_dir:
            parsed_df = parse_lines(lines).withColumn("commit_no", F.lit(commit_no))
            parsed_df.observe(observation, *status_counts).write.parquet(
                commit_dir, partitionBy="status"
            )
            for status, table_name in _TABLE_BY_STATUS.items():
                storage.make_folder(self._spark, f"{commit_dir}/status={status}")
                storage.rename(
                    self._spark,
                    f"{commit_dir}/status={status}",
                    f"{commit_dir}/{table_name}",
                )
            storage.rename(self._spark, files_path, f"{commit_dir}/files")
            write_summary(self._spark, commit_dir, "merge_book", **observation.get)
