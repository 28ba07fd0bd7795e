"""Scan every version of every file for credentials, without scanning the same content twice.

Each version is content-addressed by the SHA-256 of its text. A ledger records which blobs have been scanned
with which rule versions, and their findings. Runs are incremental: they scan only the (blob, rule version)
pairs missing from the ledger, then join the findings back to all paths. Only built-in functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.expressions import locate_all
from loanloom.llm.frames import (
    HOT_KEYS,
    Materializer,
    skew_safe_join,
    row_digest,
    split_by_keys,
    stash_columns,
    restore_columns,
    workspace,
)
from loanloom.sources import storage
from loanloom.sources.commits import Commits

_SCAN_SCHEMA = "blob binary, rules array<string>, found array<struct<rule: string, start: int, end: int>>"
# Bloom filter size in 64-bit words. With a million blobs to scan, the false positive rate is about 1%.
FILTER_WORDS = 2**18
# A row whose duplicates total more text bytes than this is deduplicated before the shuffle.
MAX_DUPLICATE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: matches of a Java regex `pattern` whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's ledger key. It includes a hash of the definition, so editing a rule triggers a rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def find(self, text: Column) -> Column:
        """Return the span of each full match of the rule in `text`."""

        def meets_min_length(match: Column) -> Column:
            secret = (
                F.regexp_extract(match["value"], self.pattern, self.group)
                if self.group
                else match["value"]
            )
            return F.length(secret) >= self.min_length

        def to_span(match: Column) -> Column:
            return F.struct(
                F.lit(self.version).alias("rule"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            )

        return F.transform(
            F.filter(locate_all(text, self.pattern), meets_min_length), to_span
        )


# Values assigned to secret-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("login", r"://[^\s:/@]++:[^\s/@]++@"),
)


def _apply_bloom_filter(texts_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Prefilter texts with a fixed-size Bloom filter, so only pending rows and a few false positives are shuffled."""
    key_hash = F.xxhash64("blob", "place")
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS)).alias("word")
    one = F.lit(1).cast("bigint")
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", one, F.hash(key_hash, F.lit(seed)) % 64)
            for seed in range(3)
        ),
    )
    bloom_df = pending_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    return (
        texts_df.withColumn("word", word_index)
        .join(F.broadcast(bloom_df), "word")
        .filter(F.col("bits").bitwiseAND(bitmask) == bitmask)
    )


def _drop_skewed_duplicates(
    texts_df: DataFrame, manifest_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Deduplicate heavily repeated rows, which share a (`blob`, `place`) key and would all be scanned in one task."""
    duplicate_bytes_df = manifest_df.groupBy("blob", "place").agg(
        (F.sum("bytes") - F.max("bytes")).alias("repeated")
    )
    hot_keys_df = (
        duplicate_bytes_df.filter(F.col("repeated") > MAX_DUPLICATE_BYTES)
        .orderBy(F.desc("repeated"))
        .limit(HOT_KEYS)
    )
    hot_keys_df = materialize(hot_keys_df.select("blob", "place"))
    if hot_keys_df.isEmpty():
        return texts_df
    skewed_df, remaining_df = split_by_keys(texts_df, hot_keys_df)
    return remaining_df.unionByName(skewed_df.distinct())


class BlobLedger:
    """A directory-backed log of completed scans. It stores digests and offsets, never the secrets themselves.

    Each run appends one atomic commit, so an interrupted run leaves the ledger unchanged. Single writer only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._commits = Commits(spark, path)

    def scans(self) -> DataFrame:
        """Return one row per blob scan, with the `rules` applied and the spans they `found`."""
        return self._commits.read("scans", _SCAN_SCHEMA)

    def scan(
        self,
        versions_df: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        text_col: str = "text",
    ) -> DataFrame:
        """Replace each row's text with its `blob` digest and its `findings` (`kind`, `start` and `end`).

        The other columns, such as path and revision, identify a version's location and may be null. Findings
        use code point offsets and are sorted by start, then by rule order. Null text is treated as empty and
        has no findings. Long texts are not truncated. Duplicate rows are preserved, empty input gives empty
        output, and existing `blob` or `findings` columns are overwritten.
        """
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError(
                "at least one rule is needed, and each needs a kind of its own"
            )
        locations_df = versions_df.drop(text_col)
        hashed_df = stash_columns(
            versions_df, without=text_col, text=F.coalesce(text_col, F.lit(""))
        )
        hashed_df = hashed_df.withColumns(
            {"blob": F.unhex(F.sha2("text", 256)), "place": row_digest(locations_df)}
        )
        with workspace(versions_df.sparkSession) as materialize:
            manifest_df = materialize(
                hashed_df.withColumn("bytes", F.octet_length("text")).drop("text")
            )
            texts_df = _drop_skewed_duplicates(
                hashed_df.select("blob", "place", "text"), manifest_df, materialize
            )
            self._record(materialize(self._unseen(manifest_df, rules)), texts_df, rules)
            findings_df = skew_safe_join(
                manifest_df,
                materialize(self._findings(rules)),
                "blob",
                spread_by="place",
            )
            findings_df = findings_df.withColumns(
                {
                    "blob": F.lower(F.hex("blob")),
                    "findings": F.coalesce("findings", F.array()),
                }
            )
            findings_df = storage.materialize(findings_df.drop("place", "bytes"))
        return restore_columns(findings_df, locations_df, "blob", "findings")

    def _unseen(self, manifest_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's pending `rules` and one `place` to read it from, to avoid shuffling its copies."""
        scanned_df = (
            self.scans()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        blobs_df = (
            manifest_df.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned_df, "blob", "left")
        )
        return blobs_df.select("blob", "place", pending_rules.alias("rules")).filter(
            F.size("rules") > 0
        )

    def _record(
        self, pending_df: DataFrame, texts_df: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        if pending_df.isEmpty():
            return
        rule_matches = [
            F.when(
                F.array_contains("rules", rule.version), rule.find(F.col("text"))
            ).otherwise(F.array())
            for rule in rules
        ]
        blobs_df = _apply_bloom_filter(texts_df, pending_df).join(
            pending_df.hint("shuffle_hash"), ["blob", "place"]
        )
        with self._commits.commit(self._commits.next_number()) as commit_dir:
            blobs_df.select(
                "blob", "rules", F.concat(*rule_matches).alias("found")
            ).distinct().write.parquet(f"{commit_dir}/scans")

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the recorded findings of these rule versions per blob, omitting blobs with none."""
        rule_order = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        ).cast("int")
        kinds = F.lit([rule.kind for rule in rules])
        spans_df = (
            self.scans()
            .select("blob", F.inline("found"))
            .withColumn("order", rule_order)
            .filter(F.col("order") > 0)
        )

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["order"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "order", "end")))
        return spans_df.groupBy("blob").agg(
            F.transform(sorted_spans, to_finding).alias("findings")
        )
