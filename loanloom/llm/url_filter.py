"""Allow or block URLs using an arbitrarily large table of host and path rules.

Each URL is expanded into lookup expressions: combinations of a host suffix and a path prefix. These are
equi-joined to the rules on a prefix of their SHA-256 hash. The full digest then confirms each match, and
the longest matching rule takes precedence. Only built-in functions are used.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.frames import (
    skew_safe_join,
    row_digest,
    stash_columns,
    restore_columns,
)
from loanloom.sources import storage

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and the next `?` or `#`; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str | None, str]]
) -> DataFrame:
    """Build a DataFrame from a small list of (`host`, `path`, `verdict`) rules."""
    rules_df = spark.range(1).select(
        F.explode(F.lit([list(rule) for rule in rules]).cast("array<array<string>>"))
    )
    return rules_df.selectExpr("col[0] AS host", "col[1] AS path", "col[2] AS verdict")


def _digest(host: Column, path: Column) -> Column:
    # A host cannot contain a question mark, so it is a safe delimiter.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _compile_rules(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate and hash the rules by host and path. If rules conflict, block takes precedence."""
    host = F.col("host")
    path = F.col("path")
    verdict = F.col("verdict")
    return (
        rules_df.filter((host != "") & verdict.isin(ALLOW, BLOCK))
        .groupBy(
            _lower_ascii(host).alias("host"), F.coalesce(path, F.lit("")).alias("path")
        )
        .agg(
            F.when(F.bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
        )
        .withColumn("rule_digest", _digest(host, path))
        .withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes))
    )


def _build_lookup_expressions(
    sites_df: DataFrame,
    label_counts: list[int],
    path_lengths: list[int],
    prefix_bytes: int,
) -> DataFrame:
    """Hash the (host suffix, path prefix) pairs of each `site`, using only lengths that occur in the rules."""
    host = F.col("site.host")
    path = F.col("site.path")

    def explode_lengths(lengths: list[int], max_length: Column) -> Column:
        return F.explode(
            F.filter(
                F.lit(lengths).cast("array<int>"), lambda length: length <= max_length
            )
        )

    labels = F.split(host, r"\.")
    host_suffix = F.array_join(F.slice(labels, -F.col("labels"), F.col("labels")), ".")
    return (
        sites_df.withColumn("labels", explode_lengths(label_counts, F.size(labels)))
        .withColumn("length", explode_lengths(path_lengths, F.length(path)))
        .select(
            "site", _digest(host_suffix, F.left(path, F.col("length"))).alias("digest")
        )
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )


def apply_url_rules(
    pages: DataFrame,
    rules_df: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules_df` has the schema returned by `build_rule_table`. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null path matches every path. The longest rule takes precedence,
    with ties broken by the longer host. Unmatched URLs get a null `rule` and the `default` verdict. Rules
    without a host or a valid verdict are ignored.

    A URL that is null, empty or lacks `://` has an empty host and path and matches no rule. Lookups per URL
    are bounded by the rules' distinct label counts and path lengths, regardless of URL length. Duplicate rows
    are preserved, empty input gives empty output, and the four output columns overwrite any of the same name.
    """
    parsed_df = stash_columns(pages, host=url_host(url), path=url_path(url))
    host, path = F.col("host"), F.col("path")
    with storage.temporary_table(_compile_rules(rules_df, prefix_bytes)) as compiled_df:
        rule_lengths_df = compiled_df.agg(
            F.collect_set(F.size(F.split(host, r"\."))), F.collect_set(F.length(path))
        )
        label_counts, path_lengths = rule_lengths_df.first()
        # Truncate to the longest rule host and path, so that equivalent URLs are evaluated only once.
        site = F.struct(
            F.substring_index(host, ".", -max(label_counts, default=1)).alias("host"),
            F.left(path, F.lit(max(path_lengths, default=0))).alias("path"),
        )
        parsed_df = parsed_df.withColumn("site", site)
        lookups_df = _build_lookup_expressions(
            parsed_df.select("site").distinct(),
            label_counts,
            path_lengths,
            prefix_bytes,
        )
        matches_df = skew_safe_join(
            lookups_df, compiled_df, "prefix", spread_by="site", how="inner"
        ).filter("digest = rule_digest")
        rule = F.concat(host, path)
        best_match = F.max_by(
            F.struct(rule.alias("rule"), "verdict"),
            F.struct(F.length(rule), F.length(host)),
        )
        verdicts_df = storage.materialize(
            matches_df.groupBy("site")
            .agg(best_match.alias("winner"))
            .select("site", "winner.*")
        )
    result_df = skew_safe_join(
        parsed_df, verdicts_df, "site", spread_by=row_digest(pages)
    ).fillna({"verdict": default})
    return restore_columns(result_df, pages, "host", "path", "rule", "verdict")
