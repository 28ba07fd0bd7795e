"""Corpus operators configured with production parameters, each exposed as a function of `(spark, data_dir)`."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.bpe import compile_codec, encode, load_tokenizer
from loanloom.llm.embedding_dedup import find_near_duplicate_vectors
from loanloom.llm.expressions import word_count
from loanloom.llm.jaccard import find_near_duplicate_groups
from loanloom.llm.mixing import assign_cyclic_weights, mix_sources
from loanloom.llm.multi_index import build_index, find_nearest_neighbours
from loanloom.llm.pseudonyms import pseudonymise
from loanloom.llm.quality import fit_quality, score_quality
from loanloom.llm.secret_scan import BASE_RULES, BlobLedger
from loanloom.llm.toxicity import fit_toxicity, score_toxicity
from loanloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from loanloom.sources import storage
from loanloom.sources.tables import table_path

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
TOKENIZER_FILE = "word_bpe_49k.json"
FOLDS = 5
QUERY_SAMPLE_INTERVAL = 20
NEIGHBOURS = 20
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# Spark redacts settings with "secret" in their name from its logs. The fallback key is public and offers no protection.
PSEUDONYM_KEY_SETTING = "spark.loanloom.pseudonym.secret"
TRIAL_PSEUDONYM_KEY = "loanloom-trial-key"

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id, row_number() OVER () AS row_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(r.host || r.path) DESC) = 1
"""

logger = logging.getLogger(__name__)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY)
    if key == TRIAL_PSEUDONYM_KEY:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return key


def held_out() -> Column:
    """Return whether a document is in the 20% holdout excluded from classifier training; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def score_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `score_quality` on documents without a URL, using the source as the host and the language as the path."""
    return score_quality(
        docs, fit_quality(docs, labels.filter(~held_out())), host="source", path="lang"
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Encode documents with the production tokenizer and include the decoded text."""
    return encode(
        docs,
        compile_codec(docs, load_tokenizer(docs.sparkSession, TOKENIZER_FILE)),
        decoded=True,
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Run `mix_sources` with the production weights, budget and epochs. `docs` must have a `size` column."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base rule findings."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scanned = BlobLedger(spark, storage.scratch_path(spark, "ledger")).scan(docs)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at a cosine similarity of 0.95, its connected component and its keep flag."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES)).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 20, find the 20 nearest among all embeddings by inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    with storage.temporary_folder(spark) as temp_dir:
        return find_nearest_neighbours(
            build_index(embeddings, path=f"{temp_dir}/index"), queries, NEIGHBOURS
        )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokens = tokenize_documents(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return tokens.select("doc_id", "n_tokens", *digests)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity of 0.8 over five-word shingles."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of PII values replaced."""
    docs = pseudonymise(
        read_corpus(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id",
        F.col("pseudonymised").alias("text"),
        F.size("replaced").cast("bigint").alias("n_pii"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, based on its text and the prior for its source."""
    scored = score_document_quality(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )
    return scored.select("doc_id", "score", "keep", "text_score", "site_prior")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_corpus(spark, data_dir, "documents")
    mixed = build_training_mix(
        storage.materialize(
            docs.select("doc_id", "source", word_count("text").alias("size"))
        )
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
