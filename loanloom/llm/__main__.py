"""Run one of the corpus queries on a folder of tables and publish its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loanloom.llm import queries
from loanloom.session import build_session
from loanloom.sources import storage

QUERIES = (
    queries.secret_findings,
    queries.url_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.text_duplicates,
    queries.embedding_duplicates,
    queries.embedding_neighbours,
    queries.pseudonymised_documents,
    queries.source_mix,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loanloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", metavar="DATA_DIR")
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with storage.publishing(spark, args.output) as folder:
        args.query(spark, args.data_dir).write.parquet(folder)


if __name__ == "__main__":
    main()
