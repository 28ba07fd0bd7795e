"""The named queries on tables that are empty or full of odd rows. The damaged texts are made up for the tests."""

import types

import pytest
from pyspark.cloudpickle import Pickler
from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.__main__ import main
from loanloom.sources.tables import literal_table

CONFLICTING_COLUMNS = (
    "id",
    "size",
    "score",
    "vector",
    "ids",
    "host",
    "blob",
    "label",
    "group",
    "result",
    "_own0",
    "_salt",
)
EDGE_CASE_TEXTS = [
    None,
    b"",
    b" \n",
    b"\xff\xfeb4d \xe2\x82 a@b.example",
    b"nul\x00 1\x00a",
    b"twice 192.0.2.1",
    b"x" * 50_000,
]
TABLES = {
    "documents": (
        "doc_id bigint, text binary, lang string, source string",
        [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(0, 0, 1), (3, 1, 1), (4, None, None), (5, 1, 0), (99, 1, 1)],
    ),
    "pages": (
        "page_id bigint, url string",
        [(0, None), (1, ""), (2, "://"), (3, "x://./"), (5, "x://a.net/")],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        [(0, [1.0, 0.0]), (1, None), (2, [None]), (5, [1.0, 0.0])],
    ),
}
# Each query's columns, and its rows when every table also has a row of nulls and id 5 twice.
EXPECTED_RESULTS = {
    queries.secret_findings: ("doc_id n_assign n_access n_hex base_sha256 spans", 9),
    queries.embedding_duplicates: ("vec_id n_links component_id kept", 4),
    queries.url_verdicts: ("page_id host path rule verdict", 7),
    queries.embedding_neighbours: ("query_id rank vec_id score", 1),
    queries.token_digests: ("doc_id n_tokens ids_sha256 decoded_sha256", 9),
    queries.text_duplicates: ("doc_id n_shingles component_id", 9),
    queries.toxicity_scores: ("doc_id held_out score predicted", 9),
    queries.pseudonymised_documents: ("doc_id text n_pii", 9),
    queries.quality_scores: ("doc_id score keep text_score site_prior", 9),
    queries.source_mix: ("doc_id size source_size target taken", 9),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    odd = tmp_path_factory.mktemp("odd")
    empty = tmp_path_factory.mktemp("empty")
    for name, (schema, rows) in TABLES.items():
        table = literal_table(
            spark,
            [*rows, [None] * len(rows[0]), *(row for row in rows if row[0] == 5)],
            schema,
        )
        table = table.withColumns(
            {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
        )
        table = (
            table.withColumn("text", F.col("text").cast("string"))
            if name == "documents"
            else table
        )
        table.write.parquet(f"{odd}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return str(odd), str(empty)


@pytest.fixture
def sent_to_tasks(monkeypatch):
    """The names of the modules whose functions and classes go into Python tasks."""
    modules, reduce = set(), Pickler.reducer_override

    def watched(pickler, value):
        if isinstance(value, type | types.FunctionType | types.ModuleType):
            modules.add(getattr(value, "__module__", None) or value.__name__)
        return reduce(pickler, value)

    monkeypatch.setattr(Pickler, "reducer_override", watched)
    return modules


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_odd_and_empty_tables_give_the_usual_columns(
    spark, folders, sent_to_tasks, query
):
    columns, rows = EXPECTED_RESULTS[query]
    odd, empty = (query(spark, folder) for folder in folders)
    assert odd.columns == columns.split() and odd.dtypes == empty.dtypes
    assert (len(odd.collect()), empty.collect()) == (rows, [])
    # Only this subpackage travels with a job; executors may lack the rest of the library.
    assert [
        name
        for name in sent_to_tasks
        if name.startswith("loanloom") and ".llm" not in name
    ] == []


def test_a_query_is_published_once_from_the_command_line(spark, folders, tmp_path):
    command = ["url_verdicts", folders[0], f"{tmp_path}/out"]
    main(command, spark)
    assert (
        spark.read.parquet(f"{tmp_path}/out").filter("verdict = 'block'").count() == 2
    )
    with pytest.raises(FileExistsError):
        main(command, spark)
