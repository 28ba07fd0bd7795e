"""Synthetic text corpora and shared test helpers."""

import random

import pyarrow.parquet as pq

from loanloom.sources.tables import literal_table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in or st".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate text with the given word count from random pseudo-words and English stop words."""
    stop_words = ["the", "of", "and", "to", "in", "is", "a"]
    tokens = []
    while len(tokens) < words:
        sentence = [
            (
                rng.choice(stop_words)
                if rng.random() < 0.35
                else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            )
            for _ in range(rng.randint(5, 14))
        ]
        tokens += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(tokens[:words])


def make_indexed_df(spark, values, schema=DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame of the values, with sequential IDs starting at 0."""
    return literal_table(spark, enumerate(values), schema).repartition(3)


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def column(data_dir, table_name, column_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[column_name])[
        column_name
    ].to_pylist()


def read_texts(data_dir):
    return dict(
        zip(
            column(data_dir, "documents", "doc_id"),
            column(data_dir, "documents", "text"),
            strict=True,
        )
    )


def components_of(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df) -> bool:
    return any(
        marker in physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
