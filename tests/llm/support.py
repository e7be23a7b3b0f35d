"""Synthetic documents and helpers for testing the corpus operators."""

import random

import pyarrow as pa

from lanewise.llm import queries
from tests.support.compare import assert_same_rows, collect_rows, run_duckdb_sql

# Extra columns whose names collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """
    block documents kept spans n_words n_hit n_removed component_id size digest contaminated
    item_ids token_ids decoded symbols others row slice rank x0 node a.b
""".split()


def make_df_with_clashing_columns(spark, columns):
    """Build a DataFrame of Arrow ``columns`` plus ``CLASHING_COLUMNS``, in a few partitions."""
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([name] * n_rows, pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return make_df_with_clashing_columns(spark, columns)


def random_text(seed, n_words):
    """Generate random words, varied enough that different seeds share no phrases."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß語"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def make_overlapping_documents(seed, n_documents):
    """Generate shuffled documents from overlapping excerpts, repeated words and random text."""
    rng = random.Random(seed)
    passages = [random_text(-i, 60).split() for i in range(1, 4)]
    passages += [["la"] * 60, ["a", "b"] * 30]

    def make_segment():
        start = rng.randrange(30)
        excerpt = rng.choice(passages)[start : start + rng.randrange(45)]
        separator = rng.choice([" ", " ", " \n\t"])
        return (
            separator.join(excerpt) + " " + random_text(rng.random(), rng.randrange(9))
        )

    texts = [
        " ".join(make_segment() for _ in range(rng.randrange(5)))
        for _ in range(n_documents)
    ]
    texts += [*texts[:8], None, "", " \n"]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))


def min_id_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_agrees_with_sql(spark, data_dir, query):
    expected = run_duckdb_sql(data_dir, queries.reference_sql(query.__name__))
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)
