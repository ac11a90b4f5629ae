"""Synthetic data, reference implementations and assertions for the corpus operator tests."""

import random
from string import ascii_lowercase

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows

# Column names that operators use or add, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "id ids row version digest signature group bucket tile spans dropped lines cut start length"
    " offset piece words score predicted n_removed kept vector rank copy others payload refers_to"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "it's  they'll\t'd 1234567 x\u00a0 y \u2003\u2003z\x1c\x1d w\x85 end  ",
    "naïve café, 東京 🙂🙂 e\u0301 \u0301x İß\r\nnext\x0bline\x00zero",
    "<|endoftext|> spelled in a text",
]


def generate_text(seed, num_words):
    """Generate a text of random words, determined by the seed."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(2, 9) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=length)) for length in word_lengths
    )


def table(spark, rows, schema, partitions=3):
    """Create a repartitioned DataFrame with a dummy column for each of ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }
    extras = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extras)).repartition(partitions)


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows."""
    return table(
        spark, list(rows), {"doc_id": pa.int64(), "text": pa.string()}, partitions
    )


def embeddings(spark, rows):
    """Create a DataFrame from (vec_id, embedding) rows."""
    return table(
        spark, list(rows), {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )


def make_invalid_vectors(dim, first_id):
    """Return rows whose vectors are null, zero, wrongly sized or have null or non-finite values."""
    ones = [1.0] * (dim - 1)
    vectors = [
        None,
        [],
        [0.0] * dim,
        ones,
        *([value, *ones] for value in (None, np.nan, np.inf)),
    ]
    return list(enumerate(vectors, first_id))


def pairwise_cosines(vectors):
    """Return the pairwise cosine similarity matrix of the row vectors."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(left, right):
    """Compute the edit distance by evaluating every cell of the dynamic programming table."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def assert_matches_corpus_sql(result, folder, table_name, query):
    """Assert that column names and rows match a DuckDB query over one table in ``folder``."""
    with duckdb.connect() as connection:
        connection.register(table_name, pq.read_table(f"{folder}/{table_name}.parquet"))
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
