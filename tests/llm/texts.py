"""Synthetic test texts and brute-force reference implementations of shared operator logic."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random
from string import ascii_lowercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallyhouse.session import create_small_df
from tests.rows import records

# Column names the operators use internally. Input columns with these names must be preserved.
CLASHING_COLUMNS = (
    "row doc key start end item label content bytes pattern mentions bin _salt".split()
)

# Force shuffle joins so that small test inputs are joined like large tables.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


def words(count: int, seed: Hashable) -> list[str]:
    """Return random words, deterministic for a given seed."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 7))) for _ in range(count)
    ]


def generate_text(n_words: int, seed: Hashable) -> str:
    """Return random text in which every fourth word is a stop word."""
    return " ".join(
        w if n % 4 else "the" for n, w in enumerate(words(n_words, seed), start=1)
    )


def apply_random_edits(
    original: Sequence[str], n_edits: int, seed: Hashable
) -> list[str]:
    """Apply `n_edits` random word substitutions, insertions or deletions."""
    rng, edited = Random(str(seed)), list(original)
    for new_word in words(n_edits, seed):
        i = rng.randrange(len(edited))
        edited[i : i + 1] = rng.choice([[new_word], [new_word, edited[i]], []])
    return edited


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return create_small_df(spark, list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose value is their own name (including a dotted name), plus a map column."""
    literal_columns = {
        name: lit(name) for name in (*CLASHING_COLUMNS, "a.b", *extra_names)
    }
    return df.withColumns({**literal_columns, "tags": create_map(lit("k"), lit(1))})


def assert_clashing_columns_unchanged(rows: list[dict]) -> None:
    """Assert that the default string columns added by `with_clashing_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in (*CLASHING_COLUMNS, "a.b")
    )


def assert_equals_sql(
    result_df: DataFrame, sql: str, table: str, source_df: DataFrame
) -> None:
    """Assert that the result matches DuckDB's output for the same input, ignoring row order."""
    with duckdb.connect() as connection:
        connection.register(table, source_df.toArrow())
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert sorted(records(result_df), key=repr) == sorted(expected, key=repr)


def get_shingles(text: str) -> list[tuple[str, ...]]:
    """Return the five-word shingles of a text, or a single shingle if it has fewer words."""
    tokens = text.lower().split()
    return [tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))]


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    costs = list(range(len(b) + 1))
    for row, left in enumerate(a, start=1):
        diagonal, costs[0] = costs[0], row
        for column, right in enumerate(b, start=1):
            min_cost = min(
                costs[column] + 1, costs[column - 1] + 1, diagonal + (left != right)
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def brute_force_components(nodes: Iterable, has_edge: Callable[..., bool]) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a, b in combinations(list(labels), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
