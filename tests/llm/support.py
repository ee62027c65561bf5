"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from itertools import combinations
from random import Random

import duckdb

from tests.support import make_df

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "node",
    "key",
    "score",
    "ids",
    "spans",
    "kept",
    "count",
    "label",
    "target",
    "start",
    "offset",
)
LONG_TEXT = " ".join(f"w{i % 50_021}" for i in range(120_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "Twice the same row"),
    (4, "Twice the same row"),
    (5, "TWICE the same row"),
    (None, "a row without an id"),
    (7, "Größe 🙂 \x00   é"),
    (8, LONG_TEXT),
]


def make_corpus_df(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return make_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(num_partitions)


def generate_text(
    rng: Random,
    num_words: int,
    syllables=("an", "er", "ti", "on", "ka", "lu", "mé", "st"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def brute_force_components(items, are_linked):
    """Compute the connected components of ``(unique id, value)`` pairs by comparing all of them.

    Returns each item's id, degree, component id (the smallest id in the component) and whether the two ids match.
    """
    degrees, component_ids = dict.fromkeys((key for key, _ in items), 0), {
        key: key for key, _ in items
    }
    for (id_a, value_a), (id_b, value_b) in combinations(items, 2):
        if are_linked(value_a, value_b):
            degrees[id_a], degrees[id_b] = degrees[id_a] + 1, degrees[id_b] + 1
            low, high = sorted((component_ids[id_a], component_ids[id_b]))
            if low != high:
                component_ids = {
                    key: low if value == high else value
                    for key, value in component_ids.items()
                }
    return [
        (key, degrees[key], component_ids[key], key == component_ids[key])
        for key in degrees
    ]


def run_sql(sql, **tables):
    """Run a DuckDB query over Parquet files, passed as ``table_name=path``."""
    with duckdb.connect() as connection:
        for name, path in tables.items():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()
