"""Synthetic documents and reference implementations shared by the tests."""

from __future__ import annotations

import re
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from snapmart.llm import queries
from tests.support.frames import assert_same_rows

# Internal and output column names used by the operators. An input may contain any or all of them.
CLASHING_COLUMNS = (
    *(
        "hash",
        "content",
        "row",
        "block",
        "pool",
        "part",
        "node",
        "id",
        "bucket",
        "words",
        "ids",
        "group",
        "weight",
    ),
    *(
        "kept",
        "score",
        "wanted",
        "origin",
        "position",
        "good",
        "draw",
        "turns",
        "_salt",
        "odd.name",
    ),
)


def generate_text(seed, length, vocabulary=5_000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def create_documents_df(spark, records):
    """Create a DataFrame of `(doc_id, text)` plus all clashing columns, coalesced to three partitions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
        "text": pa.array([text for _, text in records], pa.string()),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)).coalesce(3))


def read_stored_rows(folder, table, *columns):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text):
    return re.findall("[^ \t-\r]+", text or "")


def get_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def are_near_copies(one, other):
    return not one.isdisjoint(other) and 5 * len(one & other) >= 4 * len(one | other)


def cluster_by_brute_force(items, is_similar):
    """Compare all pairs in a dict and return `(id, link count, minimum id in component, kept)` per item."""
    link_counts = dict.fromkeys(items, 0)
    components = {key: {key} for key in items}
    for left, right in combinations(items, 2):
        if is_similar(items[left], items[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [
        (key, link_counts[key], min(components[key]), key == min(components[key]))
        for key in items
    ]


def assert_query_matches_sql(query, spark, folder):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        statement = (
            Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text()
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )
