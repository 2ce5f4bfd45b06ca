"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rxgap.operators.reshape import create_small_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "size",
    "score",
    "kept",
    "node",
    "chunk",
    "count",
    "text_hash",
    "position",
    "_page",
    "a.b",
]


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce unrelated words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "word", None),
    (5, "WORD", "books"),
    (6, generate_text(1, 80), "books"),
    (6, generate_text(1, 80), "books"),
    (7, generate_text(1, 80), "web"),
    (7, generate_text(2, 60), "web"),
    (None, generate_text(2, 60), "web"),
    (None, generate_text(3, 40), None),
    (None, None, None),
    (-8, "nul\x00byte no\u00a0break 漢字 🙂 " + generate_text(1, 80), "Émigré"),
    (2**63 - 2, generate_text(4, 30_000), "books"),
    (9, "x" * 20_000, "web"),
    (10, "y" + "x" * 300, "web"),
]


def documents(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding columns that collide with internal names."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    )
    return docs.withColumns(
        {name: docs["doc_id"] for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(partitions)


def run_corpus_sql(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()
