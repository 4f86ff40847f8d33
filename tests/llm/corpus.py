"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    id document row node root line lines kept group rest digit size score count fingerprint component_id token_ids
    chunks digest language name label_ taken target offset copies licenses found left right n_links vector
""".split()

SYLLABLES = {
    "aa": "ka ri to mu sen na ki o".split(),
    "bb": "ble sch ung ver ei ch tz ü".split(),
    "cc": "да ни ско ро ви ть".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(99, 30_000)

# Nulls in every column, empty and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, "aa", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n\r\n", "aa", None),
    (9004, "12 + 34 = 46", None, None),
    (9005, LONG_TEXT, "aa", "books"),
    (9006, LONG_TEXT + " na", "aa", "books"),
    (9007, generate_text(97, 40), "aa", "web"),
    (9007, generate_text(97, 40), "aa", "web"),
    (9007, generate_text(96, 40), "aa", "web"),
    (None, generate_text(95, 40), None, None),
    (None, None, None, None),
    (9008, "ÉA b\x1cC\x0bd 😀😀 ka's\x00", None, "web"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. Rows may omit trailing values."""
    records = [dict(zip(DOCUMENTS.names, row, strict=False)) for row in rows]
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS)
    ).repartition(partitions)
    return with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs first."""
    return float("-inf") if doc_id is None else doc_id


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
