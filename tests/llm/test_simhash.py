from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from rollcall.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from rollcall.llm.texts import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    id_order,
    generate_text,
)

ROWS = [
    *((n, generate_text(1, 900) + " " + generate_text(n, n % 7)) for n in range(60)),
    *(
        (
            100 + n,
            (
                generate_text(n // 2, 1 + n // 2).upper()
                if n % 2
                else generate_text(n // 2, 1 + n // 2)
            ),
        )
        for n in range(20)
    ),
    *(row[:2] for row in EDGE_CASE_ROWS),
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def pairs_within_distance(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    edges = pairs_within_distance((value for _, value in doc_fingerprints), 2)
    assert len(edges) > 10
    components = connected_components((value for _, value in doc_fingerprints), edges)
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in doc_fingerprints
                    if other_value in components[value]
                ),
                key=id_order,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def test_fingerprints_and_components_match_brute_force(spark, expected):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    assert Counter(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in actual
    ) == Counter(expected)


def test_keeps_one_row_per_component_and_preserves_columns(spark, expected):
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        row[0] for row in set(expected) if row[0] == row[2]
    )


@pytest.mark.parametrize("limit, unrelated", [(0, 0), (2, 0), (2, 50_000), (4, 3000)])
def test_pivot_partitioning_finds_all_hamming_pairs_at_any_granularity(
    spark, limit, unrelated
):
    rng, fingerprints = random.Random(limit), set()
    for center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        fingerprints.update(
            center ^ sum(1 << bit for bit in rng.sample(range(64), n % 6))
            for n in range(30)
        )
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "print long"
    )
    pairs_df = find_hamming_pairs(
        fingerprints_df.union(spark.range(unrelated).select(xxhash64("id"))), limit
    )
    assert set(map(tuple, pairs_df.collect())) == pairs_within_distance(
        fingerprints, limit
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
