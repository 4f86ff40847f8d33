from __future__ import annotations

from collections import Counter

import pytest

from rollcall.llm.mixing import mix_sources
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

MAX_DOC_WORDS = 9
# In code point order the sources are B, a, b, é and null, with weights 5, 2, 1, 5 and 2. Every nine documents total 45 words.
DOC_COUNTS_BY_SOURCE = {"a": 90, "B": 9, "b": 450, "é": 45, None: 306}
ROWS = [
    (1000 * source_index + n, generate_text(n, 1 + n % MAX_DOC_WORDS), None, source)
    for source_index, (source, count) in enumerate(DOC_COUNTS_BY_SOURCE.items())
    for n in range(count)
]
# B and é are capped at 3x their size. The remaining 3,690 words are split by weight, which also caps source a.
TARGETS = {"B": 135, "é": 675, "a": 1350, "b": 780, None: 1560}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), (5, 2, 1))


def test_each_source_is_within_one_document_of_its_target(mix):
    report = mix.report().collect()
    assert len(report) == len(ROWS)
    assert {row.source: row.target for row in report} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        source_rows = [row for row in report if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) < MAX_DOC_WORDS
        assert {row.source_size for row in source_rows} == {
            5 * DOC_COUNTS_BY_SOURCE[source]
        }
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )
    assert 4500 - MAX_DOC_WORDS < sum(row.taken for row in report) <= 4500


def test_every_output_prefix_preserves_source_proportions(mix):
    mixed_rows = mix.documents().collect()
    word_counts = Counter()
    assert list(mixed_rows[0].asDict()) == mix.docs.columns
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        dict(mix.report().select("doc_id", "copies").collect())
    )
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
        assert all(
            abs(word_counts[source] - word_counts.total() * target / 4500)
            < 2 * MAX_DOC_WORDS
            for source, target in TARGETS.items()
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, spread_out):
    repartitioned_mix = mix_sources(
        documents(spark, reversed(ROWS), partitions=7), (5, 2, 1)
    )
    assert Counter(repartitioned_mix.report().collect()) == Counter(
        mix.report().collect()
    )


def test_handles_edge_case_rows_with_named_weights(spark):
    mix = mix_sources(
        documents(spark, EDGE_CASE_ROWS), {"web": 1, None: 1, "absent": 9}
    )
    report = mix.report().collect()
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert all(
        row.copies == (3 if row.size and row.source != "books" else 0) for row in report
    )
    assert mix.documents().count() == sum(row.copies for row in report)


def test_empty_input_returns_no_rows(spark):
    mix = mix_sources(documents(spark, []), (5, 2, 1))
    assert mix.report().collect() == mix.documents().collect() == []
