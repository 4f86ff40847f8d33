from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: generate_text(n, 60, "bb") for n in range(30)}
    header = generate_text(500, 12, "bb")
    long_text = generate_text(501, 400, "bb")
    rows = [(n, f"{header}\n{text}", "bb", "web") for n, text in clean_texts.items()]
    rows += [
        (40, "404 - 500", "bb", "web"),
        (41, generate_text(1, 60, "cc"), None, "web"),
        (42, rows[3][1], "bb", "web"),
    ]
    # An uppercase copy shares no lines with the original but has the same SimHash fingerprint.
    rows += [
        (50, long_text, "bb", "books"),
        (51, long_text.encode().upper().decode(), "bb", "books"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_texts = {**clean_texts, 0: rows[0][1], 50: long_text}
    copy_counts = Counter(row.doc_id for row in actual)
    assert all(
        row.decoded_sha256 == sha256(expected_texts[row.doc_id].encode()).hexdigest()
        for row in actual
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in actual)
    # The 400-word book is upsampled 3x, leaving room for 16 web documents in the 2,212-word budget.
    assert copy_counts.pop(50) == 3 and list(copy_counts.values()) == [1] * 16


@pytest.mark.parametrize(
    "stage, ids",
    [
        ("language_id", [9005, 9006, 9007, 9007, 9007, None]),
        ("line_dedup", [9001, 9002, 9003, 9004, 9005, 9007, 9007, 9008, None, None]),
        ("simhash_near_dedup", [9004, 9005, 9007, 9007, 9008, None, None]),
        ("source_mix", [*[9004, 9007, 9007, 9007, 9008, None] * 3, "either long text"]),
        ("byte_pair_encoding", [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, ids):
    docs = documents(spark, EDGE_CASE_ROWS)
    result_df = STAGES[stage](spark, docs, "unused")
    actual_ids = [row.doc_id for row in result_df.collect()]
    if "either long text" in ids:
        actual_ids = [
            "either long text" if doc_id in (9005, 9006) else doc_id
            for doc_id in actual_ids
        ]
    assert Counter(actual_ids) == Counter(ids)
    assert stage == "byte_pair_encoding" or result_df.dtypes == docs.dtypes
    assert STAGES[stage](spark, documents(spark, []), "unused").collect() == []
