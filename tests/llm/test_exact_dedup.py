from __future__ import annotations

from collections import Counter

from rollcall.llm.exact_dedup import exact_duplicates
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, id_order
from tests.shuffles import incompressible_text, measure_shuffle_bytes


def test_groups_documents_with_identical_text(spark):
    # Equal-length texts that differ in a single byte, at and around the boundaries of the first radix digits.
    base = "x" * 200
    variants = [
        base[:offset] + "y" + base[offset + 1 :]
        for offset in (0, 1, 2, 3, 65, 66, 67, 199)
    ]
    texts = [
        base,
        base,
        base[:2],
        base[:2],
        base[:66],
        base[:66],
        *variants,
        *variants[4:],
        "é",
        "é",
        "A",
        "a",
        "a ",
    ]
    texts += [LONG_TEXT, LONG_TEXT[:-1] + "!", *["hot"] * 200]
    rows = [
        *enumerate(texts),
        *(row[:2] for row in EDGE_CASE_ROWS),
        (500, "ab-same"),
        (500, "cd-same"),
    ]

    expected = Counter()
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(group, key=id_order)
        expected[doc_id, keep_id, len(group), doc_id == keep_id, "extra"] += 1
    result_df = exact_duplicates(
        documents(spark, rows), carry=["digit"], first_digit_bytes=2
    )
    assert result_df.columns == ["doc_id", "keep_id", "group_size", "kept", "digit"]
    assert Counter(map(tuple, result_df.collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_texts_with_unique_first_radix_digit_are_not_shuffled(
    spark, spread_out, tmp_path
):
    documents(
        spark, [(n, incompressible_text(n % 195, 10_000)) for n in range(200)]
    ).write.parquet(f"{tmp_path}/documents")
    docs_df = spark.read.parquet(f"{tmp_path}/documents")
    actual = []
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: actual.extend(exact_duplicates(docs_df).collect())
        )
        < 0.3 * 200 * 10_000
    )
    assert sorted(row.doc_id for row in actual if not row.kept) == [0, 1, 2, 3, 4]
