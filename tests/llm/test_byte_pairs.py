from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from struct import pack

import pytest
import tiktoken
from pyspark.sql.functions import lit, spark_partition_id

from rollcall.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    with_round_trip,
)
from rollcall.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import EDGE_CASE_ROWS, documents

# Fragments that pre-tokenize incorrectly if the regex scan starts or ends inside them.
FRAGMENTS = [
    "'re",
    "'ll",
    "'",
    "''s",
    "s",
    "e",
    " ",
    "   ",
    "\n",
    " \n\n",
    " ",
    "\x1f",
    "12",
    "é",
    "😀",
    "漢字",
    "!?",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def in_one_go(vocabulary):
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: tuple(reference_encoder.encode_ordinary(text or ""))


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(7, 12), (16, 0)])
def test_chunked_encoding_matches_unchunked_encoding(
    spark, vocabulary, in_one_go, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        "a" * 500 + " b",
        "x" + " " * 300 + "y",
        "😀" * 200,
        "<|endoftext|>",
        "'re" * 70,
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[-1]),
        (None, texts[-1]),
        (None, texts[-3]),
        (7, None),
    ]
    encoded_df = encode(
        documents(spark, rows),
        vocabulary,
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )
    actual = encoded_df.withColumn("decoded", decode("token_ids", vocabulary)).collect()
    assert Counter(
        (doc_id, tuple(token_ids), bytes(text)) for doc_id, token_ids, text in actual
    ) == Counter(
        (doc_id, in_one_go(text), (text or "").encode()) for doc_id, text in rows
    )


def test_edge_case_rows_round_trip(spark, vocabulary, in_one_go):
    rows = [*EDGE_CASE_ROWS, (1, "a😀 " * 20_000)]
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = in_one_go(text)
        digests = (
            sha256(data).hexdigest()
            for data in (pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode())
        )
        expected[doc_id, len(token_ids), *digests, token_ids] += 1
    actual = with_round_trip(
        encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert Counter((*row[:-1], tuple(row.token_ids)) for row in actual) == expected


def test_duplicate_long_rows_do_not_cause_partition_skew(
    spark, vocabulary, in_one_go, spread_out
):
    text = "one text, over and over " * 20
    docs_df = spark.range(600, numPartitions=12).withColumns(
        {"doc_id": lit(None).cast("long"), "text": lit(text)}
    )
    actual = (
        encode(docs_df, vocabulary, chunk_chars=64)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(tuple(row.token_ids) for row in actual) == {in_one_go(text): 600}
    assert max(Counter(row.task for row in actual).values()) <= 300


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    rows = [
        (token_ids,)
        for token_ids in (
            [valid_id, valid_id],
            [],
            None,
            [valid_id, None],
            [-1],
            [10**6],
        )
    ]
    decoded_df = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(decode("ids", vocabulary))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"aa",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []
