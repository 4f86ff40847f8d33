"""Build a tokenised training mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` schema. Stage outputs are written as Parquet to the shared checkpoint directory and read back.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rollcall.llm.byte_pairs import Vocabulary, encode, with_round_trip
from rollcall.llm.language import UNDETERMINED, fit_language_filters
from rollcall.llm.line_dedup import remove_repeated_lines
from rollcall.llm.mixing import mix_sources
from rollcall.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE, read_table
from rollcall.llm.simhash import drop_near_duplicates
from rollcall.llm.steps import stored_result, configure_text_session
from rollcall.llm.texts import WORD_PATTERN
from rollcall.session import build_session

# About 90% of the n-grams in a known-language text are typical of that language, versus about 30% for random letters.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column, or that have no letters or no text.

    Detection uses only the text, so a document with a null ``lang`` may be kept. If no document has a language label,
    no language can be detected and all documents are dropped.
    """
    configure_text_session(spark)
    detected = fit_language_filters(docs).identify("text")
    return docs.filter(
        (detected["language"] != UNDETERMINED)
        & (detected["score"] >= MIN_LANGUAGE_SCORE)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result.

    ``n_chars`` is recomputed. Documents that had no words to begin with are kept, and duplicate rows are collapsed.
    """
    configure_text_session(spark)
    deduped_df = remove_repeated_lines(docs)
    filtered_df = deduped_df.filter(
        (col("n_removed") == 0) | col("document.text").rlike(WORD_PATTERN)
    )
    return filtered_df.select("document.*").withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, with the smallest ``doc_id``. Documents without words form one cluster."""
    configure_text_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, using each document up to three times and excluding those without words."""
    configure_text_session(spark)
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the token ids and the decoded text.

    Null text produces no tokens.
    """
    configure_text_session(spark)
    vocabulary = Vocabulary.read(VOCABULARY_FILE)
    return with_round_trip(encode(docs, vocabulary), vocabulary, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenised mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
