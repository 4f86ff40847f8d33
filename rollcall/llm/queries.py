"""Predefined queries that run the operators on a directory of tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2

from rollcall.llm.byte_pairs import Vocabulary, encode, with_round_trip
from rollcall.llm.embedding_dedup import near_duplicate_vectors
from rollcall.llm.exact_dedup import exact_duplicates
from rollcall.llm.language import fit_language_filters
from rollcall.llm.licenses import scan_licenses
from rollcall.llm.line_dedup import remove_repeated_lines
from rollcall.llm.mixing import mix_sources
from rollcall.llm.quality import fit_quality_model
from rollcall.llm.simhash import find_near_duplicates
from rollcall.llm.steps import configure_text_session
from rollcall.llm.suffix_tree import fit_suffix_tree
from rollcall.llm.texts import encode_utf8

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using a session configured for text processing."""
    return configure_text_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether a document is held out from training, based only on its ``doc_id``."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    prediction = (
        fit_language_filters(docs.filter(~held_out())).identify("text").alias("found")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id",
        held_out(),
        col("found.language").alias("lang_pred"),
        "found.score",
        "found.margin",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document with identical text, including the text's digest for reference."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(encode_utf8("text"), 256)
    )
    return exact_duplicates(docs, carry=["text_sha256"])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near-duplicate lines, plus its original and removed line counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_lines(docs)
    return deduplicated.select(
        "document.doc_id", "document.text", "n_lines", "n_removed"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training on the labels that are not held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = fit_quality_model(docs, labels.filter(~held_out())).score("text")
    scored = docs.select("doc_id", held_out(), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.read(VOCABULARY_FILE)
    return with_round_trip(
        encode(read_table(spark, data_dir, "documents"), vocabulary),
        vocabulary,
        keep_ids=False,
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that match all or part of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=7, fold=2)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(tree.tokens).cast("long").alias("train_tokens")
    return tree.score(docs).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label neighbors at cosine similarity >= 0.98 and its connected component."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
