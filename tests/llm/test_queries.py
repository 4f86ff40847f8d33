"""Test the built-in queries on the sample tables, using reference SQL or accuracy on held-out rows."""

from __future__ import annotations

import zlib

import duckdb
import pytest
from pyspark.sql.functions import avg, expr

from rollcall.llm import queries, queries_sql, steps
from rollcall.llm.__main__ import main
from tests.llm.corpus import documents, get_executed_plan


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
        )
    return connection


def test_exact_dedup_cli_matches_reference_sql(spark, sample_dir, database, tmp_path):
    main(["exact-dedup", sample_dir, str(tmp_path / "out")])
    actual = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(actual) == sorted(database.sql(queries_sql.EXACT_DEDUP).fetchall())


def test_embedding_near_dedup_matches_reference_sql(spark, sample_dir, database):
    actual = queries.embedding_near_dedup(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        database.sql(queries_sql.EMBEDDING_NEAR_DEDUP).fetchall()
    )


def test_unigram_scores_match_sql_and_suffix_tree_scores_higher_on_held_out_texts(
    spark, sample_dir, database
):
    actual = sorted(queries.language_model_scores(spark, sample_dir).collect())
    held_out = [row for row in actual if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    assert held_out == [row for row in actual if row.held_out]
    database.execute(
        f"CREATE TABLE held_out AS SELECT unnest({[row.doc_id for row in held_out]}) AS doc_id"
    )
    expected = sorted(database.sql(queries_sql.UNIGRAM_SCORES).fetchall())
    assert [(row.doc_id, *row[2:6]) for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_language_id_accuracy_on_held_out_rows(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang_pred = lang)")))
        .first()[0]
        >= 0.98
    )


def test_quality_recall_per_class_on_held_out_rows(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    class_recalls = (
        predictions_df.filter("held_out")
        .groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(class_recalls) == 2 and all(
        recall >= 0.85 for _, recall in class_recalls
    )


def test_line_dedup_runs_without_python_on_executors(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "ka ri\nmo"), (2, "su\nka ri")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plans = []
    original_materialize = steps.materialize
    monkeypatch.setattr(
        steps,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    deduped_df = queries.line_dedup(spark, str(tmp_path))
    assert sorted(deduped_df.collect()) == [(1, "ka ri\nmo", 2, 0), (2, "su", 2, 1)]
    assert not any(
        "Python" in plan or "InArrow" in plan
        for plan in [*plans, get_executed_plan(deduped_df)]
    )
