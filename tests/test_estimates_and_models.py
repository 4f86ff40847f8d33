"""Compare estimates with exact results and evaluate models on a held-out month."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import prod

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from rollcall.model import FEED, SNAPSHOT
from rollcall.plans.comparison import FIELDS_BY_NAME
from rollcall.plans.learning import ranker, weights
from rollcall.plans.learning.classifier import Classifier
from rollcall.queries import (
    analysis,
    analysis_sql,
    changes,
    changes_sql,
    matching_sql,
    quality,
    quality_sql,
)
from rollcall.queries.context import read_feed_and_snapshot
from tests.support import MAY, index_by_key, create_duckdb


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:4]: row[4:]
        for row in create_duckdb(data_dir)
        .sql(quality_sql.EXACT_DISTINCT_MEMBERS)
        .fetchall()
    }
    estimated = {
        row[:4]: row[4:]
        for row in quality.distinct_members_estimate(spark, data_dir).collect()
    }
    assert estimated == {
        group_key: pytest.approx(counts, rel=0.05, abs=2)
        for group_key, counts in exact.items()
    }


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = dict(create_duckdb(data_dir).sql(changes_sql.SORTED_LAGS).fetchall())
    actual_rows = changes.change_lag_quantiles(spark, data_dir).collect()
    assert sorted(row.table_name for row in actual_rows) == sorted(exact)
    for table, count, *estimates, max_lag in actual_rows:
        lags, tolerance = exact[table], 0.002 * count + 1
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= quantile * count
                <= bisect_right(lags, lag) + tolerance
            )


def household_agreements(data_dir: str) -> list[tuple[bool, ...]]:
    agreement_exprs = ", ".join(
        f"{analysis_sql.FIELD_AGREEMENTS[name]} AND {matching_sql.folded_sql(f'f.{FIELDS_BY_NAME[name].feed_column}')} <> ''"
        for name in weights.IDENTITY_FIELDS
    )
    pairs_sql = f"""
        SELECT {agreement_exprs} FROM ({matching_sql.LOGICAL_ID_CANDIDATES})
        JOIN carrier_feed f ON f.seq_num = feed_seq_num JOIN recon_snapshot s ON s.seq_num = snap_seq_num
    """
    return create_duckdb(data_dir).sql(pairs_sql).fetchall()


def test_agreement_pattern_counts_are_exact_without_materializing_pairs(
    spark, tangled_dir
):
    patterns = [
        sum(agrees << bit for bit, agrees in enumerate(pair))
        for pair in household_agreements(tangled_dir)
    ]
    pattern_counts = weights.count_agreement_patterns(
        *read_feed_and_snapshot(spark, tangled_dir), MAY, pair_limit=5
    )
    assert pattern_counts.tolist() == np.bincount(patterns, minlength=64).tolist()


def test_match_weights_equal_em_fit_over_all_pairs(spark, data_dir):
    def clamp(prob: float) -> float:
        return min(max(prob, 0.0001), 0.9999)

    def likelihood(pair: tuple, probs: list[float]) -> float:
        return prod(
            prob if agrees else 1 - prob
            for agrees, prob in zip(pair, probs, strict=True)
        )

    def estimate_rates(probs: list[float]) -> list[float]:
        return [
            clamp(
                sum(p for p, pair in zip(probs, pairs, strict=True) if pair[i])
                / sum(probs)
            )
            for i in range(6)
        ]

    pairs, prior, m, u = household_agreements(data_dir), 0.5, [0.9] * 6, [0.1] * 6
    for _ in range(25):
        posteriors = [
            1 / (1 + (1 - prior) * likelihood(pair, u) / (prior * likelihood(pair, m)))
            for pair in pairs
        ]
        prior, m, u = (
            clamp(sum(posteriors) / len(posteriors)),
            estimate_rates(posteriors),
            estimate_rates([1 - p for p in posteriors]),
        )
    weights_df = analysis.match_weight_estimation(spark, data_dir)
    assert index_by_key(
        weights_df, "field", "m", "u", "match_share", "agreement_ratio"
    ) == {
        name: pytest.approx((m[i], u[i], prior, m[i] / u[i]))
        for i, name in enumerate(weights.IDENTITY_FIELDS)
    }


def prediction_accuracy(predictions: dict, data_dir: str) -> float:
    connection = create_duckdb(data_dir)
    coverage_sql = (
        "SELECT seq_num, (person_mbrsh_id, plan_cd, cov_str_dt) FROM recon_snapshot"
    )
    coverages = dict(connection.sql(coverage_sql).fetchall())
    comparisons_sql = f"({analysis_sql.FIELD_COMPARISONS}) WHERE recon_month = '202605'"
    links = connection.sql(
        f"SELECT DISTINCT feed_seq_num, snap_seq_num FROM {comparisons_sql}"
    ).fetchall()
    return sum(
        coverages.get(predictions[feed_seq]) == coverages[snap_seq]
        for feed_seq, snap_seq in links
    ) / len(links)


def test_ranker_predicts_held_out_links(spark, sample_dir):
    predictions = analysis.learned_match_ranker(spark, sample_dir).collect()
    assert all(
        score is None if snap_seq is None else 0 <= score <= 1
        for _, snap_seq, score in predictions
    )
    assert (
        prediction_accuracy(
            {feed_seq: snap_seq for feed_seq, snap_seq, _ in predictions}, sample_dir
        )
        >= 0.9
    )


def test_ranker_stays_accurate_with_skewed_ssns(spark, sample_dir):
    skewed_ssn = when(xxhash64("birth_dt") % 3 == 0, "000000000").otherwise(
        col("mbr_ssn_num")
    )
    input_dfs = [
        df.withColumn("mbr_ssn_num", skewed_ssn)
        for df in read_feed_and_snapshot(spark, sample_dir)
    ]
    predictions_df = ranker.propose_links(
        ranker.fit_ranker(*input_dfs, MAY), *input_dfs, MAY
    )
    assert (
        prediction_accuracy(
            index_by_key(predictions_df, "feed_seq_num", "predicted_seq_num"),
            sample_dir,
        )
        >= 0.9
    )


def test_ranker_matches_record_with_typo_among_many_duplicates(folder_of):
    # This person and SSN are synthetic.
    person = {
        "recon_month": "202605",
        "carrier_name": "QORV",
        "mbr_ssn_num": "900000001",
    }
    snapshot = [
        {**person, "seq_num": i, "first_na": "Bo" if i % 2 else "Valeria"}
        for i in range(1000)
    ]
    tables = folder_of(
        {SNAPSHOT: snapshot, FEED: [{**person, "seq_num": 1, "first_na": "Valerie"}]}
    )
    model = Classifier(0.0, {"first_na": {"close": 1.0}})
    predictions_df = ranker.propose_links(
        model, tables.read(FEED), tables.read(SNAPSHOT), MAY
    )
    assert index_by_key(predictions_df, "feed_seq_num", "predicted_seq_num") == {1: 998}


def test_ranker_tolerates_one_mismatched_field_at_any_ssn_block_size(folder_of):
    # These people and this SSN are synthetic. Each carrier forms a block of a different size.
    feed, snapshot, expected = [], [], {}
    for size in (200, 201, 5000):
        block = {
            "recon_month": "202605",
            "carrier_name": str(size),
            "mbr_ssn_num": "000000000",
            "plan_cd": "A1",
        }
        rows = [
            {
                **block,
                "seq_num": size * 10_000 + i,
                "first_na": "Ana",
                "last_na": f"V{i}",
            }
            for i in range(size)
        ]
        for mismatch in ({"plan_cd": "Z9"}, {"first_na": "Ena"}):
            expected[len(feed)] = rows[7]["seq_num"]
            feed.append({**rows[7], **mismatch, "seq_num": len(feed)})
        snapshot += rows
    tables = folder_of({SNAPSHOT: snapshot, FEED: feed})
    model = Classifier(
        0.0,
        dict.fromkeys(
            ranker.FEATURE_FIELDS, {"same": 1.0, "close": 0.25, "different": 0.1}
        ),
    )
    model.weights["last_na"] = {"same": 3.0}
    predictions_df = ranker.propose_links(
        model, tables.read(FEED), tables.read(SNAPSHOT), MAY
    )
    assert index_by_key(predictions_df, "feed_seq_num", "predicted_seq_num") == expected


def test_ranker_trains_on_and_predicts_older_row_differing_only_in_contact_fields(
    folder_of,
):
    # This person, SSN and these email addresses are synthetic.
    person = {
        "carrier_name": "QORV",
        "mbr_ssn_num": "900000001",
        "first_na": "Ana",
        "last_na": "Vale",
        "plan_cd": "A1",
    }
    feed, snapshot = [], []
    for base_seq, month in ((10, "202604"), (20, "202605")):
        positive, negative = (
            {**person, "recon_month": month, "email": f"{name}@mail.example"}
            for name in ("ana", "bo")
        )
        snapshot += [
            {**row, "seq_num": base_seq + i, "person_mbrsh_id": i}
            for i, row in enumerate([positive, negative])
        ]
        feed.append(
            {
                **positive,
                "seq_num": base_seq,
                "processing_status": "MI",
                "snap_rec_seq_num": base_seq,
            }
        )
    tables = folder_of({SNAPSHOT: snapshot, FEED: feed})
    input_dfs = tables.read(FEED), tables.read(SNAPSHOT)
    model = ranker.fit_ranker(*input_dfs, MAY)
    assert index_by_key(
        ranker.propose_links(model, *input_dfs, MAY),
        "feed_seq_num",
        "predicted_seq_num",
    ) == {20: 20}
    assert model.weights["email"]["same"] > model.weights["email"]["different"]


def test_risk_model_separates_held_out_discrepancies_and_is_deterministic(
    spark, sample_dir
):
    risks, rerun_risks = (
        index_by_key(
            analysis.discrepancy_risk_model(spark, sample_dir), "seq_num", "risk"
        )
        for _ in range(2)
    )
    assert risks == rerun_risks
    assert all(0 <= risk <= 1 for risk in risks.values())
    labels_sql = f"""
        SELECT snap_seq_num, bool_and(agrees) FROM ({analysis_sql.FIELD_COMPARISONS})
        WHERE recon_month = '202605' GROUP BY feed_seq_num, snap_seq_num
    """
    labels = create_duckdb(sample_dir).sql(labels_sql).fetchall()
    clean_scores = np.array([risks[snap_seq] for snap_seq, agrees in labels if agrees])
    discrepant_scores = np.array(
        [risks[snap_seq] for snap_seq, agrees in labels if not agrees]
    )
    assert (np.sign(discrepant_scores[:, None] - clean_scores).mean() + 1) / 2 >= 0.58


def test_models_return_every_row_without_training_data(spark, folder_of):
    row = {"seq_num": 1, "recon_month": "202605"}
    data_dir = folder_of({FEED: [row], SNAPSHOT: [row]}).root
    assert index_by_key(
        analysis.discrepancy_risk_model(spark, data_dir), "seq_num", "risk"
    ) == {1: 0.5}
    assert index_by_key(
        analysis.learned_match_ranker(spark, data_dir), "feed_seq_num", "score"
    ) == {1: None}
