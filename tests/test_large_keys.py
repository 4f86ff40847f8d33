"""Tests that joins whose output is quadratic in the rows per key distribute hot keys across many tasks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from rollcall.model import ENROLLMENTS, FEED, MEMBERS, SNAPSHOT, SPANS
from rollcall.operators.joins import salted_join
from rollcall.plans.coverage import double_coverages, get_enrolled_plans
from rollcall.plans.history_snapshot import build_history_rows
from rollcall.plans.matching.candidates import (
    get_household_candidates,
    get_tiered_candidates,
)
from rollcall.plans.matching.records import prepare_match_pool, prepare_match_records
from tests.support import MAY, RUN, to_multiset, make_covered_member
from tests.test_matching import record, stored


def assert_not_skewed(df: DataFrame, expected_count: int) -> None:
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == expected_count
    assert max(sizes) < 0.4 * expected_count


@pytest.mark.parametrize("block_pairs", [7, 10**6])
def test_salted_join_matches_plain_join(spark, block_pairs):
    left = spark.range(90).selectExpr(
        "nullif(least(id % 9, 3), 2) AS key", "id % 50 AS ours"
    )
    right = spark.range(40).selectExpr(
        "nullif(least(id % 7, 3), 1) AS key", "id AS theirs"
    )
    condition = col("ours") != col("theirs")
    assert to_multiset(
        salted_join(left, right, ["key"], condition, block_pairs)
    ) == to_multiset(left.join(right, "key").filter(condition))


def test_candidates_for_hot_ssn_or_household_are_not_skewed(folder_of):
    tables = folder_of(
        {
            FEED: [record(n) for n in range(1500)],
            SNAPSHOT: [stored(n) for n in range(1500)],
        }
    )
    feed = tables.read(FEED)
    snapshot = tables.read(SNAPSHOT)
    assert_not_skewed(
        get_tiered_candidates(
            prepare_match_records(feed, MAY), prepare_match_pool(snapshot, MAY)
        ),
        1500**2,
    )
    assert_not_skewed(get_household_candidates(feed, snapshot, MAY), 1500**2)


def test_history_rows_for_one_member_are_not_skewed(folder_of):
    names = [{"kind": "NAME", "last_name": str(n)} for n in range(100)]
    organizations = [{"kind": "ORG", "organization_code": str(n)} for n in range(100)]
    tables = folder_of(
        make_covered_member(*names, *organizations, *[{"kind": "RELATION"}] * 100)
    )
    assert_not_skewed(
        build_history_rows(
            tables, get_enrolled_plans(tables, RUN.recon_date), RUN, "test"
        ),
        100**3,
    )


def test_overlapping_spans_for_one_person_are_not_skewed(folder_of):
    span = {
        "person_mbrsh_id": 1,
        "member_cov_start_dt": datetime(2026, 1, 1),
        "member_enrt_status_cd": 3,
    }
    rows_by_table = {
        MEMBERS: [{"person_mbrsh_id": 1, "person_id": 1}],
        ENROLLMENTS: [{"plan_enrt_id": n, "enrt_cd": f"A{n}"} for n in range(2)],
        SPANS: [{**span, "span_id": n, "plan_enrt_id": n % 2} for n in range(2000)],
    }
    assert_not_skewed(
        double_coverages(folder_of(make_covered_member() | rows_by_table)), 1000**2
    )
