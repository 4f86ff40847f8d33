"""Carrier, field and member analytics over stored reconciliation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import analyses
from rollcall.model import MEMBERS, PROFILES, SNAPSHOT
from rollcall.plans import comparison, follow_up
from rollcall.plans.learning import weights
from rollcall.queries.context import MONTH, read_feed_and_snapshot, open_catalog


def field_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level mismatches between matched feed records and snapshot rows."""
    return comparison.discrepancies(*read_feed_and_snapshot(spark, data_dir))


def field_discrepancy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's mismatch rate per month and carrier."""
    return comparison.discrepancy_rates(*read_feed_and_snapshot(spark, data_dir))


def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the month's discrepancies per carrier and field as missing, reformatted or different values."""
    return comparison.discrepancy_causes(
        *read_feed_and_snapshot(spark, data_dir), MONTH
    )


def persistent_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this month's discrepancies that also occurred earlier for the same member, carrier and field."""
    return comparison.recurring_discrepancies(
        *read_feed_and_snapshot(spark, data_dir), MONTH
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed record outcomes per carrier and month."""
    return comparison.scorecard(*read_feed_and_snapshot(spark, data_dir))


def snapshot_month_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverages added, dropped or changed since the previous month."""
    return follow_up.month_delta(
        open_catalog(spark, data_dir).read(SNAPSHOT), MONTH.shift(-1), MONTH
    )


def household_roster_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the households whose covered members differ between the carrier feed and the snapshot."""
    return follow_up.roster_mismatches(*read_feed_and_snapshot(spark, data_dir), MONTH)


def unmatched_snapshot_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverages that no carrier confirmed this month, with the number of unconfirmed months."""
    return follow_up.unconfirmed_coverages(
        *read_feed_and_snapshot(spark, data_dir), MONTH
    )


def cross_carrier_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records of members who appear in the snapshot only under other carriers."""
    return follow_up.covered_elsewhere(*read_feed_and_snapshot(spark, data_dir), MONTH)


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the memberships that belong to the same person."""
    catalog = open_catalog(spark, data_dir)
    return follow_up.person_clusters(catalog.read(MEMBERS), catalog.read(PROFILES))


def match_weight_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each identity field's match weight for record linkage within a household."""
    return weights.match_weights(*read_feed_and_snapshot(spark, data_dir), MONTH)


def learned_match_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose links for this month's records using a model trained on earlier months' links."""
    return analyses.proposed_links(open_catalog(spark, data_dir), MONTH)


def discrepancy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each of this month's snapshot rows will differ from its carrier's record."""
    return analyses.discrepancy_risks(open_catalog(spark, data_dir), MONTH)
