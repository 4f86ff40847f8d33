"""A learned matcher that scores all comparison fields together, trained on links from earlier months."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    get,
    levenshtein,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from rollcall.functions.conditions import all_present, any_of
from rollcall.functions.dates import coalesce_end_date
from rollcall.functions.text import composite_key, folded_or_null
from rollcall.model import COVERAGE_KEY, SnapshotStatus
from rollcall.operators.joins import salted_join, union_by_name
from rollcall.operators.ranking import first_per_key
from rollcall.operators.screens import BloomFilterTable
from rollcall.plans.comparison import FIELDS_BY_NAME
from rollcall.plans.learning.classifier import Classifier, fit_classifier
from rollcall.plans.learning.history import filter_before_month, get_training_pairs
from rollcall.plans.states import in_month, lacks_status
from rollcall.run import Month
from rollcall.scratch import materialize, materialize_all

FEATURE_FIELDS = """
    mem_ssn subscr_ssn annuitant first_na last_na dob sex_cd addr_ln1 phone email plan_cd cov_start_dt cov_end_dt
""".split()

# A record's candidates are all rows that share a blocking key with it, with no cap. There are two kinds of keys.
#
# Close keys cover rows that match on all of these fields or all but one, so a single error never loses a candidate.
CLOSE_FIELDS = (
    "mem_ssn",
    "subscr_ssn",
    "first_na",
    "last_na",
    "dob",
    "plan_cd",
    "cov_start_dt",
    "cov_end_dt",
)
# Person keys are the field combinations that identify a person. They cover records with several errors.
PERSON_BLOCKING_KEYS = (
    ("mem_ssn",),
    ("subscr_ssn", "dob"),
    ("subscr_ssn", "first_na"),
    ("annuitant", "dob"),
    ("first_na", "last_na", "dob"),
)


def _select_feature_fields(df: DataFrame, side: str, *extra_cols: Column) -> DataFrame:
    """Select ``<side>_seq_num`` and a ``<side>`` struct of month, carrier and feature fields, with text normalized."""

    def normalize_field(name: str) -> Column:
        source = col(
            FIELDS_BY_NAME[name].feed_column
            if side == "feed"
            else FIELDS_BY_NAME[name].snapshot_column
        )
        if FIELDS_BY_NAME[name].kind != "date":
            return folded_or_null(source.cast("string")).alias(name)
        return (coalesce_end_date(source) if name == "cov_end_dt" else source).alias(
            name
        )

    scope = composite_key("recon_month", lower("carrier_name")).alias("scope")
    return df.select(
        col("seq_num").alias(f"{side}_seq_num"),
        struct(scope, *map(normalize_field, FEATURE_FIELDS)).alias(side),
        *extra_cols,
    )


def _with_blocking_keys(df: DataFrame, side: str) -> DataFrame:
    """Add the ``<side>_keys`` array, with null for each missing key. Close keys allow null fields; person keys do not.

    A close key that contains one of the row's person keys is omitted, since the person key finds all the same rows.
    """

    def hash_key(names: Sequence[str]) -> Column:
        return xxhash64(
            lit(" ".join(names)), *(f"{side}.{name}" for name in ("scope", *names))
        )

    has_key = {
        fields: all_present(*(f"{side}.{name}" for name in fields))
        for fields in PERSON_BLOCKING_KEYS
    }
    person_keys = [
        when(has_key[fields], hash_key(fields)) for fields in PERSON_BLOCKING_KEYS
    ]
    close_keys = [
        when(
            ~any_of(
                has_key[fields]
                for fields in PERSON_BLOCKING_KEYS
                if set(fields) <= set(names)
            ),
            hash_key(names),
        )
        for names in combinations(CLOSE_FIELDS, len(CLOSE_FIELDS) - 1)
    ]
    return df.filter(all_present(f"{side}.scope")).withColumn(
        f"{side}_keys", array(*person_keys, *close_keys)
    )


def _explode_blocking_keys(feed: DataFrame, snapshot: DataFrame) -> list[DataFrame]:
    """Explode both sides to one row per ``key`` that could be the first key a pair shares.

    This keeps each row's leading (first) key, plus any key found on both sides whose rows have different leading keys.
    The remaining keys, which are the majority, would only produce duplicate pairs. This check shuffles only keys.
    """
    sides = [
        side.withColumn("leading", get(array_compact(keys_col), 0)).withColumn(
            "key", explode(keys_col)
        )
        for side, keys_col in ((feed, "feed_keys"), (snapshot, "snap_keys"))
    ]
    all_keys = union_by_name(
        side.select("key", "leading", lit(index).alias("side"))
        for index, side in enumerate(sides)
    )
    is_mixed = (F.min("side") != F.max("side")) & (F.min("leading") != F.max("leading"))
    bloom_filter = BloomFilterTable.of(
        materialize(
            all_keys.groupBy("key")
            .agg(is_mixed.alias("mixed"))
            .filter("mixed")
            .select("key")
        )
    )
    return [
        bloom_filter.flag(side, "mixed")
        .filter("mixed OR key = `leading`")
        .drop("mixed", "leading")
        for side in sides
    ]


def _compared(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Build candidate pairs and label each feature field as same, close, different or null (unknown).

    Snapshot rows that differ only in sequence number would score the same, so they are deduplicated to the latest.
    """
    snapshot = snapshot.groupBy(*snapshot.drop("snap_seq_num").columns).agg(
        F.max("snap_seq_num").alias("snap_seq_num")
    )
    feed, snapshot = materialize_all(
        _with_blocking_keys(feed, "feed"), _with_blocking_keys(snapshot, "snap")
    )
    pairs = salted_join(*_explode_blocking_keys(feed, snapshot), ["key"])
    # Keep each pair only under its first shared key, which deduplicates the pairs without a shuffle.
    key_pairs = [
        (col("feed_keys")[n], col("snap_keys")[n])
        for n in range(len(PERSON_BLOCKING_KEYS) + len(CLOSE_FIELDS))
    ]
    first_shared_key = coalesce(
        *(when(feed_key == snap_key, feed_key) for feed_key, snap_key in key_pairs)
    )
    # A standalone equality filter on scope would become a join key and reshuffle the salted rows.
    in_scope = col("feed.scope") == col("snap.scope")
    pairs = pairs.filter(col("key") == when(in_scope, first_shared_key)).drop(
        "key", "feed_keys", "snap_keys"
    )

    def compare_field(name: str) -> Column:
        feed_value = col(f"feed.{name}")
        snap_value = col(f"snap.{name}")
        agreement = when(feed_value == snap_value, "same")
        if name in ("first_na", "last_na"):
            agreement = agreement.when(
                levenshtein(feed_value, snap_value, 2) >= 0, "close"
            )
        return agreement.when(feed_value != snap_value, "different")

    return pairs.withColumns({n: compare_field(n) for n in FEATURE_FIELDS}).drop(
        "feed", "snap"
    )


def fit_ranker(feed: DataFrame, snapshot: DataFrame, month: Month) -> Classifier:
    """Train on the months before ``month`` to distinguish a record's linked coverage from its other candidates."""
    linked_key = struct(*(f"snap.{name}" for name in COVERAGE_KEY)).alias("linked")
    records = _select_feature_fields(
        get_training_pairs(feed, snapshot, month).select("feed.*", linked_key),
        "feed",
        col("linked"),
    )
    snapshot_rows = filter_before_month(snapshot, month).filter(
        lacks_status(SnapshotStatus.OBSOLETE)
    )
    pairs = _compared(
        records,
        _select_feature_fields(
            snapshot_rows, "snap", struct(*COVERAGE_KEY).alias("offered")
        ),
    )
    return fit_classifier(
        pairs.withColumn("is_linked", col("linked") == col("offered")),
        FEATURE_FIELDS,
        "is_linked",
    )


def propose_links(
    model: Classifier, feed: DataFrame, snapshot: DataFrame, month: Month
) -> DataFrame:
    """Return the top-scoring snapshot row and its score for each feed row in the month, or nulls if there is none."""
    records = _select_feature_fields(feed.filter(in_month(month)), "feed")
    snapshot_rows = _select_feature_fields(
        snapshot.filter(in_month(month) & lacks_status(SnapshotStatus.OBSOLETE)), "snap"
    )
    scored = _compared(records, snapshot_rows).withColumn("score", model.probability())
    best = first_per_key(
        scored, ["feed_seq_num"], [desc("score"), desc("snap_seq_num")]
    )
    return records.join(best, "feed_seq_num", "left").select(
        "feed_seq_num", col("snap_seq_num").alias("predicted_seq_num"), "score"
    )
