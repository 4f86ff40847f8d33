"""Suggest fuzzy name matches under the same subscriber for records that every exact lookup missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    floor,
    inline,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substring,
    unix_date,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.text import composite_key, normalize_text
from rollcall.operators.joins import lookup, semi_join_on, split_skewed_keys
from rollcall.operators.ranking import first_per_key
from rollcall.plans.matching.records import (
    explode_tier_keys,
    prepare_match_pool,
    prepare_match_records,
    get_open_snapshot_rows,
    get_valid_feed,
)
from rollcall.run import Month
from rollcall.scratch import materialize

MAX_NAME_DISTANCE = 3
MAX_BIRTH_GAP_DAYS = 366
MAX_PAIRWISE_PEOPLE = 200

_NAME_SEGMENT_COUNT = MAX_NAME_DISTANCE + 1
_PERSON_COLUMNS = ["subscriber", "name", "born"]


def _select_person_keys(df: DataFrame) -> DataFrame:
    return df.select(
        "seq_num",
        composite_key(lower("carrier_name"), "subscr_ssn_num").alias("subscriber"),
        concat(normalize_text("first_na"), lit(" "), normalize_text("last_na")).alias(
            "name"
        ),
        unix_date("birth_dt").alias("born"),
    ).filter(all_present("subscriber", "born"))


def near_matches(
    feed: DataFrame,
    snapshot: DataFrame,
    month: Month,
    pair_limit: int = MAX_PAIRWISE_PEOPLE,
) -> DataFrame:
    """Return the closest open snapshot row, by name and then birth date, for each record without candidates.

    People are deduplicated before comparison. If a subscriber SSN, such as a placeholder, has more than
    ``pair_limit`` people, only the pairs that pass a lossless filter are compared.
    """
    with_candidates = semi_join_on(
        explode_tier_keys(prepare_match_records(feed, month)),
        explode_tier_keys(prepare_match_pool(snapshot, month)),
        "key",
    )
    unmatched = get_valid_feed(feed, month).join(
        with_candidates, col("seq_num") == col("feed_seq_num"), "anti"
    )
    unmatched = materialize(_select_person_keys(unmatched))
    feed_people = unmatched.select(_PERSON_COLUMNS).distinct()
    snap_people = materialize(
        semi_join_on(
            _select_person_keys(get_open_snapshot_rows(snapshot, month)),
            unmatched,
            "subscriber",
        )
        .groupBy(
            "subscriber",
            col("name").alias("known_name"),
            col("born").alias("known_born"),
        )
        .agg(F.max("seq_num").alias("snap_seq_num"))
    )
    non_skewed, skewed = split_skewed_keys(snap_people, ["subscriber"], pair_limit)
    pairs = feed_people.join(non_skewed, "subscriber")
    if skewed is not None:
        pairs = pairs.unionByName(
            _generate_candidate_pairs(
                semi_join_on(feed_people, skewed, "subscriber"), skewed
            )
        )
    distances = {
        "name_distance": levenshtein("name", "known_name", MAX_NAME_DISTANCE),
        "birth_gap_days": F.abs(col("born") - col("known_born")),
    }
    close_pairs = pairs.withColumns(distances).filter(
        f"birth_gap_days <= {MAX_BIRTH_GAP_DAYS} AND name_distance >= 0"
    )
    closest = first_per_key(
        close_pairs, _PERSON_COLUMNS, [*distances, desc("snap_seq_num")]
    )
    return lookup(unmatched, closest, _PERSON_COLUMNS, "inner").select(
        col("seq_num").alias("feed_seq_num"), "snap_seq_num", *distances
    )


def _generate_candidate_pairs(
    feed_people: DataFrame, snap_people: DataFrame
) -> DataFrame:
    """Generate a superset of the pairs within the distance thresholds, using an equi-join.

    If a name is split into one more segment than the allowed edits, at least one segment is unchanged, and its shift
    is bounded by the edits before and after it (Li, Deng, Wang and Feng, "Pass-Join", 2011). Close birth dates fall
    in the same or adjacent bands.
    """
    length = col("length")
    index = col("index")
    shift = col("shift")
    start, end = (
        floor(boundary * length / _NAME_SEGMENT_COUNT).cast("int")
        for boundary in (index, index + 1)
    )

    def get_birth_band(birth_col: str) -> Column:
        return floor(col(birth_col) / MAX_BIRTH_GAP_DAYS)

    segments = (
        snap_people.withColumns(
            {"length": F.length("known_name"), "band": get_birth_band("known_born")}
        )
        .withColumn("index", explode(lit(list(range(_NAME_SEGMENT_COUNT)))))
        .withColumn("piece", substring("known_name", start + 1, end - start))
    )
    offsets = range(-MAX_NAME_DISTANCE, MAX_NAME_DISTANCE + 1)
    alignments = [
        struct(
            lit(length_diff).alias("growth"),
            lit(segment_index).alias("index"),
            lit(offset).alias("shift"),
        )
        for length_diff in offsets
        for segment_index in range(_NAME_SEGMENT_COUNT)
        for offset in offsets
        if abs(offset) <= segment_index
        and abs(length_diff - offset) <= MAX_NAME_DISTANCE - segment_index
    ]
    probes = (
        feed_people.select("*", inline(array(*alignments)))
        .withColumn("length", F.length("name") - col("growth"))
        .filter(start + shift >= 0)
        .withColumn("piece", substring("name", start + shift + 1, end - start))
        .withColumn(
            "band",
            explode(sequence(get_birth_band("born") - 1, get_birth_band("born") + 1)),
        )
    )
    joined = probes.join(
        segments.hint("merge"), ["subscriber", "band", "length", "index", "piece"]
    )
    return joined.select(*_PERSON_COLUMNS, "known_name", "known_born", "snap_seq_num")
