"""Speed up convergence by resolving chains of thousands of records that displace one another in a single step.

These chains run through *small* buckets, because reserving a large bucket ends contention for all of its rows. Records
connected by small buckets are sorted by component and seq_num, then split into bounded chunks (``stretches``). A sweep
processes each chunk's records sequentially and holds everything else fixed at the previous pass's result.
Its output is only a warm start for the next pass, which alone determines whether matching has converged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollcall.functions.conditions import holds
from rollcall.operators.graphs import with_components
from rollcall.operators.joins import flag_existing, lookup
from rollcall.operators.ordering import add_global_row_number
from rollcall.plans.matching.policies import MAX_GRADE, MatchPolicy
from rollcall.scratch import materialize

SMALL_BUCKET_ROWS = 8
STRETCH_RECORDS = 4000


def get_earliest_per_key(reservations: DataFrame, key_col: str) -> DataFrame:
    """Return the lowest feed_seq_num and its tier for each value of ``key_col``."""
    feed_seq_num = col("feed_seq_num")
    return reservations.groupBy(key_col).agg(
        F.min(feed_seq_num).alias("feed_seq_num"),
        min_by("tier", feed_seq_num).alias("tier"),
    )


def _rank() -> Column:
    """Rank a record's bucket preferences by tier, then grade. Lower ranks are better."""
    return col("tier") * (MAX_GRADE + 1) - col("grade")


@dataclass(frozen=True, eq=False)
class Sweeper:
    """Sweep inputs: the ``small`` buckets, their candidate pairs (``offers``) and the record chunks (``stretches``)."""

    small: DataFrame
    offers: DataFrame
    stretches: DataFrame
    policy: MatchPolicy

    @classmethod
    def of(
        cls, preferences: DataFrame, bucket_rows: DataFrame, policy: MatchPolicy
    ) -> Sweeper:
        """Build a sweeper from the records' bucket preferences and the snapshot rows in each bucket."""
        small_buckets = materialize(
            bucket_rows.groupBy("bucket")
            .count()
            .filter(col("count") <= SMALL_BUCKET_ROWS)
            .select("bucket")
        )
        candidate_pairs = materialize(
            lookup(
                preferences,
                lookup(bucket_rows, small_buckets, ["bucket"], "semi"),
                ["bucket"],
                "inner",
            )
        )
        edges = candidate_pairs.select(
            col("feed_seq_num").alias("node"), col("snap_seq_num").alias("tie")
        )
        numbered = add_global_row_number(
            with_components(edges.select("node").distinct(), edges),
            ["component", "node"],
            "place",
        )
        chunks = numbered.select("node", floor(col("place") / STRETCH_RECORDS)).toDF(
            "feed_seq_num", "stretch"
        )
        return cls(small_buckets, candidate_pairs, chunks, policy)

    def sweep(self, nonempty_buckets: DataFrame, reservations: DataFrame) -> DataFrame:
        """Update a pass's ``reservations`` by rematching, in order, records whose best non-empty bucket was small."""
        feed_seq_num = col("feed_seq_num")
        is_small = col("is_small")
        active_records = (
            flag_existing(nonempty_buckets, self.small, ["bucket"], "is_small")
            .groupBy("feed_seq_num")
            .agg(
                min_by(is_small, _rank()).alias("chooses"),
                F.min(when(~is_small, _rank())).alias("large_rank"),
            )
            .filter("chooses")
        )
        active_records = materialize(
            active_records.join(self.stretches, "feed_seq_num")
        )
        chunked_reservations = lookup(reservations, active_records, ["feed_seq_num"])
        row_owners = chunked_reservations.select(
            "snap_seq_num",
            feed_seq_num.alias("taker"),
            col("stretch").alias("takers_stretch"),
        )
        is_unavailable = (col("taker") < feed_seq_num) & ~col(
            "takers_stretch"
        ).eqNullSafe(col("stretch"))
        preferences = (
            lookup(
                self.offers.join(active_records, "feed_seq_num"),
                row_owners,
                ["snap_seq_num"],
            )
            .filter(~holds(is_unavailable) & ~holds(col("large_rank") < _rank()))
            .groupBy(
                "stretch",
                "feed_seq_num",
                _rank().alias("rank"),
                "tier",
                "grade",
                "enough",
            )
            .agg(collect_list("snap_seq_num").alias("rows"))
        )
        chunk_preferences = preferences.groupBy("stretch").agg(
            sort_array(collect_list(struct(preferences.columns))).alias("wishes")
        )
        empty_array = array().cast("array<bigint>")
        initial_state = struct(
            lit(None).cast("bigint").alias("served"),
            *(empty_array.alias(name) for name in reservations.columns),
        )
        rematched = aggregate(
            "wishes",
            initial_state,
            self._grant,
            lambda state: arrays_zip(*(state[n] for n in reservations.columns)),
        )
        unchanged = chunked_reservations.filter(col("stretch").isNull()).select(
            reservations.columns
        )
        combined = unchanged.union(
            chunk_preferences.select(inline(rematched))
        ).withColumn("tier", col("tier").cast("int"))
        return get_earliest_per_key(combined, "snap_seq_num")

    def _grant(self, state: Column, preference: Column) -> Column:
        """Reserve the rows of a record's first non-empty preference if accepted. Skip its later ones either way."""

        def reserve_if_accepted(available_rows: Column) -> Column:
            is_accepted = self.policy.accepts(
                preference["grade"], size(available_rows) == 1, preference["enough"]
            )
            reserved_count = when(is_accepted, size(available_rows)).otherwise(0)
            repeated_values = {
                name: array_repeat(preference[name].cast("bigint"), reserved_count)
                for name in ("feed_seq_num", "tier")
            }
            new_values = {
                "snap_seq_num": F.slice(available_rows, 1, reserved_count),
                **repeated_values,
            }
            updated_fields = [
                concat(state[name], values).alias(name)
                for name, values in new_values.items()
            ]
            return when(
                size(available_rows) > 0,
                struct(preference["feed_seq_num"].alias("served"), *updated_fields),
            ).otherwise(state)

        available_rows = F.filter(
            preference["rows"], lambda row: ~array_contains(state["snap_seq_num"], row)
        )
        return when(state["served"] == preference["feed_seq_num"], state).otherwise(
            transform(array(available_rows), reserve_if_accepted)[0]
        )
