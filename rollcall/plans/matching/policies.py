"""The lenient and strict policies for narrowing a record's candidates, expressed as rankings.

A candidate's *grade* is a bitmask with one bit per stage, the first stage most significant. A bit is set if the
candidate passes that stage or the record skips it. Under either policy, filtering stage by stage leaves exactly the
candidates with the highest grade, so one ranking replaces the sequence of filters.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    sequence,
    when,
)

from rollcall.functions.text import composite_key, trim_or_empty
from rollcall.plans.matching.records import STAGES, prepare_match_records
from rollcall.run import Month

STAGE_COUNT = len(STAGES)


def stage_bit(stage: int) -> int:
    """Return the bit that represents a stage in a grade."""
    return 1 << (STAGE_COUNT - 1 - stage)


def leading(num_stages: int) -> int:
    """Return the grade with only the bits for the first ``num_stages`` stages set."""
    return sum(stage_bit(stage) for stage in range(num_stages))


MAX_GRADE = leading(STAGE_COUNT)


class MatchPolicy(ABC):
    """A policy for ranking a record's candidates and deciding whether to accept the best ones."""

    name: str
    # The possible candidate grades, and the possible values of a record's ``skipped`` bitmask.
    grades: tuple[int, ...]
    skips: tuple[int, ...]
    # Whether the linked row among several tied snapshot rows also counts as matched.
    ties_match: bool

    @abstractmethod
    def records(self, feed: DataFrame, month: Month) -> DataFrame:
        """Return the output of ``prepare_match_records`` with the ``skipped`` and ``enough`` columns added.

        ``enough`` is the minimum grade at which a unique best candidate is accepted.
        """

    @abstractmethod
    def grade(
        self, skipped: Column, record_values: Column, candidate_values: Column
    ) -> Column:
        """Compute a candidate's grade from the record's skipped stages and the ``facts`` arrays of both sides."""

    @abstractmethod
    def accepts(self, grade: Column, is_unique: Column, min_grade: Column) -> Column:
        """Return whether to accept a record's best candidates, given their grade and whether there is only one."""


class LenientPolicy(MatchPolicy):
    """Skip any stage that no candidate passes, so a record with any candidate is matched."""

    name = "lenient"
    grades = tuple(range(leading(1), MAX_GRADE + 1))
    skips = (leading(1),)
    ties_match = True

    def records(self, feed: DataFrame, month: Month) -> DataFrame:
        return prepare_match_records(feed, month).withColumns(
            {"skipped": lit(leading(1)), "enough": lit(0)}
        )

    def grade(
        self, skipped: Column, record_values: Column, candidate_values: Column
    ) -> Column:
        bits = [
            (record_values[stage] == candidate_values[stage]).cast("int")
            * stage_bit(stage)
            for stage in range(1, STAGE_COUNT)
        ]
        return sum(bits, skipped)

    def accepts(self, grade: Column, is_unique: Column, min_grade: Column) -> Column:
        return lit(True)


class StrictPolicy(MatchPolicy):
    """Leave a record unmatched if it reaches a stage that no candidate passes.

    Matching starts at the record's first populated identifier. It stops early only if one candidate remains and the
    stages so far also distinguish the record from its peers (records with the same SSN, birth date and carrier).
    """

    name = "strict"
    grades = tuple(leading(num_stages) for num_stages in range(STAGE_COUNT + 1))
    skips = (leading(0), leading(1), leading(2))
    ties_match = False

    def records(self, feed: DataFrame, month: Month) -> DataFrame:
        peer_key = composite_key(
            lower("carrier_name"), trim_or_empty("mbr_ssn_num"), "birth_dt"
        ).alias("peers")
        stage_values = col("facts")
        start_stage = (
            when(stage_values[0] != "", 0).when(stage_values[1] != "", 1).otherwise(2)
        )
        records = prepare_match_records(feed, month, peer_key).withColumn(
            "begin", start_stage
        )
        grade_by_stage_count = lit(list(self.grades))
        return records.join(
            self._stages_to_stand_alone(records), "feed_seq_num", "left"
        ).select(
            "feed_seq_num",
            "keys",
            "facts",
            get(grade_by_stage_count, "begin").alias("skipped"),
            coalesce(get(grade_by_stage_count, "stages"), lit(MAX_GRADE)).alias(
                "enough"
            ),
        )

    @staticmethod
    def _stages_to_stand_alone(records: DataFrame) -> DataFrame:
        """Find the fewest ``stages`` that make each record unique among its peers, using counts to avoid a self-join."""
        start_stage = col("begin")
        # A record with only a claim number is still a peer of records that lack one and so start one stage later.
        prefix_starts = when(
            start_stage == 1, array(start_stage, start_stage + 1)
        ).otherwise(array(start_stage))
        prefixes = (
            records.withColumn("since", explode(prefix_starts))
            .withColumn(
                "stages", explode(sequence(col("since") + 1, lit(STAGE_COUNT - 1)))
            )
            .withColumn(
                "shown",
                F.slice("facts", col("since") + 1, col("stages") - col("since")),
            )
        )
        owner_seq_num = F.max(when(col("since") == start_stage, col("feed_seq_num")))
        return (
            prefixes.groupBy("peers", "stages", "shown")
            .agg(when(count("*") == 1, owner_seq_num).alias("feed_seq_num"))
            .filter(col("feed_seq_num").isNotNull())
            .groupBy("feed_seq_num")
            .agg(F.min("stages").alias("stages"))
        )

    def grade(
        self, skipped: Column, record_values: Column, candidate_values: Column
    ) -> Column:
        failure_grades = [
            when(
                (skipped <= leading(stage))
                & (record_values[stage] != candidate_values[stage]),
                leading(stage),
            )
            for stage in range(STAGE_COUNT)
        ]
        return coalesce(*failure_grades, lit(MAX_GRADE))

    def accepts(self, grade: Column, is_unique: Column, min_grade: Column) -> Column:
        return (grade == MAX_GRADE) | (is_unique & (grade >= min_grade))


LENIENT, STRICT = LenientPolicy(), StrictPolicy()
POLICIES = {policy.name: policy for policy in (LENIENT, STRICT)}
