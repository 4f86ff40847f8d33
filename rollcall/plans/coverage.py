"""Member coverage periods, plans and carriers from the system of record."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_format,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    trunc,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.dates import (
    OPEN_END_FOR_RANKING,
    coalesce_end_date,
    date_literal,
    day_of,
    is_valid_period,
    months_since,
    overlaps_month,
    time_literal,
    within_lookback,
)
from rollcall.model import CODES, ENROLLMENTS, MEMBER_KEY, MEMBERS, PLAN_CATALOG, SPANS
from rollcall.operators.graphs import find_min_reachable
from rollcall.operators.joins import lookup, salted_join
from rollcall.operators.ranking import first_per_key
from rollcall.plans.codes import ACTIVE_STATUSES, HISTORICAL_STATUSES, CodeLookup
from rollcall.run import LOOKBACK_YEARS, Month
from rollcall.scratch import materialize
from rollcall.sources.tables import Catalog, Table, columns_of_type

START = "member_cov_start_dt"
END = "member_cov_end_dt"

ENROLLED_PLANS = Table(
    "enrolled_plan",
    {
        MEMBER_KEY: "bigint",
        "enrt_cd": "string",
        START: "timestamp_ntz",
        END: "timestamp_ntz",
        **columns_of_type("bigint", "plan_enrt_id member_enrt_status_cd"),
        **columns_of_type(
            "string",
            "issuer_assigned_member_id issuer_assigned_subscriber_id carrier_name",
        ),
    },
)


def exclude_superseded(df: DataFrame) -> DataFrame:
    """Filter spans, enrollments or legacy members to their current (not superseded) versions."""
    return df.filter(col("effv_end_dt").isNull()).drop("effv_end_dt")


def get_spans_with_carrier(tables: Catalog) -> DataFrame:
    """Join the current version of each member span to its current enrollment and the plan's carrier."""
    carriers = (
        tables.read(PLAN_CATALOG)
        .select("enrt_cd", "plan_id", "carrier_name")
        .distinct()
    )
    enrollments = lookup(
        exclude_superseded(tables.read(ENROLLMENTS)),
        carriers,
        ["enrt_cd", "plan_id"],
        "inner",
    )
    return (
        exclude_superseded(tables.read(SPANS))
        .filter(all_present(MEMBER_KEY))
        .join(enrollments, "plan_enrt_id")
    )


def _latest_span_order() -> list[Column]:
    end = coalesce(END, time_literal(OPEN_END_FOR_RANKING))
    return [end.desc(), desc(START), desc("plan_enrt_id"), desc("span_id")]


def get_latest_plans(tables: Catalog, month: Month) -> DataFrame:
    """Return one row per member covered in the month, using the latest-ending span regardless of status."""
    month_spans = get_spans_with_carrier(tables).filter(
        overlaps_month(START, END, month)
    )
    return first_per_key(month_spans, [MEMBER_KEY], _latest_span_order()).select(
        MEMBER_KEY,
        col("enrt_cd").alias("plan_cd"),
        day_of(START).alias("cov_str_dt"),
        day_of(END).alias("cov_end_dt"),
        col("issuer_assigned_subscriber_id").alias("subscr_id"),
        col("issuer_assigned_member_id").alias("mbr_id"),
        "carrier_name",
    )


def get_enrolled_plans(
    tables: Catalog, recon_date: date, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Return one row per member, plan and period in the lookback window, keeping the latest enrollment."""
    recent_spans = get_spans_with_carrier(tables).filter(
        within_lookback(END, recon_date, years)
    )
    latest = first_per_key(
        recent_spans,
        [MEMBER_KEY, "enrt_cd", START, END],
        [desc("plan_enrt_id"), desc("span_id")],
    )
    return ENROLLED_PLANS.shape(latest)


def monthly_member_counts(
    tables: Catalog, last_month: Month, months: int = 12 * LOOKBACK_YEARS
) -> DataFrame:
    """Count ``get_latest_plans`` members per carrier and plan for each of the ``months`` ending at ``last_month``.

    Avoids exploding spans by month. A higher-ranked span never ends earlier, so each span applies only to its months
    before the first month of any higher-ranked span. These month ranges are aggregated before they are exploded.
    """
    first_month = last_month.shift(1 - months)
    month_bounds = {
        "first": greatest(months_since(START, first_month), lit(0)),
        "last": least(months_since(END, first_month), lit(months - 1)),
    }
    spans = (
        get_spans_with_carrier(tables)
        .filter(all_present(START))
        .withColumns(month_bounds)
        .filter("first <= last")
    )
    # Keep at most one span per member and start month to bound the window partition size below.
    candidates = first_per_key(spans, [MEMBER_KEY, "first"], _latest_span_order())
    higher_ranked = (
        Window.partitionBy(MEMBER_KEY)
        .orderBy(*_latest_span_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = candidates.withColumn(
        "last", least("last", F.min("first").over(higher_ranked) - 1)
    ).filter("first <= last")
    range_counts = trimmed.groupBy(
        "carrier_name", col("enrt_cd").alias("plan_cd"), "first", "last"
    ).count()
    month_start = add_months(date_literal(first_month.first_day), col("offset"))
    return (
        range_counts.withColumn("offset", explode(sequence("first", "last")))
        .groupBy(
            date_format(month_start, "yyyyMM").alias("recon_month"),
            "carrier_name",
            "plan_cd",
        )
        .agg(F.sum("count").alias("members"))
    )


def _get_valid_spans(
    tables: Catalog, enrollments: DataFrame, statuses: Collection[str]
) -> DataFrame:
    """Return the plan code and dates of non-superseded member spans with a valid period and one of ``statuses``."""
    spans = exclude_superseded(tables.read(SPANS)).filter(
        all_present(MEMBER_KEY, START) & is_valid_period(START, END)
    )
    spans = CodeLookup(tables.read(CODES)).keep_live(
        spans, "member_enrt_status_cd", statuses, "EnrollmentStatus"
    )
    return spans.join(
        enrollments.filter(all_present("enrt_cd")), "plan_enrt_id"
    ).select(
        "span_id",
        MEMBER_KEY,
        col("enrt_cd").alias("plan_cd"),
        day_of(START).alias("start"),
        day_of(END).alias("end"),
    )


def continuous_starts(tables: Catalog) -> DataFrame:
    """Return the start of continuous enrollment for each member, plan and coverage start date.

    Two spans are contiguous only if one starts exactly one day after the other ends. Overlapping spans are not linked.
    """
    keys = [MEMBER_KEY, "plan_cd"]
    spans = _get_valid_spans(
        tables, tables.read(ENROLLMENTS), ACTIVE_STATUSES + HISTORICAL_STATUSES
    )
    edges = materialize(
        spans.select(
            *keys, date_add("end", 1).alias("origin"), col("start").alias("target")
        ).distinct()
    )
    earliest_starts = find_min_reachable(edges.filter(all_present("origin")), keys)
    starts = edges.select(*keys, col("target").alias("origin")).distinct()
    return starts.join(earliest_starts, [*keys, "origin"], "left").select(
        *keys,
        col("origin").alias("cov_str_dt"),
        coalesce("lowest", "origin").alias("continuous_start_dt"),
    )


def double_coverages(tables: Catalog) -> DataFrame:
    """Return pairs of a person's active spans that are under different plans and overlap by at least one day.

    Two periods overlap if and only if one starts during the other. To avoid a full self-join per person, each span is
    joined only to the person's spans that are under another plan and start in a month it covers.
    """
    people = (
        tables.read(MEMBERS)
        .filter(all_present("person_id"))
        .select(MEMBER_KEY, "person_id")
    )
    active_spans = _get_valid_spans(
        tables, exclude_superseded(tables.read(ENROLLMENTS)), ACTIVE_STATUSES
    )
    spans = materialize(active_spans.join(people, MEMBER_KEY).drop(MEMBER_KEY))
    span_struct = struct("span_id", "plan_cd", "start", "end")

    join_keys = ["person_id", "later_plan", "later_month"]
    later_spans = spans.select(
        "person_id",
        col("plan_cd").alias("later_plan"),
        trunc("start", "month").alias("later_month"),
        span_struct.alias("later"),
    )
    is_other_plan = col("later_plan") != col("plan_cd")
    in_span = col("later_month").between(
        trunc("start", "month"), coalesce_end_date("end")
    )
    candidates = materialize(
        salted_join(
            spans,
            later_spans.select(*join_keys).distinct(),
            ["person_id"],
            is_other_plan & in_span,
        )
    )
    starts_later = (col("later.start") > col("start")) | (
        (col("later.start") == col("start")) & (col("later.span_id") > col("span_id"))
    )
    pairs = salted_join(
        candidates,
        later_spans,
        join_keys,
        starts_later & (col("later.start") <= coalesce_end_date("end")),
    )
    span_a = least(span_struct, "later")
    span_b = greatest(span_struct, "later")
    return pairs.select(
        span_a["span_id"].alias("span_id_a"),
        span_b["span_id"].alias("span_id_b"),
        "person_id",
        span_a["plan_cd"].alias("plan_cd_a"),
        span_b["plan_cd"].alias("plan_cd_b"),
        col("later.start").alias("overlap_start"),
        least("end", "later.end").alias("overlap_end"),
    )
