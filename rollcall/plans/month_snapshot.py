"""Build the monthly snapshot: one row per covered member, with their own current attributes and untranslated codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, lit, when

from rollcall.functions.conditions import all_present
from rollcall.functions.dates import date_literal, day_of
from rollcall.functions.stamps import insert_audit_values
from rollcall.functions.text import digits_to_number
from rollcall.model import (
    CODES,
    CONTACTS,
    MEMBER_KEY,
    MEMBERS,
    PROFILES,
    SELF_RELATIONSHIP,
    SNAPSHOT,
    FeedStatus,
    SnapshotStatus,
)
from rollcall.operators.joins import lookup
from rollcall.operators.ordering import add_global_row_number
from rollcall.operators.ranking import (
    SelectionRule,
    first_per_key,
    null_greatest,
    select_per_key,
)
from rollcall.operators.updates import update_by_key
from rollcall.plans.codes import NO, YES, CodeLookup, code
from rollcall.plans.coverage import get_latest_plans
from rollcall.plans.states import has_status, in_month
from rollcall.plans.versions import is_version_kind, current, parse_phone_number
from rollcall.run import Month, Run
from rollcall.sources.tables import Catalog

# Maps each snapshot column confirmed by a reported carrier record to its source column in the feed.
CONFIRMED_COLUMNS = {
    "logical_id": "logical_id",
    "subscr_id": "subscr_id",
    "mbr_id": "mbr_id",
    "relationship_cd": "mbr_rlshp_cd",
    "mul_match_sw": "mul_match_sw",
    "comments": "comments",
    "extnd_cov_end_dt": "extnd_cov_end_dt",
}


def _identity_picks() -> list[SelectionRule]:
    recency_order = [
        *null_greatest("effective_start_date"),
        "update_datetime",
        "create_datetime",
        "profile_id",
    ]
    name_cols = {
        "first_na": "first_name",
        "middle_na": "middle_name",
        "last_na": "last_name",
    }
    attribute_cols = {
        "birth_dt": day_of("birth_date"),
        "sex_cd": col("gender_code").cast("string"),
        "mbr_ssn_num": "ssn_tx",
        "claim_num": "csa_csf_num",
    }
    return [
        SelectionRule(current("NAME"), recency_order, name_cols),
        SelectionRule(current("ATTR"), recency_order, attribute_cols),
    ]


def get_current_identities(profiles: DataFrame) -> DataFrame:
    """Return each member's current name, birth date, sex, SSN and claim number."""
    return select_per_key(profiles, [MEMBER_KEY], *_identity_picks())


def get_latest_employments(
    profiles: DataFrame, codes: CodeLookup, *extra_rules: SelectionRule
) -> DataFrame:
    """Return each member's type and payroll office from the last updated employment version, even if it has ended.

    Pass ``extra_rules`` to select other values from the same table in a single scan.
    """
    employment_rule = SelectionRule(
        is_version_kind("EMPLOYMENT"),
        ["update_datetime", "create_datetime", "profile_id"],
        {
            "member_type": "member_type",
            "payroll_office_number": "payroll_office_number",
        },
    )
    selected = select_per_key(profiles, [MEMBER_KEY], employment_rule, *extra_rules)
    return (
        codes.attach(selected, "member_type")
        .withColumn("member_type", code("member_type"))
        .select(selected.columns)
    )


def _phone_and_email_picks() -> list[SelectionRule]:
    is_primary = code("is_primary_code").eqNullSafe(YES)
    priority_order = [
        is_primary,
        *null_greatest("effective_start_date"),
        "update_datetime",
        "contact_id",
    ]
    return [
        SelectionRule(
            current("PHONE"),
            priority_order,
            {"phone_num": parse_phone_number("phone_number")},
        ),
        SelectionRule(current("EMAIL"), priority_order, {"email": "email"}),
    ]


def _address_picks() -> list[SelectionRule]:
    mailing_flag = coalesce(code("is_mailing_address_code"), lit(NO))
    recency_order = [*null_greatest("effective_start_date"), "contact_id"]
    address_cols = {
        "adr_str_1": "line1_address",
        "adr_str_2": "line2_address",
        "adr_str_3": "line3_address",
        "city_na": "city",
        "state_cd": col("state_code").cast("string"),
        "zip_code": "zip_code",
        "ctry_cd": col("country_code").cast("string"),
    }
    home_address_cols = {f"home_{name}": value for name, value in address_cols.items()}
    return [
        SelectionRule(
            current("ADDRESS"), [mailing_flag == YES, *recency_order], address_cols
        ),
        SelectionRule(
            current("ADDRESS"), [mailing_flag == NO, *recency_order], home_address_cols
        ),
    ]


def get_phones_and_emails(contacts: DataFrame, codes: CodeLookup) -> DataFrame:
    """Return each member's current phone and email, preferring the primary one, then the most recent."""
    return select_per_key(
        codes.attach(contacts, "is_primary_code"),
        [MEMBER_KEY],
        *_phone_and_email_picks(),
    )


def get_own_addresses(contacts: DataFrame, codes: CodeLookup) -> DataFrame:
    """Return each member's own mailing and home address. Both fall back to any current address, so may be the same."""
    return select_per_key(
        codes.attach(contacts, "is_mailing_address_code"),
        [MEMBER_KEY],
        *_address_picks(),
    )


def _get_current_members(members: DataFrame, codes: CodeLookup) -> DataFrame:
    primary_flag = code("is_primary_application_code")
    return codes.attach(
        members.filter(col("effective_end_date").isNull()),
        "is_primary_application_code",
    ).select(
        MEMBER_KEY,
        "appln_id",
        when(primary_flag == YES, "Y")
        .when(primary_flag == NO, "N")
        .alias("is_primary"),
    )


def get_subscribers(
    members: DataFrame, profiles: DataFrame, codes: CodeLookup
) -> DataFrame:
    """Return each application's subscriber (the lowest-ID current primary member with current attributes) and SSN."""
    primary_members = _get_current_members(members, codes).filter(
        (col("is_primary") == "Y") & all_present("appln_id")
    )
    versions = primary_members.join(profiles.filter(current("ATTR")), MEMBER_KEY)
    return first_per_key(
        versions, ["appln_id"], [MEMBER_KEY, desc("profile_id")]
    ).select(
        "appln_id",
        col(MEMBER_KEY).alias("subscriber_mbrsh_id"),
        col("ssn_tx").alias("subscr_ssn_num"),
    )


def build_snapshot_defaults(run: Run, job: str) -> dict[str, Column]:
    """Return the default column values for new rows in any type of snapshot."""
    return {
        "recon_month": lit(run.month.key),
        "batch_run_id": lit(run.batch_id),
        "processing_status": lit(SnapshotStatus.PENDING),
        "crtd_dt": date_literal(run.started_at.date()),
        **insert_audit_values(job, run.started_at),
    }


def build_month_snapshot(
    catalog: Catalog, run: Run, job: str, first_seq_num: int = 1
) -> DataFrame:
    """Build snapshot rows for the current members covered in the run's month, numbered in member ID order."""
    codes = CodeLookup(catalog.read(CODES))
    members = catalog.read(MEMBERS)
    profiles = catalog.read(PROFILES)
    contacts = codes.attach(
        catalog.read(CONTACTS), "is_primary_code", "is_mailing_address_code"
    )
    covered_members = _get_current_members(members, codes).join(
        get_latest_plans(catalog, run.month), MEMBER_KEY
    )
    covered_members = lookup(
        covered_members,
        get_subscribers(members, profiles, codes).drop("subscriber_mbrsh_id"),
        ["appln_id"],
    )
    # Assign row numbers before joining the wide columns, so names and addresses are shuffled only once, by member.
    enriched = (
        add_global_row_number(covered_members, [MEMBER_KEY], "seq_num", first_seq_num)
        .join(
            get_latest_employments(profiles, codes, *_identity_picks()),
            MEMBER_KEY,
            "left",
        )
        .join(
            select_per_key(
                contacts, [MEMBER_KEY], *_phone_and_email_picks(), *_address_picks()
            ),
            MEMBER_KEY,
            "left",
        )
    )
    derived_cols = {
        "middle_na": coalesce("middle_na", lit("")),
        "relationship_cd": when(col("is_primary") == "Y", SELF_RELATIONSHIP),
    }
    return SNAPSHOT.shape(
        enriched, {**derived_cols, **build_snapshot_defaults(run, job)}
    )


def get_latest_confirmations(feed: DataFrame, month: Month) -> DataFrame:
    """Return the confirmed values from the month's last updated reported record for each application and member."""
    reported_feed = (
        feed.filter(in_month(month) & has_status(FeedStatus.REPORTED))
        .withColumn(MEMBER_KEY, digits_to_number(MEMBER_KEY, 18))
        .filter(all_present("appln_id", MEMBER_KEY))
    )
    recency_order = [
        desc_nulls_last("updated_dt"),
        desc_nulls_last("created_dt"),
        desc("seq_num"),
    ]
    return first_per_key(reported_feed, ["appln_id", MEMBER_KEY], recency_order).select(
        "appln_id",
        MEMBER_KEY,
        *(col(source).alias(name) for name, source in CONFIRMED_COLUMNS.items()),
    )


def overlay_feed(
    snapshot: DataFrame, feed: DataFrame, run: Run, stamp: Mapping[str, Column]
) -> DataFrame:
    """Update the snapshot rows in the run's batch with carrier-confirmed values. Nulls keep the existing value."""
    batch_cols = {
        "recon_month": lit(run.month.key),
        "batch_run_id": lit(run.batch_id).cast("bigint"),
    }
    confirmations = get_latest_confirmations(feed, run.month).withColumns(batch_cols)
    join_keys = [*batch_cols, "appln_id", MEMBER_KEY]
    return update_by_key(
        snapshot,
        confirmations,
        join_keys,
        null_keeps=list(CONFIRMED_COLUMNS),
        stamp=stamp,
    )
