"""Build the history snapshot: multi-year coverages with inherited addresses and carrier-facing codes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    desc_nulls_first,
    lit,
    min_by,
    struct,
    when,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.dates import day_of
from rollcall.functions.text import clip
from rollcall.model import (
    ADDRESS_WIDTHS,
    CODES,
    CONTACTS,
    COVERAGE_KEY,
    LEGACY_MEMBERS,
    MEMBER_KEY,
    MEMBERS,
    PROFILES,
    SELF_RELATIONSHIP,
    SNAPSHOT,
    SNAPSHOT_ORIGINS,
    SNAPSHOT_WIDTHS,
)
from rollcall.operators.joins import SaltGrids, lookup, union_by_name
from rollcall.operators.ranking import SelectionRule, first_per_key, select_per_key
from rollcall.plans.codes import (
    NO,
    YES,
    CodeLookup,
    code,
    external_code,
    is_retired,
    live_code,
)
from rollcall.plans.coverage import END, START, exclude_superseded
from rollcall.plans.history_base import (
    get_active_coverages,
    get_historical_coverages,
    build_salt_grids,
)
from rollcall.plans.month_snapshot import build_snapshot_defaults
from rollcall.plans.versions import (
    is_version_kind,
    current,
    parse_phone_number,
    is_open_version,
)
from rollcall.run import Run
from rollcall.sources.tables import Catalog, Table

DOMESTIC_COUNTRY = "US"
UNKNOWN_SEX = "U"

# A single task can handle a coverage with this many periods, each joined to this many member versions.
COVERAGE_SKEW_THRESHOLD = 200

_SNAPSHOT_WITH_ORIGIN = Table(
    "history", {**SNAPSHOT.columns, **SNAPSHOT_ORIGINS.columns}
)


def get_home_phones_and_emails(contacts: DataFrame, codes: CodeLookup) -> DataFrame:
    """Return each member's home phone (preferring the primary number) and latest email."""
    primary_flag = live_code("is_primary_code")
    is_home_phone = (
        is_open_version("PHONE")
        & (live_code("type_code") == "HOME_PHONE")
        & primary_flag.isin(YES, NO)
    )
    return select_per_key(
        codes.attach(contacts, "type_code", "is_primary_code"),
        [MEMBER_KEY],
        SelectionRule(
            is_home_phone,
            [primary_flag == YES, "contact_id"],
            {"phone_num": parse_phone_number("phone_number")},
        ),
        SelectionRule(is_open_version("EMAIL"), ["contact_id"], {"email": "email"}),
    )


def _get_addresses_by_owner(contacts: DataFrame, codes: CodeLookup) -> DataFrame:
    address_type = live_code("type_code")
    is_home = address_type == "HOME_ADDRESS"
    is_mailing = (address_type == "MAILING_ADDRESS") | (
        is_home & (live_code("same_as_mailing_code") == YES)
    )
    foreign_country = when(
        live_code("is_international_address_code") == YES,
        external_code("country_code", "Country"),
    )
    columns_to_truncate = {
        "adr_str_1": "line1_address",
        "adr_str_2": "line2_address",
        "adr_str_3": "line3_address",
        "city_na": "city",
        "zip_code": "zip_code",
    }
    address_columns = {
        **{
            name: clip(source, ADDRESS_WIDTHS[name])
            for name, source in columns_to_truncate.items()
        },
        "state_cd": live_code("state_code"),
        "ctry_cd": coalesce(foreign_country, lit(DOMESTIC_COUNTRY)),
    }
    home_columns = {f"home_{name}": value for name, value in address_columns.items()}
    code_columns = [
        "type_code",
        "same_as_mailing_code",
        "state_code",
        "country_code",
        "is_international_address_code",
    ]
    versions = codes.attach(
        contacts.filter(current("ADDRESS")), *code_columns
    ).withColumnRenamed(MEMBER_KEY, "owner_id")
    return select_per_key(
        versions,
        ["owner_id"],
        SelectionRule(is_mailing, ["contact_id"], address_columns),
        SelectionRule(is_home, ["contact_id"], home_columns),
    )


def _latest_attributes_pick() -> SelectionRule:
    columns = {
        "attributes_id": "profile_id",
        **{name: name for name in ("ssn_tx", "gender_code", "itprwy_code")},
    }
    return SelectionRule(is_open_version("ATTR"), ["profile_id"], columns)


def _get_household_primaries(tables: Catalog, codes: CodeLookup) -> DataFrame:
    """Return each application's lowest primary member ID and the SSN of its lowest-ID primary with attributes."""
    members = tables.read(MEMBERS).filter(all_present("appln_id"))
    primaries = codes.keep_live(members, "is_primary_application_code", [YES]).select(
        MEMBER_KEY, "appln_id"
    )
    versions = primaries.join(
        tables.read(PROFILES).filter(is_open_version("ATTR")), MEMBER_KEY, "left"
    )
    sort_key = when(
        all_present("profile_id"), struct(MEMBER_KEY, bitwise_not("profile_id"))
    )
    return versions.groupBy("appln_id").agg(
        F.min(MEMBER_KEY).alias("head_id"), min_by("ssn_tx", sort_key).alias("head_ssn")
    )


def with_household(df: DataFrame, tables: Catalog, codes: CodeLookup) -> DataFrame:
    """Add is_primary, the subscriber's SSN and owner_id, which identifies the member whose addresses apply.

    Dependents who live with the primary member inherit that member's addresses, with no fallback to their own.
    """
    df = lookup(df, _get_household_primaries(tables, codes), ["appln_id"])
    df = codes.attach(df, "is_primary_application_code", "itprwy_code")
    is_primary = live_code("is_primary_application_code").eqNullSafe(YES)
    inherits_address = ~is_primary & (live_code("itprwy_code") == YES)
    return df.withColumns(
        {
            "is_primary": when(is_primary, "Y").otherwise("N"),
            "subscr_ssn_num": when(is_primary, col("ssn_tx")).otherwise(
                col("head_ssn")
            ),
            "owner_id": when(inherits_address, col("head_id")).otherwise(
                col(MEMBER_KEY)
            ),
        }
    )


def with_addresses(df: DataFrame, tables: Catalog, codes: CodeLookup) -> DataFrame:
    """Add the latest mailing and home addresses for each row's owner_id, truncated to the snapshot column widths."""
    return lookup(
        df, _get_addresses_by_owner(tables.read(CONTACTS), codes), ["owner_id"]
    )


def _with_payroll_office_number(df: DataFrame, codes: CodeLookup) -> DataFrame:
    """Set payroll_office_number to the organization code if it is a known external office code, otherwise null."""
    flagged = codes.flag_external(
        df, "organization_code", "PayrollOfficeNumber", "known_office"
    )
    return flagged.withColumn(
        "payroll_office_number", when(col("known_office"), col("organization_code"))
    )


def with_carrier_codes(
    df: DataFrame,
    profiles: DataFrame,
    codes: CodeLookup,
    salt_grids: SaltGrids = SaltGrids([MEMBER_KEY]),
) -> DataFrame:
    """Map sex, payroll office and relationship to carrier codes. Rows are repeated for each open relationship."""
    relations = codes.attach(
        profiles.filter(is_open_version("RELATION")), "reln_cd"
    ).select(
        MEMBER_KEY,
        col("profile_id").alias("relation_id"),
        external_code("reln_cd", "Relationship").alias("relation"),
    )
    df = codes.attach(salt_grids.join(df, relations, "left"), "gender_code")
    return _with_payroll_office_number(df, codes).withColumns(
        {
            "relationship_cd": when(
                col("is_primary") == "Y", SELF_RELATIONSHIP
            ).otherwise(col("relation")),
            "sex_cd": coalesce(
                external_code("gender_code", "Gender"), lit(UNKNOWN_SEX)
            ),
        }
    )


def get_member_addresses(tables: Catalog) -> DataFrame:
    """Return each member's mailing and home addresses, including those inherited from the primary member."""
    codes = CodeLookup(tables.read(CODES))
    attributes = select_per_key(
        tables.read(PROFILES), [MEMBER_KEY], _latest_attributes_pick()
    )
    members = with_household(
        tables.read(MEMBERS).join(attributes, MEMBER_KEY, "left"), tables, codes
    )
    home_columns = [f"home_{name}" for name in ADDRESS_WIDTHS]
    return with_addresses(members, tables, codes).select(
        MEMBER_KEY, "owner_id", *ADDRESS_WIDTHS, *home_columns
    )


def get_member_codes(tables: Catalog) -> DataFrame:
    """Return each member's relationship, sex and payroll office as carrier codes, plus the subscriber's SSN."""
    codes = CodeLookup(tables.read(CODES))
    office_rule = SelectionRule(
        is_version_kind("ORG"),
        ["profile_id"],
        {"organization_code": "organization_code"},
    )
    attributes = select_per_key(
        tables.read(PROFILES), [MEMBER_KEY], _latest_attributes_pick(), office_rule
    )
    members = with_household(
        tables.read(MEMBERS).join(attributes, MEMBER_KEY, "left"), tables, codes
    )
    return with_carrier_codes(members, tables.read(PROFILES), codes).select(
        MEMBER_KEY,
        "relation_id",
        "is_primary",
        "relationship_cd",
        "subscr_ssn_num",
        "sex_cd",
        "payroll_office_number",
    )


def _truncate_name_columns() -> dict[str, Column]:
    return {
        f"{part}_na": clip(f"{part}_name", SNAPSHOT_WIDTHS[f"{part}_na"])
        for part in ("first", "middle", "last")
    }


def _prune_profile_versions(profiles: DataFrame, codes: CodeLookup) -> DataFrame:
    """Keep all attribute versions and each member's first usable name, organization and relationship in sort order.

    These three kinds populate disjoint snapshot columns, so the combination that sorts first consists of the version
    of each kind that sorts first.
    """

    def select_first_version(versions: DataFrame, *sort_columns: Column) -> DataFrame:
        return first_per_key(
            versions, [MEMBER_KEY], [column.asc_nulls_last() for column in sort_columns]
        ).select(profiles.columns)

    organizations = _with_payroll_office_number(
        codes.attach(profiles.filter(is_version_kind("ORG")), "member_type"), codes
    )
    relations = codes.attach(profiles.filter(is_open_version("RELATION")), "reln_cd")
    versions_by_kind = {
        "ATTR": profiles.filter(is_version_kind("ATTR")),
        "NAME": select_first_version(
            profiles.filter(is_version_kind("NAME")), *_truncate_name_columns().values()
        ),
        "ORG": select_first_version(
            organizations,
            is_retired("member_type"),
            code("member_type"),
            col("payroll_office_number"),
        ),
        "RELATION": select_first_version(
            relations, external_code("reln_cd", "Relationship")
        ),
    }
    # Setting kind to a literal lets Spark prune the other union branches when a query filters on it.
    return union_by_name(
        versions.withColumn("kind", lit(kind))
        for kind, versions in versions_by_kind.items()
    )


def build_history_rows(
    tables: Catalog,
    plans: DataFrame,
    run: Run,
    job: str,
    carriers: Collection[str] | None = None,
    every_combination: bool = True,
) -> DataFrame:
    """Build snapshot rows, without sequence numbers, for every active or historical coverage in ``plans``.

    ``plans`` is the stored output of ``get_enrolled_plans``. If ``carriers`` is omitted, all named carriers are
    included. Each row also identifies its source enrollment and person.

    Each coverage has one row per combination of its member's versions. Callers that keep only the first row when sorted
    by the snapshot columns should disable ``every_combination`` to avoid generating rows that cannot sort first.
    """
    codes = CodeLookup(tables.read(CODES))
    profiles = tables.read(PROFILES)
    if every_combination:
        salt_grids = build_salt_grids(plans, profiles)
    else:
        profiles = _prune_profile_versions(profiles, codes)
        salt_grids = SaltGrids([MEMBER_KEY])
    active_coverages = get_active_coverages(
        tables, plans, profiles, carriers, salt_grids
    )
    # Each row in plans has a single status, so active and historical coverages are disjoint.
    coverages = union_by_name(
        [active_coverages, get_historical_coverages(tables, plans, carriers)]
    )
    # Join the widest columns last so that they pass through the fewest shuffles.
    coverages = with_carrier_codes(
        with_household(coverages, tables, codes), profiles, codes, salt_grids
    )
    coverages = lookup(
        coverages,
        get_home_phones_and_emails(tables.read(CONTACTS), codes),
        [MEMBER_KEY],
    )
    coverages = with_addresses(coverages, tables, codes)
    column_mapping = {
        "logical_id": col("logcl_appln_id_tx"),
        "subscr_id": col("issuer_assigned_subscriber_id"),
        "mbr_id": col("issuer_assigned_member_id"),
        **_truncate_name_columns(),
        "birth_dt": day_of("birth_date"),
        "mbr_ssn_num": col("ssn_tx"),
        "claim_num": col("csa_csf_num"),
        "member_type": col("member_type_code"),
        "plan_cd": col("enrt_cd"),
        "cov_str_dt": day_of(START),
        "cov_end_dt": day_of(END),
    }
    return _SNAPSHOT_WITH_ORIGIN.shape(
        coverages, {**column_mapping, **build_snapshot_defaults(run, job)}
    ).drop("seq_num")


def has_crowded_coverage(
    tables: Catalog, plans: DataFrame, threshold: int = COVERAGE_SKEW_THRESHOLD
) -> bool:
    """Check for skewed coverages that may have too many history rows for one task, even with ``every_combination`` off.

    A coverage has at most one row per period in ``plans`` and attribute version or legacy row of its member.
    Versions have no plan, so a single count by coverage key detects too many periods or too many versions.
    """
    periods = plans.select(MEMBER_KEY, "enrt_cd", day_of(START)).toDF(*COVERAGE_KEY)
    versions = [
        tables.read(PROFILES).filter(is_open_version("ATTR")),
        exclude_superseded(tables.read(LEGACY_MEMBERS)),
    ]
    combined = union_by_name(
        [periods, *(df.select(MEMBER_KEY) for df in versions)]
    ).filter(all_present(MEMBER_KEY))
    return (
        not combined.groupBy(*COVERAGE_KEY)
        .count()
        .filter(col("count") > threshold)
        .isEmpty()
    )


def history_dedup_order(history: DataFrame) -> list[Column]:
    """Return the sort order for deduplicating history rows. The first row per coverage is stored."""
    return [desc_nulls_first("cov_end_dt"), *map(asc_nulls_last, history.columns)]
