"""Select the coverages for the history snapshot and join them to member details."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    lit,
)

from rollcall.functions.conditions import all_of
from rollcall.functions.dates import is_valid_period
from rollcall.functions.text import to_column
from rollcall.model import CODES, LEGACY_MEMBERS, MEMBER_KEY, MEMBERS, PROFILES
from rollcall.operators.joins import (
    MAX_PAIRS_PER_BLOCK,
    SaltGrids,
    lookup,
    union_by_name,
)
from rollcall.operators.ranking import SelectionRule, first_per_key, select_per_key
from rollcall.plans.codes import (
    ACTIVE_STATUSES,
    HISTORICAL_STATUSES,
    YES,
    CodeLookup,
    code,
    is_retired,
)
from rollcall.plans.coverage import END, START, exclude_superseded
from rollcall.plans.states import has_carrier_in
from rollcall.plans.versions import is_version_kind
from rollcall.sources.tables import Catalog

BASE_COLUMNS = f"""
    {MEMBER_KEY} person_id appln_id is_primary_application_code logcl_appln_id_tx first_name middle_name last_name
    ssn_tx csa_csf_num birth_date member_type_code enrt_cd {START} {END} itprwy_code plan_enrt_id
    issuer_assigned_member_id issuer_assigned_subscriber_id carrier_name organization_code gender_code
""".split()

# Maps column names in the legacy person tables to their names in the current schema.
LEGACY_COLUMN_MAPPING = {
    "is_prim_appl_cd": "is_primary_application_code",
    "is_cov_reqd_cd": "is_cover_required_code",
    "first_na": "first_name",
    "middle_na": "middle_name",
    "last_na": "last_name",
    "dob_dt": "birth_date",
    "gender_cd": "gender_code",
    "itprwy_cd": "itprwy_code",
    "payroll_office": "organization_code",
}


@dataclass(frozen=True)
class _ProfileSpec:
    """The usability condition and output columns for one kind of profile version.

    Members with no version of this kind are kept with null values. Members with only unusable versions are excluded.
    """

    kind: str
    usable: Column
    values: Mapping[str, Column | str]

    @property
    def flag(self) -> str:
        return f"_usable_{self.kind}"

    @property
    def flagged_values(self) -> dict[str, Column | str]:
        return {**self.values, self.flag: self.usable}

    def admits_member(self) -> Column:
        return coalesce(self.flag, lit(True))


def _get_profile_specs() -> list[_ProfileSpec]:
    def build_identity_mapping(names: str) -> dict[str, str]:
        return {name: name for name in names.split()}

    attributes = build_identity_mapping(
        "ssn_tx csa_csf_num birth_date itprwy_code gender_code"
    )
    organization = {
        "member_type_code": code("member_type"),
        **build_identity_mapping("organization_code"),
    }
    return [
        _ProfileSpec(
            "NAME",
            lit(True),
            build_identity_mapping("first_name middle_name last_name"),
        ),
        _ProfileSpec("ATTR", col("effective_end_date").isNull(), attributes),
        _ProfileSpec("ORG", ~is_retired("member_type"), organization),
    ]


def _filter_coverages(
    plans: DataFrame,
    codes: CodeLookup,
    statuses: Collection[str],
    carriers: Collection[str] | None,
) -> DataFrame:
    eligible_plans = plans.filter(
        has_carrier_in(carriers) & is_valid_period(START, END)
    )
    return codes.keep_live(
        eligible_plans, "member_enrt_status_cd", statuses, "EnrollmentStatus"
    )


def _filter_members_requiring_coverage(
    members: DataFrame, codes: CodeLookup
) -> DataFrame:
    return codes.keep_live(members, "is_cover_required_code", [YES])


def build_salt_grids(plans: DataFrame, profiles: DataFrame) -> SaltGrids:
    """Build salt grids for skewed members whose coverages and versions join into too many rows for one task."""
    kinds = ["COVERAGE", "RELATION", *(spec.kind for spec in _get_profile_specs())]
    member_rows = union_by_name(
        [
            plans.select(MEMBER_KEY, lit("COVERAGE").alias("kind")),
            profiles.select(MEMBER_KEY, "kind"),
        ]
    )
    combination_count = prod(
        greatest(count_if(is_version_kind(kind)), lit(1.0)) for kind in kinds
    )
    grid_heights = member_rows.groupBy(MEMBER_KEY).agg(
        ceil(combination_count / MAX_PAIRS_PER_BLOCK).alias("height")
    )
    return SaltGrids.of(grid_heights.withColumn("width", lit(1)))


def get_active_coverages(
    tables: Catalog,
    plans: DataFrame,
    profiles: DataFrame,
    carriers: Collection[str] | None = None,
    salt_grids: SaltGrids | None = None,
) -> DataFrame:
    """Return active coverages of submitted applications, one row per distinct combination of usable ``profiles``.

    ``plans`` is the output of ``get_enrolled_plans``, so its rows are distinct. Versions are deduplicated before the
    joins, which prevents duplicates from fanning out and avoids an extra shuffle of the wide result.
    """
    codes = CodeLookup(tables.read(CODES))
    salt_grids = salt_grids or build_salt_grids(plans, profiles)
    members = _filter_members_requiring_coverage(
        tables.read(MEMBERS).filter(col("appln_rtrd_cd").isNull()), codes
    )
    members = codes.keep_live(members, "appln_status_cd", ["SMT"], "ApplicationStatus")
    profiles = codes.attach(profiles, "member_type")
    coverages = lookup(
        _filter_coverages(plans, codes, ACTIVE_STATUSES, carriers),
        members,
        [MEMBER_KEY],
        "inner",
    )
    for spec in _get_profile_specs():
        columns = [
            to_column(value).alias(name) for name, value in spec.flagged_values.items()
        ]
        versions = (
            profiles.filter(is_version_kind(spec.kind))
            .select(MEMBER_KEY, *columns)
            .distinct()
        )
        coverages = salt_grids.join(coverages, versions, "left").filter(
            spec.admits_member()
        )
    return coverages.select(BASE_COLUMNS)


def get_historical_coverages(
    tables: Catalog, plans: DataFrame, carriers: Collection[str] | None = None
) -> DataFrame:
    """Return ended and suspended coverages from current and legacy person tables, one per person, plan and period.

    Deduplication keeps the latest application. Only a member's latest usable version of each kind would be kept, so
    versions are selected before the join instead of generating every combination.
    """
    codes = CodeLookup(tables.read(CODES))
    specs = _get_profile_specs()
    rules = [
        SelectionRule(
            is_version_kind(spec.kind), [spec.usable, "profile_id"], spec.flagged_values
        )
        for spec in specs
    ]
    latest_profiles = select_per_key(
        codes.attach(tables.read(PROFILES), "member_type"), [MEMBER_KEY], *rules
    )
    members = (
        _filter_members_requiring_coverage(tables.read(MEMBERS), codes)
        .join(latest_profiles, MEMBER_KEY, "left")
        .filter(all_of(spec.admits_member() for spec in specs))
        .withColumn("legacy_id", lit(None).cast("bigint"))
    )
    legacy = _filter_members_requiring_coverage(
        exclude_superseded(tables.read(LEGACY_MEMBERS)).withColumnsRenamed(
            LEGACY_COLUMN_MAPPING
        ),
        codes,
    )
    legacy = (
        codes.attach(legacy, "member_type")
        .filter(~is_retired("member_type"))
        .withColumn("member_type_code", code("member_type"))
    )
    person_columns = [
        MEMBER_KEY,
        "legacy_id",
        *(name for name in BASE_COLUMNS if name not in plans.columns),
    ]
    dedup_order = [
        desc_nulls_first("appln_id"),
        col("legacy_id").isNotNull(),
        desc(MEMBER_KEY),
        desc("legacy_id"),
    ]
    people = members.select(person_columns).unionByName(
        first_per_key(
            legacy.select(person_columns), [MEMBER_KEY, "person_id"], dedup_order
        )
    )
    coverages = _filter_coverages(plans, codes, HISTORICAL_STATUSES, carriers).join(
        people, MEMBER_KEY
    )
    return first_per_key(
        coverages, ["person_id", "enrt_cd", START, END], dedup_order
    ).select(BASE_COLUMNS)
