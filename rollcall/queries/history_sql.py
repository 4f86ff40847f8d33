"""DuckDB reference SQL for the history snapshot queries."""

from rollcall.model import AUDIT_COLUMNS, SNAPSHOT
from rollcall.queries.month_sql import (
    BOTH_ADDRESSES,
    IS_CURRENT,
    PHONE_AS_NUMBER,
    SPANS_WITH_CARRIER,
    percentage_sql,
)


def active_code_ids_sql(codes: str, reference_type: str | None = None) -> str:
    """Build a subquery that selects the active reference IDs for the space-separated ``codes``."""
    type_filter = f" AND reference_type = '{reference_type}'" if reference_type else ""
    return (
        "(SELECT reference_data_id FROM reference_data r"
        f" WHERE r.effective_end_date IS NULL AND reference_code IN {codes.split()}{type_filter})"
    )


ACTIVE_YES_IDS = active_code_ids_sql("YES")
ACTIVE_STATUS_IDS = active_code_ids_sql("ACT", "EnrollmentStatus")
HISTORICAL_STATUS_IDS = active_code_ids_sql("DEN_INI CNC SUSP", "EnrollmentStatus")
IS_VALID_PERIOD = (
    "(member_cov_end_dt IS NULL OR member_cov_end_dt >= member_cov_start_dt)"
)

# Avoid DISTINCT ON here: DuckDB's optimizer produces extra rows when an outer query filters on the status.
ENROLLED_PLAN_PRELOAD = f"""
SELECT person_mbrsh_id, enrt_cd, member_cov_start_dt, member_cov_end_dt, plan_enrt_id, member_enrt_status_cd,
       issuer_assigned_member_id, issuer_assigned_subscriber_id, carrier_name
FROM ({SPANS_WITH_CARRIER})
WHERE (member_cov_end_dt >= '2019-05-01') IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY person_mbrsh_id, enrt_cd, member_cov_start_dt, member_cov_end_dt
                           ORDER BY plan_enrt_id DESC, span_id DESC) = 1
"""

BASE_COLUMNS = """
person_mbrsh_id, person_id, appln_id, is_primary_application_code, logcl_appln_id_tx, first_name, middle_name,
last_name, ssn_tx, csa_csf_num, birth_date, member_type_code, enrt_cd, member_cov_start_dt, member_cov_end_dt,
itprwy_code, plan_enrt_id, issuer_assigned_member_id, issuer_assigned_subscriber_id, carrier_name,
organization_code, gender_code
"""

MEMBER_PROFILE_COMBINATIONS = f"""
SELECT m.*, n.first_name, n.middle_name, n.last_name, a.ssn_tx, a.csa_csf_num, a.birth_date, a.itprwy_code,
       a.gender_code, o.organization_code, t.reference_code AS member_type_code,
       n.profile_id AS name_id, a.profile_id AS attr_id, o.profile_id AS org_id
FROM person_mbrsh m
LEFT JOIN (FROM person_profile WHERE kind = 'NAME') n USING (person_mbrsh_id)
LEFT JOIN (FROM person_profile WHERE kind = 'ATTR') a USING (person_mbrsh_id)
LEFT JOIN (FROM person_profile WHERE kind = 'ORG') o USING (person_mbrsh_id)
LEFT JOIN reference_data t ON t.reference_data_id = o.member_type
WHERE coalesce(a.effective_end_date, t.effective_end_date) IS NULL AND is_cover_required_code IN {ACTIVE_YES_IDS}
"""


def active_coverages_sql(carrier_predicate: str) -> str:
    """Build a query for active coverages whose carrier satisfies ``carrier_predicate``."""
    return f"""
SELECT DISTINCT {BASE_COLUMNS}
FROM ({ENROLLED_PLAN_PRELOAD}) JOIN ({MEMBER_PROFILE_COMBINATIONS}) USING (person_mbrsh_id)
WHERE carrier_name {carrier_predicate} AND {IS_VALID_PERIOD} AND member_enrt_status_cd IN {ACTIVE_STATUS_IDS}
  AND appln_rtrd_cd IS NULL AND appln_status_cd IN {active_code_ids_sql("SMT", "ApplicationStatus")}
"""


def historical_coverages_sql(carrier_predicate: str) -> str:
    """Build a query for historical coverages whose carrier satisfies ``carrier_predicate``."""
    return f"""
SELECT DISTINCT ON (person_id, enrt_cd, member_cov_start_dt, member_cov_end_dt) {BASE_COLUMNS}
FROM ({ENROLLED_PLAN_PRELOAD})
JOIN ({MEMBER_PROFILE_COMBINATIONS}
      UNION ALL BY NAME
      SELECT l.* RENAME (is_prim_appl_cd AS is_primary_application_code, first_na AS first_name,
                         middle_na AS middle_name, last_na AS last_name, dob_dt AS birth_date,
                         gender_cd AS gender_code, itprwy_cd AS itprwy_code, payroll_office AS organization_code),
             t.reference_code AS member_type_code
      FROM legacy_person l LEFT JOIN reference_data t ON t.reference_data_id = l.member_type
      WHERE coalesce(l.effv_end_dt, t.effective_end_date) IS NULL AND is_cov_reqd_cd IN {ACTIVE_YES_IDS})
USING (person_mbrsh_id)
WHERE carrier_name {carrier_predicate} AND {IS_VALID_PERIOD} AND member_enrt_status_cd IN {HISTORICAL_STATUS_IDS}
ORDER BY appln_id DESC NULLS FIRST, legacy_id IS NOT NULL, person_mbrsh_id DESC, legacy_id DESC,
         name_id DESC, attr_id DESC, org_id DESC
"""


ACTIVE_ENROLLMENTS = active_coverages_sql("IS NOT NULL")
HISTORICAL_ENROLLMENTS = historical_coverages_sql("IS NOT NULL")

HOME_PHONE_AND_NEWEST_EMAIL = f"""
WITH unended AS (FROM person_contact WHERE effective_end_date IS NULL AND person_mbrsh_id IS NOT NULL)
SELECT person_mbrsh_id, phone_num, email
FROM (SELECT DISTINCT ON (person_mbrsh_id) person_mbrsh_id, {PHONE_AS_NUMBER} AS phone_num FROM unended
      WHERE kind = 'PHONE' AND type_code IN {active_code_ids_sql("HOME_PHONE")} AND is_primary_code IN {active_code_ids_sql("YES NO")}
      ORDER BY is_primary_code IN {ACTIVE_YES_IDS} DESC, contact_id DESC)
FULL JOIN (SELECT DISTINCT ON (person_mbrsh_id) person_mbrsh_id, email FROM unended WHERE kind = 'EMAIL'
           ORDER BY contact_id DESC) USING (person_mbrsh_id)
"""

LATEST_ATTRIBUTES = """
SELECT DISTINCT ON (person_mbrsh_id) person_mbrsh_id, ssn_tx, gender_code, itprwy_code
FROM person_profile WHERE kind = 'ATTR' AND effective_end_date IS NULL ORDER BY profile_id DESC
"""

MEMBERS_WITH_PROFILES = f"""
FROM person_mbrsh
LEFT JOIN ({LATEST_ATTRIBUTES}) USING (person_mbrsh_id)
LEFT JOIN (SELECT DISTINCT ON (person_mbrsh_id) person_mbrsh_id, organization_code FROM person_profile
           WHERE kind = 'ORG' ORDER BY profile_id DESC) USING (person_mbrsh_id)
"""


def with_addresses_sql(source_sql: str) -> str:
    """Extend ``source_sql`` with owner_id and that member's mailing and home addresses."""
    return f"""
WITH address AS (
    SELECT person_mbrsh_id AS holder, contact_id, line1_address[:64] AS adr_str_1, line2_address[:64] AS adr_str_2,
           line3_address[:64] AS adr_str_3, city[:35] AS city_na, zip_code[:10] AS zip_code,
           (SELECT reference_code FROM reference_data r
            WHERE reference_data_id = state_code AND r.effective_end_date IS NULL) AS state_cd,
           coalesce(if(is_international_address_code IN {ACTIVE_YES_IDS},
                       (SELECT external_code FROM reference_data
                        WHERE reference_data_id = country_code AND reference_type = 'Country'), NULL), 'US') AS ctry_cd,
           type_code IN {active_code_ids_sql("HOME_ADDRESS")} AS is_home, type_code IN {active_code_ids_sql("MAILING_ADDRESS")} AS is_mail,
           same_as_mailing_code IN {ACTIVE_YES_IDS} AS is_both
    FROM person_contact WHERE kind = 'ADDRESS' AND {IS_CURRENT}
)
SELECT owned.*, {BOTH_ADDRESSES}
FROM (SELECT *, if((is_primary_application_code IN {ACTIVE_YES_IDS}) IS NOT TRUE AND itprwy_code IN {ACTIVE_YES_IDS},
                   (SELECT min(p.person_mbrsh_id) FROM person_mbrsh p
                    WHERE p.appln_id = given.appln_id AND p.is_primary_application_code IN {ACTIVE_YES_IDS}),
                   person_mbrsh_id) AS owner_id
      FROM ({source_sql}) given) owned
LEFT JOIN (SELECT DISTINCT ON (holder) * FROM address WHERE is_mail OR is_home AND is_both
           ORDER BY contact_id DESC) mail ON mail.holder = owner_id
LEFT JOIN (SELECT DISTINCT ON (holder) * FROM address WHERE is_home
           ORDER BY contact_id DESC) home ON home.holder = owner_id
"""


def with_codes_sql(source_sql: str) -> str:
    """Extend ``source_sql`` with the subscriber's SSN and carrier codes, one row per active relationship."""
    return f"""
SELECT given.*, relation.profile_id AS relation_id, if(leads, 'Y', 'N') AS is_primary,
       if(leads, '18', kin.external_code) AS relationship_cd, if(leads, given.ssn_tx, head.ssn_tx) AS subscr_ssn_num,
       coalesce(sex.external_code, 'U') AS sex_cd,
       if(given.organization_code IN (SELECT external_code FROM reference_data
                                      WHERE reference_type = 'PayrollOfficeNumber'),
          given.organization_code, NULL) AS payroll_office_number
FROM (SELECT *, is_primary_application_code IN {ACTIVE_YES_IDS} AS leads FROM ({source_sql})) given
LEFT JOIN (FROM person_profile WHERE kind = 'RELATION' AND effective_end_date IS NULL) relation
       ON relation.person_mbrsh_id = given.person_mbrsh_id
LEFT JOIN reference_data kin ON kin.reference_data_id = relation.reln_cd AND kin.reference_type = 'Relationship'
LEFT JOIN reference_data sex ON sex.reference_data_id = given.gender_code AND sex.reference_type = 'Gender'
LEFT JOIN (SELECT DISTINCT ON (appln_id) appln_id, ssn_tx
           FROM person_mbrsh JOIN ({LATEST_ATTRIBUTES}) USING (person_mbrsh_id)
           WHERE is_primary_application_code IN {ACTIVE_YES_IDS} ORDER BY person_mbrsh_id) head
       ON head.appln_id = given.appln_id
"""


INHERITED_ADDRESSES = f"""
SELECT person_mbrsh_id, owner_id, COLUMNS('adr_str|city_na|state_cd|zip_code|ctry_cd')
FROM ({with_addresses_sql(MEMBERS_WITH_PROFILES)})
"""

MEMBER_CODE_TRANSLATION = f"""
SELECT person_mbrsh_id, relation_id, is_primary, relationship_cd, subscr_ssn_num, sex_cd, payroll_office_number
FROM ({with_codes_sql(MEMBERS_WITH_PROFILES)})
"""


def history_sql(batch_id: int, carrier_predicate: str) -> str:
    """Build the history snapshot query in table column order, excluding run-dependent columns."""
    coverages_sql = f"({active_coverages_sql(carrier_predicate)}) UNION ({historical_coverages_sql(carrier_predicate)})"
    return f"""
SELECT '202605' AS recon_month, appln_id, logcl_appln_id_tx AS logical_id,
       issuer_assigned_subscriber_id AS subscr_id, issuer_assigned_member_id AS mbr_id, first_name[:30] AS first_na,
       middle_name[:30] AS middle_na, last_name[:30] AS last_na, birth_date::DATE AS birth_dt, subscr_ssn_num,
       csa_csf_num AS claim_num, member_type_code AS member_type, enrt_cd AS plan_cd, NULL::TEXT AS matched_sw,
       NULL::TEXT AS mapped_sw, NULL::TEXT AS mul_match_sw, NULL::TEXT AS comments,
       member_cov_start_dt::DATE AS cov_str_dt, member_cov_end_dt::DATE AS cov_end_dt, phone_num, email,
       COLUMNS('^(adr_str|city_na|state_cd|zip_code|ctry_cd)'), is_primary, person_mbrsh_id, 'P' AS processing_status,
       carrier_name, ssn_tx AS mbr_ssn_num, {batch_id}::BIGINT AS batch_run_id, NULL::TEXT AS error_cd,
       payroll_office_number, relationship_cd, NULL::DATE AS extnd_cov_end_dt, sex_cd, COLUMNS('^home_')
FROM ({with_addresses_sql(with_codes_sql(coverages_sql))})
LEFT JOIN ({HOME_PHONE_AND_NEWEST_EMAIL}) USING (person_mbrsh_id)
"""


HISTORY_SNAPSHOT_ROWS = history_sql(1001, "IS NOT NULL")

SNAPSHOT_COLUMN_ORDER = ", ".join(
    name
    for name in SNAPSHOT.columns
    if name not in ("seq_num", "crtd_dt", *AUDIT_COLUMNS)
)

_TRACKED_COVERAGE = """
upper(carrier_name) AS carrier, (person_mbrsh_id, plan_cd, cov_str_dt) AS coverage,
to_json((cov_end_dt, first_na, last_na, birth_dt, mbr_ssn_num, claim_num, adr_str_1, city_na, zip_code)) AS facts
"""

SNAPSHOT_SOURCE_DRIFT = f"""
WITH in_force AS (
    SELECT *, to_json((created_by, batch_run_id, created_dt))::TEXT AS load_id,
           if(created_by IN ('rollcall.month_load', 'rollcall.master_snapshot'), seq_num, NULL) AS full_seq_num
    FROM recon_snapshot WHERE recon_month = '202605' AND processing_status IS DISTINCT FROM 'O'
), stored AS (
    SELECT {_TRACKED_COVERAGE},
           (seq_num < max(full_seq_num) OVER own AND load_id <> arg_max(load_id, full_seq_num) OVER own
            AND (arg_max(created_by, full_seq_num) OVER own = 'rollcall.month_load'
                 OR processing_status IS DISTINCT FROM 'P')) IS NOT TRUE AS recent
    FROM in_force WINDOW own AS (PARTITION BY upper(carrier_name))
), fresh AS (
    SELECT {_TRACKED_COVERAGE} FROM ({HISTORY_SNAPSHOT_ROWS})
    QUALIFY row_number() OVER (
        PARTITION BY carrier_name, person_mbrsh_id, plan_cd, cov_str_dt
        ORDER BY cov_end_dt DESC NULLS FIRST, {SNAPSHOT_COLUMN_ORDER}
    ) = 1
), paired AS (
    SELECT coalesce(s.carrier, f.carrier) AS carrier_name, coalesce(s.coverage, f.coverage) AS coverage,
           count(s.facts) AS stored_rows, count(f.facts) AS fresh_rows, bool_or(s.facts = f.facts) AS same,
           bool_or(recent) AS recent
    FROM stored s
    FULL JOIN fresh f ON s.carrier IS NOT DISTINCT FROM f.carrier AND s.coverage IS NOT DISTINCT FROM f.coverage
    GROUP BY 1, 2
), compared AS (
    FROM paired QUALIFY if(stored_rows > 0, fresh_rows > 0 OR recent, sum(stored_rows) OVER (PARTITION BY coverage) = 0)
)
SELECT carrier_name, count(*) AS coverages, count(*) FILTER (same) AS unchanged, count(*) FILTER (NOT same) AS changed,
       count(*) FILTER (fresh_rows = 0) AS dropped, count(*) FILTER (stored_rows = 0) AS added,
       {percentage_sql("(coverages - unchanged)")} AS drift_pct
FROM compared GROUP BY carrier_name
"""

CONTINUOUS_COVERAGE_START = f"""
WITH RECURSIVE span AS (
    SELECT DISTINCT person_mbrsh_id, enrt_cd AS plan_cd, member_cov_start_dt::DATE AS first_day,
           member_cov_end_dt::DATE + 1 AS day_after
    FROM coverage_span s JOIN plan_enrt USING (plan_enrt_id)
    WHERE s.effv_end_dt IS NULL AND person_mbrsh_id IS NOT NULL AND enrt_cd IS NOT NULL AND first_day IS NOT NULL
      AND {IS_VALID_PERIOD} AND member_enrt_status_cd IN {active_code_ids_sql("ACT DEN_INI CNC SUSP", "EnrollmentStatus")}
), reach AS (
    SELECT person_mbrsh_id, plan_cd, first_day AS cov_str_dt, first_day AS day_after FROM span
    UNION
    SELECT person_mbrsh_id, plan_cd, cov_str_dt, first_day
    FROM reach JOIN span USING (person_mbrsh_id, plan_cd, day_after)
)
SELECT person_mbrsh_id, plan_cd, cov_str_dt, min(day_after) AS continuous_start_dt FROM reach GROUP BY ALL
"""

DOUBLE_COVERAGE = f"""
WITH span AS (
    SELECT span_id, person_id, enrt_cd, member_cov_start_dt::DATE AS first_day, member_cov_end_dt::DATE AS final_day
    FROM coverage_span s JOIN plan_enrt e USING (plan_enrt_id) JOIN person_mbrsh USING (person_mbrsh_id)
    WHERE coalesce(s.effv_end_dt, e.effv_end_dt) IS NULL AND first_day IS NOT NULL AND {IS_VALID_PERIOD}
      AND member_enrt_status_cd IN {ACTIVE_STATUS_IDS}
)
SELECT a.span_id AS span_id_a, b.span_id AS span_id_b, person_id, a.enrt_cd AS plan_cd_a, b.enrt_cd AS plan_cd_b,
       greatest(a.first_day, b.first_day) AS overlap_start, least(a.final_day, b.final_day) AS overlap_end
FROM span a JOIN span b USING (person_id)
WHERE a.span_id < b.span_id AND a.enrt_cd <> b.enrt_cd AND (overlap_start <= overlap_end) IS NOT FALSE
"""
