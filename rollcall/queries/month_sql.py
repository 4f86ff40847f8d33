"""DuckDB SQL that computes the expected results of the monthly snapshot queries."""

SPANS_WITH_CARRIER = """
SELECT s.*, e.enrt_cd, e.issuer_assigned_subscriber_id, c.carrier_name
FROM coverage_span s
JOIN plan_enrt e USING (plan_enrt_id)
JOIN (SELECT DISTINCT * FROM plan_catalog) c ON c.enrt_cd = e.enrt_cd AND c.plan_id = e.plan_id
WHERE s.effv_end_dt IS NULL AND e.effv_end_dt IS NULL AND s.person_mbrsh_id IS NOT NULL
"""

LATEST_SPAN_ORDER = """
coalesce(member_cov_end_dt, TIMESTAMP '2999-12-31') DESC, member_cov_start_dt DESC, plan_enrt_id DESC, span_id DESC
"""

LATEST_PLAN_PER_MEMBER = f"""
SELECT DISTINCT ON (person_mbrsh_id)
       person_mbrsh_id, enrt_cd AS plan_cd, member_cov_start_dt::DATE AS cov_str_dt,
       member_cov_end_dt::DATE AS cov_end_dt, issuer_assigned_subscriber_id AS subscr_id,
       issuer_assigned_member_id AS mbr_id, carrier_name
FROM ({SPANS_WITH_CARRIER})
WHERE member_cov_start_dt < '2026-06-01' AND (member_cov_end_dt >= '2026-05-01') IS NOT FALSE
ORDER BY {LATEST_SPAN_ORDER}
"""

IS_CURRENT = "person_mbrsh_id IS NOT NULL AND effective_end_date IS NULL AND detail_end_date IS NULL"
YES_IDS = "(SELECT reference_data_id FROM reference_data WHERE reference_code = 'YES')"
PHONE_AS_NUMBER = "if(regexp_full_match(phone_number, '[0-9]{1,15}'), try_cast(phone_number AS BIGINT), NULL)"

LATEST_MEMBER_IDENTITY = f"""
WITH chosen AS (
    SELECT DISTINCT ON (person_mbrsh_id, kind) * FROM person_profile WHERE {IS_CURRENT}
    ORDER BY effective_start_date DESC NULLS FIRST, update_datetime DESC, create_datetime DESC, profile_id DESC
)
SELECT person_mbrsh_id, n.first_name AS first_na, n.middle_name AS middle_na, n.last_name AS last_na,
       a.birth_date::DATE AS birth_dt, a.gender_code::TEXT AS sex_cd, a.ssn_tx AS mbr_ssn_num,
       a.csa_csf_num AS claim_num
FROM (FROM chosen WHERE kind = 'NAME') n
FULL JOIN (FROM chosen WHERE kind = 'ATTR') a USING (person_mbrsh_id)
"""

PREFERRED_PHONE_AND_EMAIL = f"""
WITH chosen AS (
    SELECT DISTINCT ON (person_mbrsh_id, kind) *, {PHONE_AS_NUMBER} AS phone_num
    FROM person_contact WHERE {IS_CURRENT}
    ORDER BY (is_primary_code IN {YES_IDS}) IS TRUE DESC, effective_start_date DESC NULLS FIRST,
             update_datetime DESC, contact_id DESC
)
SELECT person_mbrsh_id, p.phone_num, e.email
FROM (FROM chosen WHERE kind = 'PHONE') p
FULL JOIN (FROM chosen WHERE kind = 'EMAIL') e USING (person_mbrsh_id)
"""

BOTH_ADDRESSES = """
mail.adr_str_1, mail.adr_str_2, mail.adr_str_3, mail.city_na, mail.state_cd, mail.zip_code, mail.ctry_cd,
home.adr_str_1 AS home_adr_str_1, home.adr_str_2 AS home_adr_str_2, home.adr_str_3 AS home_adr_str_3,
home.city_na AS home_city_na, home.state_cd AS home_state_cd, home.zip_code AS home_zip_code,
home.ctry_cd AS home_ctry_cd
"""

MAIL_AND_HOME_ADDRESS = f"""
WITH address AS (
    SELECT person_mbrsh_id, contact_id, effective_start_date AS since, line1_address AS adr_str_1,
           line2_address AS adr_str_2, line3_address AS adr_str_3, city AS city_na, state_code::TEXT AS state_cd,
           zip_code, country_code::TEXT AS ctry_cd,
           (SELECT reference_code FROM reference_data WHERE reference_data_id = is_mailing_address_code) AS flag
    FROM person_contact WHERE kind = 'ADDRESS' AND {IS_CURRENT}
)
SELECT person_mbrsh_id, {BOTH_ADDRESSES}
FROM (SELECT DISTINCT ON (person_mbrsh_id) * FROM address
      ORDER BY (flag = 'YES') IS TRUE DESC, since DESC NULLS FIRST, contact_id DESC) mail
JOIN (SELECT DISTINCT ON (person_mbrsh_id) * FROM address
      ORDER BY (flag = 'NO') IS NOT FALSE DESC, since DESC NULLS FIRST, contact_id DESC) home USING (person_mbrsh_id)
"""

LATEST_EMPLOYMENT = """
SELECT DISTINCT ON (person_mbrsh_id) person_mbrsh_id, reference_code AS member_type, payroll_office_number
FROM person_profile p LEFT JOIN reference_data ON reference_data_id = p.member_type
WHERE kind = 'EMPLOYMENT' AND person_mbrsh_id IS NOT NULL
ORDER BY update_datetime DESC, create_datetime DESC, profile_id DESC
"""

PRIMARY_SUBSCRIBER_SSN = f"""
SELECT DISTINCT ON (appln_id) appln_id, person_mbrsh_id AS subscriber_mbrsh_id, ssn_tx AS subscr_ssn_num
FROM person_mbrsh m JOIN (FROM person_profile WHERE kind = 'ATTR' AND {IS_CURRENT}) USING (person_mbrsh_id)
WHERE m.effective_end_date IS NULL AND appln_id IS NOT NULL AND is_primary_application_code IN {YES_IDS}
ORDER BY person_mbrsh_id, profile_id DESC
"""

MONTHLY_ENROLLMENT_BACKFILL = f"""
SELECT strftime(first_day, '%Y%m') AS recon_month, carrier_name, enrt_cd AS plan_cd, count(*) AS members
FROM (
    SELECT DISTINCT ON (first_day, person_mbrsh_id) *
    FROM generate_series(DATE '2019-06-01', DATE '2026-05-01', INTERVAL 1 MONTH) months(first_day)
    JOIN ({SPANS_WITH_CARRIER}) ON member_cov_start_dt::DATE <= last_day(first_day)
                               AND coalesce(member_cov_end_dt, TIMESTAMP '2999-12-31') >= first_day
    ORDER BY {LATEST_SPAN_ORDER}
)
GROUP BY ALL
"""

LATEST_CONFIRMATIONS = """
SELECT DISTINCT ON (appln_id, member_id) *, try_cast(person_mbrsh_id AS BIGINT) AS member_id
FROM carrier_feed
WHERE recon_month = '202605' AND processing_status = 'S' AND regexp_full_match(person_mbrsh_id, '[0-9]{1,18}')
ORDER BY updated_dt DESC, created_dt DESC, seq_num DESC
"""

FEED_OVERLAY_MERGE = f"""
SELECT s.seq_num, f.seq_num IS NOT NULL AS overlaid, coalesce(f.logical_id, s.logical_id) AS logical_id,
       coalesce(f.subscr_id, s.subscr_id) AS subscr_id, coalesce(f.mbr_id, s.mbr_id) AS mbr_id,
       coalesce(f.mbr_rlshp_cd, s.relationship_cd) AS relationship_cd,
       coalesce(f.mul_match_sw, s.mul_match_sw) AS mul_match_sw, coalesce(f.comments, s.comments) AS comments,
       coalesce(f.extnd_cov_end_dt, s.extnd_cov_end_dt) AS extnd_cov_end_dt
FROM recon_snapshot s
LEFT JOIN ({LATEST_CONFIRMATIONS}) f ON f.appln_id = s.appln_id AND f.member_id = s.person_mbrsh_id
WHERE s.recon_month = '202605' AND s.batch_run_id = 1001
"""

# Snapshot rows for the new month, excluding run-dependent columns, with a flag for rows that matched a carrier record.
MONTH_SNAPSHOT_ROWS = f"""
SELECT '202605' AS recon_month, 1001::BIGINT AS batch_run_id, 'P' AS processing_status, m.appln_id, m.person_mbrsh_id,
       p.plan_cd, p.cov_str_dt, p.cov_end_dt, p.carrier_name, h.subscr_ssn_num, c.phone_num, c.email,
       i.* EXCLUDE (person_mbrsh_id, middle_na), coalesce(i.middle_na, '') AS middle_na,
       a.* EXCLUDE (person_mbrsh_id), e.member_type, e.payroll_office_number,
       CASE r.reference_code WHEN 'YES' THEN 'Y' WHEN 'NO' THEN 'N' END AS is_primary,
       coalesce(f.mbr_rlshp_cd, if(r.reference_code = 'YES', '18', NULL)) AS relationship_cd,
       coalesce(f.subscr_id, p.subscr_id) AS subscr_id, coalesce(f.mbr_id, p.mbr_id) AS mbr_id,
       f.logical_id, f.mul_match_sw, f.comments, f.extnd_cov_end_dt,
       NULL::TEXT AS matched_sw, NULL::TEXT AS mapped_sw, NULL::TEXT AS error_cd, f.seq_num IS NOT NULL AS overlaid
FROM person_mbrsh m
JOIN ({LATEST_PLAN_PER_MEMBER}) p ON p.person_mbrsh_id = m.person_mbrsh_id
LEFT JOIN ({LATEST_MEMBER_IDENTITY}) i ON i.person_mbrsh_id = m.person_mbrsh_id
LEFT JOIN ({PREFERRED_PHONE_AND_EMAIL}) c ON c.person_mbrsh_id = m.person_mbrsh_id
LEFT JOIN ({MAIL_AND_HOME_ADDRESS}) a ON a.person_mbrsh_id = m.person_mbrsh_id
LEFT JOIN ({LATEST_EMPLOYMENT}) e ON e.person_mbrsh_id = m.person_mbrsh_id
LEFT JOIN ({PRIMARY_SUBSCRIBER_SSN}) h ON h.appln_id = m.appln_id
LEFT JOIN reference_data r ON r.reference_data_id = m.is_primary_application_code
LEFT JOIN ({LATEST_CONFIRMATIONS}) f ON f.appln_id = m.appln_id AND f.member_id = m.person_mbrsh_id
WHERE m.effective_end_date IS NULL
"""


def percentage_sql(numerator: str, denominator: str = "count(*)") -> str:
    """Build SQL for a percentage rounded half up to two decimal places, using integer arithmetic."""
    return f"(((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::BIGINT * 0.01)::DECIMAL(5, 2)"


COMPLETENESS_COLUMNS = f"""
count(*) AS row_count, {percentage_sql("count(logical_id)")} AS logical_id_pct,
{percentage_sql("count(claim_num)")} AS claim_num_pct, {percentage_sql("count(member_type)")} AS member_type_pct,
{percentage_sql("count(payroll_office_number)")} AS payroll_pct, {percentage_sql("count(email)")} AS email_pct,
{percentage_sql("count(phone_num)")} AS phone_pct
"""

MONTH_SNAPSHOT_APPEND = f"""
SELECT '202605' AS recon_month, 1001::BIGINT AS batch_run_id, count(*) FILTER (is_new) AS inserted_count,
       count(*) FILTER (overlaid) AS updated_count, {COMPLETENESS_COLUMNS}
FROM (SELECT *, true AS is_new FROM ({MONTH_SNAPSHOT_ROWS})
      UNION ALL BY NAME
      SELECT o.overlaid, o.logical_id, claim_num, member_type, payroll_office_number, email, phone_num
      FROM ({FEED_OVERLAY_MERGE}) o JOIN recon_snapshot USING (seq_num))
"""

GATED_MONTH_LOAD = f"""
WITH measured AS (
    SELECT unnest([1, 2]) AS attempt, count(*) FILTER (overlaid) AS updated_count,
           count(*) - count(logical_id) AS missing, {COMPLETENESS_COLUMNS}
    FROM ({MONTH_SNAPSHOT_ROWS})
), judged AS (
    SELECT *, CASE WHEN row_count < 1000 THEN 'inserted_count'
                   WHEN attempt = 1 AND logical_id_pct < 99 THEN 'logical_id_pct'
                   WHEN claim_num_pct < 10 THEN 'claim_num_pct'
                   WHEN member_type_pct < 30 THEN 'member_type_pct'
                   WHEN payroll_pct < 30 THEN 'payroll_pct'
                   WHEN email_pct < 5 THEN 'email_pct'
                   WHEN attempt = 1 AND missing > 0 THEN 'missing_logical_id' END AS failed_gate
    FROM measured
)
SELECT attempt, row_count AS inserted_count, updated_count, failed_gate, failed_gate IS NULL AS published, month_rows,
       month_rows + (SELECT count(*) FROM recon_snapshot WHERE recon_month IS DISTINCT FROM '202605') AS table_rows
FROM (SELECT *, if(failed_gate IS NULL, row_count,
                   (SELECT count(*) FROM recon_snapshot WHERE recon_month = '202605')) AS month_rows
      FROM judged)
"""

SNAPSHOT_BATCH_ROLLBACK = """
SELECT recon_month, batch_run_id, count(*) AS rows_before,
       count(*) FILTER (recon_month = '202605' AND batch_run_id = 1001) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM recon_snapshot
GROUP BY recon_month, batch_run_id
"""

SNAPSHOT_OBSOLETE_MARKING = """
SELECT recon_month, carrier_name,
       if(recon_month = '202605' AND s.processing_status = 'P' AND carrier_name IN ('QORV', 'ZELM'),
          'O', s.processing_status) AS processing_status,
       count(*) AS row_count
FROM recon_snapshot s
GROUP BY 1, 2, 3
"""

SNAPSHOT_WIDTH_CONFORMANCE = """
WITH cell AS (
    SELECT 'person_profile' AS table_name, profile_id AS row_id, column_name, content
    FROM person_profile UNPIVOT (content FOR column_name IN (
        first_name, middle_name, last_name, ssn_tx, csa_csf_num, payroll_office_number))
    UNION ALL
    SELECT 'person_contact', contact_id, column_name, content
    FROM person_contact UNPIVOT (content FOR column_name IN (
        phone_number, email, line1_address, line2_address, line3_address, city, zip_code))
), widths(column_name, width) AS (
    VALUES ('first_name', 30), ('middle_name', 30), ('last_name', 30), ('ssn_tx', 9), ('csa_csf_num', 50),
           ('payroll_office_number', 8), ('phone_number', 15), ('email', 1000), ('line1_address', 64),
           ('line2_address', 64), ('line3_address', 64), ('city', 35), ('zip_code', 10)
)
SELECT table_name, row_id, column_name,
       CASE WHEN column_name = 'phone_number' AND NOT regexp_full_match(content, '[0-9]+') THEN 'NOT_NUMERIC'
            WHEN length(content) > width THEN 'TOO_WIDE' END AS reason,
       length(content)::INT AS value_length
FROM cell JOIN widths USING (column_name)
WHERE reason IS NOT NULL
"""
