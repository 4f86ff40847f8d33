"""DuckDB SQL that computes the expected results of the data quality queries."""

from rollcall.queries.month_sql import COMPLETENESS_COLUMNS

SNAPSHOT_COMPLETENESS = f"""
SELECT if(grouping(batch_run_id) = 1, 'MONTH', 'BATCH') AS scope, recon_month, batch_run_id, {COMPLETENESS_COLUMNS},
       count(*) - count(logical_id) AS missing_logical_id
FROM recon_snapshot
GROUP BY recon_month, ROLLUP (batch_run_id)
"""

LOAD_QUALITY_GATES = f"""
SELECT *, coalesce(gate_no = min(gate_no) FILTER (NOT passed) OVER (PARTITION BY recon_month, batch_run_id), false)
          AS first_failure
FROM (SELECT *, if(gate_no = 7, gate_value <= gate_limit, gate_value >= gate_limit) AS passed
      FROM (SELECT recon_month, batch_run_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS gate_no,
                   unnest(['inserted_count', 'logical_id_pct', 'claim_num_pct', 'member_type_pct', 'payroll_pct',
                           'email_pct', 'missing_logical_id']) AS gate,
                   unnest([row_count, logical_id_pct, claim_num_pct, member_type_pct, payroll_pct, email_pct,
                           missing_logical_id])::DECIMAL(20, 2) AS gate_value,
                   unnest([1000, 99, 10, 30, 30, 5, 0])::DECIMAL(20, 2) AS gate_limit
            FROM ({SNAPSHOT_COMPLETENESS}) WHERE scope = 'BATCH'))
"""

SNAPSHOT_STATUS_BREAKDOWN = """
SELECT processing_status, created_by, updated_by, count(*) AS row_count
FROM recon_snapshot WHERE recon_month = '202605' GROUP BY ALL ORDER BY row_count DESC
"""

SNAPSHOT_TOP_DUPLICATES = """
SELECT row_number() OVER (ORDER BY duplicate_count DESC, appln_id, person_mbrsh_id, plan_cd, cov_str_dt, cov_end_dt,
                                   claim_num)::INT AS place_no, *
FROM (SELECT *, count(*) AS duplicate_count
      FROM (SELECT recon_month, appln_id, person_mbrsh_id, ifnull(plan_cd, '~') AS plan_cd,
                   ifnull(cov_str_dt::TEXT, '~') AS cov_str_dt, ifnull(cov_end_dt::TEXT, '~') AS cov_end_dt,
                   ifnull(claim_num, '~') AS claim_num
            FROM recon_snapshot WHERE recon_month = '202605')
      GROUP BY ALL)
WHERE duplicate_count > 1
QUALIFY place_no <= 100
"""

EXACT_DISTINCT_MEMBERS = """
SELECT CASE grouping(recon_month, carrier) WHEN 0 THEN 'CARRIER' WHEN 1 THEN 'MONTH' ELSE 'ALL' END AS scope,
       recon_month, carrier AS carrier_name, count(*) AS row_count, count(DISTINCT person_mbrsh_id) AS members,
       count(DISTINCT appln_id) AS households
FROM (SELECT *, upper(carrier_name) AS carrier FROM recon_snapshot)
GROUP BY ROLLUP (recon_month, carrier)
"""

TABLE_ROW_COUNTS = """
SELECT 'recon_snapshot' AS table_name, count(*) AS row_count FROM recon_snapshot
UNION ALL
SELECT 'carrier_feed', count(*) FROM carrier_feed
"""

_TEMPORAL_COLUMNS = {
    "recon_snapshot": "crtd_dt cov_str_dt",
    "carrier_feed": "cov_start_dt file_process_dt",
}

TEMPORAL_COLUMN_PROFILE = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name,
       regexp_replace(min({name})::TEXT, '(:[0-9][0-9])[.][0-9]+$', '\\1') AS min_value,
       regexp_replace(max({name})::TEXT, '(:[0-9][0-9])[.][0-9]+$', '\\1') AS max_value,
       count(*) - count({name}) AS null_count
FROM {table}
"""
    for table, extra_cols in _TEMPORAL_COLUMNS.items()
    for name in f"recon_month birth_dt cov_end_dt extnd_cov_end_dt created_dt updated_by updated_dt {extra_cols}".split()
)

STAGING_PREVIEW = "UNION ALL".join(
    f"""
(SELECT '{table}' AS table_name, seq_num, recon_month, carrier_name, logical_id, first_na, last_na, birth_dt, plan_cd,
        {start_col} AS cov_start_dt, cov_end_dt, processing_status
 FROM {table} ORDER BY seq_num DESC LIMIT 20)
"""
    for table, start_col in {
        "recon_snapshot": "cov_str_dt",
        "carrier_feed": "cov_start_dt",
    }.items()
)

KEY_AUDIT = "UNION ALL".join(
    f"""
SELECT '{name}' AS key_name, count(*) AS total_rows, count(*) FILTER (has_null) AS null_key_rows,
       count(*) FILTER (NOT has_null AND nth = 1) AS distinct_keys,
       count(*) FILTER (NOT has_null AND nth = 2) AS repeated_keys,
       count(*) FILTER (NOT has_null AND nth > 1) AS surplus_rows
FROM (SELECT {key.replace(",", " IS NULL OR")} IS NULL AS has_null, row_number() OVER (PARTITION BY {key}) AS nth
      FROM {table})
"""
    for name, table, key in (
        ("snapshot_pk", "recon_snapshot", "seq_num"),
        (
            "snapshot_coverage",
            "recon_snapshot",
            "recon_month, person_mbrsh_id, plan_cd, cov_str_dt",
        ),
        ("feed_pk", "carrier_feed", "seq_num"),
        (
            "feed_record",
            "carrier_feed",
            "recon_month, carrier_name, mbr_id, plan_cd, cov_start_dt",
        ),
        ("file_line", "carrier_file_line", "source_file_name, line_no"),
    )
)

LINK_INTEGRITY_AUDIT = """
SELECT 'carrier_feed' AS table_name, f.seq_num, if(s.seq_num IS NULL, 'DANGLING', 'NOT_FLAGGED') AS problem
FROM carrier_feed f LEFT JOIN recon_snapshot s ON s.seq_num = f.snap_rec_seq_num
WHERE f.snap_rec_seq_num IS NOT NULL AND (s.matched_sw = 'Y' OR s.mul_match_sw = 'Y') IS NOT TRUE
UNION ALL
SELECT 'recon_snapshot', s.seq_num, if(count(f.seq_num) = 0, 'UNLINKED', 'SHARED')
FROM recon_snapshot s LEFT JOIN carrier_feed f ON s.seq_num = f.snap_rec_seq_num
GROUP BY s.seq_num, s.matched_sw
HAVING count(f.seq_num) > 1 OR count(f.seq_num) = 0 AND s.matched_sw = 'Y'
"""

_ALL_MEMBER_IDS = "(SELECT person_mbrsh_id FROM person_mbrsh UNION SELECT person_mbrsh_id FROM legacy_person)"
_ACTIVE_STATUS_CODES = """(SELECT reference_data_id AS member_enrt_status_cd FROM reference_data
                   WHERE reference_type = 'EnrollmentStatus' AND effective_end_date IS NULL)"""

SOURCE_ORPHAN_AUDIT = "UNION ALL".join(
    f"""
SELECT '{name}' AS relation, count(*) AS total_rows,
       count(*) FILTER ({key.replace(",", " IS NULL OR")} IS NULL) AS null_refs,
       (SELECT count(*) FROM {table} ANTI JOIN {target} USING ({key})) - null_refs AS orphan_rows
FROM {table}
"""
    for name, table, key, target in (
        ("span_member", "coverage_span", "person_mbrsh_id", _ALL_MEMBER_IDS),
        ("profile_member", "person_profile", "person_mbrsh_id", _ALL_MEMBER_IDS),
        ("contact_member", "person_contact", "person_mbrsh_id", _ALL_MEMBER_IDS),
        ("span_enrollment", "coverage_span", "plan_enrt_id", "plan_enrt"),
        ("span_status", "coverage_span", "member_enrt_status_cd", _ACTIVE_STATUS_CODES),
        ("enrollment_plan", "plan_enrt", "plan_id, enrt_cd", "plan_catalog"),
    )
)

SOURCE_VERSION_AUDIT = "UNION ALL".join(
    f"""
SELECT '{kind}' AS kind, count(*) AS members, count(*) FILTER (versions = 0) AS without_version,
       count(*) FILTER (versions > 0 AND unended = 0) AS none_current, count(*) FILTER (unended = 1) AS one_current,
       count(*) FILTER (unended > 1) AS several_current
FROM (SELECT count(v.kind) AS versions,
             count(v.kind) FILTER (v.effective_end_date IS NULL AND v.detail_end_date IS NULL) AS unended
      FROM person_mbrsh m LEFT JOIN {table} v ON v.person_mbrsh_id = m.person_mbrsh_id AND v.kind = '{kind}'
      WHERE m.effective_end_date IS NULL GROUP BY m.person_mbrsh_id)
"""
    for table, kinds in (
        ("person_profile", "NAME ATTR EMPLOYMENT ORG RELATION"),
        ("person_contact", "PHONE EMAIL ADDRESS"),
    )
    for kind in kinds.split()
)
