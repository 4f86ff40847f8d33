"""DuckDB reference SQL for the cycle's batches, excluding those that involve inbound matching."""

from rollcall.plans.report import REPORT_FIELDS
from rollcall.queries.analysis_sql import FIELD_AGREEMENTS
from rollcall.queries.history_sql import SNAPSHOT_COLUMN_ORDER, history_sql
from rollcall.queries.matching_sql import IS_OPEN, IS_PENDING, folded_sql
from rollcall.queries.month_sql import percentage_sql


def inserted_rows_sql(carrier_filter: str) -> str:
    """Build SQL for the rows that batch 1003 inserts for the selected carriers, excluding run timestamp columns."""
    return f"""
SELECT (SELECT coalesce(max(seq_num), 0) FROM recon_snapshot)
       + row_number() OVER (ORDER BY person_mbrsh_id, plan_cd, cov_str_dt) AS seq_num, *
FROM (SELECT DISTINCT ON (person_mbrsh_id, plan_cd, cov_str_dt) * FROM ({history_sql(1003, carrier_filter)})
      ORDER BY cov_end_dt DESC NULLS FIRST, {SNAPSHOT_COLUMN_ORDER})
ANTI JOIN (FROM recon_snapshot WHERE {IS_PENDING} AND (carrier_name {carrier_filter}) IS NOT TRUE)
USING (person_mbrsh_id, plan_cd, cov_str_dt)
"""


IS_CARRIER_DUE = f"IN (SELECT upper(carrier_name) FROM carrier_feed WHERE {IS_PENDING})"
MASTER_SNAPSHOT_ROWS = inserted_rows_sql(IS_CARRIER_DUE)

CARRIER_RERUN_COUNTS = f"""
SELECT unnest([1003, 1004])::BIGINT AS batch_run_id, 'QORV' AS carrier_name, 'BATCH-PARAM' AS source,
       unnest([(SELECT count(*) FROM recon_snapshot WHERE {IS_PENDING} AND carrier_name = 'QORV'), inserted_rows])
           AS obsoleted_rows,
       inserted_rows
FROM (SELECT count(*) AS inserted_rows FROM ({inserted_rows_sql("= 'QORV'")}))
"""


def _retry_key_sql(*extra_columns: str) -> str:
    normalized_columns = ", ".join(
        map(folded_sql, ("mbr_ssn_num", "plan_cd", *extra_columns))
    )
    return f"[logical_id, lower(carrier_name), {normalized_columns}, coalesce(cov_end_dt::TEXT, '9999-12-31')]"


def _retried_rows_sql(*extra_columns: str) -> str:
    return f"""
SELECT s.seq_num, f.seq_num AS feed_seq_num, f.recon_month AS feed_recon_month,
       if(f.seq_num IS NULL, s.matched_sw, 'Y') AS matched_sw,
       if(f.seq_num IS NULL, s.mul_match_sw, 'N') AS mul_match_sw,
       if(f.seq_num IS NULL, s.subscr_id, f.subscr_id) AS subscr_id, if(f.seq_num IS NULL, s.mbr_id, f.mbr_id) AS mbr_id
FROM (SELECT *, {_retry_key_sql("claim_num", "cov_str_dt", *extra_columns)} AS agreement,
             row_number() OVER (PARTITION BY agreement ORDER BY seq_num) AS place
      FROM recon_snapshot WHERE {IS_OPEN}) s
LEFT JOIN (SELECT *, {_retry_key_sql("annuitant_num", "cov_start_dt", *extra_columns)} AS agreement,
                  row_number() OVER (PARTITION BY agreement ORDER BY seq_num DESC) AS place
           FROM carrier_feed
           WHERE processing_status = 'S' AND trim(logical_id, ' ') <> '' AND carrier_name IS NOT NULL) f
USING (agreement, place)
"""


UNMATCHED_REPROCESS_BATCH = _retried_rows_sql()
UNMATCHED_REPROCESS_BY_BIRTH_DATE = _retried_rows_sql("birth_dt")

REPORTED_PAIRS = f"""
(FROM carrier_feed WHERE processing_status IN ('P', 'MI')) f
FULL JOIN (SELECT *, recon_month = '202605' AND {IS_OPEN} AS is_due FROM recon_snapshot) s
       ON s.seq_num = f.snap_rec_seq_num
WHERE f.seq_num IS NOT NULL OR is_due
"""

_CARRIER = "upper(if(f.seq_num IS NULL, s.carrier_name, f.carrier_name))"
_RECORD_FLAG = (
    "CASE WHEN f.seq_num IS NULL THEN 'F' WHEN s.seq_num IS NULL THEN 'N' ELSE 'M' END"
)
_FIELD_FLAGS = ",\n".join(
    f"CASE WHEN f.seq_num IS NULL THEN 'I' WHEN s.seq_num IS NOT NULL AND {predicate} THEN 'M' ELSE 'N' END"
    f" AS {name}_match_flag"
    for name, predicate in FIELD_AGREEMENTS.items()
)
_BOTH_VALUES = ",\n".join(
    f"s.{field.snapshot_column} AS snap_{field.name}, f.{field.feed_column} AS feed_{field.name}"
    for field in REPORT_FIELDS
)

OUTBOUND_REPORT_BATCH = f"""
SELECT f.seq_num AS feed_seq_num, s.seq_num AS snap_rec_seq_num, '202605' AS recon_month,
       f.recon_month AS original_feed_month, {_CARRIER} AS carrier_name, s.appln_id, s.logical_id, s.person_mbrsh_id,
       'P' AS processing_status, {_RECORD_FLAG} AS subscr_id_match_flag, {_RECORD_FLAG} AS mbr_id_match_flag,
       {_FIELD_FLAGS}
FROM {REPORTED_PAIRS}
"""

OUTBOUND_REPORT_EXTRACT = f"""
SELECT * REPLACE (snap_phone::TEXT AS snap_phone,
                  if(snap_rec_seq_num IS NULL, NULL, coalesce(snap_cov_end_dt, DATE '9999-12-31')) AS snap_cov_end_dt)
FROM (SELECT f.seq_num AS feed_seq_num, s.seq_num AS snap_rec_seq_num, {_CARRIER} AS carrier_name,
             {_RECORD_FLAG} AS record_flag, {_BOTH_VALUES}
      FROM {REPORTED_PAIRS})
"""

OUTBOUND_REPORT_SUMMARY = f"""
SELECT '202605' AS recon_month, carrier_name, count(*) AS report_rows,
       count(*) FILTER (record_flag = 'M' AND agrees) AS agreeing,
       count(*) FILTER (record_flag = 'M' AND NOT agrees) AS discrepant,
       count(*) FILTER (record_flag = 'N') AS carrier_only, count(*) FILTER (record_flag = 'F') AS snapshot_only,
       {percentage_sql("agreeing")} AS agreeing_pct
FROM (SELECT {_CARRIER} AS carrier_name, {_RECORD_FLAG} AS record_flag,
             {" AND ".join(FIELD_AGREEMENTS.values())} AS agrees
      FROM {REPORTED_PAIRS})
GROUP BY carrier_name
"""

REPORT_FOLLOW_UP = f"""
WITH added AS (
    SELECT r.*, s.plan_cd AS snap_plan_cd, s.cov_str_dt AS snap_cov_start_dt,
           (SELECT coalesce(max(seq_num), 0) FROM recon_report)
           + row_number() OVER (ORDER BY feed_seq_num, snap_rec_seq_num) AS seq_num
    FROM ({OUTBOUND_REPORT_BATCH}) r LEFT JOIN recon_snapshot s ON s.seq_num = r.snap_rec_seq_num
), last_row AS (
    SELECT *, upper(trim(carrier_name, ' ')) AS carrier,
           to_json((carrier, person_mbrsh_id, snap_plan_cd, snap_cov_start_dt)) AS coverage
    FROM (FROM recon_report UNION ALL BY NAME FROM added)
    WHERE person_mbrsh_id IS NOT NULL AND carrier <> ''
      AND (recon_month = '202605' OR recon_month = '202604' AND processing_status = 'S')
    QUALIFY row_number() OVER (PARTITION BY coverage, recon_month ORDER BY seq_num DESC) = 1
), flagged AS (
    SELECT carrier, coverage, recon_month, subscr_id_match_flag AS record, unnest({list(FIELD_AGREEMENTS)}) AS field,
           unnest([{", ".join(f"{name}_match_flag" for name in FIELD_AGREEMENTS)}]) AS flag
    FROM last_row
)
SELECT e.carrier AS carrier_name, e.field, count(*) AS notified, count(*) FILTER (l.field IS NULL) AS gone,
       count(l.field) FILTER (l.record IS DISTINCT FROM 'M') AS one_sided,
       count(*) FILTER (l.record = 'M' AND l.flag = 'M') AS mended, notified - gone - one_sided - mended AS still_wrong
FROM flagged e LEFT JOIN flagged l ON l.recon_month = '202605' AND l.coverage = e.coverage AND l.field = e.field
WHERE e.recon_month = '202604' AND e.record = 'M' AND e.flag = 'N'
GROUP BY 1, 2
"""

STATUS_CLOSE_OUT = f"""
SELECT 'carrier_feed' AS table_name, seq_num, processing_status AS old_status, 'S' AS new_status
FROM carrier_feed WHERE processing_status IN ('P', 'MI')
UNION
SELECT 'recon_snapshot', seq_num, processing_status, 'I'
FROM (SELECT s.* FROM {REPORTED_PAIRS}) WHERE seq_num IS NOT NULL AND processing_status IS DISTINCT FROM 'I'
"""

PLAN_ENROLLMENT_COUNTS = """
SELECT recon_month, upper(carrier) AS carrier_name, nullif(upper(trim(plan, ' ')), '') AS plan_cd,
       count(*) FILTER (NOT sent) AS snapshot_count, count(*) FILTER (sent) AS feed_count,
       (SELECT arg_max_null(file_process_dt, seq_num) FROM carrier_feed
        WHERE recon_month = '202605' AND processing_status = 'S') AS file_process_dt,
       'P' AS processing_status
FROM (SELECT recon_month, carrier_name AS carrier, plan_cd AS plan, true AS sent FROM carrier_feed
      UNION ALL
      SELECT recon_month, carrier_name, plan_cd, false FROM recon_snapshot WHERE processing_status IS DISTINCT FROM 'O')
WHERE recon_month = '202605'
GROUP BY 1, 2, 3
"""
