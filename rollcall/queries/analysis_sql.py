"""DuckDB reference SQL for the analysis queries, excluding the fitted models."""

from rollcall.plans.comparison import COMPARED_FIELDS
from rollcall.queries.matching_sql import folded_sql
from rollcall.queries.month_sql import LATEST_MEMBER_IDENTITY, percentage_sql

# Equality predicate for each compared field, where s is the snapshot row and f is the feed row.
FIELD_AGREEMENTS = {
    **{
        field.name: f"{folded_sql(f's.{field.snapshot_column}')} = {folded_sql(f'f.{field.feed_column}')}"
        for field in COMPARED_FIELDS
    },
    "cov_end_dt": "coalesce(s.cov_end_dt, DATE '9999-12-31') = coalesce(f.cov_end_dt, DATE '9999-12-31')",
}

_FIELD_VALUES = ",\n".join(
    f"struct_pack(field := '{field.name}', agrees := {FIELD_AGREEMENTS[field.name]},"
    f" snap_value := s.{field.snapshot_column}::TEXT, feed_value := f.{field.feed_column}::TEXT)"
    for field in COMPARED_FIELDS
)

FIELD_COMPARISONS = f"""
SELECT f.seq_num AS feed_seq_num, s.seq_num AS snap_seq_num, s.person_mbrsh_id, f.recon_month,
       upper(f.carrier_name) AS carrier_name, unnest([{_FIELD_VALUES}], recursive := true)
FROM carrier_feed f JOIN recon_snapshot s ON s.seq_num = f.snap_rec_seq_num
WHERE f.processing_status IN ('MI', 'S')
"""

FIELD_DISCREPANCIES = f"""
SELECT feed_seq_num, field, snap_seq_num, snap_value, feed_value FROM ({FIELD_COMPARISONS}) WHERE NOT agrees
"""

FIELD_DISCREPANCY_RATES = f"""
SELECT recon_month, carrier_name, field, count(*) AS pairs, count(*) FILTER (NOT agrees) AS mismatches,
       {percentage_sql("mismatches")} AS mismatch_pct
FROM ({FIELD_COMPARISONS})
GROUP BY recon_month, carrier_name, field
"""

PERSISTENT_DISCREPANCIES = f"""
SELECT person_mbrsh_id, carrier_name, field, count(DISTINCT recon_month) AS months, min(recon_month) AS first_month
FROM ({FIELD_COMPARISONS})
WHERE NOT agrees AND person_mbrsh_id IS NOT NULL AND carrier_name IS NOT NULL AND recon_month <= '202605'
GROUP BY person_mbrsh_id, carrier_name, field
HAVING bool_or(recon_month = '202605') AND first_month < '202605'
"""

CARRIER_SCORECARD = f"""
SELECT recon_month, carrier_name, count(*) AS feed_rows, count(*) FILTER (fate = 'R') AS rejected,
       count(*) FILTER (fate = 'F') AS failed, count(*) FILTER (fate = 'NM') AS out_of_month,
       count(*) FILTER (fate = 'linked') AS matched, count(*) FILTER (fate = 'P') AS pending,
       count(*) FILTER (fate IS NULL) AS carrier_only,
       count(*) FILTER (fate = 'linked' AND mul_match_sw = 'Y') AS multi_matched,
       {percentage_sql("count(*) FILTER (fate = 'linked')")} AS matched_pct
FROM (SELECT f.recon_month, upper(f.carrier_name) AS carrier_name, f.mul_match_sw,
             CASE WHEN f.processing_status IN ('R', 'F', 'NM') THEN f.processing_status
                  WHEN s.seq_num IS NOT NULL THEN 'linked' WHEN f.processing_status = 'P' THEN 'P' END AS fate
      FROM carrier_feed f LEFT JOIN recon_snapshot s ON s.seq_num = f.snap_rec_seq_num)
GROUP BY recon_month, carrier_name
"""

_TRACKED = "carrier_name cov_end_dt first_na last_na birth_dt mbr_ssn_num claim_num adr_str_1 city_na zip_code".split()
_CHANGED = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in _TRACKED
)

SNAPSHOT_MONTH_DELTA = f"""
WITH kept AS (
    SELECT DISTINCT ON (recon_month, person_mbrsh_id, plan_cd, cov_str_dt) * FROM recon_snapshot
    WHERE person_mbrsh_id IS NOT NULL AND processing_status IS DISTINCT FROM 'O' ORDER BY seq_num DESC
)
SELECT coalesce(o.person_mbrsh_id, n.person_mbrsh_id) AS person_mbrsh_id, coalesce(o.plan_cd, n.plan_cd) AS plan_cd,
       coalesce(o.cov_str_dt, n.cov_str_dt) AS cov_str_dt,
       CASE WHEN o.seq_num IS NULL THEN 'ADDED' WHEN n.seq_num IS NULL THEN 'DROPPED' ELSE 'CHANGED' END AS change_type,
       if(change_type = 'CHANGED', concat_ws(',', {_CHANGED}), NULL) AS changed_columns,
       o.seq_num AS old_seq_num, n.seq_num AS new_seq_num
FROM (FROM kept WHERE recon_month = '202604') o
FULL JOIN (FROM kept WHERE recon_month = '202605') n ON o.person_mbrsh_id = n.person_mbrsh_id
      AND o.plan_cd IS NOT DISTINCT FROM n.plan_cd AND o.cov_str_dt IS NOT DISTINCT FROM n.cov_str_dt
WHERE changed_columns IS DISTINCT FROM ''
"""

COVERED_IN_MONTH = """
SELECT * REPLACE (upper(carrier_name) AS carrier_name)
FROM (SELECT true AS sent, seq_num, recon_month, carrier_name, logical_id, first_na, birth_dt, mbr_ssn_num,
             cov_start_dt, cov_end_dt
      FROM carrier_feed WHERE processing_status IS DISTINCT FROM 'R'
      UNION ALL
      SELECT false, seq_num, recon_month, carrier_name, logical_id, first_na, birth_dt, mbr_ssn_num,
             cov_str_dt, cov_end_dt
      FROM recon_snapshot WHERE processing_status IS DISTINCT FROM 'O')
WHERE recon_month = '202605' AND cov_start_dt <= '2026-05-31' AND (cov_end_dt >= '2026-05-01') IS NOT FALSE
  AND carrier_name IS NOT NULL AND birth_dt IS NOT NULL
"""

HOUSEHOLD_ROSTER_MISMATCH = f"""
SELECT logical_id, carrier_name, count(*) FILTER (some_sent AND NOT all_sent) AS on_both,
       count(*) FILTER (NOT some_sent) AS snapshot_only, count(*) FILTER (all_sent) AS feed_only
FROM (SELECT logical_id, carrier_name, bool_or(sent) AS some_sent, bool_and(sent) AS all_sent
      FROM ({COVERED_IN_MONTH}) WHERE trim(logical_id, ' ') <> '' AND trim(first_na, ' ') <> ''
      GROUP BY logical_id, carrier_name, {folded_sql("first_na")}, birth_dt)
GROUP BY logical_id, carrier_name
HAVING snapshot_only + feed_only > 0
"""

UNMATCHED_SNAPSHOT_AGING = """
SELECT person_mbrsh_id, plan_cd, cov_str_dt, count(*) FILTER (links = 0) AS unconfirmed_months,
       max(recon_month) FILTER (links > 0) AS last_confirmed_month
FROM (SELECT s.person_mbrsh_id, s.plan_cd, s.cov_str_dt, s.recon_month, count(f.seq_num) AS links
      FROM recon_snapshot s LEFT JOIN carrier_feed f ON f.snap_rec_seq_num = s.seq_num
      WHERE s.processing_status IN ('P', 'I') AND s.person_mbrsh_id IS NOT NULL AND s.recon_month <= '202605'
      GROUP BY ALL)
GROUP BY person_mbrsh_id, plan_cd, cov_str_dt
HAVING bool_or(recon_month = '202605' AND links = 0)
"""

CROSS_CARRIER_MEMBERS = f"""
WITH covered AS (FROM ({COVERED_IN_MONTH}) WHERE trim(mbr_ssn_num, ' ') <> '')
SELECT f.seq_num AS feed_seq_num, f.carrier_name AS feed_carrier, max(s.seq_num) AS snap_seq_num,
       arg_max(s.carrier_name, s.seq_num) AS snapshot_carrier
FROM covered f JOIN covered s USING (mbr_ssn_num, birth_dt)
WHERE f.sent AND NOT s.sent
GROUP BY f.seq_num, f.carrier_name
HAVING bool_and(s.carrier_name <> f.carrier_name)
"""

DUPLICATE_PERSON_CLUSTERS = f"""
WITH RECURSIVE person AS (
    SELECT person_mbrsh_id AS id, person_id, birth_dt, nullif({folded_sql("first_na")}, '') AS given,
           nullif({folded_sql("last_na")}, '') AS surname, nullif({folded_sql("mbr_ssn_num")}, '') AS ssn
    FROM person_mbrsh LEFT JOIN ({LATEST_MEMBER_IDENTITY}) USING (person_mbrsh_id)
), edge AS (
    SELECT a.id AS reached, b.id AS onward FROM person a JOIN person b USING (person_id)
    UNION SELECT a.id, b.id FROM person a JOIN person b USING (birth_dt, given, ssn)
    UNION SELECT a.id, b.id FROM person a JOIN person b USING (birth_dt, given, surname)
), reach AS (
    SELECT id, id AS reached FROM person
    UNION
    SELECT id, onward FROM reach JOIN edge USING (reached)
)
SELECT reach.id AS person_mbrsh_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       count(DISTINCT person_id) AS person_ids
FROM reach JOIN person ON person.id = reached
GROUP BY reach.id
"""
