"""DuckDB reference SQL for the matching queries, except those that match records sequentially."""

from rollcall.queries.history_sql import ACTIVE_YES_IDS


def folded_sql(text: str) -> str:
    """Build an expression that trims spaces from ``text`` and lowercases it, treating null as an empty string."""
    return f"lower(trim(coalesce({text}::TEXT, ''), ' '))"


IS_PENDING = "recon_month = '202605' AND processing_status = 'P'"
IS_OPEN = "processing_status = 'P' AND coalesce(matched_sw, 'N') = 'N' AND coalesce(mul_match_sw, 'N') = 'N'"

FEED_MANDATORY_VALIDATION = f"""
SELECT seq_num, if(missing = '', 'P', 'R') AS processing_status,
       if(missing = '', comments, 'Missing mandatory fields') AS comments, nullif(missing, '') AS missing_fields
FROM (SELECT seq_num, comments,
             concat_ws(',', if({folded_sql("first_na")} = '', 'first_na', NULL),
                       if({folded_sql("subscr_ssn_num")} = '', 'subscr_ssn_num', NULL),
                       if(birth_dt IS NULL, 'birth_dt', NULL),
                       if(cov_start_dt IS NULL, 'cov_start_dt', NULL)) AS missing
      FROM carrier_feed WHERE {IS_PENDING})
"""

FEED_DRIVING_KEYS = """
SELECT seq_num, coalesce(nullif(trim(mbr_ssn_num, ' '), ''), '~') AS ssn_key, birth_dt,
       count(*) OVER (PARTITION BY ssn_key, birth_dt) AS group_size,
       row_number() OVER (PARTITION BY ssn_key, birth_dt ORDER BY seq_num) AS place_no
FROM carrier_feed
WHERE processing_status = 'P' AND birth_dt IS NOT NULL
  AND recon_month = (SELECT max(recon_month) FROM carrier_feed WHERE processing_status = 'P')
"""

RECORDS_POOL_AND_CANDIDATES = f"""
record AS (
    SELECT *, lower(carrier_name) AS carrier, annuitant_num AS claim_num, cov_start_dt AS cov_str_dt
    FROM carrier_feed
    WHERE seq_num IN (SELECT seq_num FROM ({FEED_MANDATORY_VALIDATION}) WHERE missing_fields IS NULL)
), pool AS (
    SELECT *, lower(carrier_name) AS carrier FROM recon_snapshot WHERE recon_month = '202605' AND {IS_OPEN}
), hit AS (
    SELECT f.seq_num AS feed_seq_num, s.seq_num AS snap_seq_num, 1 AS tier_no
    FROM record f JOIN pool s USING (carrier, mbr_ssn_num) WHERE trim(mbr_ssn_num, ' ') <> ''
    UNION ALL
    SELECT f.seq_num, s.seq_num, 2 FROM record f JOIN pool s USING (carrier, claim_num) WHERE trim(claim_num, ' ') <> ''
    UNION ALL
    SELECT f.seq_num, s.seq_num, 3 FROM record f JOIN pool s USING (carrier, birth_dt)
    WHERE lower(f.first_na) = lower(s.first_na) AND lower(f.last_na) = lower(s.last_na) AND trim(f.last_na, ' ') <> ''
), candidate AS (
    SELECT feed_seq_num, snap_seq_num, ['SSN', 'CLAIM', 'NAME_DOB'][tier_no] AS tier
    FROM hit QUALIFY tier_no = min(tier_no) OVER (PARTITION BY feed_seq_num)
)
"""

TIERED_MATCH_CANDIDATES = f"WITH {RECORDS_POOL_AND_CANDIDATES} SELECT * FROM candidate"


def _columns_match_sql(*columns: str) -> str:
    return " AND ".join(
        f"{folded_sql(f'f.{name}')} = {folded_sql(f'o.{name}')}" for name in columns
    )


# One boolean per stage, indicating whether row o matches feed record f.
STAGE_AGREEMENTS = f"""[
    {_columns_match_sql("mbr_ssn_num")}, {_columns_match_sql("claim_num")}, {_columns_match_sql("first_na", "last_na", "birth_dt")},
    {_columns_match_sql("plan_cd")}, {_columns_match_sql("cov_str_dt")}, {_columns_match_sql("cov_end_dt")}
]"""

COMPARED_CANDIDATES = f"""
SELECT feed_seq_num, snap_seq_num, {STAGE_AGREEMENTS} AS agrees
FROM candidate JOIN record f ON f.seq_num = feed_seq_num JOIN pool o ON o.seq_num = snap_seq_num
"""

LENIENT_NARROWING = f"""
WITH {RECORDS_POOL_AND_CANDIDATES}
SELECT seq_num AS feed_seq_num, count(survives) AS candidates, count(*) FILTER (survives) AS survivors,
       CASE survivors WHEN 0 THEN 'NONE' WHEN 1 THEN 'EXACT' ELSE 'MULTI' END AS outcome,
       max(c.snap_seq_num) FILTER (survives) AS snap_seq_num
FROM record
LEFT JOIN (SELECT *, rank() OVER (PARTITION BY feed_seq_num ORDER BY agrees[2:] DESC) = 1 AS survives
           FROM ({COMPARED_CANDIDATES})) c ON c.feed_seq_num = seq_num
GROUP BY seq_num
"""

STRICT_NARROWING = f"""
WITH {RECORDS_POOL_AND_CANDIDATES}, other AS (
    {COMPARED_CANDIDATES}
    UNION ALL
    SELECT f.seq_num, NULL, {STAGE_AGREEMENTS}
    FROM record f JOIN record o ON f.carrier IS NOT DISTINCT FROM o.carrier AND f.birth_dt = o.birth_dt
     AND coalesce(trim(f.mbr_ssn_num, ' '), '') = coalesce(trim(o.mbr_ssn_num, ' '), '')
), step AS (
    SELECT seq_num AS feed_seq_num,
           CASE WHEN trim(mbr_ssn_num, ' ') <> '' THEN 1 WHEN trim(claim_num, ' ') <> '' THEN 2 ELSE 3 END AS first_no,
           unnest(range(first_no, 7)) AS stage_no
    FROM record
), remaining AS (
    SELECT feed_seq_num, stage_no, count(snap_seq_num) AS survivors, count(*) - count(snap_seq_num) AS peers,
           max(snap_seq_num) AS snap_seq_num
    FROM step JOIN other USING (feed_seq_num) WHERE list_bool_and(agrees[first_no:stage_no]) GROUP BY ALL
)
SELECT DISTINCT ON (feed_seq_num)
       feed_seq_num, CASE survivors WHEN 0 THEN 'NONE' WHEN 1 THEN 'EXACT' ELSE 'MULTI' END AS outcome,
       ['SSN', 'CLAIM', 'DOB', 'PLAN', 'START', 'END'][stage_no] AS stage, survivors, snap_seq_num
FROM remaining WHERE survivors = 0 OR survivors = 1 AND peers = 1 OR stage_no = 6
ORDER BY stage_no
"""

LOGICAL_ID_CANDIDATES = f"""
SELECT f.seq_num AS feed_seq_num, s.seq_num AS snap_seq_num,
       row_number() OVER (PARTITION BY f.seq_num ORDER BY s.seq_num) AS place_no
FROM (FROM carrier_feed WHERE {IS_PENDING}) f
JOIN (FROM recon_snapshot WHERE {IS_OPEN}) s USING (recon_month, logical_id)
WHERE lower(f.carrier_name) = lower(s.carrier_name) AND trim(logical_id, ' ') <> ''
"""

PLAN_START_CANDIDATES = f"""
SELECT f.seq_num AS feed_seq_num, count(s.seq_num) AS candidates, count(*) FILTER (is_open) AS open_candidates,
       min(s.seq_num) AS first_snap_seq_num, max(s.seq_num) AS last_snap_seq_num
FROM (FROM carrier_feed WHERE {IS_PENDING}) f
LEFT JOIN (SELECT *, {IS_OPEN} AS is_open FROM recon_snapshot
           WHERE {IS_PENDING} AND 'N' IN (coalesce(matched_sw, 'N'), coalesce(mul_match_sw, 'N'))) s
       ON s.plan_cd = f.plan_cd AND s.cov_str_dt = f.cov_start_dt
GROUP BY f.seq_num
"""

MATCH_CONTENTION_GROUPS = f"""
WITH RECURSIVE {RECORDS_POOL_AND_CANDIDATES}, rival AS (
    SELECT DISTINCT a.feed_seq_num AS reached, b.feed_seq_num AS onward FROM hit a JOIN hit b USING (snap_seq_num)
), reach AS (
    SELECT seq_num, seq_num AS reached FROM record
    UNION
    SELECT seq_num, onward FROM reach JOIN rival USING (reached)
)
SELECT seq_num AS feed_seq_num, min(reached) AS group_id, count(DISTINCT reached) AS feed_rows,
       count(DISTINCT snap_seq_num) AS snapshot_rows
FROM reach LEFT JOIN hit ON hit.feed_seq_num = reached
GROUP BY seq_num
"""

# DuckDB measures edit distance in bytes, so each pair's code points are first mapped to single-byte characters.
NEAR_MATCH_SUGGESTIONS = f"""
WITH {RECORDS_POOL_AND_CANDIDATES}, pair AS (
    SELECT f.seq_num AS feed_seq_num, s.seq_num AS snap_seq_num, abs(f.birth_dt - s.birth_dt)::INT AS birth_gap_days,
           regexp_extract_all({folded_sql("f.first_na")} || ' ' || {folded_sql("f.last_na")}, '(?s).') AS a,
           regexp_extract_all({folded_sql("s.first_na")} || ' ' || {folded_sql("s.last_na")}, '(?s).') AS b
    FROM record f JOIN pool s USING (carrier, subscr_ssn_num)
    WHERE f.seq_num NOT IN (SELECT feed_seq_num FROM hit) AND birth_gap_days <= 366
)
SELECT DISTINCT ON (feed_seq_num) *
FROM (SELECT feed_seq_num, snap_seq_num,
             levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
                         array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''))::INT AS name_distance,
             birth_gap_days
      FROM (SELECT *, list_distinct(a || b) AS alphabet FROM pair))
WHERE name_distance <= 3
ORDER BY name_distance, birth_gap_days, snap_seq_num DESC
"""

EXACT_MATCHES = """
SELECT f.seq_num AS feed_seq_num, f.subscr_id, f.mbr_id, s.person_mbrsh_id, s.plan_cd AS enrt_cd
FROM carrier_feed f JOIN recon_snapshot s ON s.seq_num = f.snap_rec_seq_num
WHERE f.processing_status = 'MI' AND f.mul_match_sw IS DISTINCT FROM 'Y'
"""

SUBSCRIBER_ID_WRITE_BACK = f"""
SELECT DISTINCT ON (plan_enrt_id) plan_enrt_id,
       if(feed_seq_num IS NULL, e.issuer_assigned_subscriber_id, subscr_id) AS issuer_assigned_subscriber_id,
       feed_seq_num
FROM plan_enrt e
LEFT JOIN (FROM ({EXACT_MATCHES}) JOIN person_mbrsh USING (person_mbrsh_id) JOIN coverage_span USING (person_mbrsh_id)
           WHERE is_primary_application_code IN {ACTIVE_YES_IDS}) USING (plan_enrt_id)
ORDER BY feed_seq_num DESC
"""

MEMBER_ID_WRITE_BACK = f"""
SELECT DISTINCT ON (span_id) span_id,
       if(feed_seq_num IS NULL, s.issuer_assigned_member_id, mbr_id) AS issuer_assigned_member_id, feed_seq_num
FROM coverage_span s
LEFT JOIN plan_enrt USING (plan_enrt_id)
LEFT JOIN ({EXACT_MATCHES}) USING (person_mbrsh_id, enrt_cd)
ORDER BY feed_seq_num DESC
"""
