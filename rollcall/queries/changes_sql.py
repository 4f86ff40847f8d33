"""DuckDB reference SQL for the change log queries."""

from rollcall.queries.month_sql import percentage_sql


def _json_integer_sql(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '$.{path}' AS BIGINT), NULL)"


def _epoch_days_to_date_sql(days: str) -> str:
    return f"(DATE '1970-01-01' + try_cast({days} AS INT))"


CLASSIFIED_MESSAGES = f"""
SELECT *, CASE WHEN msg_value IS NULL THEN 'TOMBSTONE'
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED'
               WHEN ((doc ->> '$.source.schema') = 'public'
                     AND table_name IN ('person', 'application', 'plan_enrollment')) IS NOT TRUE THEN 'EXCLUDED'
               WHEN lsn IS NOT NULL AND (op = 't' OR op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL) THEN 'ACCEPTED'
               ELSE 'INVALID' END AS disposition
FROM (SELECT *, doc ->> '$.source.table' AS table_name, doc ->> '$.op' AS op, {_json_integer_sql("source.lsn")} AS lsn,
             CASE op WHEN 't' THEN NULL WHEN 'd' THEN {_json_integer_sql("before.id")} ELSE {_json_integer_sql("after.id")} END AS id,
             {_json_integer_sql("ts_ms")} AS ts_ms, doc -> '$.before' AS old_row, doc -> '$.after' AS new_row
      FROM (SELECT *, try_cast(msg_value AS JSON) AS doc FROM change_log))
"""

DELIVERIES = f"SELECT * FROM ({CLASSIFIED_MESSAGES}) WHERE disposition = 'ACCEPTED'"
CHANGES = (
    f"SELECT DISTINCT ON (table_name, id, lsn) * FROM ({DELIVERIES}) ORDER BY msg_seq"
)

CHANGE_DECODE_STREAM = f"""
SELECT msg_seq, disposition, table_name, op, lsn, id, epoch_ms(ts_ms) AS committed_at FROM ({DELIVERIES})
UNION ALL BY NAME
SELECT msg_seq, disposition FROM ({CLASSIFIED_MESSAGES}) WHERE disposition <> 'ACCEPTED'
"""

CHANGE_PUBLICATION_STREAM = f"""
SELECT id, lsn, op, old_row ->> 'last_name' AS before_last_name, old_row ->> 'email' AS before_email,
       new_row ->> 'last_name' AS after_last_name, new_row ->> 'email' AS after_email
FROM ({CHANGES}) WHERE table_name = 'person' AND op IN ('c', 'u', 'd')
"""

CHANGE_REPLICA_STREAM = f"""
WITH change AS ({CHANGES}), live AS (
    FROM (SELECT DISTINCT ON (table_name, id) * FROM change ORDER BY lsn DESC) c
    WHERE op NOT IN ('d', 't')
      AND NOT EXISTS (FROM change t WHERE t.op = 't' AND t.table_name = c.table_name AND t.lsn > c.lsn)
)
SELECT table_name, id, lsn, new_row ->> 'first_name' AS first_name, new_row ->> 'last_name' AS last_name,
       {_epoch_days_to_date_sql("new_row ->> 'birth_date'")} AS birth_date, new_row ->> 'ssn' AS ssn, new_row ->> 'email' AS email
FROM live WHERE table_name = 'person'
UNION ALL BY NAME
SELECT table_name, id, lsn, new_row ->> 'logical_id' AS logical_id, new_row ->> 'status' AS status,
       try_cast(new_row ->> 'revision' AS BIGINT) AS revision
FROM live WHERE table_name = 'application'
UNION ALL BY NAME
SELECT table_name, id, lsn, new_row ->> 'status' AS status, try_cast(new_row ->> 'appln_id' AS BIGINT) AS appln_id,
       try_cast(new_row ->> 'person_id' AS BIGINT) AS person_id, new_row ->> 'plan_cd' AS plan_cd,
       {_epoch_days_to_date_sql("new_row ->> 'cov_start_dt'")} AS cov_start_dt, {_epoch_days_to_date_sql("new_row ->> 'cov_end_dt'")} AS cov_end_dt
FROM live WHERE table_name = 'plan_enrollment'
"""

CHANGE_ENROLLMENT_VIEW_STREAM = f"""
WITH replica AS ({CHANGE_REPLICA_STREAM})
SELECT e.id AS plan_enrt_id, e.plan_cd, e.status AS enrollment_status, e.person_id, e.appln_id, p.first_name,
       p.last_name, p.birth_date, a.logical_id, a.status AS application_status
FROM replica e
LEFT JOIN replica p ON p.table_name = 'person' AND p.id = e.person_id
LEFT JOIN replica a ON a.table_name = 'application' AND a.id = e.appln_id
WHERE e.table_name = 'plan_enrollment'
"""

CHANGE_WEEKLY_MERGE = f"""
WITH week AS (
    SELECT table_name, date_trunc('week', arrived_at)::DATE AS week_start, count(*) AS deliveries
    FROM ({DELIVERIES}) GROUP BY ALL
), state AS (
    SELECT table_name, week_start, days, id, max(lsn) AS winning_lsn, arg_max(op, lsn) AS winning_op
    FROM (SELECT *, unnest([0, 7]) AS days FROM week) JOIN ({CHANGES}) USING (table_name)
    WHERE arrived_at < week_start + days GROUP BY ALL
), live AS (
    FROM state
    QUALIFY winning_op NOT IN ('d', 't') AND (winning_lsn < max(winning_lsn) FILTER (winning_op = 't')
                                              OVER (PARTITION BY table_name, week_start, days)) IS NOT TRUE
)
SELECT table_name, week_start, deliveries, count(new_lsn) FILTER (old_lsn IS NULL) AS inserted,
       count(*) FILTER (old_lsn <> new_lsn) AS updated, count(old_lsn) FILTER (new_lsn IS NULL) AS deleted,
       count(new_lsn) AS live_rows
FROM week
LEFT JOIN (SELECT table_name, week_start, id, max(winning_lsn) FILTER (days = 0) AS old_lsn,
                  max(winning_lsn) FILTER (days = 7) AS new_lsn
           FROM live GROUP BY ALL) USING (table_name, week_start)
GROUP BY ALL
"""

CHANGE_VERSION_HISTORY_STREAM = f"""
WITH change AS (FROM ({CHANGES}) WHERE table_name = 'plan_enrollment'), ending AS (
    SELECT id, lsn, op FROM change
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT id) FROM change)), lsn, op FROM change WHERE op = 't'
)
SELECT DISTINCT ON (v.id, v.lsn)
       v.id, v.lsn AS from_lsn, e.lsn AS to_lsn, e.op AS ended_by, new_row ->> 'plan_cd' AS plan_cd,
       {_epoch_days_to_date_sql("new_row ->> 'cov_start_dt'")} AS cov_start_dt, {_epoch_days_to_date_sql("new_row ->> 'cov_end_dt'")} AS cov_end_dt,
       new_row ->> 'status' AS status
FROM change v LEFT JOIN ending e ON e.id = v.id AND e.lsn > v.lsn
WHERE v.op IN ('r', 'c', 'u')
ORDER BY e.lsn, e.op = 't'
"""

CHANGE_HOURLY_ACTIVITY_STREAM = f"""
SELECT date_trunc('hour', epoch_ms(ts_ms)) AS hour_start, table_name, op, count(*) AS changes
FROM ({CHANGES}) WHERE ts_ms IS NOT NULL GROUP BY ALL
"""

_DECLARED_FIELDS = """
CASE table_name WHEN 'person' THEN ['id', 'first_name', 'last_name', 'birth_date', 'ssn', 'email']
                WHEN 'application' THEN ['id', 'logical_id', 'status', 'revision']
                ELSE ['id', 'appln_id', 'person_id', 'plan_cd', 'cov_start_dt', 'cov_end_dt', 'status'] END
"""

CHANGE_COLUMN_DIFFS = f"""
WITH updated AS (
    SELECT *, {_DECLARED_FIELDS} AS fields, coalesce(list_has_all(json_keys(old_row), fields), false) AS complete
    FROM ({CHANGES}) WHERE op = 'u'
)
SELECT table_name, id, lsn, column_name, if(is_date, {_epoch_days_to_date_sql("was")}::TEXT, was) AS old_value,
       if(is_date, {_epoch_days_to_date_sql("became")}::TEXT, became) AS new_value
FROM (SELECT *, old_row ->> column_name AS was, new_row ->> column_name AS became,
             column_name IN ('birth_date', 'cov_start_dt', 'cov_end_dt') AS is_date
      FROM (SELECT *, unnest(fields) AS column_name FROM updated WHERE complete))
WHERE was IS DISTINCT FROM became
UNION ALL BY NAME
SELECT table_name, id, lsn FROM updated WHERE NOT complete
"""

CHANGE_DELIVERY_AUDIT = f"""
SELECT table_name, deliveries, count(*) AS changes, deliveries - count(*) AS redeliveries,
       count(id) FILTER (lsn < highest) AS out_of_order, count(DISTINCT id) AS ids, max(lsn) AS max_lsn
FROM (SELECT *, max(lsn) OVER (PARTITION BY table_name, id ORDER BY msg_seq) AS highest FROM ({CHANGES}))
JOIN (SELECT table_name, count(*) AS deliveries FROM ({DELIVERIES}) GROUP BY ALL) USING (table_name)
GROUP BY table_name, deliveries
"""

SORTED_LAGS = f"""
SELECT table_name, list_sort(list(epoch_us(arrived_at) // 1000 - ts_ms)) AS lags
FROM ({DELIVERIES}) WHERE ts_ms IS NOT NULL GROUP BY table_name
"""

CHANGE_HOT_KEYS = """
SELECT topic, msg_key, count(*) AS messages
FROM change_log WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key
HAVING count(*) * 100 >= (SELECT count(msg_key) FROM change_log)
"""

CHANGE_CAPTURE_INVENTORY = f"""
SELECT doc ->> '$.source.schema' AS source_schema, table_name AS source_table, op,
       disposition <> 'EXCLUDED' AS captured, count(*) AS messages, min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM ({CLASSIFIED_MESSAGES}) WHERE disposition NOT IN ('TOMBSTONE', 'MALFORMED')
GROUP BY ALL
"""

CHANGE_PUBLISHED_COLUMNS = f"""
WITH new_image AS (
    SELECT table_name, lsn, json_keys(new_row) AS sent, {_DECLARED_FIELDS} AS declared_fields
    FROM ({DELIVERIES}) WHERE op IN ('r', 'c', 'u')
)
SELECT table_name, column_name, list_contains(declared_fields, column_name) AS declared,
       count(*) FILTER (list_contains(sent, column_name)) AS deliveries, {percentage_sql("deliveries")} AS sent_pct,
       min(lsn) FILTER (list_contains(sent, column_name)) AS first_lsn,
       max(lsn) FILTER (list_contains(sent, column_name)) AS last_lsn
FROM new_image
JOIN (SELECT DISTINCT table_name, unnest(sent || declared_fields) AS column_name FROM new_image) USING (table_name)
GROUP BY table_name, column_name, declared
"""

CHANGE_BEFORE_IMAGE_AUDIT = f"""
SELECT table_name, op, count(*) AS deliveries,
       count(*) FILTER (list_has_all(json_keys(old_row), {_DECLARED_FIELDS})) AS full_images,
       count(*) FILTER (json_type(old_row) = 'OBJECT') - full_images AS partial_images,
       deliveries - full_images - partial_images AS no_images
FROM ({DELIVERIES}) WHERE op IN ('u', 'd')
GROUP BY table_name, op
"""
