"""DuckDB reference SQL for the ingestion queries."""

from rollcall.model import CARRIER_FIELDS
from rollcall.queries.matching_sql import (
    FEED_MANDATORY_VALIDATION,
    TIERED_MATCH_CANDIDATES,
)

FEED_SEQUENCE_NUMBERING = """
SELECT source_file_name, line_no,
       (SELECT coalesce(max(seq_num), 0) FROM carrier_feed)
       + row_number() OVER (ORDER BY file_process_dt, source_file_name, line_no) AS seq_num
FROM (SELECT DISTINCT * FROM carrier_file_line) WHERE line_no <> 1 AND line_text <> ''
"""

CLASSIFIED_LINES = """
SELECT *, min(file_process_dt) OVER (PARTITION BY source_file_name) AS received,
       CASE WHEN line_no = 1 OR line_text = '' THEN 'SKIPPED'
            WHEN len(piece) <> 28 THEN 'FIELD_COUNT'
            WHEN list_bool_or([d <> '' AND (length(d) <> 10 OR try_cast(d AS DATE)::TEXT IS DISTINCT FROM d)
                               FOR d IN [piece[9], piece[25], piece[26], piece[27]]]) THEN 'BAD_DATE'
            WHEN greatest(length(piece[11]), length(piece[12])) > 9 THEN 'TOO_WIDE' END AS reject_reason
FROM (SELECT DISTINCT *, string_split(line_text, '|') AS piece FROM carrier_file_line)
"""

_PARSED_FEED_COLUMNS = ",\n".join(
    f"try_cast(if(reject_reason IS NULL, nullif(piece[{position}], ''), NULL) AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(CARRIER_FIELDS.items(), start=1)
)

CARRIER_FILE_INGEST = f"""
SELECT source_file_name, line_no, carrier_name, recon_month, file_process_dt, reject_reason,
       if(reject_reason IS NULL, (SELECT coalesce(max(seq_num), 0) FROM carrier_feed)
          + row_number() OVER (ORDER BY received, source_file_name, line_no), NULL) AS seq_num,
       if(reject_reason IS NULL, 'P', NULL) AS processing_status, {_PARSED_FEED_COLUMNS}
FROM ({CLASSIFIED_LINES}) WHERE reject_reason IS DISTINCT FROM 'SKIPPED'
"""

CARRIER_FILE_STREAM = f"""
SELECT source_file_name, count(*) AS line_count, count(*) FILTER (reject_reason = 'SKIPPED') AS skipped,
       count(*) FILTER (reject_reason IS NULL) AS loaded,
       count(*) FILTER (reject_reason = 'FIELD_COUNT') AS bad_field_count,
       count(*) FILTER (reject_reason = 'BAD_DATE') AS bad_date,
       count(*) FILTER (reject_reason = 'TOO_WIDE') AS too_wide
FROM ({CLASSIFIED_LINES})
GROUP BY source_file_name
"""

FEED_TRIAGE_STREAM = f"""
SELECT seq_num, if(processing_status = 'R', 'REJECTED', coalesce(tier, 'NONE')) AS outcome,
       count(snap_seq_num) AS candidates
FROM ({FEED_MANDATORY_VALIDATION}) LEFT JOIN ({TIERED_MATCH_CANDIDATES}) ON feed_seq_num = seq_num
GROUP BY ALL
"""
