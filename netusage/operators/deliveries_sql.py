"""Reference SQL (DuckDB) for the delivery checks."""

GATE_DECISIONS_SQL = """SELECT s.delivery_id, count(f.path) AS file_count,
       CASE WHEN count(f.path) = 0 THEN 'skip' WHEN count(f.path) = 2 THEN 'process' ELSE 'quarantine' END AS decision
FROM delivery_slots s LEFT JOIN landing_files f USING (delivery_id)
GROUP BY s.delivery_id"""

FILE_PAIRS_SQL = """SELECT s.delivery_id,
       arg_max(f.path, CASE WHEN contains(f.file_name, 'UL') THEN f.file_name END) AS ul_path,
       arg_max(f.path, CASE WHEN NOT contains(f.file_name, 'UL') AND contains(f.file_name, 'DL') THEN f.file_name END) AS dl_path
FROM delivery_slots s LEFT JOIN landing_files f USING (delivery_id)
GROUP BY s.delivery_id"""

RULE_CONFLICTS_SQL = """SELECT path, delivery_id, file_name, routing, pairing FROM (
    SELECT path, delivery_id, file_name,
           CASE WHEN string_split(file_name, '_')[3] = 'UL' THEN 'UL' ELSE 'DL' END AS routing,
           CASE WHEN contains(file_name, 'UL') THEN 'UL' WHEN contains(file_name, 'DL') THEN 'DL' ELSE 'NONE' END AS pairing
    FROM landing_files WHERE suffix(file_name, '.csv'))
WHERE routing <> pairing"""

LATE_FILES_SQL = """SELECT f.path, f.delivery_id, f.file_name, s.due_at, f.modified_at,
       CAST(floor((epoch_us(f.modified_at) - epoch_us(s.due_at)) / 1000000) AS BIGINT) AS late_seconds
FROM landing_files f JOIN delivery_slots s USING (delivery_id)
WHERE f.modified_at > s.due_at"""

MISSED_DELIVERIES_SQL = """SELECT s.delivery_id, s.feed_id, s.due_at,
       count(f.path) FILTER (WHERE f.modified_at > s.due_at) AS files_later,
       min(f.modified_at) FILTER (WHERE f.modified_at > s.due_at) AS first_landed_at
FROM delivery_slots s LEFT JOIN landing_files f USING (delivery_id)
GROUP BY s.delivery_id, s.feed_id, s.due_at
HAVING count(f.path) FILTER (WHERE f.modified_at <= s.due_at) = 0"""

FEED_DELIVERY_SUMMARY_SQL = """WITH per_slot AS (
    SELECT s.delivery_id, s.feed_id, count(f.path) AS files,
           count(f.path) FILTER (WHERE f.modified_at > s.due_at) AS late
    FROM delivery_slots s LEFT JOIN landing_files f USING (delivery_id)
    GROUP BY s.delivery_id, s.feed_id)
SELECT feed_id, count(*) AS slots, count(*) FILTER (WHERE files = 0) AS empty_slots,
       count(*) FILTER (WHERE late > 0) AS late_slots, count(*) FILTER (WHERE files = 2) AS process_slots,
       count(*) FILTER (WHERE files NOT IN (0, 2)) AS quarantine_slots, CAST(sum(files) AS BIGINT) AS files
FROM per_slot GROUP BY feed_id"""
