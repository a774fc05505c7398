"""Reference SQL (DuckDB) for the quality checks and the curated tables."""

from netusage.operators.lines_sql import CHECKED_LINES_CTE, RECORDS_CTE
from netusage.operators.reports_sql import usage_day_sql

SERVICE_SQL = "nullif(upper(regexp_replace(SERVICE_ID, '^\\s+|\\s+$', '', 'g')), '')"
VOLUME_SQL = " + ".join(f"MB_USAGE_{h:02d}" for h in range(24))

# Records with their normalized service and total volume.
SERVICE_RECORDS_CTE = f"""{RECORDS_CTE},
svc AS (SELECT *, {SERVICE_SQL} AS service, {VOLUME_SQL} AS volume FROM records)"""

REPEATED_LINES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT path, line, count(*) AS occurrences, min(line_no) AS first_line_no
FROM data_lines GROUP BY path, line HAVING count(*) >= 2"""

NONSTANDARD_DATES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT f[2] AS usage_date, count(*) AS lines, count(DISTINCT path) AS files
FROM data_lines
WHERE len(f) >= 2 AND NOT coalesce(regexp_full_match(f[2], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                                   AND try_strptime(f[2], '%d/%m/%Y') IS NOT NULL, false)
GROUP BY f[2]"""

_TOKENS = "string_split(file_name, '_')"
NAME_DATE_SQL = (
    f"CASE WHEN regexp_full_match({_TOKENS}[4], '[0-9]{{4}}') AND regexp_full_match({_TOKENS}[5], '[0-9]{{1,2}}') "
    f"AND regexp_full_match({_TOKENS}[6], '[0-9]{{1,2}}') "
    f"THEN try_strptime({_TOKENS}[4] || '-' || lpad({_TOKENS}[5], 2, '0') || '-' || lpad({_TOKENS}[6], 2, '0'), '%Y-%m-%d')::DATE END"
)

LATE_USAGE_RECORDS_SQL = f"""WITH {CHECKED_LINES_CTE},
dated AS (SELECT path, {NAME_DATE_SQL} AS name_date, {usage_day_sql('f[2]')} AS d FROM data_lines)
SELECT path, name_date, count(*) AS lines,
       count(*) FILTER (WHERE d < name_date) AS earlier, count(*) FILTER (WHERE d > name_date) AS later,
       count(*) FILTER (WHERE d IS NULL) AS unreadable
FROM dated WHERE name_date IS NOT NULL GROUP BY path, name_date"""

FIELD_COUNT_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT path, CAST(len(f) AS INTEGER) AS field_count, count(*) AS lines FROM data_lines GROUP BY ALL"""

FILE_PROFILE_SQL = f"""WITH {CHECKED_LINES_CTE},
per_file AS (SELECT path, count(*) AS data_lines, count(*) FILTER (WHERE NOT is_valid) AS invalid_lines,
                    count(DISTINCT CASE WHEN is_valid THEN f[2] END) AS usage_dates
             FROM checked_lines GROUP BY path),
all_lines AS (SELECT path, count(*) AS lines FROM usage_lines GROUP BY path)
SELECT lf.path, lf.delivery_id,
       CASE WHEN string_split(lf.file_name, '_')[3] = 'UL' THEN 'UL' ELSE 'DL' END AS direction, lf.length,
       CAST(coalesce(a.lines, 0) AS BIGINT) AS lines, CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(p.invalid_lines, 0) AS BIGINT) AS invalid_lines, CAST(coalesce(p.usage_dates, 0) AS BIGINT) AS usage_dates
FROM landing_files lf LEFT JOIN all_lines a USING (path) LEFT JOIN per_file p USING (path)
WHERE suffix(lf.file_name, '.csv')"""

# Exact content comparison: the whole text of each file in line order.
RESENT_GROUPS_CTE = """content AS (
    SELECT path, list(line_no ORDER BY line_no) AS nos, string_agg(line, chr(10) ORDER BY line_no) AS body
    FROM usage_lines WHERE suffix(file_name, '.csv') GROUP BY path HAVING max(line_no) >= 1),
keyed AS (
    SELECT f.path, f.delivery_id, f.file_name, f.modified_at, s.feed_id, c.nos, c.body
    FROM landing_files f JOIN delivery_slots s USING (delivery_id) JOIN content c USING (path)),
grouped AS (
    SELECT path, delivery_id, file_name,
           count(*) OVER (PARTITION BY feed_id, file_name, nos, body) AS copies,
           first_value(path) OVER (PARTITION BY feed_id, file_name, nos, body ORDER BY modified_at, path) AS original_path
    FROM keyed)"""

RESENT_FILES_SQL = f"""WITH {RESENT_GROUPS_CTE}
SELECT path, delivery_id, file_name, copies, original_path FROM grouped WHERE copies >= 2"""

SERVICE_ID_VARIANTS_SQL = f"""WITH {SERVICE_RECORDS_CTE},
forms AS (SELECT service, SERVICE_ID AS raw_id, count(*) AS records FROM svc WHERE service IS NOT NULL GROUP BY ALL)
SELECT service AS SERVICE_ID, raw_id, records FROM forms
WHERE service IN (SELECT service FROM forms GROUP BY service HAVING count(*) >= 2)"""

FEED_DAILY_REPORT_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT s.feed_id, r.direction, r.USAGE_DATE, count(*) AS records, count(DISTINCT r.service) AS services,
       sum(r.volume) AS total_volume, avg(r.PEAK_KBPS) AS peak_avg_speed
FROM svc r JOIN landing_files f USING (path) JOIN delivery_slots s USING (delivery_id)
GROUP BY ALL"""

CLEAN_RECORDS_SQL = f"""WITH {SERVICE_RECORDS_CTE}, {RESENT_GROUPS_CTE},
firsts AS (SELECT path, line, min(line_no) AS first_line_no FROM data_lines GROUP BY path, line)
SELECT r.path, r.line_no, r.direction, s.feed_id, r.service AS SERVICE_ID, {usage_day_sql('r.USAGE_DATE')} AS usage_day,
       r.USAGE_DATE, r.PEAK_KBPS, r.OFFPEAK_KBPS,
       [{", ".join(f"r.MB_USAGE_{h:02d}" for h in range(24))}] AS hour_mb
FROM svc r
JOIN data_lines d ON d.path = r.path AND d.line_no = r.line_no
JOIN firsts x ON x.path = d.path AND x.line = d.line AND x.first_line_no = d.line_no
JOIN landing_files f ON f.path = r.path JOIN delivery_slots s USING (delivery_id)
WHERE r.path NOT IN (SELECT path FROM grouped WHERE copies >= 2 AND path <> original_path)"""
