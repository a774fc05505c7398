"""Reference SQL (DuckDB) for the daily delivery job's outputs."""

from netusage.operators.lines_sql import RECORDS_CTE

_ROLE_UL = "contains(f.file_name, 'UL')"
_ROLE_DL = "(NOT contains(f.file_name, 'UL') AND contains(f.file_name, 'DL'))"


def _routes(name: str, direction: str) -> str:
    tokens = f"string_split({name}, '_')"
    return (
        f"(coalesce(suffix({name}, '.csv'), false) AND len({tokens}) >= 3 "
        f"AND (CASE WHEN {tokens}[3] = 'UL' THEN 'UL' ELSE 'DL' END) = '{direction}')"
    )


# Units of the daily batch job: every slot with all of its files.
DAILY_UNITS = """units AS (SELECT delivery_id, strftime(timezone('UTC', due_at), '%Y%m%d%H%M') AS run_stamp FROM delivery_slots),
unit_files AS (SELECT u.delivery_id, u.run_stamp, f.path, f.file_name FROM units u JOIN landing_files f USING (delivery_id))"""

_LANDED = "timezone('UTC', modified_at)"
_SAME_DAY_RUN = f"(date_trunc('day', {_LANDED}) + INTERVAL 11 HOUR + INTERVAL 15 MINUTE)"
NEXT_RUN = f"(CASE WHEN {_LANDED} <= {_SAME_DAY_RUN} THEN {_SAME_DAY_RUN} ELSE {_SAME_DAY_RUN} + INTERVAL 1 DAY END)"

# Units of the incremental ingest: a delivery's files landed before one daily run.
RUN_UNITS = f"""unit_files AS (SELECT delivery_id, strftime({NEXT_RUN}, '%Y%m%d%H%M') AS run_stamp, path, file_name
               FROM landing_files),
units AS (SELECT DISTINCT delivery_id, run_stamp FROM unit_files)"""


def status_cte(unit_sql: str) -> str:
    """One row per unit with the job's decision; shared by the output queries."""
    return f"""{RECORDS_CTE},
checks AS (SELECT path, count(*) FILTER (WHERE NOT is_valid) AS invalid_lines,
                  count(*) FILTER (WHERE is_valid) AS n_records
           FROM checked_lines GROUP BY path),
{unit_sql},
paired AS (
    SELECT u.delivery_id, u.run_stamp, count(f.path) AS file_count,
           arg_max(f.path, CASE WHEN {_ROLE_UL} THEN f.file_name END) AS ul_path,
           max(CASE WHEN {_ROLE_UL} THEN f.file_name END) AS ul_name,
           arg_max(f.path, CASE WHEN {_ROLE_DL} THEN f.file_name END) AS dl_path,
           max(CASE WHEN {_ROLE_DL} THEN f.file_name END) AS dl_name
    FROM units u LEFT JOIN unit_files f ON f.delivery_id = u.delivery_id AND f.run_stamp = u.run_stamp
    GROUP BY u.delivery_id, u.run_stamp),
judged AS (
    SELECT p.*, coalesce(cu.invalid_lines, 0) AS ul_invalid, coalesce(cu.n_records, 0) AS ul_valid,
           coalesce(cd.invalid_lines, 0) AS dl_invalid, coalesce(cd.n_records, 0) AS dl_valid,
           CASE WHEN file_count = 0 THEN 'skip' WHEN file_count = 2 THEN 'process' ELSE 'quarantine' END AS decision
    FROM paired p LEFT JOIN checks cu ON cu.path = p.ul_path LEFT JOIN checks cd ON cd.path = p.dl_path),
status AS (
    SELECT *,
           CASE WHEN decision = 'skip' THEN 'skipped'
                WHEN decision = 'quarantine' THEN 'quarantined'
                WHEN ul_path IS NULL OR dl_path IS NULL THEN 'quarantined'
                WHEN NOT {_routes('ul_name', 'UL')} OR NOT {_routes('dl_name', 'DL')} THEN 'quarantined'
                WHEN ul_invalid > 0 OR dl_invalid > 0 THEN 'failed'
                ELSE 'archived' END AS status,
           CASE WHEN decision = 'skip' THEN NULL
                WHEN decision = 'quarantine' THEN 'file_count'
                WHEN ul_path IS NULL OR dl_path IS NULL THEN 'missing_pair'
                WHEN NOT {_routes('ul_name', 'UL')} OR NOT {_routes('dl_name', 'DL')} THEN 'direction_conflict'
                WHEN ul_invalid > 0 THEN 'invalid_ul'
                WHEN dl_invalid > 0 THEN 'invalid_dl'
                END AS reason
    FROM judged)"""


STATUS_CTE = status_cte(DAILY_UNITS)



def _status_sql(unit_sql: str) -> str:
    return f"""WITH {status_cte(unit_sql)}
SELECT delivery_id, run_stamp, file_count, decision, ul_path, dl_path, status, reason,
       CAST(CASE WHEN status = 'archived' OR reason = 'invalid_dl' THEN ul_valid ELSE 0 END AS BIGINT) AS ul_records,
       CAST(CASE WHEN status = 'archived' THEN dl_valid ELSE 0 END AS BIGINT) AS dl_records
FROM status"""


DELIVERY_STATUS_SQL = _status_sql(DAILY_UNITS)
INGEST_STATUS_SQL = _status_sql(RUN_UNITS)

_VOLUMES = ", ".join(f"sum(MB_USAGE_{h:02d}) AS TOTAL_VOLUME_{h:02d}" for h in range(24))



def _delivery_reports(ul_condition: str, dl_condition: str) -> str:
    return f"""WITH {STATUS_CTE},
sources AS (
    SELECT ul_path AS path, delivery_id, run_stamp, 'UL' AS rdir FROM status WHERE {ul_condition}
    UNION ALL
    SELECT dl_path, delivery_id, run_stamp, 'DL' FROM status WHERE {dl_condition})
SELECT s.delivery_id, s.run_stamp, s.rdir AS direction, r.USAGE_DATE, count(*) AS TOTAL_CUSTOMERS,
       avg(PEAK_KBPS) AS PEAK_AVG_SPEED, avg(OFFPEAK_KBPS) AS OFFPEAK_AVG_SPEED,
       min(PEAK_KBPS) AS PEAK_MIN_SPEED, max(PEAK_KBPS) AS PEAK_MAX_SPEED,
       min(OFFPEAK_KBPS) AS OFFPEAK_MIN_SPEED, max(OFFPEAK_KBPS) AS OFFPEAK_MAX_SPEED, {_VOLUMES}
FROM records r JOIN sources s USING (path)
GROUP BY s.delivery_id, s.run_stamp, s.rdir, r.USAGE_DATE"""


DELIVERY_REPORTS_SQL = _delivery_reports("status = 'archived' OR reason = 'invalid_dl'", "status = 'archived'")
ARCHIVED_DELIVERY_REPORTS_SQL = _delivery_reports("status = 'archived'", "status = 'archived'")


def _raw_lines(status: str) -> str:
    return f"""WITH {STATUS_CTE}
SELECT s.run_stamp, s.delivery_id, u.path, u.file_name, u.line_no, u.line
FROM status s JOIN unit_files f ON f.delivery_id = s.delivery_id AND f.run_stamp = s.run_stamp
JOIN usage_lines u ON u.path = f.path
WHERE s.status = '{status}' AND suffix(f.file_name, '.csv')"""


ARCHIVED_LINES_SQL = _raw_lines("archived")
QUARANTINED_LINES_SQL = _raw_lines("quarantined")
