"""Reference SQL (DuckDB) for the daily reports and their parts."""

from netusage.operators.lines_sql import RECORDS_CTE

_VOLUMES = ", ".join(f"sum(MB_USAGE_{h:02d}) AS TOTAL_VOLUME_{h:02d}" for h in range(24))
_STATS = """count(*) AS TOTAL_CUSTOMERS,
       avg(PEAK_KBPS) AS PEAK_AVG_SPEED, avg(OFFPEAK_KBPS) AS OFFPEAK_AVG_SPEED,
       min(PEAK_KBPS) AS PEAK_MIN_SPEED, max(PEAK_KBPS) AS PEAK_MAX_SPEED,
       min(OFFPEAK_KBPS) AS OFFPEAK_MIN_SPEED, max(OFFPEAK_KBPS) AS OFFPEAK_MAX_SPEED"""

DAILY_GROUPS_SQL = f"WITH {RECORDS_CTE}\nSELECT DISTINCT direction, USAGE_DATE FROM records"

DAILY_RECORD_COUNT_SQL = f"""WITH {RECORDS_CTE}
SELECT direction, USAGE_DATE, count(*) AS TOTAL_CUSTOMERS FROM records GROUP BY ALL"""

DAILY_SPEED_MEAN_SQL = f"""WITH {RECORDS_CTE}
SELECT direction, USAGE_DATE, avg(PEAK_KBPS) AS PEAK_AVG_SPEED, avg(OFFPEAK_KBPS) AS OFFPEAK_AVG_SPEED
FROM records GROUP BY ALL"""

DAILY_SPEED_MIN_SQL = f"""WITH {RECORDS_CTE}
SELECT direction, USAGE_DATE, min(PEAK_KBPS) AS PEAK_MIN_SPEED, min(OFFPEAK_KBPS) AS OFFPEAK_MIN_SPEED
FROM records GROUP BY ALL"""

DAILY_SPEED_MAX_SQL = f"""WITH {RECORDS_CTE}
SELECT direction, USAGE_DATE, max(PEAK_KBPS) AS PEAK_MAX_SPEED, max(OFFPEAK_KBPS) AS OFFPEAK_MAX_SPEED
FROM records GROUP BY ALL"""

DAILY_HOURLY_VOLUME_SQL = f"""WITH {RECORDS_CTE}
SELECT direction, USAGE_DATE, {_VOLUMES} FROM records GROUP BY ALL"""

DAILY_USAGE_REPORT_SQL = f"""WITH {RECORDS_CTE}
SELECT direction, USAGE_DATE, {_STATS}, {_VOLUMES} FROM records GROUP BY direction, USAGE_DATE"""


def _direction_report(direction: str) -> str:
    d = direction
    return f"""WITH {RECORDS_CTE}
SELECT USAGE_DATE, count(*) AS TOTAL_CUSTOMERS,
       avg(PEAK_KBPS) AS PEAK_{d}_AVG_SPEED, avg(OFFPEAK_KBPS) AS OFFPEAK_{d}_AVG_SPEED,
       min(PEAK_KBPS) AS PEAK_{d}_MIN_SPEED, max(PEAK_KBPS) AS PEAK_{d}_MAX_SPEED,
       min(OFFPEAK_KBPS) AS OFFPEAK_{d}_MIN_SPEED, max(OFFPEAK_KBPS) AS OFFPEAK_{d}_MAX_SPEED,
       {_VOLUMES}
FROM records WHERE direction = '{d}' GROUP BY USAGE_DATE"""


UPLOAD_REPORT_SQL = _direction_report("UL")
DOWNLOAD_REPORT_SQL = _direction_report("DL")



def usage_day_sql(text: str) -> str:
    """DuckDB expression reading a day-first d/M/yyyy text as a date."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\s*[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}\\s*') "
        f"THEN try_strptime(trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%d/%m/%Y')::DATE END"
    )


USAGE_DAY_SQL = usage_day_sql("USAGE_DATE")

CALENDAR_REPORT_SQL = f"""WITH {RECORDS_CTE}
SELECT direction, {USAGE_DAY_SQL} AS usage_day, {_STATS}, {_VOLUMES}
FROM records GROUP BY ALL"""

PREVIEW_REPORT_SQL = f"""WITH report AS ({DOWNLOAD_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY {USAGE_DAY_SQL} ASC NULLS FIRST, USAGE_DATE ASC) AS INTEGER) AS rank, *
FROM report ORDER BY rank LIMIT 20"""
