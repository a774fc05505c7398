"""Reference SQL (DuckDB) for the per-subscriber analytics and trends."""

from netusage.operators.quality_sql import SERVICE_RECORDS_CTE
from netusage.operators.reports_sql import DAILY_USAGE_REPORT_SQL, usage_day_sql

_HOUR_SUMS = ", ".join(f"sum(MB_USAGE_{h:02d}) AS h{h:02d}" for h in range(24))
_SHARES = ", ".join(f"h{h:02d} / total_volume" for h in range(24))
_VOLUMES = ", ".join(f"TOTAL_VOLUME_{h:02d}" for h in range(24))

DISTINCT_SERVICES_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT direction, USAGE_DATE, count(DISTINCT service) AS services FROM svc GROUP BY ALL"""

SERVICE_DAILY_VOLUME_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT direction, USAGE_DATE, service AS SERVICE_ID, count(*) AS records, sum(volume) AS total_volume
FROM svc WHERE service IS NOT NULL GROUP BY ALL"""

TOP_SERVICES_SQL = f"""WITH daily AS ({SERVICE_DAILY_VOLUME_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY direction, USAGE_DATE ORDER BY total_volume DESC, SERVICE_ID ASC) AS rank
           FROM daily)
SELECT direction, USAGE_DATE, CAST(rank AS INTEGER) AS rank, SERVICE_ID, total_volume FROM ranked WHERE rank <= 10"""

SERVICE_BALANCE_SQL = f"""WITH daily AS ({SERVICE_DAILY_VOLUME_SQL})
SELECT USAGE_DATE, SERVICE_ID,
       sum(total_volume) FILTER (WHERE direction = 'UL') AS ul_volume,
       sum(total_volume) FILTER (WHERE direction = 'DL') AS dl_volume,
       CAST(coalesce(sum(records) FILTER (WHERE direction = 'UL'), 0) AS BIGINT) AS ul_records,
       CAST(coalesce(sum(records) FILTER (WHERE direction = 'DL'), 0) AS BIGINT) AS dl_records
FROM daily GROUP BY USAGE_DATE, SERVICE_ID"""

SERVICE_HOURLY_PROFILE_SQL = f"""WITH {SERVICE_RECORDS_CTE},
agg AS (SELECT direction, service AS SERVICE_ID, count(DISTINCT USAGE_DATE) AS days, sum(volume) AS total_volume, {_HOUR_SUMS}
        FROM svc WHERE service IS NOT NULL GROUP BY ALL)
SELECT direction, SERVICE_ID, days, total_volume,
       CASE WHEN total_volume <> 0 THEN [{_SHARES}] END AS hour_share
FROM agg"""

SERVICE_ACTIVITY_SQL = f"""WITH {SERVICE_RECORDS_CTE},
dated AS (SELECT *, {usage_day_sql('USAGE_DATE')} AS usage_day FROM svc WHERE service IS NOT NULL)
SELECT service AS SERVICE_ID, min(usage_day) AS first_day, max(usage_day) AS last_day,
       count(DISTINCT usage_day) AS active_days,
       count(*) FILTER (WHERE direction = 'UL') AS ul_records, count(*) FILTER (WHERE direction = 'DL') AS dl_records
FROM dated WHERE usage_day IS NOT NULL GROUP BY service"""

DAILY_TOTAL_VOLUME_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT direction, USAGE_DATE, count(*) AS records, sum(volume) AS total_volume FROM svc GROUP BY ALL"""

HOURLY_VOLUME_LONG_SQL = f"""WITH report AS ({DAILY_USAGE_REPORT_SQL})
SELECT direction, USAGE_DATE, CAST(h AS INTEGER) AS hour, [{_VOLUMES}][h + 1] AS volume
FROM report CROSS JOIN range(24) t(h)"""

PEAK_HOUR_SQL = f"""WITH report AS ({DAILY_USAGE_REPORT_SQL}),
v AS (SELECT direction, USAGE_DATE, [{_VOLUMES}] AS v FROM report),
p AS (SELECT *, list_max(v) AS peak_volume, list_sum(v) AS day_total FROM v)
SELECT direction, USAGE_DATE, CAST(list_position(v, peak_volume) - 1 AS INTEGER) AS peak_hour, peak_volume,
       CASE WHEN day_total <> 0 THEN peak_volume / day_total END AS peak_share
FROM p"""

UPLOAD_DOWNLOAD_RATIO_SQL = f"""WITH totals AS ({DAILY_TOTAL_VOLUME_SQL}),
by_date AS (SELECT USAGE_DATE, sum(total_volume) FILTER (WHERE direction = 'UL') AS ul_volume,
                 sum(total_volume) FILTER (WHERE direction = 'DL') AS dl_volume FROM totals GROUP BY USAGE_DATE)
SELECT USAGE_DATE, ul_volume, dl_volume, CASE WHEN ul_volume <> 0 THEN dl_volume / ul_volume END AS dl_per_ul FROM by_date"""

PEAK_SPEED_HISTOGRAM_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT direction, USAGE_DATE, CAST(floor(PEAK_KBPS / 10000) * 10000 AS BIGINT) AS band_kbps, count(*) AS records
FROM svc WHERE NOT isnan(PEAK_KBPS) AND NOT isinf(PEAK_KBPS) GROUP BY ALL"""

LINE_OUTAGE_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT direction, USAGE_DATE, count(*) AS records, count(*) FILTER (WHERE PEAK_KBPS = 0) AS down,
       count(*) FILTER (WHERE {" AND ".join(f"MB_USAGE_{h:02d} = 0" for h in range(24))}) AS idle,
       count(*) FILTER (WHERE PEAK_KBPS = 0) / count(*) AS down_share
FROM svc GROUP BY ALL"""

_CALENDAR_CTE = f"""{SERVICE_RECORDS_CTE},
cal AS (SELECT *, {usage_day_sql('USAGE_DATE')} AS usage_day FROM svc)"""

ROLLING_7DAY_SQL = f"""WITH {_CALENDAR_CTE},
daily AS (SELECT direction, usage_day, sum(volume) AS day_volume FROM cal WHERE usage_day IS NOT NULL GROUP BY ALL)
SELECT direction, usage_day, day_volume,
       CAST(count(*) OVER w AS INTEGER) AS window_days, avg(day_volume) OVER w AS avg_7day
FROM daily
WINDOW w AS (PARTITION BY direction ORDER BY usage_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

MONTHLY_SUMMARY_SQL = f"""WITH {_CALENDAR_CTE},
m AS (SELECT *, strftime(usage_day, '%Y-%m') AS month FROM cal WHERE usage_day IS NOT NULL)
SELECT direction, month, count(*) AS records, count(DISTINCT service) AS services,
       sum(volume) AS total_volume, avg(PEAK_KBPS) AS peak_avg_speed
FROM m GROUP BY GROUPING SETS ((direction, month), (direction))"""

DAILY_SPEED_MEDIAN_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT direction, USAGE_DATE, median(PEAK_KBPS) AS PEAK_MEDIAN_SPEED, median(OFFPEAK_KBPS) AS OFFPEAK_MEDIAN_SPEED
FROM svc GROUP BY ALL"""

UNATTRIBUTED_SHARE_SQL = f"""WITH {SERVICE_RECORDS_CTE}
SELECT direction, USAGE_DATE, count(*) AS records,
       count(*) FILTER (WHERE service = 'N0000000000') AS unattributed_records,
       count(*) FILTER (WHERE service = 'N0000000000') / count(*) AS record_share,
       sum(volume) AS total_volume,
       coalesce(sum(volume) FILTER (WHERE service = 'N0000000000'), 0.0) AS unattributed_volume,
       CASE WHEN sum(volume) <> 0
            THEN coalesce(sum(volume) FILTER (WHERE service = 'N0000000000'), 0.0) / sum(volume) END AS volume_share
FROM svc GROUP BY ALL"""
