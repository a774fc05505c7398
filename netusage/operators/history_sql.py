"""Reference SQL (DuckDB) for how feeds, reports and lines develop."""

from netusage.operators.quality_sql import CLEAN_RECORDS_SQL, SERVICE_RECORDS_CTE
from netusage.operators.reports_sql import usage_day_sql
from netusage.plans.batch_sql import NEXT_RUN

DATED_CTE = f"""{SERVICE_RECORDS_CTE},
dated AS (SELECT * FROM (SELECT *, {usage_day_sql('USAGE_DATE')} AS usage_day FROM svc) WHERE usage_day IS NOT NULL)"""

LATENCY_TREND_SQL = """WITH landed AS (SELECT delivery_id, max(modified_at) AS landed_at FROM landing_files GROUP BY delivery_id),
delays AS (SELECT feed_id, CAST(date_trunc('week', timezone('UTC', due_at)) AS DATE) AS week_start,
                  (epoch_us(landed_at) - epoch_us(due_at)) / 1e6 AS delay
           FROM delivery_slots LEFT JOIN landed USING (delivery_id))
SELECT feed_id, week_start, count(*) AS deliveries, count(delay) AS landed,
       median(delay) AS median_delay_seconds, max(delay) AS worst_delay_seconds
FROM delays GROUP BY feed_id, week_start"""

REPORT_SETTLING_SQL = f"""WITH {DATED_CTE},
runs AS (SELECT direction, usage_day, strftime({NEXT_RUN}, '%Y%m%d%H%M') AS run_stamp, count(*) AS n, sum(volume) AS v
         FROM dated JOIN landing_files USING (path) GROUP BY ALL)
SELECT a.direction, a.usage_day, a.run_stamp, a.n AS new_records, CAST(sum(b.n) AS BIGINT) AS total_records,
       sum(b.v) AS total_volume,
       sum(b.n) / (SELECT sum(n) FROM runs c WHERE c.direction = a.direction AND c.usage_day = a.usage_day) AS known_share
FROM runs a JOIN runs b ON b.direction = a.direction AND b.usage_day = a.usage_day AND b.run_stamp <= a.run_stamp
GROUP BY a.direction, a.usage_day, a.run_stamp, a.n"""

# Earlier records are looked up one by one, not through weekly sums.
LINE_SPEED_TREND_SQL = f"""WITH {DATED_CTE},
weeks AS (SELECT direction, service, CAST(date_trunc('week', usage_day) AS DATE) AS week_start, count(*) AS records,
                 avg(PEAK_KBPS) AS speed
          FROM dated WHERE service IS NOT NULL GROUP BY ALL),
compared AS (SELECT w.direction, w.service, w.week_start, w.records, w.speed, count(d.path) AS prior_records,
                    avg(d.PEAK_KBPS) AS prior_speed
             FROM weeks w LEFT JOIN dated d ON d.direction = w.direction AND d.service = w.service
                  AND d.usage_day BETWEEN w.week_start - 28 AND w.week_start - 1
             GROUP BY ALL)
SELECT direction, service AS SERVICE_ID, week_start, records, speed AS peak_avg_speed, prior_records,
       prior_speed AS prior_avg_speed, CASE WHEN prior_speed <> 0 THEN speed / prior_speed END AS speed_ratio
FROM compared"""

FEED_LINE_COVERAGE_SQL = f"""WITH {DATED_CTE},
seen AS (SELECT DISTINCT feed_id, usage_day, service FROM dated JOIN landing_files USING (path)
         JOIN delivery_slots USING (delivery_id) WHERE service IS NOT NULL),
marks AS (SELECT feed_id, usage_day + CAST(k AS INTEGER) AS usage_day, service, max(k = 0) AS now, max(k > 0) AS prior
          FROM seen CROSS JOIN range(8) t(k) GROUP BY ALL)
SELECT feed_id, usage_day, count(*) FILTER (WHERE now) AS services, count(*) FILTER (WHERE prior) AS prior_services,
       count(*) FILTER (WHERE prior AND NOT now) AS dropped_services,
       CASE WHEN bool_or(prior) THEN count(*) FILTER (WHERE prior AND now) / count(*) FILTER (WHERE prior) END AS coverage
FROM marks WHERE usage_day <= (SELECT max(usage_day) FROM seen) GROUP BY feed_id, usage_day"""

MONTHLY_STATEMENT_SQL = f"""WITH clean AS ({CLEAN_RECORDS_SQL}),
usage AS (SELECT strftime(usage_day, '%Y-%m') AS month, nullif(SERVICE_ID, 'N0000000000') AS SERVICE_ID, usage_day,
                 direction, {" + ".join(f"hour_mb[{h}]" for h in range(1, 25))} AS volume
          FROM clean WHERE usage_day IS NOT NULL)
SELECT month, SERVICE_ID, count(*) AS records, count(DISTINCT usage_day) AS usage_days,
       coalesce(sum(volume) FILTER (WHERE direction = 'UL'), 0) AS ul_volume,
       coalesce(sum(volume) FILTER (WHERE direction = 'DL'), 0) AS dl_volume
FROM usage GROUP BY month, SERVICE_ID"""
