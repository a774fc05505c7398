"""Forecasts, statements run again, and the daily job on folders and single days.

All ids, dates and values built here are made up for the tests.
"""

from datetime import datetime, timezone

from support import duck, scale_dir
from test_edge_cases import BASE, FILE_SCHEMA, HEADER, SLOT_SCHEMA, usage_lines
from netusage import catalog as C
from netusage.operators.history import feed_volume_forecast
from netusage.operators.history_sql import DATED_CTE
from netusage.plans.statements import read_statements, write_statements
from netusage.schema import HOUR_COLUMNS
from netusage.session import new_work_dir

UL, DL = (f"ACCT_IPV4_{d}_2022_01_21_000000000000.csv" for d in ("UL", "DL"))

# Error of the mean of the training days in all hours, as the least that a forecast must come near to.
MEAN_ERROR_SQL = f"""WITH {DATED_CTE},
last AS (SELECT CAST(max(due_at) AS DATE) - 1 AS d FROM delivery_slots),
hourly AS (SELECT feed_id, direction, usage_day, unnest(range(24)) AS hour, unnest([{", ".join(HOUR_COLUMNS)}]) AS v
           FROM dated JOIN landing_files USING (path) JOIN delivery_slots USING (delivery_id) WHERE isfinite(volume)),
daily AS (SELECT feed_id, direction, usage_day, hour, sum(v) AS v FROM hourly GROUP BY ALL),
fit AS (SELECT feed_id, direction, hour, avg(v) AS mean FROM daily, last WHERE usage_day < d - 6 GROUP BY ALL)
SELECT sum(abs(coalesce(v, 0) - mean)), sum(coalesce(v, 0)) FROM fit CROSS JOIN last CROSS JOIN range(7) t(k)
LEFT JOIN daily ON daily.feed_id = fit.feed_id AND daily.direction = fit.direction AND daily.hour = fit.hour
                   AND usage_day = d - CAST(k AS INTEGER)"""


def test_forecast_is_close_to_the_mean_or_better(spark):
    data_dir = scale_dir("sf0.1")
    rows = C.feed_volume_forecast(spark, data_dir).collect()
    known = [r for r in rows if r.actual is not None]
    assert len(rows) == 2 * len(known) > 0
    assert all(0 <= r.forecast < float("inf") for r in rows)
    error, total = duck(data_dir).execute(MEAN_ERROR_SQL).fetchone()
    assert abs(sum(r.actual for r in known) - total) < 1e-6 * total
    assert sum(abs(r.actual - r.forecast) for r in known) <= 1.1 * error


def test_nothing_is_forecast_for_a_feed_without_volume(spark):
    due = datetime(2022, 2, 5, 11, 15, tzinfo=timezone.utc)
    slots = spark.createDataFrame([("f1/a", "f1", due)], SLOT_SCHEMA)
    files = spark.createDataFrame([(f"landing/f1/a/{UL}", "f1/a", UL, 1, due, None)], FILE_SCHEMA)
    idle = ",".join(BASE.split(",")[:9] + ["0"] * 24)
    rows = feed_volume_forecast(slots, files, usage_lines(spark, {f"landing/f1/a/{UL}": [HEADER, idle]})).collect()
    assert len(rows) == 14 * 24 and {r.forecast for r in rows} == {0.0}


def test_a_month_run_again_is_replaced_alone(spark):
    schema = "month string, SERVICE_ID string, records long, usage_days long, ul_volume double, dl_volume double"
    out = new_work_dir(spark, "statements")
    table = lambda *rows: spark.createDataFrame([(m, s, n, 1, 0.0, 0.0) for m, s, n in rows], schema)
    held = lambda: sorted((r.month, r.SERVICE_ID, r.records) for r in read_statements(spark, out).collect())
    write_statements(table(("2024-01", "N1", 1), ("2024-02", "N1", 2), ("2024-02", "N2", 3)), out)
    write_statements(table(("2024-01", "N1", 9), ("2024-02", "N1", 5)), out, month="2024-02")
    assert held() == [("2024-01", "N1", 1), ("2024-02", "N1", 5)]
    write_statements(table(("2024-01", "N1", 9)), out, month="2024-02")
    assert held() == [("2024-01", "N1", 1)]
    write_statements(table(("2024-03", "N3", 4)), out)
    assert held() == [("2024-03", "N3", 4)]


def test_lines_are_parsed_once_however_their_date_is_read(spark):
    """No condition on a parsed field lies below the parsing, where it would split every line again."""
    from netusage.operators.history import _dated
    from netusage.operators.reports import valid_groups

    text = ["'a' AS path", "concat('x_y_UL_', id, '.csv') AS file_name", "id + 1 AS line_no", "repeat(string(id), 9) AS line"]
    days = valid_groups(_dated(spark.range(9).selectExpr(*text)), ["path", "usage_day"], [])
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not [f for f in filters if "split(line" in f]
    assert days.count() == 0
