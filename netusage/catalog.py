"""Named queries over a folder of landing tables.

Each function takes a session and the folder holding ``delivery_slots``,
``landing_files`` and ``usage_lines`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.operators import clusters as KM
from netusage.operators import curated as K
from netusage.operators import deliveries as D
from netusage.operators import history as H
from netusage.operators import lines as L
from netusage.operators import quality as Q
from netusage.operators import reports as R
from netusage.operators import services as S
from netusage.operators import trends as T
from netusage.plans import batch as B
from netusage.plans import rebuild as RB
from netusage.plans import running_report as RR
from netusage.plans import statements as ST
from netusage.session import new_work_dir
from netusage.sources import report_text as RT
from netusage.sources.tables import Landing


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).lines


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).files


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).slots


# Routing, validation and parsing.


def tag_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.tag_direction(_files(spark, data_dir))


def select_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.csv_files(_files(spark, data_dir))


def route_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.route_by_direction(_lines(spark, data_dir))


def validate_usage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.validate_usage_rows(_lines(spark, data_dir))


def parse_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_upload(_lines(spark, data_dir))


def parse_download(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_download(_lines(spark, data_dir))


# Daily reports and their parts.


def group_by_usage_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.group_by_usage_date(_lines(spark, data_dir))


def daily_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_customer_count(_lines(spark, data_dir))


def daily_speed_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_speed_avg(_lines(spark, data_dir))


def daily_speed_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_speed_min(_lines(spark, data_dir))


def daily_speed_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_speed_max(_lines(spark, data_dir))


def daily_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_hourly_volume(_lines(spark, data_dir))


def daily_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_upload_report(_lines(spark, data_dir))


def daily_download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_download_report(_lines(spark, data_dir))


def daily_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_usage_report(_lines(spark, data_dir))


def calendar_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.calendar_daily_report(_lines(spark, data_dir))


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview_report(_lines(spark, data_dir))


# Deliveries.


def batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.batch_gate(_slots(spark, data_dir), _files(spark, data_dir))


def resolve_file_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.resolve_file_pair(_slots(spark, data_dir), _files(spark, data_dir))


def direction_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.direction_rule_conflicts(_files(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.late_files(_slots(spark, data_dir), _files(spark, data_dir))


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.missed_deliveries(_slots(spark, data_dir), _files(spark, data_dir))


def feed_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.feed_delivery_summary(_slots(spark, data_dir), _files(spark, data_dir))


# Quality checks.


def repeated_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repeated_usage_lines(_lines(spark, data_dir))


def nonstandard_usage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.nonstandard_usage_dates(_lines(spark, data_dir))


def late_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_usage_records(_lines(spark, data_dir))


def field_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.field_count_audit(_lines(spark, data_dir))


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.file_profile(_files(spark, data_dir), _lines(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.resent_files(_slots(spark, data_dir), _files(spark, data_dir), _lines(spark, data_dir))


def service_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.service_id_variants(_lines(spark, data_dir))


# Feeds and curated records.


def feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.feed_daily_report(_slots(spark, data_dir), _files(spark, data_dir), _lines(spark, data_dir))


def clean_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.clean_usage_records(_slots(spark, data_dir), _files(spark, data_dir), _lines(spark, data_dir))


# Subscriber analytics.


def daily_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_distinct_services(_lines(spark, data_dir))


def approx_daily_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_daily_distinct_services(_lines(spark, data_dir))


def service_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.service_daily_volume(_lines(spark, data_dir))


def top_services_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_services_by_volume(_lines(spark, data_dir))


def service_direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.service_direction_balance(_lines(spark, data_dir))


def service_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.service_hourly_profile(_lines(spark, data_dir))


def service_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.service_activity(_lines(spark, data_dir))


def service_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.service_volume_quantiles(_lines(spark, data_dir))


def unattributed_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unattributed_usage_share(_lines(spark, data_dir))


def hourly_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return KM.hourly_profile_clusters(_lines(spark, data_dir))


# Trends.


def daily_total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_total_volume(_lines(spark, data_dir))


def hourly_volume_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_volume_long(_lines(spark, data_dir))


def peak_hour_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.peak_hour_by_date(_lines(spark, data_dir))


def upload_download_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.upload_download_ratio(_lines(spark, data_dir))


def peak_speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.peak_speed_histogram(_lines(spark, data_dir))


def line_outage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.line_outage_counts(_lines(spark, data_dir))


def rolling_7day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rolling_7day_volume(_lines(spark, data_dir))


def monthly_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_usage_summary(_lines(spark, data_dir))


def daily_speed_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_speed_median(_lines(spark, data_dir))


def daily_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_speed_percentiles(_lines(spark, data_dir))


# Developments over days, weeks and months.


def delivery_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.delivery_latency_trend(_slots(spark, data_dir), _files(spark, data_dir))


def report_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.report_settling(_files(spark, data_dir), _lines(spark, data_dir))


def line_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.line_speed_trend(_lines(spark, data_dir))


def feed_line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.feed_line_coverage(_slots(spark, data_dir), _files(spark, data_dir), _lines(spark, data_dir))


def feed_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.feed_volume_forecast(_slots(spark, data_dir), _files(spark, data_dir), _lines(spark, data_dir))


def monthly_line_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statements of all months as a table, then read it."""
    out = new_work_dir(spark, "statements")
    ST.write_statements(H.monthly_line_statement(clean_usage_records(spark, data_dir)), out)
    return ST.read_statements(spark, out)


def running_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parts of all files by the day they landed, then those of the last day alone, and merge them."""
    out = new_work_dir(spark, "running-report")
    land = Landing(spark, data_dir)
    files = land.files.withColumn("run_stamp", F.date_format("modified_at", "yyyyMMdd"))
    last = files.agg(F.max("run_stamp")).first()[0]
    RR.add_files(files.where(F.col("run_stamp") < last), land.lines, out)
    RR.add_files(files.where(F.col("run_stamp") == last), land.lines, out)
    return RR.read_running_report(spark, out)


# Report text.


def render_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.render_report_lines(R.daily_usage_report(_lines(spark, data_dir)))


def write_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both directions' report lines, then read the outputs back."""
    out = new_work_dir(spark, "report-text")
    RT.write_report_text(render_report_lines(spark, data_dir), out)
    return RT.read_text_lines(spark, out)


def read_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report text outputs, then load them as typed report rows."""
    out = new_work_dir(spark, "report-text")
    RT.write_report_text(render_report_lines(spark, data_dir), out)
    return RT.read_report_text(spark, out)


# The daily delivery job and its outputs.


def _daily_batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    land = Landing(spark, data_dir)
    out = new_work_dir(spark, "daily-batch")
    status = B.run_daily_batch(spark, land.slots, land.files, land.lines, out)
    return status, out


def run_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_batch(spark, data_dir)[0]


def reprocess_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job five hours early and again with all files; compare the outcomes."""
    land = Landing(spark, data_dir)
    return B.reprocess_deliveries(spark, land.slots, land.files, land.lines, new_work_dir(spark, "daily-batch"))


def delivery_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _daily_batch(spark, data_dir)
    return B.read_reports(spark, out)


def archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _daily_batch(spark, data_dir)
    return B.read_raw_lines(spark, out, B.ARCHIVE_FOLDER)


def quarantine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _daily_batch(spark, data_dir)
    return B.read_raw_lines(spark, out, B.QUARANTINE_FOLDER)


def rebuild_reports_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, then rebuild its archived reports from the archive alone."""
    _, out = _daily_batch(spark, data_dir)
    return RB.rebuild_reports_from_archive(spark, out)
