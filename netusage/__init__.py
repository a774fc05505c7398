"""netusage: daily broadband usage reporting on Spark.

The library turns delivered upload (UL) and download (DL) usage files into
daily reports: per usage date, the record count, peak and off-peak speed
statistics and 24 hourly volume totals.  Around that core it gates daily
deliveries, archives or quarantines them, and offers quality checks and
per-subscriber analytics.  Every operator is a DataFrame-to-DataFrame
function, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
