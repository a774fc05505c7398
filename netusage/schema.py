"""Positional layout of usage files and the column names of reports."""

from __future__ import annotations

UL = "UL"
DL = "DL"
DIRECTIONS = (UL, DL)

HOURS = list(range(24))

# Usage CSV lines have 33 comma-separated fields with no quoting.
MIN_FIELDS = 33
SERVICE_ID_FIELD = 0
USAGE_DATE_FIELD = 1
# Peak and off-peak speed fields per direction (0-based field positions).
SPEED_FIELDS = {DL: (5, 6), UL: (7, 8)}
FIRST_HOUR_FIELD = 9

HOUR_COLUMNS = [f"MB_USAGE_{h:02d}" for h in HOURS]
VOLUME_COLUMNS = [f"TOTAL_VOLUME_{h:02d}" for h in HOURS]


def speed_columns(direction: str) -> tuple[str, str]:
    """Record column names of the peak and off-peak speed of a direction."""
    return f"PEAK_{direction}_KBPS", f"OFFPEAK_{direction}_KBPS"


def record_columns(direction: str) -> list[str]:
    """The 28 record columns of a direction, in order."""
    return ["SERVICE_ID", "USAGE_DATE", *speed_columns(direction), *HOUR_COLUMNS]


# Direction-free names of the six speed statistics, in report order.
STAT_COLUMNS = [
    "PEAK_AVG_SPEED",
    "OFFPEAK_AVG_SPEED",
    "PEAK_MIN_SPEED",
    "PEAK_MAX_SPEED",
    "OFFPEAK_MIN_SPEED",
    "OFFPEAK_MAX_SPEED",
]


def stat_columns(direction: str) -> list[str]:
    """The six speed statistics named for one direction, in report order."""
    return [c.replace("PEAK_", f"PEAK_{direction}_", 1) for c in STAT_COLUMNS]


def report_columns(direction: str) -> list[str]:
    """The 32 report columns of one direction, in order."""
    return ["USAGE_DATE", "TOTAL_CUSTOMERS", *stat_columns(direction), *VOLUME_COLUMNS]


# Direction-free report columns used by combined tables.
GENERIC_REPORT_COLUMNS = ["USAGE_DATE", "TOTAL_CUSTOMERS", *STAT_COLUMNS, *VOLUME_COLUMNS]
