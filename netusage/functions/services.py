"""Subscriber-line ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space trimmed from ids: space, tab, newline, vertical tab, form feed
# and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized_service(raw_id: Column) -> Column:
    """Trim surrounding white space and upper-case; an empty id gives null."""
    trimmed = F.btrim(raw_id, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.upper(trimmed))
