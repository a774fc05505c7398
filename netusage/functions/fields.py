"""Field splitting, numeric checks and numeric parsing of usage lines.

A usage line is split at every comma with no quoting, so a quoted product
name holding a comma shifts the later fields.  A field is numeric when,
without surrounding spaces, tabs and carriage returns, it is a decimal
number with optional sign, point and exponent, or ``nan``, ``inf`` or
``infinity`` in any case, optionally signed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netusage.schema import DL, FIRST_HOUR_FIELD, MIN_FIELDS, SPEED_FIELDS, UL

_PAD = r"[ \t\r]*"
# One numeric field.  The group is atomic so that a failed match never
# backtracks into earlier fields.
NUMERIC = (
    rf"(?>{_PAD}[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_PAD}"
    rf"|{_PAD}[+-]?(?i:nan|inf(?:inity)?){_PAD})"
)
_ANY = r"[^,]*+"

# Whole-line contracts: a UL line needs fields 7 onward numeric, a DL line
# fields 5, 6 and 9 onward, and both need at least 33 fields.
VALID_LINE = {
    UL: rf"^{_ANY}(?:,{_ANY}){{6}}(?:,{NUMERIC}){{26,}}+\z",
    DL: rf"^{_ANY}(?:,{_ANY}){{4}}(?:,{NUMERIC}){{2}}(?:,{_ANY}){{2}}(?:,{NUMERIC}){{24,}}+\z",
}
NUMERIC_FIELD = rf"^{NUMERIC}\z"


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line; a blank line has one field."""
    return F.split(line, ",", -1)


def field_count(line: Column) -> Column:
    return F.size(split_fields(line))


def is_valid_line(line: Column, direction: Column) -> Column:
    """True when the line meets the row contract of its direction."""
    return F.when(direction == F.lit(UL), line.rlike(VALID_LINE[UL])).otherwise(
        line.rlike(VALID_LINE[DL])
    )


def _is_checked(index: Column, direction: Column) -> Column:
    ul_first = SPEED_FIELDS[UL][0]
    dl_peak, dl_off = SPEED_FIELDS[DL]
    return F.when(direction == F.lit(UL), index >= ul_first).otherwise(
        (index == dl_peak) | (index == dl_off) | (index >= FIRST_HOUR_FIELD)
    )


# Characters of checked fields that Spark's double cast and the numeric
# grammar judge alike: on text made only of these, a field is numeric exactly
# when it casts.
PLAIN_CHARS = "0123456789.eE+- \t\r,"


def checked_text(line: Column, direction: Column) -> Column:
    """The checked fields of a 33-field line, comma-joined (fields 7 to 32
    for UL; 5, 6 and 9 to 32 for DL)."""
    dl_speeds = F.substring_index(F.substring_index(line, ",", 7), ",", -2)
    return F.when(direction == F.lit(UL), F.substring_index(line, ",", -26)).otherwise(
        F.concat(dl_speeds, F.lit(","), F.substring_index(line, ",", -24))
    )


def is_valid_parsed(line: Column, direction: Column, n_fields: Column, casts: list[Column]) -> Column:
    """The row contract, given the line's field count and its 26 checked
    fields already cast (null where a cast failed).

    Lines of exactly 33 fields whose checked fields use only plain number
    characters are settled by the casts; only other lines (signs spelled
    out as words, nan, inf, junk, surplus fields) pay for the full pattern.
    """
    all_cast = F.lit(True)
    for cast in casts:
        all_cast = all_cast & cast.isNotNull()
    plain = (n_fields == MIN_FIELDS) & (F.translate(checked_text(line, direction), PLAIN_CHARS, "") == F.lit(""))
    return F.when(n_fields < MIN_FIELDS, F.lit(False)).when(plain, all_cast).otherwise(is_valid_line(line, direction))


def bad_field(line: Column, direction: Column) -> Column:
    """Lowest checked field index that is not numeric.

    Null when the line has fewer than 33 fields, or when every checked field
    is numeric.
    """
    fields = split_fields(line)
    indexes = F.sequence(F.lit(0), F.size(fields) - 1)
    bad = F.filter(
        indexes,
        lambda i: _is_checked(i, direction) & ~F.get(fields, i).rlike(NUMERIC_FIELD),
    )
    return F.when(F.size(fields) >= MIN_FIELDS, F.array_min(bad)).cast("int")


def to_double(field: Column) -> Column:
    """The double a numeric field denotes.

    Java parsing trims the surrounding white space and reads infinities; the
    only numeric texts it cannot read are signed NaNs, hence the fallback.
    Apply only to fields that passed the numeric check.
    """
    return F.coalesce(field.try_cast("double"), F.lit(float("nan")))
