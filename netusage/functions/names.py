"""Rules on file names: CSV selection, routing token and pairing substring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netusage.schema import DL, UL


def is_csv(file_name: Column) -> Column:
    """Usage files end in ``.csv`` exactly; the case of the extension matters."""
    return file_name.endswith(".csv")


def name_tokens(file_name: Column) -> Column:
    return F.split(file_name, "_", -1)


def has_direction_token(file_name: Column) -> Column:
    return F.size(name_tokens(file_name)) >= 3


def routing_direction(file_name: Column) -> Column:
    """UL when the third ``_`` token of the base name is exactly ``UL``, else DL.

    A name with fewer than three tokens cannot be routed and fails the query.
    """
    tokens = name_tokens(file_name)
    return (
        F.when(
            F.size(tokens) < 3,
            F.raise_error(F.concat(F.lit("cannot route usage file without a direction token: "), file_name)),
        )
        .when(F.get(tokens, 2) == F.lit(UL), F.lit(UL))
        .otherwise(F.lit(DL))
    )


def soft_routing_direction(file_name: Column) -> Column:
    """Like :func:`routing_direction`, but null instead of failing."""
    tokens = name_tokens(file_name)
    return F.when(F.size(tokens) >= 3, F.when(F.get(tokens, 2) == F.lit(UL), F.lit(UL)).otherwise(F.lit(DL)))


def pairing_role(file_name: Column) -> Column:
    """Pairing by case-sensitive substring: 'UL' first, then 'DL', else 'NONE'."""
    return (
        F.when(file_name.contains(UL), F.lit(UL))
        .when(file_name.contains(DL), F.lit(DL))
        .otherwise(F.lit("NONE"))
    )


def name_date(file_name: Column) -> Column:
    """The date named by 1-based ``_`` tokens 4 to 6 as year, month and day."""
    tokens = name_tokens(file_name)
    year, month, day = F.get(tokens, 3), F.get(tokens, 4), F.get(tokens, 5)
    shaped = year.rlike(r"^[0-9]{4}\z") & month.rlike(r"^[0-9]{1,2}\z") & day.rlike(r"^[0-9]{1,2}\z")
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))
