"""Expressions over document keys.

A key is text: character 1 is the indication, character 2 the trial type
(``R``, ``A``, ``D``; anything else is local), characters 3-4 two year
digits.  Keys are always compared exactly, never trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.text import strip_white_space

WELL_FORMED_KEY_PATTERN = r"^(?:[A-Z0-9]{10}|[A-Z0-9]{12}|[A-Z0-9]{14})\z"

# Trial types that carry their own weights; every other type is local.
GLOBAL_TRIAL_TYPES = ("R", "A", "D")

# Key length of each route: trial descriptions, protocols and trials.
ROUTE_KEY_LENGTHS = {"TD": 12, "Protocol": 10, "Trial": 14}


def well_formed_key(key: Column) -> Column:
    """10, 12 or 14 characters, each A-Z or 0-9."""
    return F.coalesce(key.rlike(WELL_FORMED_KEY_PATTERN), F.lit(False))


def indication(key: Column) -> Column:
    """Character 1 of the key, case unchanged; NULL for an empty key."""
    return F.when(F.length(key) >= 1, F.substring(key, 1, 1))


def region(key: Column) -> Column:
    """``TBD`` for global trial types, else ``LOCAL``; NULL below 2 characters."""
    return F.when(F.length(key) >= 2,
                  F.when(F.substring(key, 2, 1).isin(*GLOBAL_TRIAL_TYPES), F.lit("TBD"))
                  .otherwise(F.lit("LOCAL")))


def trial_type(key: Column) -> Column:
    """Character 2 for global trial types, else ``TT``; NULL below 2 characters."""
    second = F.substring(key, 2, 1)
    return F.when(F.length(key) >= 2,
                  F.when(second.isin(*GLOBAL_TRIAL_TYPES), second).otherwise(F.lit("TT")))


def key_year(key: Column) -> Column:
    """2000 plus characters 3-4 of the key when both are digits."""
    digits = F.substring(key, 3, 2)
    return F.when(digits.rlike(r"^[0-9]{2}$"), F.lit(2000) + digits.cast("int"))


def year_from_text(text: Column) -> Column:
    """Integer year ignoring surrounding white space; NULL when not an integer."""
    stripped = strip_white_space(text)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("int"))


def four_digit_year(text: Column) -> Column:
    """Integer year when the stripped text is exactly four digits, else NULL."""
    stripped = strip_white_space(text)
    return F.when(stripped.rlike(r"^[0-9]{4}$"), stripped.cast("int"))
