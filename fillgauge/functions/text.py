"""Text and time expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points of the Unicode White_Space property, as a regex class body:
# tab to carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
NON_BLANK_PATTERN = "[^" + WHITE_SPACE_CLASS + "]"
EDGE_BLANK_PATTERN = "^[" + WHITE_SPACE_CLASS + "]+|[" + WHITE_SPACE_CLASS + "]+$"

ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def strip_white_space(c: Column) -> Column:
    """``c`` without leading and trailing Unicode white space."""
    return F.regexp_replace(c, EDGE_BLANK_PATTERN, "")


def iso_millis(ts: Column) -> Column:
    """UTC text with exactly three millisecond digits, truncated, and ``Z``."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), ISO_MILLIS_FORMAT)


def history_instant_millis(text: Column) -> Column:
    """Epoch milliseconds of a stored result timestamp.

    The digits after the seconds' dot are a count of milliseconds, however
    many there are, so ``.7Z`` is 7 ms and ``.1000Z`` one full second.  The
    text is read as UTC whatever the session time zone.  Unparseable text
    gives NULL.
    """
    parts = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?Z$"
    base = F.regexp_extract(text, parts, 1)
    millis = F.regexp_extract(text, parts, 3)
    seconds = F.unix_timestamp(F.concat(base, F.lit("+0000")), "yyyy-MM-dd'T'HH:mm:ssZ")
    extra = F.when(millis == "", F.lit(0)).otherwise(millis.cast("bigint"))
    return F.when(base != "", seconds * 1000 + extra)
