"""Column expressions that type the text fields of delivered files.

All of them stay inside the JVM (built-in functions only) and return null for
text they cannot type, so a caller can tell "blank" from "invalid".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time forms: ISO 'YYYY-MM-DD HH:MM:SS' with an optional fraction, and
# the platform export form 'MM/DD/YYYY HH:MM:SS AM|PM'. They end with \z, as $ would also
# match before a final line break.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"
US_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)\z"
COUNT_TEXT = r"^[+-]?\d+\z"

# Typing of both time forms as one SQL expression over the text column <text>.
# A cast accepts more layouts than these (one-digit fields, time zones), so the layout is
# checked first. Most times are ISO without a fraction. For them it is enough that the
# separators and a last digit are in place, which is much cheaper than a regular
# expression. The cast rejects impossible values (month 13, 30 February, hour 24).
TIME_SQL = f"""
CASE
  WHEN length(<text>) = 19 AND substring(<text>, 5, 1) = '-' AND substring(<text>, 8, 1) = '-'
       AND substring(<text>, 11, 1) = ' ' AND substring(<text>, 14, 1) = ':' AND substring(<text>, 17, 1) = ':'
       AND substring(<text>, 19, 1) BETWEEN '0' AND '9' OR <text> RLIKE r'{ISO_TIME}' THEN
    try_cast(<text> AS TIMESTAMP_NTZ)
  WHEN <text> RLIKE r'{US_TIME}' THEN
    try_cast(concat(substring(<text>, 7, 4), '-', substring(<text>, 1, 2), '-', substring(<text>, 4, 2), ' ',
                    CAST(substring(<text>, 12, 2) AS INT) % 12
                      + CASE WHEN substring(<text>, 21, 2) = 'PM' THEN 12 ELSE 0 END,
                    substring(<text>, 14, 6)) AS TIMESTAMP_NTZ)
END"""


def parse_time(name: str) -> Column:
    """Parse the text column ``name`` in either accepted time form into ``timestamp_ntz``.

    Null for blank text, other layouts, and values that name no real instant
    (month 13, 30 February, hour 24, second 60, 12-hour clock hour 00 or 13).
    The fraction of a second is cut to microseconds. The result does not
    depend on the session time zone. The expression is built from SQL text,
    one call into the JVM, because feeds type several time fields per plan.
    """
    quoted = "`" + name.replace("`", "``") + "`"
    return F.expr(TIME_SQL.replace("<text>", quoted))


def parse_count(text: Column) -> Column:
    """Parse an integer count: optional sign and digits, nothing else.

    '12,345', ' 12' and values beyond the long range give null.
    """
    return F.when(text.rlike(COUNT_TEXT), text.try_cast("long"))


def parse_do_not_contact(flag: Column, true_text: str = "TRUE") -> Column:
    """The do-not-contact flag as a never-null boolean.

    Only text whose upper-cased form equals ``true_text`` is true; 'Y', '1',
    padded values and null are false.
    """
    return F.coalesce(F.upper(flag) == F.lit(true_text), F.lit(False))


def is_invalid(raw: Column, parsed: Column) -> Column:
    """A non-null text value that its typing rejected."""
    return raw.isNotNull() & parsed.isNull()


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime (or its text), independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def utc_wall_clock(instant: Column) -> Column:
    """A zoned timestamp (an instant) as ``timestamp_ntz`` in UTC, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
