"""Event-time parsing and elapsed-time arithmetic.

Event times arrive as text. Only ``YYYY-MM-DDTHH:MM:SSZ`` naming a real UTC
calendar time is valid; anything else (other layouts, empty text, impossible
dates such as February 30th, second 60) counts as no time. Parsing with an
explicit ``Z`` offset yields an absolute instant, so results do not depend on
the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_event_time(text: Column) -> Column:
    """Timestamp for valid event-time text, NULL for anything else."""
    return F.when(text.rlike(EVENT_TIME_LAYOUT), F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def layout_expression(layout: str) -> str:
    """Regular expression for texts in a layout of numeric fields, such as ``dd/MM/yyyy HH:mm:ss`` or ``yyyy-MM-dd'T'HH:mm:ssxxx``."""
    out = []
    for quoted, field, _, other in re.findall(r"'([^']*)'|(([A-Za-z])\3*)|([^A-Za-z'])", layout):
        digits = "[+-][0-9]{2}:[0-9]{2}" if field == "xxx" else f"[0-9]{{{len(field)}}}"
        out.append(digits if field else re.escape(quoted or other))
    return "^" + "".join(out) + "$"


def parse_time_in(text: Column, layout: str) -> Column:
    """The instant that ``text`` names in ``layout``, else NULL; UTC where the layout has no offset (``xxx``).

    Fields have exactly as many digits as ``layout`` has letters.
    """
    offset = ("", "") if "xxx" in layout else ("+00:00", "xxx")
    return F.when(text.rlike(layout_expression(layout)), F.try_to_timestamp(F.concat(text, F.lit(offset[0])), F.lit(layout + offset[1])))


def is_invalid_event_time(text: Column) -> Column:
    """True where the text is present but is not a valid event time."""
    return text.isNotNull() & parse_event_time(text).isNull()


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both TIMESTAMP)."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_periods(start: Column, end: Column, period_micros: int) -> Column:
    """Whole periods of ``period_micros`` from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(period_micros)).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed 24-hour periods, not calendar days: 23:00 to 01:00 is 0."""
    return whole_periods(start, end, MICROS_PER_DAY)


def whole_seconds(start: Column, end: Column) -> Column:
    return whole_periods(start, end, MICROS_PER_SECOND)


def plus_one_day(ts: Column) -> Column:
    """Exactly 24 hours later, keeping the time of day in UTC."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(MICROS_PER_DAY))
