"""Reading the log's event-hour text.

The log writes each action's hour as ``yyyy-MM-dd HH`` wall-clock text with no
zone.  A value is readable when, after stripping spaces and tabs from both
ends, it has exactly that shape, names a real calendar date and an hour from
00 to 23.  Everything here is a built-in expression, so parsing stays inside
whole-stage code generation and never raises on bad input (ANSI mode safe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a readable event hour after trimming.
EVENT_HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}\z"
# Characters stripped from both ends before parsing: space and tab only.
TRIM_CHARACTERS = " \t"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_time(time: str | Column = "time") -> Column:
    """The time text with leading and trailing spaces and tabs removed."""
    return F.trim(_col(time), F.lit(TRIM_CHARACTERS))


def _as_hour(text: Column) -> Column:
    return F.concat(text, F.lit(":00:00")).try_cast("timestamp_ntz")


def event_hour(time: str | Column = "time") -> Column:
    """The event hour as ``TIMESTAMP_NTZ``, or null when the text is unreadable.

    No session zone applies (a daylight-saving gap hour stays as written), and
    impossible dates or hour 24 give null instead of an error.

    Nearly every text has just the 13 characters of an hour.  Those need no trimming and no
    pattern: with the separators in their places, the cast accepts digits only.
    """
    raw, length = _col(time), F.octet_length(_col(time))
    separated = ((F.substring(raw, 5, 1) == F.lit("-")) & (F.substring(raw, 8, 1) == F.lit("-"))
                 & (F.substring(raw, 11, 1) == F.lit(" ")))
    text = trimmed_time(raw)
    return (F.when((length == F.lit(13)) & separated, _as_hour(raw))
            .when((length > F.lit(13)) & text.rlike(EVENT_HOUR_PATTERN), _as_hour(text)))


def event_day(hour: str | Column = "event_time") -> Column:
    """Calendar date of an event hour; midnight starts a new day."""
    return F.to_date(_col(hour))


def time_of_day(hour: str | Column = "event_time") -> Column:
    """Time of day of an event hour as ``HH:mm:ss`` text, read without a zone."""
    return F.substring(_col(hour).cast("string"), 12, 8)


def invalid_reason(user_id: str = "user_id", item_id: str = "item_id",
                   time: str = "time", parsed: Column | None = None) -> Column:
    """Why a log row cannot be used, or null for a valid row.

    The first failing check wins: a null user, a null item, a null time,
    otherwise unreadable time text (empty and blank text included).
    ``parsed`` is the already parsed event hour, when the caller has it.
    """
    hour = parsed if parsed is not None else event_hour(time)
    return (F.when(F.col(user_id).isNull(), F.lit("null_user_id"))
            .when(F.col(item_id).isNull(), F.lit("null_item_id"))
            .when(F.col(time).isNull(), F.lit("null_time"))
            .when(hour.isNull(), F.lit("bad_time")))
