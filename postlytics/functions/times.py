"""Time parsing and labels. All times are UTC; sessions run with ``spark.sql.session.timeZone``
set to UTC (see :mod:`postlytics.session`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post times are written year-month-day hour:minute:second; single pattern letters accept
# padded and unpadded fields, and impossible dates (Feb 30) fail. The shape check keeps
# fields to four-digit years and one- or two-digit month, day and time fields.
POST_TIME_FORMAT = "yyyy-M-d H:m:s"
POST_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_time(text: Column | str) -> Column:
    """Timestamp parsed from the whole string, or null when it does not parse."""
    t = _col(text)
    return F.when(t.rlike(POST_TIME_SHAPE), F.try_to_timestamp(t, F.lit(POST_TIME_FORMAT)))


def month_of(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_label(hour: Column | str) -> Column:
    """English chart label of an hour bucket, such as 'Jan 2, 10 PM'."""
    return F.date_format(_col(hour), "MMM d, h a")


def hour_axis_label(hour: Column | str) -> Column:
    """The part of :func:`hour_label` before the comma, such as 'Jan 2'."""
    return F.date_format(_col(hour), "MMM d")


def listing_time_label(ts: Column | str) -> Column:
    """en-US list format, such as '1/2/2023, 10:45:58 PM'."""
    return F.date_format(_col(ts), "M/d/yyyy, h:mm:ss a")
