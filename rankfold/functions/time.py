"""Time column expressions.

Every expression here gives the same result whatever the session time zone: labels
are built as UTC instants (``try_make_timestamp`` with an explicit zone), dates are
parsed as dates, and epoch seconds are bucketed in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _label_instant(label: Column) -> Column:
    return F.try_make_timestamp(
        F.substring(label, 1, 2).cast("int") + 2000,
        F.substring(label, 3, 2).cast("int"),
        F.substring(label, 5, 2).cast("int"),
        F.substring(label, 8, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )


def label_is_valid(label: Column | str) -> Column:
    """True when ``yyMMdd-HH`` names a real date (year 20yy) and an hour 00-23."""
    label = _col(label)
    return F.coalesce(label.rlike(r"^[0-9]{6}-[0-9]{2}$") & _label_instant(label).isNotNull(), F.lit(False))


def label_to_timestamp(label: Column | str) -> Column:
    """The UTC instant of a ``yyMMdd-HH`` label, NULL when the label is not valid."""
    label = _col(label)
    return F.when(label.rlike(r"^[0-9]{6}-[0-9]{2}$"), _label_instant(label))


def yymmdd_to_date(text: Column | str) -> Column:
    """The date of a ``yyMMdd`` text (year 20yy), NULL when it is not a real date."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(F.lit("20"), text), "yyyyMMdd"))


def yyyymmdd_to_date(text: Column | str) -> Column:
    """The date of a ``yyyyMMdd`` text, NULL when it is not a real date."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def epoch_day(seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds."""
    seconds = _col(seconds)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def hour_label(ts: Column | str) -> Column:
    """``yyMMdd-HH`` of a timestamp, in UTC."""
    secs = F.unix_seconds(_col(ts))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")
    return F.concat(F.date_format(day, "yyMMdd"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))
