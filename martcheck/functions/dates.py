"""Strict parsing of ``dd.MM.yyyy`` date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two-digit day, '.', two-digit month, '.', four-digit year; nothing else.
DATE_TEXT_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
DATE_TEXT_FORMAT = "dd.MM.yyyy"


def strict_date(text: Column | str) -> Column:
    """The date named by ``text`` when it is exactly ``dd.MM.yyyy`` and a real calendar day.

    Anything else, white space included, gives NULL; invalid text never fails the job.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, DATE_TEXT_FORMAT))


def utc_day(moment: Column | str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))
